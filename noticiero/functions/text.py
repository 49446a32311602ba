"""Text rules shared by chunking, summaries, merging and hashed embeddings.

All rules are built-in column expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII blanks, the separators
# \x1c-\x1f, NEL, NBSP and the Unicode space separators and line separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0b}\\x{0c}\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# A sentence ends right after one of . ! ? … followed by spaces, tabs, CR or LF.
SENTENCE_BREAK = "(?<=[.!?…])[ \\t\\r\\n]+"

# Tokens are runs of Unicode letters and digits of the lower-cased text.
TOKEN_SEPARATOR = "[^\\p{L}\\p{N}]+"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's str.strip() does."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def sentences(col: Column) -> Column:
    """Ordered, stripped, non-empty sentences of a text; null text gives []."""
    pieces = F.split(F.coalesce(col, F.lit("")), SENTENCE_BREAK)
    return F.filter(F.transform(pieces, strip), lambda s: F.length(s) > 0)


def tokens(col: Column) -> Column:
    """Tokens of a text in order (repeats kept); null text gives []."""
    pieces = F.split(F.lower(F.coalesce(col, F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(pieces, lambda t: t != "")


def spaced_tokens(col: Column) -> Column:
    """The tokens of a text in order, with single spaces between them."""
    return F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), TOKEN_SEPARATOR, " ")


def unique_sentences_join(sentence_array: Column) -> Column:
    """Keep the first occurrence of each sentence and join with single spaces."""
    return F.array_join(F.array_distinct(sentence_array), " ")
