"""Token counts of whole texts, as a tokenizer of the `tokenizers` library gives them.

A huge text is encoded in overlapping chunks, so memory is bounded by the chunk.
The tokenizer first cuts a text into words, from left to right and without
looking back, and never joins tokens of two words.  So once two neighbouring
chunks start a word at the same place, they agree from there on, and their
counts are spliced at that place.  If they have no such place in common, the
overlap is doubled, up to the last place that is known to be right.

Shorter texts are summed from their words; a task encodes each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_LOOK_AHEAD = 16  # characters after a word that may decide where it ends
_WORDS_HELD = 400_000
_WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
# characters that only some definitions count as white space
_UNSURE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")


class TokenCounter:
    """Counts tokens of texts, without begin, end or other added tokens.

    definition: the tokenizer's JSON.  Texts over `chunk` characters are encoded
    in chunks of that length, which overlap by `overlap` characters or more.
    """

    def __init__(self, definition: str, chunk: int = 32_768, overlap: int = 512):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        parts = json.loads(definition)
        added = parts.get("added_tokens") or []
        self.margin = max([_LOOK_AHEAD, *(len(t["content"]) for t in added)])
        first = parts.get("pre_tokenizer") or {}
        self.by_words = (
            parts.get("normalizer") is None
            and first.get("type") == "ByteLevel"
            and first.get("use_regex", True)
            and not first.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
        )
        self.known: dict[str, int] = {}

    def _encoded(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where the words of text[start:end] start, the tokens before each, and all its tokens."""
        got = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in got.word_ids], dtype=np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2))
        places = np.array([at for at, _ in got.offsets], dtype=np.int64)
        return places[first] + start, first, len(words)

    def long_text(self, text: str) -> int:
        """Tokens of one text, from overlapping chunks."""
        total, sure, seen = 0, 0, 0  # tokens before `sure`, where a word starts; the chunk has `seen` of them
        end, reach = min(self.chunk, len(text)), self.overlap
        starts, before, count = self._encoded(text, 0, end)
        while end < len(text):
            at = max(sure, end - reach)
            further = max(at + self.chunk, end + reach)
            new = self._encoded(text, at, further)
            firm = starts[(starts >= sure) & (starts <= end - self.margin)]
            same = np.intersect1d(firm, new[0] if at == sure else new[0][1:])
            if len(same):
                place = same[-1]
                total += int(before[np.searchsorted(starts, place)]) - seen
                sure, seen = int(place), int(new[1][np.searchsorted(new[0], place)])
            elif at > sure:
                reach *= 2
                continue
            else:
                seen = 0
            (starts, before, count), end, reach = new, further, self.overlap
        return total + count - seen

    def count(self, texts: list[str | None]) -> list[int]:
        """The tokens of each text; 0 for null."""
        short = [bool(t) and self.by_words and len(t) <= self.chunk and not _UNSURE.search(t) for t in texts]
        words = [_WORD.findall(t) if s else [] for t, s in zip(texts, short, strict=True)]
        if len(self.known) > _WORDS_HELD:
            self.known.clear()
        fresh = list(set(chain.from_iterable(words)).difference(self.known))
        for i in range(0, len(fresh), 4096):
            part = fresh[i : i + 4096]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch(part, add_special_tokens=False)), strict=True))
        return [
            sum(map(self.known.__getitem__, w)) if s else self.long_text(t) if t else 0
            for t, s, w in zip(texts, short, words, strict=True)
        ]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """One counter per Python worker and tokenizer, so that its words are kept from batch to batch."""
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame, definition: str, text: str = "text", doc_id: str = "doc_id", limit: int = TOKEN_LIMIT, batch: int = 64
) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit: one row per row of docs.

    definition: the tokenizer's JSON, sent to the tasks with the job.  n_bytes is
    the length in UTF-8; over_limit tells whether there are more than `limit`
    tokens.  Null and empty texts have none of either.  Repeated rows and null ids come out as they
    went in; other columns are ignored.  Strings of special tokens inside a text
    are treated as the tokenizer does by default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                counts = pa.array(counter.count(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), F.col(text).alias("text")
    )
    kind = sized.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens_tables(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """count_tokens over the documents table, with a tokenizer file of the folder `tokenizers` (or of TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    definition = Path(folder, TOKENIZER_FILE).read_text(encoding="utf-8")
    return count_tokens(read_table(spark, root, "documents"), definition)
