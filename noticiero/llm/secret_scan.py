"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regex is read for the trigrams that any match must hold: an AND of
clauses, each an OR of strings.  The index lists the documents of every such
trigram.  Intersected postings give a rule's candidates, and only these are
searched with the regex.  A rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators.sizing import broadcast_if_small
from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its regex, and the least length of the match or of its group `value`."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
)

MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def required_strings(pattern: str, most: int = 64) -> list[set[str]]:
    """Clauses of lower-case strings: every match of the pattern holds one string of each clause.

    Follows literals, small character sets, optional parts, groups and
    alternatives; anything else ends a string.  Strings under three characters
    say nothing to a trigram index, so their clauses are left out.
    """
    from re import _parser

    clauses: list[set[str]] = []

    def close(now: set[str]) -> set[str]:
        if min(map(len, now)) >= 3:
            clauses.append(now)
        return {""}

    def options(op: str, value) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op == "SUBPATTERN":
            return together(value[-1])
        if op == "BRANCH":
            parts = [together(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if op == "MAX_REPEAT" and value[:2] == (0, 1):
            once = together(value[2])
            return None if once is None else once | {""}
        return None

    def together(parts) -> set[str] | None:
        now = {""}
        for op, value in parts:
            more = options(str(op), value)
            if more is None or len(now) * len(more) > most:
                return None
            now = {a + b for a in now for b in more}
        return now

    now = {""}
    for op, value in _parser.parse(pattern):
        more = options(str(op), value)
        if more is None or len(now) * len(more) > most or "" in more:
            now = close(now)
        else:
            now = {a + b for a in now for b in more}
    close(now)
    return clauses


def _trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """trigram, doc_id: which documents hold each of the trigrams, in either case."""
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.lower("text").alias("low")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """doc_id, kinds: the rules whose trigram query a document satisfies, by intersected postings."""
    queries = {r.kind: [[_trigrams(s) for s in clause] for clause in required_strings(r.pattern)] for r in rules}
    holds = lambda t: F.array_contains("trigrams", t)
    every = lambda terms: reduce(Column.__and__, terms)
    some = lambda terms: reduce(Column.__or__, terms)
    met = {k: every([some([every([holds(t) for t in sorted(s)]) for s in clause]) for clause in q]) for k, q in queries.items() if q}
    posted = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*(F.when(c, F.lit(k)) for k, c in met.items())))
    return posted.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """An array of (start, order, end, kind) of the rule's matches, in code points."""
    groups = re.compile(rule.pattern).groups
    # the last piece runs to the end of the text, so that no place is searched twice
    whole = rf"(?s)(.*?)(?:({rule.pattern})|\z)"
    part = lambda group: F.regexp_extract_all(text, F.lit(whole), F.lit(group))
    lengths = F.arrays_zip(
        F.transform(part(1), F.length).alias("gap"),
        F.transform(part(2), F.length).alias("match"),
        F.transform(part(2 + rule.value if groups else 2), F.length).alias("value"),
    )
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(seen: Column, m: Column) -> Column:
        start = seen["at"] + m["gap"]
        end = start + m["match"]
        more = F.when(m["value"] >= rule.least, F.array_append(seen["spans"], span(start, end))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(_quick(rule)), found).otherwise(empty)


def _quick(rule: SecretRule) -> str:
    """A regex that any text with a long enough match satisfies, to pass over the others quickly."""
    if rule.value or not rule.pattern.endswith("+") or rule.least < 2:
        return rule.pattern
    fixed = len(re.sub(r"\[[^]]*\]\+$", "", rule.pattern))
    return f"{rule.pattern[:-1]}{{{rule.least - fixed},}}"


def find_secrets(docs: DataFrame, base: tuple[SecretRule, ...] = BASE_RULES, more: tuple[SecretRule, ...] = MORE_RULES) -> DataFrame:
    """doc_id, spans, base_spans: where each document holds secrets.

    Both are arrays of (start, order, end, kind) in code points, end exclusive,
    by start and then in the order of the rules; base_spans has those of `base`
    alone.  A null text counts as empty.  Repeated rows come out as they went in.
    """
    rules = base + more
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wanted = {r.kind: required_strings(r.pattern) for r in rules}
    trigrams = sorted({t for clauses in wanted.values() for clause in clauses for s in clause for t in _trigrams(s)})
    # only documents with a candidate need a look-up; their number bounds the broadcast
    found = cut_lineage(candidates(trigram_index(texts, trigrams), rules))
    known = texts.join(broadcast_if_small(found, 1_000_000), "doc_id", "left")
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    searched = [
        F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(empty) if wanted[r.kind] else _spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    spans = F.sort_array(F.flatten(F.array(*searched)))
    return known.select("doc_id", spans.alias("spans")).withColumn("base_spans", F.filter("spans", lambda s: s["order"] < len(base)))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_tables(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans for every document.

    base_sha256 is a digest of the base rules' spans, so that runs can be compared without the secrets' places.
    """
    found = find_secrets(read_table(spark, root, "documents"))
    number = lambda i: F.size(F.filter("base_spans", lambda s: s["order"] == i)).cast("bigint")
    counts = [number(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
