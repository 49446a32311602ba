"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter

import numpy as np

from noticiero.llm.spelling_variants import letter_runs, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _all_pairs(words: list[str], least: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least and n >= 2}
    near = {w: [u for u in counts if _one_edit(w, u)] for w in counts}
    best = {w: min(us, key=lambda u: (-counts[u], u)) for w, us in near.items() if us}
    form = {w: u for w, u in best.items() if counts[u] >= ratio * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _words(least: int) -> list[str]:
    """Made-up words of few letters with many near ones, in very different numbers."""
    draw = np.random.default_rng(least)
    words = []
    for _ in range(60):
        word = "".join(draw.choice(list("abé"), draw.integers(least, least + 5)))
        words += [word] * int(draw.integers(1, 400))
        for _ in range(12):
            at, kind = int(draw.integers(0, len(word))), int(draw.integers(0, 3))
            other = word[:at] + "abéz"[draw.integers(0, 4)] * (kind != 0) + word[at + (kind != 1) :]
            words += [other] * int(draw.integers(1, 6))
    return [*words, *["q" * 3000] * 2, *["q" * 3001] * 30, *["q" * 2999 + "r"] * 400, *["alone" * 3] * 2]


def test_variants_equal_all_pairs(spark):
    for least, block in ((7, 1 << 16), (7, 64), (2, 200)):
        words = _words(least)
        runs = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "run string, n int")
        got = spelling_variants(runs, min_length=least, ratio=3, block=block)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == _all_pairs(words, least, 3)
    assert spelling_variants(runs.limit(0)).count() == 0


def test_runs_are_whole_and_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "STRASSENBAHN, Élévation x-abcdefgh1ijklmnop"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, w) for w in ("strassenbahn", "Élévation", "abcdefgh", "ijklmnop")]
