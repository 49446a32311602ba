"""Token counts against the tokenizer run over each whole text."""

import os
from pathlib import Path

import pytest

from noticiero.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def _texts() -> list[str | None]:
    """Made-up texts whose words are hard to cut."""
    mark = "<|endoftext|>"
    return [
        None,
        "",
        " ",
        "one",
        "It's  we'll\n\n\n 'revue' 12345 ¿qué? \t\r\n x ",
        "a b   c\x1c d\x85e​ f !\x1c !",
        f"a{mark}{mark} b {mark[:7]} {mark} c" * 9,
        "x" * 700 + " y",
        "ab12" * 300,
        " " * 500 + "end" + "\n" * 400,
        "漢字かな交じり文" * 60 + "\U0001f600é" * 50,
        "".join(f"{'we' * (i % 7)}'ll {i * i} {'é' * (i % 5)}{' ' * (i % 4)}" for i in range(400)),
        f"{'z' * 90}{mark}" * 12,
    ]


def test_spliced_chunks_equal_the_whole_text(definition):
    plain = TokenCounter(definition).tokenizer
    for text in _texts():
        whole = len(plain.encode(text or "", add_special_tokens=False))
        for chunk, overlap in ((40, 1), (64, 20), (101, 33), (1000, 8)):
            counter = TokenCounter(definition, chunk, overlap)
            assert counter.count([text]) == [whole], (text, chunk)
            assert counter.long_text(text or "") == whole


def test_counts_of_a_table(spark, definition):
    texts = _texts() * 2
    rows = [(None if i == 3 else i % 13, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_tokens(docs, definition, limit=20, batch=3).collect()), key=str)
    plain = TokenCounter(definition).tokenizer
    whole = [len(plain.encode(t or "", add_special_tokens=False)) for t in texts]
    want = [(r[0], len((r[1] or "").encode()), n, n > 20) for r, n in zip(rows, whole, strict=True)]
    assert got == sorted(want, key=str)
    assert count_tokens(docs.limit(0), definition).count() == 0
