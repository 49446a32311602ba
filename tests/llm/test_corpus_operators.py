"""The corpus operators on small rows made up for the tests, odd ones included."""

import re
from collections import Counter

import numpy as np

from noticiero.llm import boosted_quality, language_mixture, main_text, ngram_join, pseudonyms
from noticiero.llm.contamination import contaminated_documents
from noticiero.llm.conversation_snapshots import maximal_conversations
from noticiero.llm.mixing import mix_documents
from noticiero.llm.ngram_join import similar_documents
from noticiero.llm.quality_rules import judge_documents
from noticiero.llm.secret_scan import find_secrets

DOCS = "doc_id long, text string, lang string, source string"


def _texts(seed: int, n: int, words: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return [" ".join(f"w{k}" for k in draw.integers(0, 5000, words)) for _ in range(n)]


def _linked(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable by links, comparing all pairs."""
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, top = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    top[a] = top[b] = min(top[a], top[b])
    return top


def test_near_duplicates_equal_all_pairs(spark):
    texts: dict[int, str | None] = dict(enumerate(_texts(1, 12, 80)))
    base = texts[0].split()
    draw = np.random.default_rng(2)
    for i in range(20, 60):  # near copies with more and more words changed
        copy = list(base)
        for at in draw.integers(0, len(base), i // 12):
            copy[at] = f"x{i}"
        texts[i] = " ".join(copy)
    texts |= {70: None, 71: "", 72: "one two", 73: "One  TWO\n", 74: texts[1].upper()}
    docs = spark.createDataFrame([(k, t, "en", None) for k, t in texts.items()], DOCS)
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(docs, frequent=4).collect()}
    assert got == _linked(texts)
    assert similar_documents(docs.limit(0)).count() == 0


def test_documents_of_a_key_meet_in_bounded_groups(spark):
    rows = spark.range(300).selectExpr("7L AS key", "id AS doc_id", "greatest(id, 9) AS comp", "9L AS main", "300L AS rows", "290L AS outside")
    groups: dict[int, tuple[list[int], list[int]]] = {}
    for r in ngram_join._dealt(rows, 30).collect():
        groups.setdefault(r["at"], ([], []))[r["asks"]].append(r["doc_id"])
    assert max(len(side) for both in groups.values() for side in both) < 90
    met = Counter((a, b) for members, asking in groups.values() for a in asking for b in members)
    assert met == Counter((a, b) for a in range(10, 300) for b in range(300))


def test_open_pairs_are_those_of_all_pairs(spark, monkeypatch):
    # template pages: most of each text is common, yet no two are near copies
    common, own = _texts(7, 1, 160)[0], _texts(8, 40, 40)
    texts: dict[int, str | None] = {i: f"{common} {t}" for i, t in enumerate(own)}
    texts |= {100 + i: f"{common} {own[i]} more" for i in range(5)}
    docs = spark.createDataFrame([(k, t, "en", None) for k, t in texts.items()], DOCS)
    monkeypatch.setattr(ngram_join._open_pairs, "__defaults__", (8,))
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(docs, frequent=4).collect()}
    assert got == _linked(texts)


def test_edited_benchmark_passages_are_found(spark):
    items = _texts(3, 4, 40)
    edited = items[1].split()
    edited[10], edited[25] = "changed", "too"
    rows = [(1, f"before {items[0].upper()}, after"), (2, "x y " + " ".join(edited)), (3, _texts(4, 1, 200)[0]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, "one")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated_documents(docs, bench).collect()} == {(1, 0), (2, 1)}


def test_edited_passages_are_found_beside_exact_copies(spark):
    items, rows = _texts(5, 3, 30), []
    for k, item in enumerate(items):
        edited = item.split()
        for at in (4, 9, 14, 19, 24):
            edited[at] = f"changed{at}"
        rows += [(10 * k, f"before {item} after"), (10 * k + 1, "x y " + " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(docs, bench).collect()}
    assert got == {(10 * k + copy, k) for k in range(3) for copy in (0, 1)}


def test_pseudonyms_keep_format_and_links():
    text = "Card 4111 1111 1111 1111, born 1990-02-28, mail ana.9@example.com, host 10.0.0.7, 99.999.1.1"  # made up
    new, found = pseudonyms.pseudonymize(text, b"k")
    assert found == 4 and new.endswith("99.999.1.1") and not {"4111 1111", "1990-02-28", "ana.9", "10.0.0.7"} & {x for x in ["4111 1111", "1990-02-28", "ana.9", "10.0.0.7"] if x in new}
    card = re.search(r"Card ([\d ]+),", new)[1]
    assert pseudonyms._luhn(card.replace(" ", "")) and len(card) == 19
    assert pseudonyms.pseudonymize("4111111111111111", b"k")[0] == card.replace(" ", "")
    assert sorted(pseudonyms.permute(i, 100, b"k") for i in range(100)) == list(range(100))


def test_only_valid_card_numbers_are_replaced():
    clean = "order 4111111111111112, at 1700000000001, ISBN 9783161484100, 4111 1111 1111 1112"  # made up
    assert pseudonyms.pseudonymize(clean, b"k") == (clean, 0)
    for text in ("4111 1111 1111 1111 123", "1234 4111 1111 1111 1111", "078-05-1120"):  # made up
        new, found = pseudonyms.pseudonymize(text, b"k")
        assert found == 1 and "4111 1111 1111 1111" not in new and new != text


def test_national_phones_and_timestamps_are_replaced():
    phones = [  # made up
        "06 12 34 56 78", "0612345678", "912 345 678", "91 234 56 78", "612345678", "030 1234567", "(030) 1234567", "0171/1234567",
        "015112345678", "020 7946 0958", "555 123 4567", "5551234567", "(555) 123-4567", "1-800-555-0199", "+1 (555) 555-0199",
    ]
    for phone in phones:
        new, found = pseudonyms.pseudonymize(f"call {phone}, or 12 others", b"k")
        assert found == 1 and phone not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"call {phone}, or 12 others"), phone
    new, found = pseudonyms.pseudonymize("born 1985-03-02T00:00:00Z", b"k")
    assert found == 1 and re.fullmatch(r"born \d{4}-\d\d-\d\dT00:00:00Z", new) and "1985-03-02" not in new
    assert new[5:15] == pseudonyms.pseudonymize("1985-03-02", b"k")[0]
    clean = "in 2024 12 of 1700000000 rows, 1,234,567 or 1.234.567 or 0.12345678, from 10:30 to 11:45"
    assert pseudonyms.pseudonymize(clean, b"k") == (clean, 0)


def test_languages_and_their_mixture(spark):
    words = {"aa": "baba bobo bibi", "cc": "kuku kyky kaka"}  # made-up languages
    rows = [(i, " ".join([words[lang]] * 9), lang, None) for i, lang in enumerate(["aa", "cc"] * 10)]
    labelled = spark.createDataFrame(rows, DOCS).withColumnRenamed("doc_id", "id")
    langs, table = language_mixture.learn_languages(labelled)
    odd = spark.createDataFrame([(1, words["aa"] * 5), (2, None), (3, "12 !"), (4, f"{words['aa']} " * 20 + f"{words['cc']} " * 10)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_mixture.identify_languages(odd, langs, table).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["aa", "und", "und", "aa"] and got[4]["languages"] == ["aa", "cc"]


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "a b c d e", "en", "s0" if i % 3 else None) for i in range(300)] + [(900, None, "en", "s1")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_documents(docs, shard_words=300)
    first = sorted(map(tuple, mixed.collect()), key=str)
    assert first == sorted(map(tuple, mix_documents(docs, shard_words=300).collect()), key=str)
    taken = Counter(r[3] for r in first)
    # s0 weighs 1 and null 3, but null has room for three times its 100 documents only
    assert abs(taken["s0"] - 75) <= 1 and abs(taken[None] - 225) <= 1 and max(Counter(r[0] for r in first).values()) <= 3


def test_secrets_keep_their_places(spark):
    key = "AKIA" + "A1" * 9  # made up
    rows = [(1, f'é token = "abc123" {key} passwd: abc'), (2, None), (3, "ab" * 12)]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("assign", 2, 17), ("access", 19, 41)], 2: [], 3: [("hex", 0, 24)]}


def test_quality_counts_and_verdict(spark):
    rows = [(1, "a b c " * 30, "en", None), (2, None, "en", None), (3, "a b c\na b c d\na b c", None, None)]
    got = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1]["base_failed"] and got[1]["n_repeat_words"] == 90 and got[2]["n_words"] == 0 and not got[2]["kept"]
    assert (got[3]["n_dup_lines"], got[3]["n_repeat_words"]) == (1, 9)


def test_clean_texts_of_a_rare_language_are_kept(spark):
    common = {"en": "the of and to in that is for", "de": "der die und das von zu den mit"}
    langs = ["en"] * 500 + ["de"] * 4
    rows = [(i, f"{text} " + f"{common[lang]} " * 4, lang, None) for i, (lang, text) in enumerate(zip(langs, _texts(6, 504, 75), strict=True))]
    rows.append((900, " ".join(f"#{i}$%&|<>" for i in range(120)), "xx", None))  # made up: symbols under a label of their own
    got = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] for i in range(504)) and not got[900]


def test_only_maximal_conversations_stay(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (4, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")  # made-up turns
    assert {r["conv_id"] for r in maximal_conversations(turns).collect()} == {2, 4}


def test_boosted_trees_learn_a_rule():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = boosted_quality.grow_trees(x[:1000], y[:1000])
    assert ((model.score(x[1000:]) >= 0.5) == y[1000:]).mean() > 0.97
    assert boosted_quality.grow_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_page_blocks_decode_and_skip_scripts():
    blocks = main_text.page_blocks("<p>a &amp;\n b<script>x</script><p>c<b>d</b><!-- e --></div><ul><li>f")
    assert [b.text for b in blocks] == ["a & b", "cd", "f"] and main_text.page_blocks(None) == []


def test_template_pages_are_not_compared_with_each_other(spark, monkeypatch):
    # made-up pages: a common template and a short text of their own, below the similarity limit
    counts = []
    checked = ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: counts.append(pairs.distinct().count()) or checked(pairs, *rest))
    common, own = _texts(9, 1, 160)[0], _texts(10, 600, 40)
    for n in (300, 600):
        docs = spark.createDataFrame([(i, f"{common} {t}") for i, t in enumerate(own[:n])], "doc_id long, text string")
        before = len(counts)
        assert {r["component_id"] for r in similar_documents(docs).collect()} == set(range(n))
        assert sum(counts[before:]) <= 2 * n


def test_near_copies_of_one_text_bring_few_pairs(spark, monkeypatch):
    counts = []
    checked = ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: counts.append(pairs.distinct().count()) or checked(pairs, *rest))
    words = _texts(11, 1, 200)[0].split()
    texts = [" ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]]) for i in range(500)]  # made up: one word replaced in each
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in similar_documents(docs).collect()} == {0} and sum(counts) <= 4 * len(texts)


def test_zero_bytes_count_as_letters():
    assert len({h for t in ("a", "a\0", "a\0\0", "\0a") for h in ngram_join.shingle_set(t, 5).tolist()}) == 4


def test_long_words_and_open_tags_take_linear_time():
    from time import process_time

    start = process_time()
    word = "a" * 1_000_000  # made up
    assert pseudonyms.pseudonymize(f"{word} @ x", b"k") == (f"{word} @ x", 0)
    assert pseudonyms.pseudonymize(f"{word} me@example.com", b"k")[1] == 1
    main_text.page_blocks("<p " * 100_000)
    main_text.page_blocks('<p a="' * 100_000)
    assert process_time() - start < 5


def test_quotes_inside_attribute_values_end_no_tag():
    assert [b.text for b in main_text.page_blocks("<p title=don't>Hello it's fine</p><p title='a>b' x = \"c>\">d")] == ["Hello it's fine", "d"]
