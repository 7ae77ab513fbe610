"""Spelling variants against a comparison of all pairs. All words are made up."""

import collections
import random

import pytest

from shoplens.llm.spelling_variants import document_words, spelling_variants


def one_error(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_error(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def variants(spark, counts: dict[str, int], **options) -> set[tuple]:
    rows = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, times int, n long")
    rows = rows.selectExpr("word", "n", "explode(sequence(1, times)) AS form")  # columns named like new ones
    return {tuple(r) for r in spelling_variants(rows, **options).collect()}


def test_agrees_with_all_pairs_however_words_are_dealt(spark):
    draw = random.Random(5)
    counts = collections.Counter()
    for stem in ["aaaaaaa", "abababab", "kéràmißel", "aaaaaaaaaa", "commonstart" * 2]:
        for _ in range(60):
            word = list(stem)
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(word))
                word[at : at + draw.randrange(2)] = draw.choice(["", "a", "b", "é"])
            if len(word) >= 7:
                counts["".join(word)] += draw.choice([2, 3, 30, 400])
    assert variants(spark, counts) == expected(counts)
    # Blocks of a few words: common halves are split over many pieces.
    assert variants(spark, counts, block_words=8) == expected(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"variantxyz": 2, "variantxy": 20, "variantx": 200, "variant": 2000, "variang": 2000}
    found = {r[0]: r for r in variants(spark, counts)}
    assert found["variantxyz"][1:3] == ("variantxy", "variant")
    assert found["variant"][1:] == (None, "variant", 2000, 2, None)


def test_ties_take_the_first_and_very_long_words_count(spark):
    long = "x" * 5000
    found = {r[0]: r for r in variants(spark, {"letterz": 2, "lettera": 30, "letterb": 30, long: 2, long + "y": 20})}
    assert found["letterz"][1] == "lettera"
    assert found[long][1:] == (long + "y", long + "y", 2, 1, 20)


def test_rare_short_and_missing_words_are_left_out(spark):
    rows = spark.createDataFrame([("oncewas",), ("shorty",), ("shorty",), (None,), (None,)], "word string")
    assert spelling_variants(rows).collect() == []
    assert spelling_variants(rows.limit(0)).collect() == []


@pytest.mark.parametrize("text, words", [(None, []), ("", []), ("Straßen-ÉCOLES, écoles7 sixsix SevenÜÇ", ["straßen", "sevenÜÇ"]), ("A" * 100_000, ["a" * 100_000])])
def test_words_of_documents(spark, text, words):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, word string")
    assert [r["word"] for r in document_words(docs).collect()] == words
