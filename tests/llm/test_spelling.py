"""Spelling variants against a comparison of all words with all words."""

import itertools
import random

import pytest

from goalpath.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    longer, shorter = max(a, b, key=len), min(a, b, key=len)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = form[word], root, counts[word], len(near[word]), counts.get(form[word])
    return out


def found(words):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in words.collect()}


@pytest.mark.parametrize("part_words", [3, 5000])
def test_variants_equal_all_pairs(spark, part_words):
    pick = random.Random(part_words)
    counts = {"".join(pick.choices("abé", k=pick.randint(2, 7))): pick.choice([1, 2, 4, 4, 9, 30]) for _ in range(250)}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    assert found(spelling_variants(words, part_words=part_words)) == expected(counts)


def test_very_long_words_and_chains(spark):
    long = "ab" * 30_000
    counts = {long: 3, long + "a": 7, "colour": 10, "color": 40, "colr": 3, "colore": 90}
    out = found(spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert out == expected(counts)
    assert out["colr"][1] == "colore"


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).collect() == []


def test_words_are_letters_without_ascii_case(spark):
    docs = spark.createDataFrame([("Größe größe GRÖSSE", 1), ("größe x1größe", 2), (None, 3), ("", 4)], "text string, n int")
    counts = {r.word: r.n for r in word_counts(docs).collect()}
    assert counts == {"größe": 4}
