"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spendlens.llm import spelling
from spendlens.llm.storage import ship_package


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def some_words(seed, shortest, longest, count):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices("abé", k=draw.randint(shortest, longest))) for _ in range(count)})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_near_pair_is_found_once(seed):
    words = some_words(seed, 3, 7, 400)
    found = []
    for backwards in (False, True):
        written = sorted(w[::-1] if backwards else w for w in words)
        index = spelling.WordIndex(written)
        for change in (-1, 0, 1):
            pairs = spelling.near_words(index, written, np.full(len(written), change), np.full(len(written), backwards))
            turn = slice(None, None, -1 if backwards else 1)
            found += [(written[a][turn], written[b][turn]) for a, b in zip(*pairs, strict=True)]
    assert sorted(found) == sorted((a, b) for a in words for b in words if differ_by_one(a, b))


@pytest.mark.parametrize("size", [5, 20_000])
def test_forms_and_roots_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", size)
    ship_package(spark)
    draw = random.Random(size)
    counts = {w: 10 ** draw.randint(0, 4) * 2 for w in some_words(9, 7, 10, 300)}
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, "b" * 3000: 5, "b" * 3001: 50, "alone in the vocabulary": 3}
    form = {}
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_are_counted_over_whole_texts(spark):
    ship_package(spark)
    # Only A-Z is lower-cased, so the third spelling is another word.
    texts = [("Überall ÜBERALL überall",), (None,), ("",), ("x" * 9 + " short once_upon1" + " Straßen-straßen" * 2,), ("x" * 9,)]
    docs = spark.createDataFrame(texts, "text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("Überall", 2), ("x" * 9, 2), ("straßen", 4)}
    empty = spelling.spelling_variants(spelling.word_counts(docs.limit(0)))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
