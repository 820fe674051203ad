"""The additive quality model: accuracy on texts it has not seen, and scores
recomputed from its tables one text at a time."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import quality_model
from spendlens.llm.storage import ship_package, stored


def made_up_text(seed):
    """Plain words, or for every third seed words with symbols or one phrase
    over and over."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 200))]
    if seed % 3 == 0:
        words = [w + "#$"[seed % 2] * 3 for w in words] if seed % 2 else words[:4] * 30
    return " ".join(words)


def test_learns_and_scores_every_text(spark):
    ship_package(spark)
    rows = [(i, made_up_text(i), "extra") for i in range(600)] + [(900, None, None), (901, "", None), (902, " \n", None), (903, "é" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 != 0).cast("int").alias("quality"), F.lit(1).alias("score"))
    labels = labels.union(spark.createDataFrame([(3, None, 1), (7777, 1, 1)], labels.schema))
    described = stored(quality_model.features(docs), "test")
    model = quality_model.fit(described, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.scored(described, model).collect()}
    assert set(scores) == {r[0] for r in rows} and all(0 <= s <= 1 for s in scores.values())
    unseen = range(300, 600)
    assert np.mean([(scores[i] >= 0.7) == (i % 3 != 0) for i in unseen]) > 0.97

    for i in (0, 1, 2, 301, 900):
        values = quality_model.describe((rows[i][1] if i < 600 else "").encode())
        total = model.intercept
        for table, edges, value in zip(model.tables, model.edges, values, strict=True):
            total += table[sum(edge <= value for edge in edges)]
        cells = [sum(edge <= value for edge in edges) for edges, value in zip(model.coarse, values, strict=True)]
        total += sum(table[cells[a], cells[b]] for table, (a, b) in zip(model.pair_tables, model.pairs, strict=True))
        assert abs(scores[i] - 1 / (1 + np.exp(-total))) < 1e-9


def test_without_labels_or_with_one_kind(spark):
    ship_package(spark)
    described = stored(quality_model.features(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")), "test")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    none = quality_model.scored(described, quality_model.fit(described, labels.limit(0))).collect()
    assert [r["score"] for r in none] == [0.5, 0.5]
    one = quality_model.scored(described, quality_model.fit(described, labels)).collect()
    assert len({r["score"] for r in one}) == 1 and one[0]["score"] > 0.5
    empty = described.limit(0)
    assert quality_model.scored(empty, quality_model.fit(empty, labels)).count() == 0
