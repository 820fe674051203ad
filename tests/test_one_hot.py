"""Sparse one-hot vectors with a vocabulary too long for columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens.operators import features


def test_vectors_mark_each_value(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), (None, 2), ("a", None)], "category string, day_of_week int")
    vocabulary = features.one_hot_vocabulary(rows)
    index = {(r["column"], r["value"]): r["index"] for r in vocabulary.collect()}
    assert sorted(index) == [("category", "a"), ("category", "b"), ("day_of_week", "1"), ("day_of_week", "2")]
    out = features.one_hot_vectors(rows, vocabulary)
    for row in out.collect():
        for column in ("category", "day_of_week"):
            expected = [0.0, 0.0]
            if row[column] is not None:
                expected[index[column, str(row[column])]] = 1.0
            assert row[f"{column}_vector"].toArray().tolist() == expected


def test_a_hundred_thousand_values(spark):
    rows = spark.range(100_000).select(F.concat(F.lit("v"), "id").alias("category"))
    vocabulary = features.one_hot_vocabulary(rows, ["category"]).persist()
    assert vocabulary.agg(F.min("index"), F.max("index"), F.countDistinct("index")).first()[:] == (0, 99_999, 100_000)
    vector = features.one_hot_vectors(rows, vocabulary, ["category"]).where("category = 'v77'").first()["category_vector"]
    assert (vector.size, vector.numNonzeros()) == (100_000, 1)
