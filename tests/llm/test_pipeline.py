"""The corpus pipeline on empty, unlabelled and oddly named tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
NAMES = ["removed_lines", "_removed", "_most", "_hash", "kept", "node", "component", "length"]


def write(spark, folder, rows, extra=()):
    table = spark.createDataFrame(rows, SCHEMA)
    table.selectExpr("*", *(f"'own' AS {name}" for name in extra)).write.parquet(f"{folder}/documents.parquet")
    return folder


def text(seed, count=120):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


def test_an_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [])).count() == 0


@pytest.mark.parametrize("lang", [None, "en"])
def test_odd_rows_and_clashing_names(spark, scratch, lang):
    rows = [(i, text(i), lang, "s", 1) for i in range(20)]
    rows += [(20, None, lang, None, None), (21, "", None, "s", 0), (22, text(3), lang, "s", 1), (23, text(4) + " more", lang, "s", 1), (24, text(99, 3000), lang, "s", 1)]
    folder = write(spark, scratch, rows, NAMES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert all(row[name] == "own" for row in kept.collect() for name in NAMES)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in packed} == {*range(20), 24}
