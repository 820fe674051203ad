"""Cleaning expressions and laws on small hand-built rows."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_amount, parse_date
from spendlens.functions.text import null_if_token, strip_ws, title_case
from spendlens.operators import cleaning
from spendlens.sources.tables import LEDGER_TXNS_SCHEMA, read_table

LOADED = datetime.datetime(2025, 1, 1, 0, 0)


def raw_rows(spark, rows):
    """Export lines with defaults for the load columns."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5] if len(r) > 5 else None, r[6] if len(r) > 6 else "card-1", "f.csv", LOADED) for r in rows]
    return spark.createDataFrame(full, LEDGER_TXNS_SCHEMA)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_are_exact(spark):
    values = ["NA", " NA", "n/a", "N/A", "", "   ", "null", "Null", "#N/A", "<NA>", "None", "nan", "ok"]
    out = one_col(spark, values, null_if_token)
    assert out == [None, " NA", None, None, None, "   ", None, "Null", None, None, None, None, "ok"]


def test_strip_removes_unicode_white_space(spark):
    out = one_col(spark, ["\t health ", " a b ", "　x\n", None, "   "], strip_ws)
    assert out == ["health", "a b", "x", None, ""]


def test_title_case_runs_of_letters(spark):
    values = ["health/BEAUTY", "dining out", "café", "a1b", "", "O'NEIL-smith", None]
    out = one_col(spark, values, title_case)
    assert out == ["Health/Beauty", "Dining Out", "Café", "A1B", "", "O'Neil-Smith", None]


def test_parse_dates(spark):
    values = ["2024-02-29", "2025-02-30", "2025-13-01", " 2025-07-04", "2025-7-4", "03/07/2025", "pending", "", None, "20245-01-01"]
    out = one_col(spark, values, parse_date)
    d = datetime.date
    assert out == [d(2024, 2, 29), None, None, d(2025, 7, 4), d(2025, 7, 4), None, None, None, None, None]


def test_parse_amounts(spark):
    values = [" 7.5 ", "1e3", "-13.00", "$5", "1,200.5", "NaN", "", "inf", "(12.00)", "USD 5", "0.125", "-0.125", ".5", "1e400"]
    out = one_col(spark, values, parse_amount)
    expected = [Decimal("7.50"), Decimal("1000.00"), Decimal("-13.00"), None, None, None, None, None, None, None,
                Decimal("0.13"), Decimal("-0.13"), Decimal("0.50"), None]
    assert out == expected


def test_load_and_clean_collapses_padding_and_case(spark):
    # Made-up export lines: copies with padding or case changes, bad dates, amounts and categories.
    raw = raw_rows(
        spark,
        [
            (1, "2025-01-05", "Shop A", "10.00", "groceries"),
            (1, "2025-01-05", " Shop A ", "10.00", " GROCERIES"),
            (1, "2025-01-05", "Shop A", "10.00", "Groceries", None, "card-2"),
            (1, "2025-02-30", "Shop A", "10.00", "Groceries"),
            (1, "2025-01-06", "Shop B", "$5", "Groceries"),
            (1, "2025-01-06", "Shop C", "5", "NA"),
            (1, "2025-01-07", None, "5", "   "),
            (2, "pending", "x", "1", "Food"),
        ],
    )
    clean = cleaning.load_and_clean(raw).collect()
    assert len(clean) == 3
    assert {r["category"] for r in clean} == {"Groceries", ""}
    audit = {r["ledger_id"]: r.asDict() for r in cleaning.cleaning_audit(raw).collect()}
    assert audit[1] == {"ledger_id": 1, "raw_rows": 7, "invalid_rows": 3, "duplicate_rows": 1, "clean_rows": 3}
    assert audit[2] == {"ledger_id": 2, "raw_rows": 1, "invalid_rows": 1, "duplicate_rows": 0, "clean_rows": 0}
    flags = cleaning.invalid_rows(raw).select("bad_date", "bad_amount", "bad_category").collect()
    assert sorted(tuple(f) for f in flags) == sorted([(True, False, False), (False, True, False), (False, False, True), (True, False, False)])


def test_spend_type_is_never_overwritten(spark):
    from spendlens.operators.enrich import backfill_spend_type

    df = spark.createDataFrame(
        [("Food", "Avoidable"), ("Food", " "), ("Food", None), ("Cash", None), ("", None), ("Travel", "avoidable")],
        "category string, spend_type string",
    )
    out = [r[0] for r in backfill_spend_type(df).select("spend_type").collect()]
    assert out == ["Avoidable", "Necessary", "Necessary", "Uncategorized", "Uncategorized", "avoidable"]


def test_cleaning_laws_on_odd_tables(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "ledger_txns")
    audit = cleaning.cleaning_audit(raw)
    bad = audit.where(F.col("raw_rows") != F.col("invalid_rows") + F.col("duplicate_rows") + F.col("clean_rows")).count()
    assert bad == 0
    totals = audit.agg(F.sum("raw_rows"), F.sum("clean_rows"), F.sum("duplicate_rows")).first()
    assert totals[0] == raw.count()
    clean = cleaning.load_and_clean(raw)
    assert totals[1] == clean.count()
    # Scanning twice and normalising twice change nothing.
    scanned = cleaning.scan_nulls(raw)
    assert cleaning.scan_nulls(scanned).exceptAll(scanned).count() == 0
    once = cleaning.normalize_text(scanned)
    twice = cleaning.normalize_text(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Result does not depend on input order or partitioning.
    shuffled = cleaning.load_and_clean(raw.repartition(7).orderBy(F.rand(3)))
    assert clean.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(clean).count() == 0
    # Copies collapsed by deduplication add up to the audit's duplicates.
    review = cleaning.duplicate_review(raw).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert review == totals[2]


def test_cleaning_job_writes_all_tables(spark, data_root, scratch):
    raw = read_table(spark, os.path.join(data_root, "odd"), "ledger_txns")
    out = cleaning.run_cleaning(raw, scratch)
    clean = cleaning.load_and_clean(raw)
    assert out["clean"].exceptAll(clean).count() == 0 and clean.exceptAll(out["clean"]).count() == 0
    assert out["quarantine"].count() == cleaning.invalid_rows(raw).count()
    audit = cleaning.cleaning_audit(raw)
    assert out["audit"].exceptAll(audit).count() == 0 and audit.exceptAll(out["audit"]).count() == 0


def test_the_validity_filter_does_not_normalise_text(spark, scratch):
    raw_rows(spark, [(1, "2025-01-01", "a", "1", "food")]).write.parquet(f"{scratch}/raw")
    clean = cleaning.load_and_clean(spark.read.parquet(f"{scratch}/raw"))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("initcap" in line for line in filters)


def test_lines_are_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 100)
    raw = raw_rows(spark, [(1, "2025-01-01", f"shop {i % 600}", "1", "Cash") for i in range(1200)]).coalesce(1)
    for without_copies in (cleaning.load_and_clean, cleaning.drop_exact_duplicates, cleaning.duplicate_review):
        parts = [row["count"] for row in without_copies(raw).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 600 and max(parts) < 120
