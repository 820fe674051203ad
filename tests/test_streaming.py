"""Streaming ingestion and batch merges end equal to the batch jobs."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from spendlens.operators import cleaning
from spendlens.sources.tables import LEDGER_TXNS_SCHEMA
from spendlens.streaming import ingest, merge
from spendlens.streaming.merge import merge_statement_batches


def _batches():
    """Three made-up export loads: repeats, a late line, a re-export with padding, bad rows."""
    t = datetime.datetime
    day1 = [
        (1, "2025-01-03", "Shop A", "10.00", "Groceries", None, "card-1", "a.csv", t(2025, 2, 1)),
        (1, "2025-01-04", "Shop B", "20.00", "Dining Out", "Avoidable", "card-1", "a.csv", t(2025, 2, 1)),
        (1, "2025-01-04", "Shop B", "20.00", "Dining Out", "Avoidable", "card-1", "a.csv", t(2025, 2, 1)),
        (1, "bad", "Shop C", "5.00", "Groceries", None, "card-1", "a.csv", t(2025, 2, 1)),
    ]
    day2 = [
        (1, "2025-01-03", " Shop A ", "10.00", " groceries", None, "card-1", "b.csv", t(2025, 3, 1)),
        (1, "2025-02-10", "Shop D", "99.00", "Travel", None, "card-1", "b.csv", t(2025, 3, 1)),
        (2, "2025-02-11", "Shop E", "$4", "Travel", None, "card-9", "b.csv", t(2025, 3, 1)),
    ]
    day3 = [
        (1, "2025-01-20", "Shop late", "30.00", "Groceries", None, "card-1", "c.csv", t(2025, 6, 1)),
        (2, "2025-02-12", "Shop F", "7.00", "Food", None, "card-9", "c.csv", t(2025, 6, 1)),
        *[(1, f"2025-01-{d:02d}", "Shop G", "10.00", "Groceries", None, "card-1", "c.csv", t(2025, 6, 1)) for d in range(5, 12)],
        (1, "2025-01-12", "Shop G", "500.00", "Groceries", None, "card-1", "c.csv", t(2025, 6, 1)),
    ]
    return [day1, day2, day3]


def _land(spark, landing):
    for i, rows in enumerate(_batches()):
        spark.createDataFrame(rows, LEDGER_TXNS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"load{i}"))


def _all_raw(spark):
    return spark.createDataFrame([r for b in _batches() for r in b], LEDGER_TXNS_SCHEMA)


def test_clean_ingest_equals_batch_and_resumes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    work = os.path.join(scratch, "work")
    out = ingest.clean_ingest(spark, os.path.join(landing, "*"), work)
    expected = cleaning.load_and_clean(_all_raw(spark))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    again = ingest.clean_ingest(spark, os.path.join(landing, "*"), work)
    assert again.count() == expected.count()
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantine.count() == cleaning.invalid_rows(_all_raw(spark)).count()


def test_merge_batches_is_idempotent(spark, scratch):
    raw = _all_raw(spark)
    target, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    first = merge_statement_batches(raw, target, quarantine)
    expected = cleaning.load_and_clean(raw)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    second = merge_statement_batches(raw, target, quarantine)
    assert second.count() == expected.count()
    daily = merge_statement_batches(raw, os.path.join(scratch, "t2"), quarantine, batch_key=F.date_format("loaded_at", "yyyy-MM-dd"))
    assert daily.exceptAll(expected).count() == 0 and expected.exceptAll(daily).count() == 0


def test_merged_lines_are_compared_in_small_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 100)
    loaded = datetime.datetime(2025, 2, 1)
    rows = [(1, "2025-01-03", f"Shop {i % 600}", "10.00", "Cash", None, "card-1", "a.csv", loaded) for i in range(1200)]
    taken = spark.createDataFrame(rows, LEDGER_TXNS_SCHEMA).coalesce(1).withColumn(merge.BATCH_COLUMN, merge.load_month())
    lines = merge._new_lines(taken, os.path.join(scratch, "t"))
    parts = [row["count"] for row in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 600 and max(parts) < 120


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_resumes_after_a_stop_mid_batch(spark, scratch):
    raw = _all_raw(spark)
    target, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    first_load = raw.where(F.col("loaded_at") < "2025-03-01")
    merge_statement_batches(first_load, target, quarantine)
    # A stop in the middle of the next merge: its rows are written, its record is not.
    cleaning.load_and_clean(raw).write.parquet(os.path.join(target, "merge-000001-stopped"))
    assert _same_rows(merge.read_ledger_table(spark, target), cleaning.load_and_clean(first_load))
    assert _same_rows(merge_statement_batches(raw, target, quarantine), cleaning.load_and_clean(raw))


def test_merge_takes_lines_added_to_a_merged_batch(spark, scratch):
    raw = _all_raw(spark)
    target, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    merge_statement_batches(raw, target, quarantine)
    t = datetime.datetime(2025, 2, 20)
    added = [
        (1, "2025-01-09", "Shop H", "12.00", "Groceries", None, "card-1", "d.csv", t),
        (1, "2025-01-03", "Shop A", "10.00", "Groceries", None, "card-1", "d.csv", t),
        (3, "2025-01-10", None, "1.00", "Travel", None, None, "d.csv", None),
    ]
    grown = raw.unionByName(spark.createDataFrame(added, raw.schema))
    result = merge_statement_batches(grown, target, quarantine)
    assert result.count() == merge_statement_batches(raw, os.path.join(scratch, "t2"), quarantine).count() + 2
    assert _same_rows(result, cleaning.load_and_clean(grown))


def test_restatements_follow_lines_to_their_earliest_load(spark, scratch):
    target, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    raw = _all_raw(spark)
    loads = [raw.where(F.month("loaded_at") == month) for month in (2, 3, 6)]
    # The loads arrive in another order than they were made.
    merge_statement_batches(loads[1], target, quarantine)
    before = {tuple(r) for r in merge.monthly_restatements(spark, target).collect()}
    merge_statement_batches(loads[1].union(loads[2]), target, quarantine)
    assert before <= {tuple(r) for r in merge.monthly_restatements(spark, target).collect()}
    merge_statement_batches(raw, target, quarantine)
    at_once = os.path.join(scratch, "t2")
    merge_statement_batches(raw, at_once, quarantine)
    for read in (merge.monthly_restatements, merge.merged_monthly_features, merge.read_ledger_table):
        assert _same_rows(read(spark, target), read(spark, at_once))
    day = datetime.date
    january = sorted(tuple(r)[2:] for r in merge.monthly_restatements(spark, target).where("year_month = '2025-01-01'").collect())
    assert january == [(day(2025, 2, 1), 2, None, 30.0), (day(2025, 6, 1), 9, 30.0, 630.0)]


def test_a_merge_reads_only_the_months_it_touches(spark, scratch):
    target, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    raw = _all_raw(spark)
    merge_statement_batches(raw, target, quarantine)
    february = raw.where("date LIKE '2025-02%'").withColumn(merge.BATCH_COLUMN, F.lit("2025-07"))
    plan = merge._new_lines(february, target)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "2025-02-01" in plan and "2025-01-01" not in plan
