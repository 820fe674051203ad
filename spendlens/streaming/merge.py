"""Merge of export loads into a persistent clean ledger table.

Raw export rows arrive in load batches (for example one per load day or
month).  A merge takes every batch that is new or has changed since it was
merged, cleans those rows like the full cleaning job and inserts the lines
that the table does not hold yet (all seven columns equal, null equal to
null).  The table is partitioned by month, so a merge reads only the months
in which its lines fall.  Beside the lines it keeps what they add to each
ledger's months, so monthly totals never need the lines again.

Every merge writes to a folder of its own and then records, in one file, the
batches it took with their row counts and checksums.  Folders without a
record are never read, so a merge that stops half-way is simply done again,
and a batch to which lines were added later no longer matches its record and
is merged again.
"""

from __future__ import annotations

import os
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money
from spendlens.operators import monthly
from spendlens.operators.cleaning import LINE_COLUMNS, dealt_by, invalid_rows, valid_lines
from spendlens.operators.enrich import backfill_spend_type, date_features
from spendlens.sources.versions import read_or_empty

BATCH_COLUMN = "load_batch"
_MERGES = "_merges"
_MERGES_SCHEMA = f"merge string, {BATCH_COLUMN} string, batch_rows long, checksum decimal(30,0)"
_LINE_SCHEMA = (
    "ledger_id long, date date, description string, amount decimal(18,2), category string, spend_type string, account string"
)
# ``load_batch`` is the earliest batch with the line.  A line that turns up in
# an earlier batch than before is stored again, with the batch it is taken from.
_STORED_SCHEMA = f"{_LINE_SCHEMA}, {BATCH_COLUMN} string, moved_from string, year_month date"
_SUMS_SCHEMA = (
    f"ledger_id long, year_month date, {BATCH_COLUMN} string, n long, "
    + ", ".join(f"{c} decimal(28,2)" for c in monthly.MONEY_SUMS)
)
UNDATED = "undated"


def load_month(loaded_at: str = "loaded_at") -> Column:
    """Batch key: the load month as ``yyyy-MM``."""
    return F.date_format(F.col(loaded_at), "yyyy-MM")


def merged_batches(spark: SparkSession, target_dir: str) -> DataFrame:
    """The batches of every completed merge, as they were at that time."""
    return read_or_empty(spark, _MERGES_SCHEMA, os.path.join(target_dir, _MERGES))


def _of_merges(spark: SparkSession, target_dir: str, part: str, schema: str) -> DataFrame:
    """One table of all completed merges.  Each is read with its own folder
    as the root of its partitions."""
    merges = sorted(row["merge"] for row in merged_batches(spark, target_dir).select("merge").distinct().collect())
    tables = [spark.read.schema(schema).parquet(os.path.join(target_dir, merge, part)) for merge in merges]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def read_ledger_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows of all completed merges."""
    return _of_merges(spark, target_dir, "lines", _STORED_SCHEMA).where("moved_from IS NULL").select(*LINE_COLUMNS)


def _contents(keyed: DataFrame) -> DataFrame:
    """Row count and order-free checksum of each batch."""
    line = F.xxhash64(*(c for c in keyed.columns if c != BATCH_COLUMN)).cast("decimal(20,0)")
    return keyed.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("batch_rows"), F.sum(line).alias("checksum"))


def _new_lines(taken: DataFrame, target_dir: str) -> DataFrame:
    """Clean lines of ``taken`` that the table lacks or has from a later batch."""
    valid = valid_lines(taken)
    dealt = dealt_by(valid.select(*LINE_COLUMNS, BATCH_COLUMN), LINE_COLUMNS, taken.count())
    lines = dealt.groupBy(*LINE_COLUMNS).agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN)).withColumn("year_month", F.trunc("date", "month"))
    stored = _of_merges(taken.sparkSession, target_dir, "lines", _STORED_SCHEMA)
    if stored.isEmpty():
        return lines.withColumn("moved_from", F.lit(None).cast("string"))
    # Months are few; naming them keeps the other partitions from being read.
    months = [row[0] for row in valid.select(F.trunc("date", "month")).distinct().collect()]
    known = stored.where(F.col("year_month").isin(months)).groupBy(*LINE_COLUMNS).agg(F.min(BATCH_COLUMN).alias("moved_from"))
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in LINE_COLUMNS]
    both = lines.alias("new").join(known.alias("old"), same, "left")
    return both.where(F.col("moved_from").isNull() | (F.col(BATCH_COLUMN) < F.col("moved_from"))).select("new.*", "moved_from")


def _added_sums(lines: DataFrame) -> DataFrame:
    """What stored lines add to the months of their batch, and take from the
    batch they were moved from."""
    enriched = lines.transform(date_features).transform(backfill_spend_type)
    added = monthly.month_sums(enriched, ("ledger_id", BATCH_COLUMN))
    moved = enriched.where("moved_from IS NOT NULL").drop(BATCH_COLUMN).withColumnRenamed("moved_from", BATCH_COLUMN)
    taken = monthly.month_sums(moved, ("ledger_id", BATCH_COLUMN))
    negative = taken.withColumns({c: (-F.col(c)).cast(taken.schema[c].dataType) for c in ("n", *monthly.MONEY_SUMS)})
    return added.unionByName(negative)


def merge_statement_batches(
    raw: DataFrame, target_dir: str, quarantine_dir: str, batch_key: Column | None = None
) -> DataFrame:
    """Merge the new and changed load batches of ``raw`` and return the
    resulting ledger table.

    Whatever the batch boundaries, the result equals cleaning the whole
    input at once.  Rows without a load time form a batch of their own.  The
    invalid rows of the batches go to ``quarantine_dir``, in a folder named
    like the merge; the newest one that has a batch holds all its invalid
    rows.  Only batch keys with their counts and checksums, and the months
    that a merge touches, are read to the driver.
    """
    spark = raw.sparkSession
    key = load_month() if batch_key is None else batch_key
    keyed = raw.withColumn(BATCH_COLUMN, F.coalesce(key.cast("string"), F.lit(UNDATED)))
    merged = merged_batches(spark, target_dir)
    pending = _contents(keyed).join(merged, [BATCH_COLUMN, "batch_rows", "checksum"], "left_anti").collect()
    if pending:
        name = f"merge-{merged.select('merge').distinct().count():06d}-{uuid4().hex[:8]}"
        taken = keyed.where(F.col(BATCH_COLUMN).isin([row[BATCH_COLUMN] for row in pending]))
        invalid_rows(taken).write.parquet(os.path.join(quarantine_dir, name))
        folder = os.path.join(target_dir, name)
        # Even parts by month: busy months get several files, quiet ones share a task.
        _new_lines(taken, target_dir).hint("rebalance", "year_month").write.partitionBy("year_month").parquet(f"{folder}/lines")
        lines = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/lines")
        _added_sums(lines).write.parquet(f"{folder}/months")
        records = [(name, row[BATCH_COLUMN], row["batch_rows"], row["checksum"]) for row in pending]
        log = spark.createDataFrame(records, _MERGES_SCHEMA).coalesce(1)
        log.write.mode("append").parquet(os.path.join(target_dir, _MERGES))
    return read_ledger_table(spark, target_dir)


def _summed(spark: SparkSession, target_dir: str, *keys: str) -> DataFrame:
    sums = [F.sum(c).cast("long" if c == "n" else "decimal(28,2)").alias(c) for c in ("n", *monthly.MONEY_SUMS)]
    return _of_merges(spark, target_dir, "months", _SUMS_SCHEMA).groupBy(*keys).agg(*sums).where("n > 0")


def merged_monthly_features(spark: SparkSession, target_dir: str) -> DataFrame:
    """Monthly features of the merged table, from the sums of its merges."""
    return monthly.features_of_sums(_summed(spark, target_dir, "ledger_id", "year_month"))


def monthly_restatements(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row for each load month that brought new lines for a month of a
    ledger: how many, and the month's total before and after.

    The batches of the table are load months.  A line counts for the earliest
    one that has it; lines without a load time count last.
    """
    earlier = Window.partitionBy("ledger_id", "year_month").orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    rows = _summed(spark, target_dir, "ledger_id", "year_month", BATCH_COLUMN).withColumn("before", F.sum("total").over(earlier))
    return rows.select(
        "ledger_id",
        "year_month",
        F.when(F.col(BATCH_COLUMN) != UNDATED, F.to_date(F.concat(F.col(BATCH_COLUMN), F.lit("-01")))).alias("load_month"),
        F.col("n").alias("new_lines"),
        money("before").alias("total_before"),
        money(F.coalesce("before", F.lit(0)) + F.col("total")).alias("total_after"),
    )
