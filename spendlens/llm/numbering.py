"""Gapless numbers within groups, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def numbered(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group of the ``by`` columns.

    Rows are dealt into blocks by a hash of ``order``.  Blocks are counted,
    each block starts where the ones before it end, and rows are numbered by
    ``order`` inside their block.  A group holding a third of all rows is
    thus spread over many tasks.  Numbers follow the blocks, not ``order``.
    ``df`` is read twice and should be a stored table.
    """
    blocks = df.count() // ROWS_PER_BLOCK + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*by, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*by, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*by, "_block").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, [*by, "_block"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_block", "_inside", "_start")
    )
