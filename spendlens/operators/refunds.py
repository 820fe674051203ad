"""Refunds matched to the purchases they pay back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money
from spendlens.functions.text import merchant_name

# A merchant's lines in one ledger are matched in blocks of about this many.
BLOCK_LINES = 200_000
# Lines of the whole table for each part of it that is matched in one call.
PART_LINES = 100_000
_MERCHANT = ["ledger_id", "merchant"]
_BLOCK = [*_MERCHANT, "block"]
# Days are counted from 1970 and money is in cents, negative for refunds.
# ``left`` is what can still be paid back of a purchase; ``bought_for`` is 0
# while a refund has no purchase.
_LINES = "ledger_id long, merchant string, block long, day long, cents long, left long, bought_on long, bought_for long"


def _matcher():
    """The function that matches the refunds of some blocks to their purchases."""

    # Nested, so that Spark sends its code along and executors need no package.
    def match(lines: pd.DataFrame) -> pd.DataFrame:
        lines = lines.drop(columns="part")
        block = lines.groupby(_BLOCK, sort=False).ngroup().to_numpy("int64")
        order = np.lexsort((lines["cents"], lines["day"], block))
        lines, block = lines.iloc[order], block[order]
        day, cents, left, bought_on, bought_for = (
            lines[name].to_numpy("int64", copy=True) for name in ("day", "cents", "left", "bought_on", "bought_for")
        )
        # One ascending number for each day of each block.
        when = block * (day.max() - day.min() + 1) + day - day.min()
        bought, refunds = np.flatnonzero(cents > 0), np.flatnonzero(cents < 0)
        days, cost, rest = when[bought], cents[bought], left[bought]
        firsts = np.searchsorted(block[bought], block[refunds], "left")
        ends = np.searchsorted(days, when[refunds], "right")
        for row, first, end in zip(refunds, firsts, ends):
            while end > first and not bought_for[row]:
                # Whole days, latest first.
                start = np.searchsorted(days, days[max(end - 1000, first)], "left")
                fits = start + np.flatnonzero(rest[start:end] >= -cents[row])
                if len(fits):
                    fits = fits[days[fits] == days[fits[-1]]]
                    found = fits[np.lexsort((cost[fits], rest[fits]))[0]]
                    rest[found] += cents[row]
                    bought_on[row], bought_for[row] = day[bought[found]], cost[found]
                end = start
        left[bought] = rest
        return lines.assign(left=left, bought_on=bought_on, bought_for=bought_for)

    return match


def _in_blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """Number blocks of whole days within each merchant's lines, from 0."""
    earlier = Window.partitionBy(*_MERCHANT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*_MERCHANT, "day").agg(F.count(F.lit(1)).alias("_n"))
    late = days.select(*_MERCHANT, "day", F.floor(F.sum("_n").over(earlier) / block_lines).alias("block")).where(F.col("block") > 0)
    return lines.join(late, [*_MERCHANT, "day"], "left").withColumn("block", F.coalesce("block", F.lit(0)))


def match_refunds(enriched: DataFrame, work_path: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per refund with the purchase it pays back.

    Refunds are taken by date, larger ones first.  Each goes whole to the
    latest purchase at the same merchant that has as much left; on one day to
    the one with the least left, then the cheapest.  Refunds without a merchant
    or a fitting purchase have null purchase columns.

    A refund never depends on blocks before its own until it finds nothing in
    its own.  So all blocks are matched at once, and what is left over moves
    one block back, again all at once, until nothing is left that an earlier
    block could pay.  Merchants with less than a block of lines take one turn.
    Each turn is written below ``work_path``, a new folder.
    """
    spark = enriched.sparkSession
    # Written, as every step below reads it and finding merchants takes longest.
    enriched.select(
        "ledger_id",
        merchant_name("description").alias("merchant"),
        F.unix_date("date").cast("long").alias("day"),
        (F.col("amount") * 100).cast("long").alias("cents"),
    ).write.parquet(f"{work_path}/lines")
    lines = spark.read.parquet(f"{work_path}/lines")
    refunds = lines.where(F.col("cents") < 0)
    named = refunds.where(F.col("merchant").isNotNull())
    wanted = named.groupBy(*_MERCHANT).agg(F.min(-F.col("cents")).alias("_least"), F.max("day").alias("_last"))
    usable = (F.col("cents") >= F.col("_least")) & (F.col("day") <= F.col("_last"))
    purchases = lines.where(F.col("cents") > 0).join(wanted, _MERCHANT).where(usable).select(lines.columns)
    none = {"bought_on": F.lit(0).cast("long"), "bought_for": F.lit(0).cast("long")}
    state = _in_blocks(purchases.unionByName(named), block_lines).withColumns({"left": F.greatest("cents", F.lit(0)), **none})
    # Most merchants have few lines, so many are matched in one call.  Small
    # tables are dealt out too, or else one task would match them.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count() // PART_LINES + 1)
    part = F.pmod(F.xxhash64(*_BLOCK), F.lit(parts))
    done = []
    while True:
        path = f"{work_path}/turn-{len(done)}"
        dealt = state.withColumn("part", part).repartition(parts, "part")
        dealt.groupBy("part").applyInPandas(_matcher(), _LINES).write.parquet(path)
        turn = spark.read.schema(_LINES).parquet(path)
        bought, unpaid = turn.where(F.col("cents") > 0), turn.where((F.col("cents") < 0) & (F.col("bought_for") == 0))
        # The most that any block before this one can still pay back.
        before = Window.partitionBy(*_MERCHANT).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = turn.groupBy(*_BLOCK).agg(F.max("left").alias("_left")).withColumn("_most", F.max("_left").over(before))
        judged = unpaid.join(blocks.select(*_BLOCK, "_most"), _BLOCK)
        goes_on = F.coalesce(F.col("_most") >= -F.col("cents"), F.lit(False))
        done.append(turn.where(F.col("bought_for") > 0).unionByName(judged.where(~goes_on).select(turn.columns)))
        moved = judged.where(goes_on).withColumn("block", F.col("block") - 1).select(turn.columns)
        if moved.isEmpty():
            break
        state = bought.join(moved.select(*_MERCHANT).distinct(), _MERCHANT, "left_semi").select(turn.columns).unionByName(moved)
    found = refunds.where(F.col("merchant").isNull()).withColumns(none)
    for part in done:
        found = found.unionByName(part.select(found.columns))
    amount = lambda cents: (cents / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    day = lambda name: F.date_from_unix_date(F.col(name).cast("int"))
    return found.select(
        "ledger_id",
        "merchant",
        day("day").alias("refund_date"),
        amount(-exact("cents")).alias("refund_amount"),
        F.when(F.col("bought_for") > 0, day("bought_on")).alias("purchase_date"),
        F.when(F.col("bought_for") > 0, amount(exact("bought_for"))).alias("purchase_amount"),
    )


def monthly_spend_after_refunds(enriched: DataFrame, matched: DataFrame) -> DataFrame:
    """Monthly spend with each matched refund in the month of its purchase."""
    spent = enriched.where(F.col("amount") >= 0).select("ledger_id", "date", "amount")
    returned = matched.select("ledger_id", F.coalesce("purchase_date", "refund_date").alias("date"), (-F.col("refund_amount")).alias("amount"))
    return spent.unionByName(returned).groupBy("ledger_id", F.trunc("date", "month").alias("year_month")).agg(money(F.sum("amount")).alias("total_spend"))
