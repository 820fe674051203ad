"""Subscriptions and regular bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money
from spendlens.functions.text import has_merchant, merchant_name


def recurring_charges(enriched: DataFrame, by=("ledger_id",), min_months: int = 3) -> DataFrame:
    """Merchants that charge a ledger once a month, about the same each time.

    A series is an unbroken run of months with exactly one charge, each at most
    20 % above or below the one before.  Charges shrink to one row per merchant
    and month before any window, so a window never sees more rows than there
    are months.
    """
    key = (*by, "merchant")
    months = (
        enriched.where((F.col("amount") > 0) & has_merchant("description"))
        .select(*by, merchant_name("description").alias("merchant"), F.trunc("date", "month").alias("_month"), "amount", "category", "spend_type")
        .groupBy(*key, "_month")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("amount", "category", "spend_type")).alias("_charge"))
        .where(F.col("_n") == 1)
        .select(*key, "_month", "_charge.*")
    )
    in_order = Window.partitionBy(*key).orderBy("_month")
    before = F.lag("amount").over(in_order)
    follows = (F.lag("_month").over(in_order) == F.add_months("_month", -1)) & (5 * F.col("amount")).between(4 * before, 6 * before)
    starts = months.withColumn("_starts", F.when(follows, 0).otherwise(1))
    series = starts.withColumn("_series", F.sum("_starts").over(in_order)).groupBy(*key, "_series")
    last = F.max_by(F.struct("amount", "category", "spend_type"), "_month")
    return (
        series.agg(
            F.min("_month").alias("first_month"),
            F.max("_month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.min_by("amount", "_month").alias("first_amount"),
            last.alias("_last"),
            money(F.sum("amount")).alias("total_spend"),
        )
        .where(F.col("months") >= min_months)
        .select(
            *key, "first_month", "last_month", "months", "first_amount", F.col("_last.amount").alias("last_amount"),
            "total_spend", "_last.category", "_last.spend_type",
        )
    )
