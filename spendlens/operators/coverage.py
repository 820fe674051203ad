"""Months for which an open account has no transactions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def export_gaps(
    ledgers: DataFrame, clean: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Unbroken runs of missing months of every account.

    An account's expected months are those from ``first_month`` to
    ``last_month`` in which its ledger was open (no closing date: still
    open).  Transactions shrink to one row per account and month before the
    join, and every window runs over months only.
    """
    month = lambda name: F.trunc(name, "month")
    start = F.greatest(F.lit(first_month), month("opened_on"))
    end = F.least(F.lit(last_month), month("closed_on"))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    expected = (
        ledgers.select("ledger_id", F.explode("accounts").alias("account"), months.alias("_months"))
        .where(F.col("account").isNotNull())
        .select("ledger_id", "account", F.explode("_months").alias("_month"))
        .distinct()
    )
    present = clean.select("ledger_id", "account", month("date").alias("_month")).distinct()
    missing = expected.join(present, ["ledger_id", "account", "_month"], "left_anti")
    # Within a run, the month's number less its rank stays the same.
    rank = F.row_number().over(Window.partitionBy("ledger_id", "account").orderBy("_month"))
    run = F.year("_month") * 12 + F.month("_month") - rank
    return (
        missing.withColumn("_run", run)
        .groupBy("ledger_id", "account", "_run")
        .agg(F.min("_month").alias("gap_start"), F.max("_month").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("months"))
        .drop("_run")
    )
