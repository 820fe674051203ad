"""Comparisons of a ledger with its own last month and with its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money, nearest
from spendlens.operators.monthly import drop_partial_month, monthly_features

_CENTS = "decimal(38,0)"


def explain_month_change(enriched: DataFrame) -> DataFrame:
    """What changed per category between a ledger's latest two retained months.

    ``count_effect`` is what the change in the number of purchases would have
    cost at the earlier month's average amount, ``price_effect`` the rest.  A
    category that is new in the later month is all count effect.
    """
    retained = drop_partial_month(monthly_features(enriched))
    newest = Window.partitionBy("ledger_id").orderBy(F.col("year_month").desc())
    pairs = (
        retained.select("ledger_id", F.col("year_month").alias("_latest"), F.lead("year_month").over(newest).alias("_previous"), F.row_number().over(newest).alias("_rank"))
        .where((F.col("_rank") == 1) & F.col("_previous").isNotNull())
        .drop("_rank")
    )
    sums = enriched.groupBy("ledger_id", "category", F.trunc("date", "month").alias("_month")).agg(
        (F.sum("amount") * 100).cast(_CENTS).alias("_cents"), F.count(F.lit(1)).alias("_n")
    )
    zero = F.lit(0).cast(_CENTS)
    in_month = lambda month, value: F.coalesce(F.sum(F.when(F.col("_month") == F.col(month), F.col(value))), zero).cast(_CENTS)
    both = (
        sums.join(pairs, "ledger_id")
        .where(F.col("_month").isin(F.col("_latest"), F.col("_previous")))
        .groupBy("ledger_id", "category")
        .agg(
            in_month("_previous", "_cents").alias("_before"),
            in_month("_latest", "_cents").alias("_after"),
            in_month("_previous", "_n").alias("_n_before"),
            in_month("_latest", "_n").alias("_n_after"),
        )
        .withColumn("_change", F.col("_after") - F.col("_before"))
    )
    more = (F.col("_n_after") - F.col("_n_before")) * F.col("_before")
    by_count = F.when(F.col("_n_before") > 0, nearest(more, F.col("_n_before"))).otherwise(F.col("_change"))
    dollars = lambda cents: money(cents) / 100
    return both.withColumn("_by_count", by_count).select(
        "ledger_id",
        "category",
        dollars("_before").alias("previous_spend"),
        dollars("_after").alias("latest_spend"),
        dollars("_change").alias("change"),
        dollars("_by_count").alias("count_effect"),
        dollars(F.col("_change") - F.col("_by_count")).alias("price_effect"),
    )


def peer_comparison(enriched: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Each ledger's share of spending per category beside those of all ledgers
    of its kind.

    Only ledgers with a positive total take part.  A kind may hold most
    ledgers, so ranks and medians come from counts of equal shares, never from
    a window over the ledgers themselves.
    """
    sums = enriched.groupBy("ledger_id", "category").agg((F.sum("amount") * 100).cast(_CENTS).alias("_cents"))
    totals = sums.groupBy("ledger_id").agg(F.sum("_cents").cast(_CENTS).alias("_total")).where(F.col("_total") > 0)
    members = totals.join(ledgers.select("ledger_id", "kind"), "ledger_id")
    categories = sums.join(members, "ledger_id").select("kind", "category").distinct()
    share = nearest(F.coalesce("_cents", F.lit(0)).cast(_CENTS) * 10000, F.col("_total"))
    shares = (
        members.join(categories, "kind")
        .join(sums, ["ledger_id", "category"], "left")
        .select("ledger_id", "kind", "category", share.alias("_share"))
    )
    group = Window.partitionBy("kind", "category")
    upto = group.orderBy("_share").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (
        shares.groupBy("kind", "category", "_share")
        .agg(F.count(F.lit(1)).alias("_same"))
        .withColumns({"_upto": F.sum("_same").over(upto), "peers": F.sum("_same").over(group)})
    )
    at_rank = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_share"))).over(group)
    middle = at_rank(F.floor((F.col("peers") + 1) / 2)) + at_rank(F.floor(F.col("peers") / 2) + 1)
    ranked = counts.select("kind", "category", "_share", "peers", (money(middle) / 200).alias("peer_median"), (F.col("_upto") - F.col("_same")).alias("peers_below"))
    return shares.join(ranked, ["kind", "category", "_share"]).select(
        "ledger_id", "kind", "category", (money("_share") / 100).alias("pct_of_total"), "peers", "peer_median", "peers_below"
    )
