"""Filters, spending summaries, descriptive statistics and top-k reports.

All aggregates group by ledger (or pool every ledger when ``by=()``).  Money
is summed as DECIMAL so totals are exact at cents whatever the partitioning,
then reported as doubles.  Shares of a ledger total are window sums over the
already-grouped rows, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money, rnd

TXN_COLUMNS = ("ledger_id", "date", "description", "amount", "category", "spend_type", "account")
NECESSARY = "Necessary"
AVOIDABLE = "Avoidable"


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def tie_break_order() -> list[Column]:
    """Largest amount first; ties to the earlier date, then description,
    category, spend type and account ascending by code point, nulls last."""
    return [
        F.col("amount").desc(),
        F.col("date").asc(),
        F.col("description").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("spend_type").asc_nulls_last(),
        F.col("account").asc_nulls_last(),
    ]


# ---------------------------------------------------------------- filters


def filter_category(df: DataFrame, category: str = "Groceries") -> DataFrame:
    """Rows whose category equals ``category`` exactly."""
    return df.where(F.col("category") == F.lit(category)).select(*TXN_COLUMNS)


def filter_amount(df: DataFrame, threshold: float | str = "100.00") -> DataFrame:
    """Rows with amount strictly above ``threshold``."""
    return df.where(F.col("amount") > F.lit(threshold).cast("decimal(18,2)")).select(*TXN_COLUMNS)


def flag_large(df: DataFrame, threshold: float | str = "200.00") -> DataFrame:
    """Add ``is_large`` (amount strictly above ``threshold``) and keep the
    large rows."""
    flagged = df.select(*TXN_COLUMNS, (F.col("amount") > F.lit(threshold).cast("decimal(18,2)")).alias("is_large"))
    return flagged.where("is_large")


def savings_opportunities(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Every row with ``savings_opportunity``: its amount when the spend
    type is exactly Avoidable, else 0; largest first within each ledger."""
    saving = F.when(F.col("spend_type") == AVOIDABLE, money("amount")).otherwise(F.lit(0.0))
    out = df.select(*TXN_COLUMNS, saving.alias("savings_opportunity"))
    # The other columns split the many equal zeros over the sort's ranges.
    return out.orderBy(*_by(by), F.col("savings_opportunity").desc(), "date", "description", "amount", "account")


# ------------------------------------------------------------ aggregates


def category_stats(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Per category: total_spent, average_spent, transaction_count."""
    by = _by(by)
    g = df.groupBy(*by, "category").agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("transaction_count"))
    return g.select(
        *by,
        "category",
        money("_total").alias("total_spent"),
        (money("_total") / F.col("transaction_count")).alias("average_spent"),
        "transaction_count",
    )


def _share(total: str, by) -> Column:
    """``total`` as a percentage of the sum of ``total`` over ``by``, rounded
    to 2 places; null when that sum is 0."""
    whole = F.sum(total).over(Window.partitionBy(*by)) if by else F.sum(total).over(Window.partitionBy())
    return rnd(F.try_divide(money(total), money(whole)) * F.lit(100.0), 2)


def category_summary(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Where the money goes: per category and spend type, total, mean,
    count and share of the ledger total; largest total first."""
    by = _by(by)
    g = df.groupBy(*by, "category", "spend_type").agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("num_transactions")
    )
    out = g.select(
        *by,
        "category",
        "spend_type",
        money("_total").alias("total_spend"),
        (money("_total") / F.col("num_transactions")).alias("avg_spend"),
        "num_transactions",
        _share("_total", by).alias("pct_of_total"),
    )
    return out.orderBy(*by, F.col("total_spend").desc(), "category", "spend_type")


def spend_type_summary(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Necessary versus avoidable: per spend type, total, count and share."""
    by = _by(by)
    g = df.groupBy(*by, "spend_type").agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("num_transactions"))
    out = g.select(
        *by,
        "spend_type",
        money("_total").alias("total_spend"),
        "num_transactions",
        _share("_total", by).alias("pct_of_total"),
    )
    return out.orderBy(*by, F.col("total_spend").desc(), "spend_type")


def weekend_summary(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Spend split by weekend/weekday and spend type; shares are of the
    ledger's whole total.  Weekend rows first."""
    by = _by(by)
    g = df.groupBy(*by, "is_weekend", "spend_type").agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("num_transactions")
    )
    out = g.select(
        *by,
        "is_weekend",
        "spend_type",
        money("_total").alias("total_spend"),
        "num_transactions",
        _share("_total", by).alias("pct_of_total"),
    )
    return out.orderBy(*by, F.col("is_weekend").desc(), F.col("total_spend").desc(), "spend_type")


def verdict(pct: Column, high: float = 40.0, moderate: float = 20.0) -> Column:
    """HIGH above ``high``, MODERATE above ``moderate``, else LOW."""
    return F.when(pct > high, "HIGH").when(pct > moderate, "MODERATE").when(pct.isNotNull(), "LOW")


def inefficiency_score(df: DataFrame, by=("ledger_id",), fail_on_nonpositive: bool = False) -> DataFrame:
    """Share of spending that is avoidable, with a LOW/MODERATE/HIGH verdict.

    The total includes every spend type.  The percentage is computed from
    the exact sums and rounded before the verdict reads it.  A total of 0
    or less gives a null score, or fails the job when
    ``fail_on_nonpositive`` is set (the single-ledger behaviour).
    """
    by = _by(by)
    st = F.col("spend_type")
    zero = F.lit(0).cast("decimal(28,2)")
    g = df.groupBy(*by).agg(
        F.coalesce(F.sum("amount"), zero).alias("_total"),
        F.coalesce(F.sum(F.when(st == NECESSARY, F.col("amount"))), zero).alias("_nec"),
        F.coalesce(F.sum(F.when(st == AVOIDABLE, F.col("amount"))), zero).alias("_avd"),
    )
    positive = F.col("_total") > 0
    pct = F.when(positive, rnd(money("_avd") / money("_total") * F.lit(100.0), 2))
    if fail_on_nonpositive:
        # A filter, unlike a column, is evaluated whatever the caller selects.
        message = F.concat(F.lit("total spend must be positive, got "), F.col("_total").cast("string"))
        g = g.where(F.when(positive, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    out = g.select(
        *by,
        money("_total").alias("total_spend"),
        money("_nec").alias("necessary_spend"),
        money("_avd").alias("avoidable_spend"),
        pct.cast("double").alias("inefficiency_pct"),
    )
    return out.withColumn("verdict", verdict(F.col("inefficiency_pct")))


def value_bucket(c: Column) -> Column:
    """A coarse, order-preserving bucket of a number: about 1% wide on a log
    scale, so any range of amounts falls into a few thousand buckets."""
    return (F.signum(c) * F.floor(F.log1p(F.abs(c)) * F.lit(100.0))).cast("long")


def exact_quantiles(df: DataFrame, by, value: str, probs) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly between
    order statistics (position ``h = (n - 1) p`` from 0).

    The order statistics are found in two levels so that no task has to
    rank a whole group, however large:

    1. rows collapse to ``(group, value, copies)`` (map-side combined);
    2. values fall into order-preserving buckets; a running count over the
       few thousand buckets of each group finds the bucket holding every
       target rank and the rank's offset inside it;
    3. only those buckets (at most two per quantile) are ranked value by
       value, each in its own small window.
    """
    pooled = not by
    keys = list(by) or ["_all"]
    if pooled:
        df = df.withColumn("_all", F.lit(0))
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", value_bucket(F.col(value)))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        counts.groupBy(*keys, "_b")
        .agg(F.sum("_c").alias("_bc"))
        .withColumn("_through", F.sum("_bc").over(running))
        .withColumn("_n", F.sum("_bc").over(group))
        .withColumn("_before", F.col("_through") - F.col("_bc"))
    )
    wanted = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            wanted.append(F.struct(F.lit(i).alias("q"), F.lit(side).alias("side"), rank.alias("rank"), (h - F.floor(h)).alias("frac")))
    located = (
        buckets.select(*keys, "_b", "_before", "_through", F.explode(F.array(*wanted)).alias("t"))
        .where((F.col("_before") <= F.col("t.rank")) & (F.col("t.rank") < F.col("_through")))
        .select(*keys, "_b", "t.q", "t.side", "t.frac", (F.col("t.rank") - F.col("_before")).alias("_offset"))
    )
    # Each target ranks the values of its own bucket (at most one bucket per
    # target); the window reuses the join's partitioning on (group, bucket).
    inside = Window.partitionBy(*keys, "_b", "q", "side").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.join(located, on=[*keys, "_b"], how="inner")
        .withColumn("_vthrough", F.sum("_c").over(inside))
        .withColumn("_vbefore", F.col("_vthrough") - F.col("_c"))
    )
    picked = ranked.where((F.col("_vbefore") <= F.col("_offset")) & (F.col("_offset") < F.col("_vthrough")))
    aggs = []
    for i in range(len(probs)):
        aggs += [
            F.max(F.when((F.col("q") == i) & (F.col("side") == "lo"), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when((F.col("q") == i) & (F.col("side") == "hi"), F.col(value))).alias(f"_hi{i}"),
            F.max(F.when(F.col("q") == i, F.col("frac"))).alias(f"_f{i}"),
        ]
    hits = picked.groupBy(*keys).agg(*aggs)
    return hits.select(
        *([] if pooled else keys),
        *[
            (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def describe_amounts(df: DataFrame, by=("ledger_id",), approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``amount``.

    Exact quartiles (see :func:`exact_quantiles`) interpolate linearly
    between order statistics.  ``approx=True`` uses a bounded-memory
    quantile sketch instead (rank error at most n / accuracy, values taken
    from the data, no interpolation), for very large ledgers.
    """
    by = _by(by)
    x = F.col("amount").cast("double")
    probs = [0.25, 0.5, 0.75]
    moments = [
        F.count(F.lit(1)).alias("count"),
        (money(F.sum("amount")) / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ]
    if approx:
        stats = df.groupBy(*by).agg(*moments, F.percentile_approx(x, probs, accuracy).alias("_q"))
        quartiles = [F.col("_q")[i] for i in range(3)]
    else:
        keyed = df.withColumn("_x", x) if by else df.withColumns({"_x": x, "_all": F.lit(0)})
        keys = by or ["_all"]
        stats = keyed.groupBy(*keys).agg(*moments)
        quart = exact_quantiles(keyed, keys, "_x", probs)
        stats = stats.join(quart, on=keys, how="inner")
        quartiles = [F.col(f"q{i}") for i in range(3)]
    return stats.select(
        *by,
        "count",
        "mean",
        "std",
        "min",
        quartiles[0].alias("q25"),
        quartiles[1].alias("q50"),
        quartiles[2].alias("q75"),
        "max",
    )


# ----------------------------------------------------------------- top-k


def top_transactions(df: DataFrame, n: int = 5, by=("ledger_id",)) -> DataFrame:
    """The ``n`` largest rows per ledger, ranked 1.. from the largest.

    ``row_number() <= n`` over a window is planned as a partial
    WindowGroupLimit before the shuffle, so a very busy ledger sends at most
    ``n`` rows per input partition to its reducer.
    """
    by = _by(by)
    w = Window.partitionBy(*by).orderBy(*tie_break_order())
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*by, "rank", "date", "description", "amount", "category", "spend_type")


def largest_transaction(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """The single largest transaction of each ledger (ties as in
    :func:`tie_break_order`)."""
    by = _by(by)
    w = Window.partitionBy(*by).orderBy(*tie_break_order())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*TXN_COLUMNS)


def avoidable_transactions(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """All rows whose spend type is exactly Avoidable, largest first within
    each ledger.  The global sort range-partitions on (ledger, amount), so
    one large ledger spreads over many tasks."""
    by = _by(by)
    rows = df.where(F.col("spend_type") == AVOIDABLE)
    return rows.orderBy(*by, *tie_break_order()).select(*by, "date", "description", "amount", "category")


def top_avoidable(df: DataFrame, n: int = 10, by=("ledger_id",)) -> DataFrame:
    """The ``n`` largest avoidable rows per ledger, ranked from 1."""
    by = _by(by)
    rows = df.where(F.col("spend_type") == AVOIDABLE)
    w = Window.partitionBy(*by).orderBy(*tie_break_order())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*by, "rank", "date", "description", "amount", "category")
