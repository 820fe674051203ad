"""Monthly time series per ledger and the reports read from it.

Transactions are rolled up to (ledger, calendar month) with one hash
aggregation; every window afterwards runs over those monthly rows, a few
dozen per ledger, so no window ever sees raw transactions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import money, rnd
from spendlens.operators.summaries import AVOIDABLE, NECESSARY

MONTHLY_COLUMNS = (
    "year_month",
    "total_spend",
    "avg_transaction",
    "num_transactions",
    "avoidable_spend",
    "necessary_spend",
    "weekend_spend",
    "month",
)


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def cents(c: Column | str) -> Column:
    """A money double back as the exact DECIMAL it was summed from."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(28,2)")


def exact_mean_2dp(total: Column, n: Column) -> Column:
    """``total / n`` rounded to cents, halves to even, in decimal arithmetic.

    A mean of cent amounts can be an exact half cent; a floating-point mean
    lands on either side of it depending on summation order, while the
    decimal quotient (kept to at least six places) rounds the same way on
    every run and partitioning.
    """
    return F.bround(total / n, 2).cast("double")


def _wl(by) -> Window:
    return Window.partitionBy(*by)


def _wm(by) -> Window:
    return Window.partitionBy(*by).orderBy("year_month")


MONEY_SUMS = ("total", "avoidable", "necessary", "weekend")


def month_sums(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Exact sums of each ledger and calendar month, which add up over parts
    of its lines: ``n`` and the :data:`MONEY_SUMS` (0 when empty)."""

    def sum_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    st = F.col("spend_type")
    return df.groupBy(*_by(by), F.trunc("date", "month").alias("year_month")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("n"),
        sum_where(st == AVOIDABLE).alias("avoidable"),
        sum_where(st == NECESSARY).alias("necessary"),
        sum_where(F.col("is_weekend")).alias("weekend"),
    )


def features_of_sums(sums: DataFrame, by=("ledger_id",)) -> DataFrame:
    """:func:`month_sums` in the layout of :func:`monthly_features`."""
    return sums.select(
        *_by(by),
        "year_month",
        money("total").alias("total_spend"),
        (money("total") / F.col("n")).alias("avg_transaction"),
        F.col("n").alias("num_transactions"),
        money("avoidable").alias("avoidable_spend"),
        money("necessary").alias("necessary_spend"),
        money("weekend").alias("weekend_spend"),
        F.month("year_month").alias("month"),
    )


def monthly_features(df: DataFrame, by=("ledger_id",)) -> DataFrame:
    """One row per ledger and calendar month with rows (January 2025 and
    January 2026 differ): totals, mean, count and the avoidable, necessary
    and weekend sums (0 when empty).  No month is dropped here."""
    return features_of_sums(month_sums(df, by), by)


def drop_partial_month(monthly: DataFrame, by=("ledger_id",), ratio: float = 0.5) -> DataFrame:
    """Drop each ledger's latest month when its count is strictly below
    ``ratio`` times the median count of its other months.  A lone month is
    kept and no other month is ever removed."""
    by = _by(by)
    wl = _wl(by)
    last = F.max("year_month").over(wl)
    marked = monthly.withColumn("_last", last)
    other_median = F.median(F.when(F.col("year_month") < F.col("_last"), F.col("num_transactions"))).over(wl)
    marked = marked.withColumn("_median_other", other_median)
    partial = (F.col("year_month") == F.col("_last")) & (
        F.col("num_transactions") < F.lit(ratio) * F.col("_median_other")
    )
    return marked.where(~F.coalesce(partial, F.lit(False))).drop("_last", "_median_other")


def outlier_months_std(monthly: DataFrame, by=("ledger_id",), k: float = 2.0) -> Column:
    """Expression: total above the ledger mean plus ``k`` sample standard
    deviations of its retained months; false for a lone month.

    Both sides are multiplied by the number of months, which keeps the
    distance from the mean exact: equal months are never above it."""
    wl = _wl(_by(by))
    total = F.col("total_spend").cast("decimal(28,2)")
    months = F.count(total).over(wl)
    above = (months * total - F.sum(total).over(wl)).cast("double")
    return F.coalesce(above > F.lit(k) * months * F.stddev_samp("total_spend").over(wl), F.lit(False))


def outlier_months_median(monthly: DataFrame, by=("ledger_id",), factor: float = 1.5) -> Column:
    """Expression: total above ``factor`` times the ledger's median month.

    Cents are compared as decimals, so a month at exactly that limit is not
    above it.  The median is half the sum of the middle two months.
    """
    months = F.sort_array(F.collect_list(cents("total_spend")).over(_wl(_by(by))))
    n = F.size(months)
    middle = F.get(months, F.floor((n - 1) / 2).cast("int")) + F.get(months, F.floor(n / 2).cast("int"))
    return 2 * cents("total_spend") > _exact(factor) * middle


def _exact(factor: float) -> Column:
    """A factor as it is written in decimals."""
    return F.lit(Decimal(str(factor)))


def flag_outlier_months(retained: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Add ``is_outlier_month_std`` and ``is_outlier_month``."""
    return retained.withColumns(
        {
            "is_outlier_month_std": outlier_months_std(retained, by),
            "is_outlier_month": outlier_months_median(retained, by),
        }
    )


def lag_features(retained: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Previous retained month's total, mean and count (null on the first).
    Lags move by rows, so a calendar gap is skipped, not filled."""
    wm = _wm(_by(by))
    return retained.withColumns(
        {
            "lag_total_spend": F.lag("total_spend", 1).over(wm),
            "lag_avg_transaction": F.lag("avg_transaction", 1).over(wm),
            "lag_num_transactions": F.lag("num_transactions", 1).over(wm),
        }
    )


def rolling_spend(retained: DataFrame, by=("ledger_id",), months: int = 3) -> DataFrame:
    """Mean total of this and up to ``months - 1`` earlier retained months,
    rounded to 2 places (exactly, see :func:`exact_mean_2dp`)."""
    wm = _wm(_by(by)).rowsBetween(-(months - 1), Window.currentRow)
    mean = exact_mean_2dp(F.sum(cents("total_spend")).over(wm), F.count(F.lit(1)).over(wm))
    return retained.withColumn("rolling_3m_spend", mean)


def next_month_target(retained: DataFrame, by=("ledger_id",)) -> DataFrame:
    """The next retained month's total (null on the last): the label."""
    return retained.withColumn("next_month_spend", F.lead("total_spend", 1).over(_wm(_by(by))))


def monthly_history(enriched: DataFrame, by=("ledger_id",), persist: bool = True) -> DataFrame:
    """Retained months with outlier flags, lags and rolling spend: the table
    reports and models read.  Each ledger's rows depend on that ledger only.

    All windows share the ledger partitioning, so after the aggregation
    shuffle the monthly rows are partitioned once and every window runs on
    the same partitions.  The table is persisted.
    """
    by = _by(by)
    retained = drop_partial_month(monthly_features(enriched, by), by)
    out = retained.transform(flag_outlier_months, by).transform(lag_features, by).transform(rolling_spend, by)
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def _last_rows(history: DataFrame, by) -> DataFrame:
    """Each ledger's latest retained month, with the two totals before it."""
    wm = _wm(by)
    wl = _wl(by)
    return (
        history.select(
            *by,
            "year_month",
            "total_spend",
            F.lag("total_spend", 1).over(wm).alias("_prev1"),
            F.lag("total_spend", 2).over(wm).alias("_prev2"),
            F.max("year_month").over(wl).alias("_last"),
        )
        .where(F.col("year_month") == F.col("_last"))
    )


def spending_trend(history: DataFrame, by=("ledger_id",), up: float = 1.10, down: float = 0.90) -> DataFrame:
    """INCREASING / DECREASING / STABLE from the first and last of the last
    three retained months (two or one when fewer); the middle is ignored.
    Cents are compared as decimals: exactly ``up`` or ``down`` is stable."""
    by = _by(by)
    rows = _last_rows(history, by)
    first = cents(F.coalesce(F.col("_prev2"), F.col("_prev1"), F.col("total_spend")))
    last = cents("total_spend")
    trend = F.when(last > _exact(up) * first, "INCREASING").when(last < _exact(down) * first, "DECREASING").otherwise("STABLE")
    return rows.select(*by, trend.alias("recent_trend"))


def month_over_month(history: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Percentage change from the second-last to the last retained month,
    1 place; null for a single month or a zero previous month."""
    by = _by(by)
    rows = _last_rows(history, by)
    change = F.try_divide(F.col("total_spend") - F.col("_prev1"), F.col("_prev1")) * F.lit(100.0)
    return rows.select(*by, rnd(change, 1).alias("mom_change_pct"))


def monthly_extremes(history: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Highest and lowest month (ties to the earliest), mean and median
    monthly spend, 2 places.

    The mean and median are computed on the exact cent totals: the median
    from the ledger's sorted monthly totals (one entry per retained month,
    so bounded by the calendar), the mean of the middle two for an even
    count.
    """
    by = _by(by)
    hi = F.min(F.struct((-F.col("total_spend")).alias("k"), F.col("year_month").alias("m"), F.col("total_spend").alias("v")))
    lo = F.min(F.struct(F.col("total_spend").alias("k"), F.col("year_month").alias("m"), F.col("total_spend").alias("v")))
    g = history.groupBy(*by).agg(
        hi.alias("_hi"),
        lo.alias("_lo"),
        F.sum(cents("total_spend")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(cents("total_spend"))).alias("_sorted"),
    )
    upper = F.element_at("_sorted", (F.col("_n") / 2).cast("int") + 1)
    lower = F.element_at("_sorted", ((F.col("_n") + 1) / 2).cast("int"))
    median = F.bround((upper + lower) / F.lit(2), 2).cast("double")
    return g.select(
        *by,
        F.date_format("_hi.m", "yyyy-MM").alias("highest_month"),
        rnd("_hi.v", 2).alias("highest_spend"),
        F.date_format("_lo.m", "yyyy-MM").alias("lowest_month"),
        rnd("_lo.v", 2).alias("lowest_spend"),
        exact_mean_2dp(F.col("_sum"), F.col("_n")).alias("avg_monthly_spend"),
        median.alias("median_monthly_spend"),
    )
