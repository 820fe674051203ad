"""Forecasting rows: features, labels, time-ordered splits and collinearity."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import rnd
from spendlens.operators.monthly import next_month_target

# The nine model features, in model order.
FEATURES = (
    "month",
    "avg_transaction",
    "num_transactions",
    "avoidable_spend",
    "necessary_spend",
    "weekend_spend",
    "lag_avg_transaction",
    "lag_num_transactions",
    "rolling_3m_spend",
)
LABEL = "next_month_spend"


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def feature_matrix(history: DataFrame, by=("ledger_id",), features=FEATURES) -> DataFrame:
    """Each retained month's features with next month's total as the label.

    Rows lacking the label (the last month) or the lag (the first month) are
    dropped, so a ledger needs three retained months to contribute a row.
    """
    by = _by(by)
    labelled = next_month_target(history, by)
    rows = labelled.where(F.col(LABEL).isNotNull() & F.col("lag_total_spend").isNotNull())
    return rows.select(*by, "year_month", *features, LABEL)


def test_rows_per_ledger(n: str = "_n") -> F.Column:
    """ceil(n / 5) in integer arithmetic: 15 rows give 3, 5 give 1, 1 gives 1."""
    return F.floor((F.col(n) + F.lit(4)) / F.lit(5))


def chronological_split(rows: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Mark each ledger's latest ceil(n/5) rows by year_month as test.

    No randomness and no dependence on row order.  The window runs over the
    forecasting rows, a few dozen per ledger.
    """
    by = _by(by)
    wl = Window.partitionBy(*by)
    from_end = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("year_month").desc()))
    marked = rows.withColumns({"_n": F.count(F.lit(1)).over(wl), "_from_end": from_end})
    return marked.withColumn("is_test", F.col("_from_end") <= test_rows_per_ledger()).drop("_n", "_from_end")


def chronological_split_shared_cutoff(rows: DataFrame) -> DataFrame:
    """Split at one cut-off month for all ledgers: the latest ceil(m/5) of the
    m distinct months are test months, so every training row is earlier
    than every test row.  The distinct months are a calendar-bounded table
    (one row per month) that is ranked in one partition and broadcast."""
    months = rows.select("year_month").distinct()
    ranked = months.select(
        "year_month",
        F.row_number().over(Window.orderBy(F.col("year_month").desc())).alias("_from_end"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    test_months = ranked.where(F.col("_from_end") <= test_rows_per_ledger()).select(
        "year_month", F.lit(True).alias("_test")
    )
    joined = rows.join(F.broadcast(test_months), on="year_month", how="left")
    out = joined.withColumn("is_test", F.coalesce(F.col("_test"), F.lit(False))).drop("_test")
    return out.select(*rows.columns, "is_test")


def correlation_matrix(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Pearson correlation of every ordered feature pair, 2 places, in long
    form (feature_a, feature_b, correlation).

    One aggregation computes every covariance and deviation; a constant
    column gives null instead of a division error.
    """
    features = list(features)
    aggs = []
    for i, a in enumerate(features):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"s{i}"))
        for j in range(i, len(features)):
            b = features[j]
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}_{j}"))
    stats = rows.agg(*aggs)
    entries = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            lo, hi = min(i, j), max(i, j)
            r = F.try_divide(F.col(f"c{lo}_{hi}"), F.col(f"s{i}") * F.col(f"s{j}"))
            entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), rnd(r, 2).alias("correlation")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def collinear_pairs(corr: DataFrame, features=FEATURES, threshold: float = 0.85) -> DataFrame:
    """Pairs (a before b in feature order) whose rounded correlation exceeds
    ``threshold`` in absolute value."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    ia = F.element_at(order, F.col("feature_a"))
    ib = F.element_at(order, F.col("feature_b"))
    return corr.where((ia < ib) & (F.abs(F.col("correlation")) > F.lit(threshold))).select(
        "feature_a", "feature_b", "correlation"
    )


def one_hot_vocabulary(df: DataFrame, columns=("category", "day_of_week")) -> DataFrame:
    """(column, value, index): every observed value with a gapless index from
    0 within its column.

    Values are numbered inside parts by hash, each starting where the one
    before it ends, so no task needs the whole vocabulary.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    values = df.select(F.inline(pairs)).where("value IS NOT NULL").distinct()
    dealt = values.withColumn("_part", F.pmod(F.xxhash64("value"), F.lit(1024)).cast("int"))
    earlier = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("column", "_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("column", "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("column", "_part").orderBy("value")) - 1
    numbered = dealt.withColumn("_inside", inside).join(starts, ["column", "_part"])
    return numbered.select("column", "value", (F.col("_start") + F.col("_inside")).alias("index"))


def one_hot_vectors(df: DataFrame, vocabulary: DataFrame, columns=("category", "day_of_week")) -> DataFrame:
    """``df`` with a sparse vector ``<column>_vector`` for each column: 1 at the
    value's index, all zeros for a null or a value that ``vocabulary`` lacks.

    The vocabulary is joined, not collected, so its size is not bounded; only
    its length reaches the driver.
    """
    sizes = {row["column"]: row["size"] for row in vocabulary.groupBy("column").agg((F.max("index") + 1).alias("size")).collect()}
    out = df
    for column in columns:
        size = int(sizes.get(column, 0))
        own = vocabulary.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("index").cast("double").alias("_index"))
        joined = out.join(own, F.col(column).cast("string") == F.col("_value"), "left").drop("_value")
        # Values without an index get the one past the end, which is dropped.
        indexed = joined.withColumn("_index", F.coalesce("_index", F.lit(float(size))))
        known = F.col("_index").alias("_index", metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}})
        encoder = OneHotEncoder(inputCol="_index", outputCol=f"{column}_vector", dropLast=True)
        indexed = indexed.select(*joined.columns[:-1], known)
        out = encoder.fit(indexed).transform(indexed).drop("_index")
    return out


def one_hot_encode(df: DataFrame, columns=("category", "day_of_week"), prefixes=("cat", "dow")) -> DataFrame:
    """Append 0/1 columns ``<prefix>_<value>`` for each observed value of each
    column, sorted, none dropped.  The vocabulary is a distinct aggregation."""
    out = df
    for column, prefix in zip(columns, prefixes):
        values = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()
        out = out.withColumns(
            {f"{prefix}_{v[0]}": F.col(column).eqNullSafe(F.lit(v[0])).cast("int") for v in values}
        )
    return out
