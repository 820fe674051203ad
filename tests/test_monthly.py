"""Monthly series: calendar months, partial-month rule, outliers, lags, trends."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from spendlens.operators import features, monthly
from spendlens.operators.enrich import backfill_spend_type, date_features

# Made-up monthly series (year, month, rows, total): two Januaries, calendar gaps and a partial last month.
SERIES = [
    (2025, 1, 4, 100), (2025, 11, 4, 110), (2025, 12, 4, 90), (2026, 1, 4, 100),
    (2026, 3, 4, 180), (2026, 4, 4, 400), (2026, 5, 4, 120), (2026, 6, 1, 10),
]


def series_rows(spark, series, ledger=7):
    data = []
    for y, m, n, total in series:
        each = Decimal(total) / n
        for i in range(n):
            data.append((ledger, datetime.date(y, m, 3 + i), f"line {i}", each, "Food", None, "card-1"))
    df = spark.createDataFrame(
        data,
        "ledger_id bigint, date date, description string, amount decimal(18,2), category string, spend_type string, account string",
    )
    return df.transform(date_features).transform(backfill_spend_type)


def by_month(df, column):
    return {r["year_month"].strftime("%Y-%m"): r[column] for r in df.collect()}


def test_monthly_history(spark):
    hist = monthly.monthly_history(series_rows(spark, SERIES), persist=False)
    months = by_month(hist, "total_spend")
    assert list(sorted(months)) == ["2025-01", "2025-11", "2025-12", "2026-01", "2026-03", "2026-04", "2026-05"]
    assert by_month(hist, "lag_total_spend") == {
        "2025-01": None, "2025-11": 100, "2025-12": 110, "2026-01": 90, "2026-03": 100, "2026-04": 180, "2026-05": 400,
    }
    assert by_month(hist, "rolling_3m_spend") == {
        "2025-01": 100.0, "2025-11": 105.0, "2025-12": 100.0, "2026-01": 100.0, "2026-03": 123.33, "2026-04": 226.67, "2026-05": 233.33,
    }
    std = by_month(hist, "is_outlier_month_std")
    assert [k for k, v in std.items() if v] == ["2026-04"]
    med = by_month(hist, "is_outlier_month")
    assert sorted(k for k, v in med.items() if v) == ["2026-03", "2026-04"]
    assert monthly.spending_trend(hist).first()["recent_trend"] == "DECREASING"
    assert monthly.month_over_month(hist).first()["mom_change_pct"] == -70.0
    ext = monthly.monthly_extremes(hist).first()
    assert (ext["highest_month"], ext["lowest_month"]) == ("2026-04", "2025-12")
    rows = features.feature_matrix(hist)
    assert rows.count() == 5
    split = features.chronological_split(rows).collect()
    assert sum(r["is_test"] for r in split) == 1


def test_half_median_month_is_kept(spark):
    series = [*SERIES[:-1], (2026, 6, 2, 10)]
    kept = monthly.drop_partial_month(monthly.monthly_features(series_rows(spark, series)))
    assert "2026-06" in by_month(kept, "total_spend")


def test_single_month_ledger(spark):
    hist = monthly.monthly_history(series_rows(spark, [(2026, 2, 1, 50)]), persist=False)
    row = hist.first()
    assert row["is_outlier_month_std"] is False and row["lag_total_spend"] is None
    assert monthly.spending_trend(hist).first()["recent_trend"] == "STABLE"
    assert monthly.month_over_month(hist).first()["mom_change_pct"] is None


def test_ledgers_are_independent(spark):
    a = series_rows(spark, SERIES, ledger=1)
    b = series_rows(spark, [(2025, 3, 3, 30), (2025, 4, 3, 60), (2025, 5, 1, 5)], ledger=2)
    both = monthly.monthly_history(a.unionByName(b), persist=False)
    alone = monthly.monthly_history(a, persist=False)
    assert both.where("ledger_id = 1").exceptAll(alone).count() == 0
    assert both.where("ledger_id = 2").count() == 2


@pytest.mark.parametrize("n,test_rows", [(15, 3), (5, 1), (1, 1), (4, 1), (6, 2), (10, 2), (11, 3)])
def test_split_sizes(spark, n, test_rows):
    rows = spark.createDataFrame(
        [(1, datetime.date(2020 + i // 12, i % 12 + 1, 1)) for i in range(n)], "ledger_id bigint, year_month date"
    )
    out = features.chronological_split(rows).collect()
    assert sum(r["is_test"] for r in out) == test_rows
    latest = sorted(out, key=lambda r: r["year_month"])[-test_rows:]
    assert all(r["is_test"] for r in latest)


def test_constant_feature_has_null_correlation(spark):
    rows = spark.createDataFrame([(1.0, float(i), float(i * 2)) for i in range(5)], "a double, b double, c double")
    corr = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in features.correlation_matrix(rows, ("a", "b", "c")).collect()}
    assert corr[("a", "b")] is None and corr[("b", "c")] == 1.0 and len(corr) == 9
    pairs = features.collinear_pairs(features.correlation_matrix(rows, ("a", "b", "c")), ("a", "b", "c")).collect()
    assert [(p["feature_a"], p["feature_b"]) for p in pairs] == [("b", "c")]


def test_equal_months_are_never_outliers(spark):
    from spendlens.operators.monthly import outlier_months_std

    rows = [(months * 100 + cents, m, cents / 100 + 9) for months in (3, 7, 10, 23) for cents in (10, 33, 99) for m in range(months)]
    df = spark.createDataFrame(rows, "ledger_id long, year_month long, total_spend double")
    assert df.select(outlier_months_std(df).alias("f")).where("f").count() == 0
    spike = spark.createDataFrame([(1, m, 500.0 if m == 9 else 10.0) for m in range(10)], df.schema)
    assert [r["year_month"] for r in spike.withColumn("f", outlier_months_std(spike)).where("f").collect()] == [9]


def test_months_at_exactly_a_limit_are_below_it(spark):
    # In doubles 1.5 * 0.30 and 0.9 * 4.30 are a little under 0.45 and 3.87.
    month = datetime.date
    rows = [(1, month(2025, m, 1), t) for m, t in enumerate((0.30, 0.30, 0.45, 0.46, 0.10), 1)]
    table = spark.createDataFrame(rows, "ledger_id long, year_month date, total_spend double")
    flagged = table.withColumn("out", monthly.outlier_months_median(table)).where("out").collect()
    assert [r["total_spend"] for r in flagged] == [0.46]
    for last, trend in ((3.87, "STABLE"), (3.86, "DECREASING"), (4.73, "STABLE"), (4.74, "INCREASING")):
        two = spark.createDataFrame([(1, month(2025, 1, 1), 4.30), (1, month(2025, 2, 1), last)], table.schema)
        assert monthly.spending_trend(two).first()["recent_trend"] == trend
