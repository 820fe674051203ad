"""Forecasting: least squares against NumPy, forest laws, save and load."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import forecast
from spendlens.operators.features import FEATURES, LABEL


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    data = []
    for ledger in range(6):
        for i in range(20):
            x = rng.normal(size=len(FEATURES)) * [3, 50, 30, 400, 900, 300, 50, 30, 1200] + [6, 90, 100, 2000, 5000, 1500, 90, 100, 8000]
            y = float(1000 + x @ np.linspace(0.1, 0.9, len(FEATURES)) + rng.normal() * 50)
            data.append((ledger, datetime.date(2024 + i // 12, i % 12 + 1, 1), *[float(v) for v in x], y, i >= 16))
    schema = "ledger_id bigint, year_month date, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} double, is_test boolean"
    return spark.createDataFrame(data, schema)


def test_linear_matches_numpy(rows):
    train = rows.where(~F.col("is_test"))
    model = forecast.fit_linear(train)
    pdf = train.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf[LABEL].to_numpy(), rcond=None)
    lr = model.stages[-1]
    assert lr.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    assert list(lr.coefficients) == pytest.approx(list(beta[1:]), rel=1e-6, abs=1e-8)
    preds = forecast.predictions(model, rows.where("is_test")).toPandas()
    test = rows.where("is_test").toPandas()
    expected = np.column_stack([np.ones(len(test)), test[list(FEATURES)].to_numpy()]) @ beta
    assert sorted(preds["predicted"]) == pytest.approx(sorted(expected), rel=1e-6)
    coefs = forecast.linear_coefficients(model).collect()
    mags = [abs(r["coefficient"]) for r in coefs]
    assert mags == sorted(mags, reverse=True) and len(coefs) == len(FEATURES)


def test_forest_laws_and_round_trip(spark, rows, scratch):
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    model = forecast.fit_forest(train, num_trees=20, max_depth=6)
    preds = forecast.predictions(model, test).collect()
    lo, hi = train.agg(F.min(LABEL), F.max(LABEL)).first()
    assert all(lo <= r["predicted"] <= hi for r in preds)
    again = forecast.predictions(forecast.fit_forest(train, num_trees=20, max_depth=6), test).collect()
    assert sorted(r["predicted"] for r in again) == sorted(r["predicted"] for r in preds)
    imp = forecast.forest_importances(model).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 5e-4 and all(r["importance"] >= 0 for r in imp)
    path = os.path.join(scratch, "forest")
    m1, first = forecast.load_or_train(train, test, path, num_trees=20, max_depth=6)
    m2, second = forecast.load_or_train(train, test, path, num_trees=20, max_depth=6)
    a, b = first.first(), second.first()
    assert (a["model_source"], b["model_source"]) == ("trained", "loaded")
    assert (a["mae"], a["rmse"]) == (b["mae"], b["rmse"]) and a["rmse"] >= a["mae"]
    p1 = forecast.predictions(m1, test).orderBy("ledger_id", "year_month").collect()
    p2 = forecast.predictions(m2, test).orderBy("ledger_id", "year_month").collect()
    assert p1 == p2
    _, forced = forecast.load_or_train(train, test, path, force_retrain=True, num_trees=20, max_depth=6)
    assert forced.first()["model_source"] == "trained"
    _, other = forecast.load_or_train(train, test, path, features=FEATURES[:-1], num_trees=20, max_depth=6)
    assert other.first()["model_source"] == "trained"


def test_metrics_and_comparison(spark):
    preds = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "actual double, predicted double")
    m = forecast.error_metrics(preds).first()
    assert (m["mae"], m["rmse"]) == (1.5, 1.58)
    metrics = forecast.regression_metrics([(forecast.LINEAR, preds), (forecast.FOREST, preds)])
    winners = [r["model"] for r in forecast.model_comparison(metrics).collect() if r["is_winner"]]
    assert winners == [forecast.LINEAR]


def test_errors_are_taken_before_rounding(spark):
    preds = spark.createDataFrame(
        [(1, datetime.date(2025, 1, 1), 10.0, 8.126), (1, datetime.date(2025, 2, 1), 5.0, 7.5)],
        "ledger_id long, year_month date, actual double, predicted double",
    )
    found = forecast.prediction_errors(preds).orderBy("year_month").collect()
    assert [(r["predicted"], r["error"]) for r in found] == [(8.13, 1.87), (7.5, -2.5)]


def test_feature_sets_share_one_split(rows):
    runs = {1: FEATURES, 2: FEATURES[:2]}
    found = forecast.feature_set_experiment(rows, runs).orderBy("run").collect()
    assert [(r["run"], r["n_features"]) for r in found] == [(1, 9), (2, 2)]
    alone = forecast.fit_linear(rows.where(~F.col("is_test")), FEATURES[:2])
    expected = forecast.error_metrics(forecast.predictions(alone, rows.where("is_test"))).first()
    assert (found[1]["mae"], found[1]["rmse"]) == (expected["mae"], expected["rmse"])


def test_single_series_needs_no_ledger_column(rows):
    series = rows.where("ledger_id = 0").drop("ledger_id")
    history = series.withColumn("lag_total_spend", F.lit(1.0))
    found = forecast.combined_forecast(history, series).collect()
    assert len(found) == 1 and (found[0]["train_months"], found[0]["test_months"]) == (16, 4)
    assert found[0]["forecast_month"] == datetime.date(2025, 9, 1)
    assert found[0]["high"] - found[0]["low"] == pytest.approx(2 * found[0]["mae"], abs=0.02)
    assert forecast.combined_forecast(history, series.withColumn("is_test", F.lit(True))).count() == 0


def test_backtest_knows_no_later_labels(rows):
    months = rows.where("ledger_id < 3").withColumn("label_month", F.add_months("year_month", 1))
    by_month = lambda df: {(r["ledger_id"], r["year_month"]): r for r in df.collect()}
    found = by_month(forecast.forecast_backtest(months, k=2))
    assert sorted({month for _, month in found}) == [datetime.date(2025, 7, 1), datetime.date(2025, 8, 1)]
    assert {r["train_rows"] for r in found.values()} == {3 * 18, 3 * 19}
    # Labels of the last month become known only after every test row.
    last = F.col("year_month") == datetime.date(2025, 8, 1)
    other = by_month(forecast.forecast_backtest(months.withColumn(LABEL, F.when(last, 0.0).otherwise(F.col(LABEL))), k=2))
    for key, row in found.items():
        assert row["linear_predicted"] == pytest.approx(other[key]["linear_predicted"])
        assert row["forest_predicted"] == other[key]["forest_predicted"]
    assert forecast.forecast_backtest(months.limit(0)).count() == 0


def test_backtest_of_few_rows_fits_on_few_partitions(spark, monkeypatch):
    rows = [
        (ledger, datetime.date(2025, m, 1), datetime.date(2025, m + 1, 1), *(float((ledger * m * k) % 7) for k in range(9)), 10.0 * m)
        for ledger in range(4)
        for m in range(1, 9)
    ]
    numbers = ", ".join(f"{name} double" for name in (*FEATURES, LABEL))
    table = spark.createDataFrame(rows, f"ledger_id long, year_month date, label_month date, {numbers}").repartition(8)
    seen, fit = [], forecast.fit_linear
    monkeypatch.setattr(forecast, "fit_linear", lambda train: seen.append(train.rdd.getNumPartitions()) or fit(train))
    assert forecast.forecast_backtest(table, k=1).count() == 4
    assert seen == [1]


def test_few_rows_are_dealt_into_few_partitions(spark, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert forecast.stable_layout(rows).rdd.getNumPartitions() == forecast.FOREST_PARTITIONS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
