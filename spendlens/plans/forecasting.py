"""Forecasting jobs: features, splits, model fits, metrics and forecasts."""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators import features as feats
from spendlens.operators import forecast, monthly
from spendlens.plans.ledger import enriched_transactions, history
from spendlens.session import store_dir, sub_dir
from spendlens.sources.tables import input_state, table_path
from spendlens.sources.versions import address_tag


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.feature_matrix(history(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting rows with ``is_test``, persisted for repeated fits."""
    rows = feats.chronological_split(feature_matrix(spark, data_dir))
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("ledger_id", "year_month", "is_test")


def chronological_split_shared_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.chronological_split_shared_cutoff(feature_matrix(spark, data_dir)).select(
        "ledger_id", "year_month", "is_test"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.correlation_matrix(feature_matrix(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.collinear_pairs(correlation_matrix(spark, data_dir))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = split_rows(spark, data_dir)
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


# Models fitted in this application, by (application id, state of the export files, kind):
# the forecasting jobs of one run share one fit of each model.
_FITTED: dict[tuple[str, str, str], object] = {}


def _memo(spark: SparkSession, data_dir: str, kind: str, fit):
    key = (spark.sparkContext.applicationId, input_state(spark, table_path(data_dir, "ledger_txns")), kind)
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def linear_model(spark: SparkSession, data_dir: str):
    """Least squares on the training rows of ``data_dir``."""
    train, _ = _train_test(spark, data_dir)
    return _memo(spark, data_dir, "linear", lambda: forecast.fit_linear(train))


def forest_model(spark: SparkSession, data_dir: str):
    """The forest fitted on the training rows of ``data_dir``."""
    train, _ = _train_test(spark, data_dir)
    return _memo(spark, data_dir, "forest", lambda: forecast.fit_forest(train))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the least-squares model."""
    _, test = _train_test(spark, data_dir)
    return forecast.predictions(linear_model(spark, data_dir), test)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the 100-tree forest."""
    _, test = _train_test(spark, data_dir)
    return forecast.predictions(forest_model(spark, data_dir), test)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.prediction_errors(linear_regression(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.regression_metrics(
        [(forecast.LINEAR, linear_regression(spark, data_dir)), (forecast.FOREST, random_forest(spark, data_dir))]
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.linear_coefficients(linear_model(spark, data_dir))


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forest_importances(forest_model(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.model_comparison(regression_metrics(spark, data_dir))


def feature_set_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear fits on three feature sets over the same split."""
    rows = split_rows(spark, data_dir)
    extra = history(spark, data_dir).select("ledger_id", "year_month", "total_spend", "lag_total_spend")
    return forecast.feature_set_experiment(rows.join(extra, ["ledger_id", "year_month"], "inner"))


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's forecast for the month after its latest retained month,
    from the forest trained on the training rows, +/- the forest's test mae."""
    _, test = _train_test(spark, data_dir)
    model = forest_model(spark, data_dir)
    mae = forecast.error_metrics(forecast.predictions(model, test)).first()["mae"]
    return forecast.forecast_next_month(history(spark, data_dir), model, mae)


def combined_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's spend of all ledgers taken as one series."""
    months = monthly.monthly_history(enriched_transactions(spark, data_dir), by=())
    return forecast.combined_forecast(months, feats.chronological_split(feats.feature_matrix(months, by=()), by=()))


def forecast_backtest(spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None) -> DataFrame:
    """Write the backtest of both forecasters and its mae and rmse under
    ``output_dir``; return the backtest."""
    out = output_dir or sub_dir(spark, "backtests", uuid4().hex)
    months = history(spark, data_dir)
    label_month = F.lead("year_month").over(Window.partitionBy("ledger_id").orderBy("year_month"))
    labels = months.select("ledger_id", "year_month", label_month.alias("label_month"))
    rows = feats.feature_matrix(months).join(labels, ["ledger_id", "year_month"]).persist(StorageLevel.MEMORY_AND_DISK)
    forecast.forecast_backtest(rows, k).write.parquet(f"{out}/predictions")
    backtest = spark.read.parquet(f"{out}/predictions")
    forecast.backtest_metrics(backtest).write.parquet(f"{out}/metrics")
    return backtest


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the forest for ``data_dir`` is kept from one run to the next."""
    return store_dir(spark, "models", address_tag(spark, data_dir), "forest")


def load_or_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None, force_retrain: bool = False
) -> DataFrame:
    """Reuse or train-and-save the forest, then evaluate it on the test rows."""
    train, test = _train_test(spark, data_dir)
    path = model_path or default_model_path(spark, data_dir)
    _, metrics = forecast.load_or_train(train, test, path, force_retrain)
    return metrics
