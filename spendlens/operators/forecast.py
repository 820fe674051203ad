"""Next-month spend forecasting with MLlib.

Training pools the forecasting rows of every ledger.  The linear model is
ordinary least squares solved from the normal equations, whose Gram matrix
is one distributed aggregation; the forest is MLlib's distributed tree
learner.  Only model parameters and single metric values reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.numeric import rnd
from spendlens.operators.features import FEATURES, LABEL

LINEAR = "Linear Regression"
FOREST = "Random Forest"
# Feature sets of the collinearity experiment: run -> feature list.
EXPERIMENT_RUNS = {
    1: (*FEATURES, "total_spend", "lag_total_spend"),
    2: FEATURES,
    3: tuple(f for f in FEATURES if f != "num_transactions"),
}

# Training rows that one task goes through, when there are many fits.
ROWS_PER_PARTITION = 20_000
# The same for a single forest, and the partitions that it may always have.
FOREST_ROWS_PER_PARTITION = 100_000
FOREST_PARTITIONS = 24


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def stable_layout(rows: DataFrame, by=("ledger_id",), partitions: int | None = None) -> DataFrame:
    """Hash-partition by ledger (a single series: by month) and sort by
    (ledger, month) so a seeded learner sees the same rows in the same
    partitions on every run.

    Every partition sends a forest's learner the statistics of all tree nodes on
    each level, however few rows it has.  So rows are dealt into ``partitions``,
    or else into as many as they fill, and never into more than shuffles have.
    """
    by = _by(by)
    if partitions is None:
        filled = max(FOREST_PARTITIONS, rows.count() // FOREST_ROWS_PER_PARTITION + 1)
        partitions = min(filled, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(partitions, *(by or ["year_month"])).sortWithinPartitions(*by, "year_month")


def fit_linear(train: DataFrame, features=FEATURES, label: str = LABEL) -> PipelineModel:
    """Unregularised least squares with an intercept."""
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", solver="normal", regParam=0.0, elasticNetParam=0.0
    )
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def fit_forest(
    train: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    num_trees: int = 100,
    seed: int = 42,
    max_depth: int = 8,
    max_bins: int = 32,
    by=("ledger_id",),
    partitions: int | None = None,
) -> PipelineModel:
    """A bootstrapped regression forest that considers every feature at each
    split.  Depth and binning bound the cost on pooled data; on held-out
    months, depth 8 forecasts as well as deeper trees at a third of the
    fitting time.  Rows are dealt into ``partitions``, or as :func:`stable_layout`
    does."""
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=num_trees,
        seed=seed,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        maxDepth=max_depth,
        maxBins=max_bins,
    )
    return Pipeline(stages=[_assembler(features), rf]).fit(stable_layout(train, by, partitions))


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def predictions(model: PipelineModel, rows: DataFrame, by=("ledger_id",), label: str = LABEL) -> DataFrame:
    """(ledger, year_month, actual, predicted) for ``rows``."""
    by = _by(by)
    scored = model.transform(rows)
    return scored.select(*by, "year_month", F.col(label).alias("actual"), F.col("prediction").alias("predicted"))


def prediction_errors(preds: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Rounded prediction and error (actual minus the unrounded prediction)."""
    by = _by(by)
    return preds.select(
        *by,
        "year_month",
        "actual",
        rnd("predicted", 2).alias("predicted"),
        rnd(F.col("actual") - F.col("predicted"), 2).alias("error"),
    )


def error_metrics(preds: DataFrame) -> DataFrame:
    """One row: mae and rmse over all rows from unrounded predictions, 2 places."""
    e = F.col("actual") - F.col("predicted")
    return preds.agg(rnd(F.avg(F.abs(e)), 2).alias("mae"), rnd(F.sqrt(F.avg(e * e)), 2).alias("rmse"))


def regression_metrics(named_predictions: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per model, in the order given: model, mae, rmse."""
    out = None
    for name, preds in named_predictions:
        row = error_metrics(preds).select(F.lit(name).alias("model"), "mae", "rmse")
        out = row if out is None else out.unionByName(row)
    return out


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Metrics with ``is_winner`` for the lowest rounded mae; a tie goes to
    the first listed model (Linear Regression before Random Forest).  The
    window runs over the handful of metric rows."""
    listed = metrics.withColumn("_pos", F.monotonically_increasing_id())
    first = F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), F.col("_pos")))
    return listed.withColumn("is_winner", first == 1).orderBy("_pos").drop("_pos")


def linear_coefficients(model: PipelineModel) -> DataFrame:
    """(feature, coefficient) at 2 places, largest magnitude first."""
    spark = SparkSession.getActiveSession()
    names = model_features(model)
    weights = [float(w) for w in model.stages[-1].coefficients]
    df = spark.createDataFrame(list(zip(names, weights)), "feature string, coefficient double")
    return df.select("feature", rnd("coefficient", 2).alias("coefficient")).orderBy(
        F.abs(F.col("coefficient")).desc(), "feature"
    )


def forest_importances(model: PipelineModel) -> DataFrame:
    """(feature, importance) at 4 places, highest first."""
    spark = SparkSession.getActiveSession()
    names = model_features(model)
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    return df.select("feature", rnd("importance", 4).alias("importance")).orderBy(F.col("importance").desc(), "feature")


def feature_set_experiment(split_rows: DataFrame, runs: dict | None = None, label: str = LABEL) -> DataFrame:
    """Fit the linear model on each feature set of ``runs`` with the same
    train and test rows and report (run, n_features, mae, rmse)."""
    runs = EXPERIMENT_RUNS if runs is None else runs
    train = split_rows.where(~F.col("is_test"))
    test = split_rows.where(F.col("is_test"))
    out = None
    for run, features in runs.items():
        model = fit_linear(train, features, label)
        row = error_metrics(predictions(model, test, label=label)).select(
            F.lit(run).cast("int").alias("run"), F.lit(len(features)).cast("int").alias("n_features"), "mae", "rmse"
        )
        out = row if out is None else out.unionByName(row)
    return out


def latest_month_rows(history: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Each ledger's latest retained month, when it has a previous one."""
    by = _by(by)
    last = F.max("year_month").over(Window.partitionBy(*by))
    return history.withColumn("_last", last).where(
        (F.col("year_month") == F.col("_last")) & F.col("lag_total_spend").isNotNull()
    ).drop("_last")


def forecast_next_month(history: DataFrame, model: PipelineModel, mae: float, by=("ledger_id",)) -> DataFrame:
    """Score each ledger's latest retained month: the forecast for the month
    after it, with a range of plus or minus the test ``mae`` (not clamped)."""
    by = _by(by)
    rows = latest_month_rows(history, by)
    scored = model.transform(rows)
    predicted = rnd("prediction", 2)
    return scored.select(
        *by,
        F.add_months("year_month", 1).alias("forecast_month"),
        predicted.alias("predicted"),
        rnd(predicted - F.lit(mae), 2).alias("low"),
        rnd(predicted + F.lit(mae), 2).alias("high"),
    )


def combined_forecast(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Next month's total of a single series, from a forest fitted on the
    training rows of ``rows``, give or take its test ``mae``.  No row comes
    back if there is nothing to train on."""
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    train_months, test_months = train.count(), test.count()
    if train_months == 0:
        empty = "forecast_month date, predicted double, low double, high double, mae double, train_months long, test_months long"
        return rows.sparkSession.createDataFrame([], empty)
    model = fit_forest(train, by=())
    mae = error_metrics(predictions(model, test, by=())).first()["mae"]
    counts = {"mae": F.lit(mae), "train_months": F.lit(train_months).cast("long"), "test_months": F.lit(test_months).cast("long")}
    return forecast_next_month(history, model, mae, by=()).withColumns(counts)


def _as_of(rows: DataFrame, tests: DataFrame, month, by) -> DataFrame:
    """Both models' predictions for the test rows of ``month``, trained on
    the labels known by then."""
    known = rows.where(F.col("label_month") <= F.lit(month))
    asked = tests.where(F.col("year_month") == F.lit(month))
    count = known.count()
    scored = asked.withColumns({"linear_predicted": F.lit(None).cast("double"), "forest_predicted": F.lit(None).cast("double")})
    if count:
        linear = fit_linear(known).transform(asked).withColumnRenamed("prediction", "linear_predicted").drop("features")
        forest = fit_forest(known, by=by, partitions=count // ROWS_PER_PARTITION + 1)
        scored = forest.transform(linear).withColumnRenamed("prediction", "forest_predicted")
    return scored.select(
        *by, "year_month", F.col(LABEL).alias("actual"), F.lit(count).cast("long").alias("train_rows"), "linear_predicted", "forest_predicted"
    )


def forecast_backtest(rows: DataFrame, k: int = 3, by=("ledger_id",), at_once: int = 4) -> DataFrame:
    """Predictions for each ledger's last ``k`` rows by models that knew only
    the labels of their time.

    ``rows`` are forecasting rows with ``label_month``, the month of their
    label.  There is one fit of each model for each calendar month that has
    test rows, ``at_once`` of them at a time; ledgers do not add fits.
    """
    by = _by(by)
    # Every fit is many jobs over all partitions, so these are few.
    rows = stable_layout(rows, by, rows.count() // ROWS_PER_PARTITION + 1).persist()
    from_end = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("year_month").desc()))
    tests = rows.withColumn("_from_end", from_end).where(F.col("_from_end") <= k).drop("_from_end").persist()
    months = [r[0] for r in tests.select("year_month").distinct().orderBy("year_month").collect()]
    with ThreadPoolExecutor(at_once) as pool:
        # Without any test row, an unknown month gives the empty table.
        parts = list(pool.map(lambda month: _as_of(rows, tests, month, by), months or [None]))
    return reduce(DataFrame.unionByName, parts)


def backtest_metrics(backtest: DataFrame) -> DataFrame:
    """mae and rmse of both models over all rows of a backtest."""
    named = ((LINEAR, "linear_predicted"), (FOREST, "forest_predicted"))
    return regression_metrics([(name, backtest.select("actual", F.col(c).alias("predicted"))) for name, c in named])


def _load_matching(spark: SparkSession, path: str, features) -> PipelineModel | None:
    """The saved forest, or None if there is none or it has other features.
    Any other failure to read it is an error, so a good model stays."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    model = PipelineModel.load(path)
    forest = isinstance(model.stages[-1], RandomForestRegressionModel)
    return model if forest and model_features(model) == list(features) else None


def load_or_train(
    train: DataFrame,
    test: DataFrame,
    path: str,
    force_retrain: bool = False,
    features=FEATURES,
    **forest_params,
) -> tuple[PipelineModel, DataFrame]:
    """Reuse the forest saved at ``path`` unless it is missing, was trained on
    another feature list, or ``force_retrain`` is set; otherwise train one on
    ``train`` and save it there, replacing the old one.  Either way the model
    is evaluated on ``test``.  Returns the model and one row
    (model_source, mae, rmse)."""
    model = None if force_retrain else _load_matching(train.sparkSession, path, features)
    source = "loaded"
    if model is None:
        model = fit_forest(train, features, **forest_params)
        model.write().overwrite().save(path)
        source = "trained"
    metrics = error_metrics(predictions(model, test)).select(F.lit(source).alias("model_source"), "mae", "rmse")
    return model, metrics
