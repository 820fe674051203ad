"""Streaming cleaning, monthly totals and anomaly alerts.

Each job is one Structured Streaming query over the landing folder:

* deduplication across batches uses Spark's streaming ``dropDuplicates``
  state (keyed by the seven line columns, kept in the RocksDB state store
  unless the session names another), so a repeated line is dropped however
  late it arrives;
* sinks are exactly-once: the Parquet file sink commits through its own
  log, and ``foreachBatch`` sinks overwrite a folder named after the batch
  id, so a batch replayed after a failure replaces its earlier, partial
  output instead of adding to it.

Tables kept by ``foreachBatch`` are change logs: every batch writes the new
state of the keys it touched under ``batch_id=<n>``; readers take the newest
version of each key.  Monthly totals come straight from Spark's streaming
aggregation state in update mode.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators import anomalies, monthly
from spendlens.operators.cleaning import LINE_COLUMNS, invalid_rows, prepare_lines, validity
from spendlens.operators.enrich import backfill_spend_type, date_features
from spendlens.session import RECOMMENDED_CONF
from spendlens.sources.tables import LEDGER_TXNS_SCHEMA
from spendlens.sources.versions import new_version, newest_version, record_version


def read_export_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Export files in ``landing_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(LEDGER_TXNS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def clean_line_stream(raw_stream: DataFrame) -> DataFrame:
    """Cleaned lines, each distinct line emitted once (streaming state)."""
    valid = prepare_lines(raw_stream).where(validity()).select(*LINE_COLUMNS)
    return valid.dropDuplicates()


def enriched_line_stream(raw_stream: DataFrame) -> DataFrame:
    """Distinct clean lines with date features and back-filled spend types."""
    return clean_line_stream(raw_stream).transform(date_features).transform(backfill_spend_type)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, as every distinct
    line is remembered.  A store that the session names is left alone."""
    if spark.conf.get(_STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE, RECOMMENDED_CONF[_STATE_STORE])
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def start_clean_ingest(
    raw_stream: DataFrame, output_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the cleaning stream: distinct clean lines are appended to the
    Parquet table ``output_dir`` and rejected rows (as in the quarantine
    list) to ``quarantine_dir``.  Returns the two running queries."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    clean = (
        clean_line_stream(raw_stream)
        .writeStream.queryName("clean_ingest")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "clean"))
        .outputMode("append")
        .trigger(**trigger)
    )
    with state_on_disk(raw_stream.sparkSession):
        clean = clean.start()
    rejected = (
        invalid_rows(raw_stream)
        .writeStream.queryName("quarantine")
        .format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return [clean, rejected]


def clean_ingest(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the cleaning stream over everything landed so far and return the
    clean table.  Re-running resumes from the saved progress."""
    out = os.path.join(work_dir, "clean")
    _await(
        start_clean_ingest(
            read_export_stream(spark, landing_dir, files_per_trigger),
            out,
            os.path.join(work_dir, "quarantine"),
            os.path.join(work_dir, "_checkpoints"),
        )
    )
    return spark.read.schema(_clean_schema()).parquet(out)


def _clean_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("ledger_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("description", T.StringType()),
            T.StructField("amount", T.DecimalType(18, 2)),
            T.StructField("category", T.StringType()),
            T.StructField("spend_type", T.StringType()),
            T.StructField("account", T.StringType()),
        ]
    )


# ----------------------------------------------------------- change logs

# A log is folded into one version of all keys after so many batches.
BATCHES_PER_SNAPSHOT = 20


def _ensure_log(spark: SparkSession, table_dir: str, schema: T.StructType) -> None:
    """Create an empty ``batch_id=-1`` version so the log always reads."""
    marker = os.path.join(table_dir, "batch_id=-1")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(marker)


def _read_log(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table_dir)


def _latest(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """Newest version of each key in a change log (map-side combined), from
    the last snapshot and the batches after it; only of batches ``before`` one
    if that is given, as a batch that runs again must not count itself."""
    log = _read_log(spark, table_dir, schema)
    snapshot = newest_version(spark, f"{table_dir}_snapshots")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if snapshot and (before is None or int(snapshot[1]) < before):
        path, upto = snapshot
        log = log.where(F.col("batch_id") > int(upto)).unionByName(spark.read.schema(log.schema).parquet(path))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, "_v.*")


def _write_version(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def _fold(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """After every :data:`BATCHES_PER_SNAPSHOT` batches write a snapshot, so
    that readers never go through the whole log."""
    if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
        path = new_version(f"{table_dir}_snapshots")
        _latest(spark, table_dir, schema, keys).withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)
        record_version(spark, path, str(batch_id))


# --------------------------------------------------------- monthly totals

MONTH_KEYS = ["ledger_id", "year_month"]
_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("year_month", T.DateType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("n", T.LongType()),
        T.StructField("avoidable", T.DecimalType(28, 2)),
        T.StructField("necessary", T.DecimalType(28, 2)),
        T.StructField("weekend", T.DecimalType(28, 2)),
    ]
)


def write_changed_months(table_dir: str):
    """``foreachBatch`` function writing the months a batch changed (their
    new running totals, from the aggregation state) as version
    ``batch_id``; a replayed batch recomputes the same rows and overwrites
    its own folder."""

    def write(changed: DataFrame, batch_id: int) -> None:
        _write_version(changed.select(*_TOTALS_SCHEMA.fieldNames()), table_dir, batch_id)
        _fold(changed.sparkSession, table_dir, _TOTALS_SCHEMA, MONTH_KEYS, batch_id)

    return write


def monthly_totals_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current monthly totals, in the monthly_features layout."""
    return monthly.features_of_sums(_latest(spark, table_dir, _TOTALS_SCHEMA, MONTH_KEYS))


def monthly_totals(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep per-ledger monthly totals current as exports land; late lines
    update their own month and repeated lines never count twice.

    The running totals are Spark's streaming aggregation state (after the
    deduplication state); in update mode each micro-batch emits only the
    months it changed, so no batch re-reads earlier output.
    """
    table_dir = os.path.join(work_dir, "monthly_totals")
    _ensure_log(spark, table_dir, _TOTALS_SCHEMA)
    totals = monthly.month_sums(enriched_line_stream(read_export_stream(spark, landing_dir, files_per_trigger)))
    q = (
        totals.writeStream.queryName("monthly_totals")
        .outputMode("update")
        .foreachBatch(write_changed_months(table_dir))
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoints", "monthly_totals"))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        started = q.start()
    _await([started])
    return monthly_totals_table(spark, table_dir)


# -------------------------------------------------------- anomaly alerts

GROUP_KEYS = ["ledger_id", "category"]
_LINE_SCHEMA = _clean_schema()
_ALERT_COLUMNS = ["ledger_id", "date", "description", "amount", "category", "spend_type", "z_score"]
_ALERT_SCHEMA = T.StructType(
    [*(_LINE_SCHEMA[c] for c in _ALERT_COLUMNS if c != "z_score"), T.StructField("z_score", T.DoubleType())]
)
_GROUP_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("squares", T.DecimalType(38, 4)),
    ]
)


def _folders(state_dir: str) -> tuple[str, str, str]:
    return tuple(os.path.join(state_dir, name) for name in ("lines", "groups", "alerts"))


def anomaly_alerts_batch(state_dir: str, threshold: float = 2.0):
    """``foreachBatch`` function: store the batch's new lines, add them to the
    stored statistics of their (ledger, category) groups and raise alerts for
    those among them that stand out.

    No batch reads lines of earlier ones.  A replayed batch starts from the
    statistics before it and overwrites its own folders.
    """
    lines_dir, groups_dir, alerts_dir = _folders(state_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_version(batch.select(*LINE_COLUMNS), lines_dir, batch_id)
        lines = spark.read.schema(_LINE_SCHEMA).parquet(os.path.join(lines_dir, f"batch_id={batch_id}"))
        added = anomalies.amount_sums(lines)
        before = _latest(spark, groups_dir, _GROUP_SCHEMA, GROUP_KEYS, before=batch_id)
        touched = added.join(before.withColumnsRenamed({c: f"_{c}" for c in ("n", "total", "squares")}), GROUP_KEYS, "left")
        sums = {c: (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(_GROUP_SCHEMA[c].dataType) for c in ("n", "total", "squares")}
        _write_version(touched.withColumns(sums).select(*_GROUP_SCHEMA.fieldNames()), groups_dir, batch_id)
        now = spark.read.schema(_GROUP_SCHEMA).parquet(os.path.join(groups_dir, f"batch_id={batch_id}"))
        alerts = anomalies.scored_by(lines, anomalies.stats_of_sums(now)).where(F.col("z_score") > F.lit(threshold))
        _write_version(alerts.select(*_ALERT_COLUMNS), alerts_dir, batch_id)
        _fold(spark, groups_dir, _GROUP_SCHEMA, GROUP_KEYS, batch_id)

    return update


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert as it was raised, with its ``batch_id``."""
    return _read_log(spark, _folders(state_dir)[2], _ALERT_SCHEMA).where("batch_id >= 0")


def current_alerts(spark: SparkSession, state_dir: str, threshold: float = 2.0) -> DataFrame:
    """Alerts by the statistics of all lines seen so far.  Later lines can
    withdraw an alert that was raised, or turn an earlier line into one."""
    lines_dir, groups_dir, _ = _folders(state_dir)
    lines = _read_log(spark, lines_dir, _LINE_SCHEMA).drop("batch_id")
    stats = anomalies.stats_of_sums(_latest(spark, groups_dir, _GROUP_SCHEMA, GROUP_KEYS))
    return anomalies.scored_by(lines, stats).where(F.col("z_score") > F.lit(threshold)).select(*_ALERT_COLUMNS)


def anomaly_alerts(
    spark: SparkSession, landing_dir: str, work_dir: str, threshold: float = 2.0, files_per_trigger: int = 1
) -> DataFrame:
    """Raise anomaly alerts as exports land; once everything has streamed the
    alerts equal the batch anomaly report at the same threshold."""
    state_dir = os.path.join(work_dir, "alerts_state")
    for folder, schema in zip(_folders(state_dir), (_LINE_SCHEMA, _GROUP_SCHEMA, _ALERT_SCHEMA), strict=True):
        _ensure_log(spark, folder, schema)
    q = (
        enriched_line_stream(read_export_stream(spark, landing_dir, files_per_trigger))
        .writeStream.queryName("anomaly_alerts")
        .foreachBatch(anomaly_alerts_batch(state_dir, threshold))
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoints", "anomaly_alerts"))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        started = q.start()
    _await([started])
    return current_alerts(spark, state_dir, threshold).orderBy(F.col("z_score").desc(), "ledger_id", "date", "description", "amount")
