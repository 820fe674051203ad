"""Tables kept in versions, which later applications find again.

Each run writes a new folder below a base folder and, when all of it is
there, a record beside it.  Readers take the newest recorded version, so an
earlier result stays readable and a run that stops half-way is never read.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "version string, state string, recorded_at timestamp"


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_version(base: str) -> str:
    """A folder below ``base`` that no other run writes to."""
    return f"{base.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def record_version(spark: SparkSession, path: str, state: str = "") -> None:
    """Make ``path``, from :func:`new_version`, the current version.  ``state``
    says what it was made from."""
    base, version = path.rsplit("/", 1)
    row = [(version, state, datetime.now(timezone.utc))]
    spark.createDataFrame(row, _RECORD).coalesce(1).write.parquet(f"{base}/_versions/{version}")


def newest_version(spark: SparkSession, base: str, state: str | None = None) -> tuple[str, str] | None:
    """Folder and state of the newest version, or of the newest one made from
    ``state``."""
    records = read_or_empty(spark, _RECORD, f"{base.rstrip('/')}/_versions/*")
    if state is not None:
        records = records.where(F.col("state") == state)
    newest = records.agg(F.max(F.struct("version", "state"))).first()[0]
    return None if newest is None else (f"{base.rstrip('/')}/{newest['version']}", newest["state"])


def current_version(spark: SparkSession, base: str, state: str | None = None) -> str | None:
    """The folder of :func:`newest_version`."""
    newest = newest_version(spark, base, state)
    return newest[0] if newest else None


def address_tag(spark: SparkSession, path: str) -> str:
    """A short name for the data at ``path``, the same in every application.

    Only a local path without a leading slash depends on the current folder.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(store.makeQualified(place).toString().encode()).hexdigest()[:12]
