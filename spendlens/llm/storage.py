"""Intermediate tables and joins whose smaller side is measured first."""

from __future__ import annotations

import os
import shutil
import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import spendlens
from spendlens.session import sub_dir

# Largest table, in estimated bytes, that is sent whole to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024
# The same where the other side holds whole texts, which take much more disk
# to shuffle than such a table takes memory.
BROADCAST_BYTES_TO_TEXTS = 256 * 1024 * 1024
# Bytes of texts that an executor hands to Python at a time.  Both sides hold
# them several times over, for every task.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


# Applications whose executors have been sent this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so that
    Python functions run there without further set-up.

    A session that leaves the bytes of an Arrow batch open gets
    :data:`BATCH_BYTES`, as 10,000 texts of usual length take much memory.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.abspath(spendlens.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="spendlens-"), "spendlens_package")
        top, name = os.path.split(package)
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", top, name))
        _shipped.add(application)


# Folders that stored() wrote, by the table read from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared working folder and read
    back, so that several later steps use it and a lost executor costs one
    read instead of the whole lineage."""
    path = sub_dir(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table from :func:`stored`.  All that was made from
    it must be stored by then."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_measured(
    left: DataFrame, small: DataFrame, on: list[str], how: str, row_bytes: Column | int = 32, most: int = BROADCAST_BYTES
) -> DataFrame:
    """Join the stored table ``small`` to ``left``.

    The bytes of ``small`` are summed first.  Up to ``most`` bytes it is
    broadcast and ``left`` stays where it is; beyond that both sides
    are shuffled on the join keys.
    """
    size = small.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return left.join(F.broadcast(small) if size <= most else small, on, how)
