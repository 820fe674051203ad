"""Explicit schemas of the input tables and a reader for a table folder.

Every read names its schema, so a file with unexpected types fails at the
scan instead of silently changing the results, and column pruning reaches
the Parquet reader.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw transaction export lines: every business column is text as exported.
LEDGER_TXNS_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("spend_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Card statement, issuer layout A (with account).
CARD_NORTH_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("account", T.StringType()),
    ]
)

# Card statement, issuer layout B (memo instead of account).
CARD_COAST_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("memo", T.StringType()),
    ]
)

MERCHANT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("spend_type", T.StringType()),
    ]
)

LEDGERS_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("accounts", T.ArrayType(T.StringType())),
    ]
)

# Bank statement lines: text as booked, the direction in a column of its own.
BANK_STMT_SCHEMA = T.StructType(
    [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("reference", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SCHEMAS = {
    "ledger_txns": LEDGER_TXNS_SCHEMA,
    "card_stmt_north": CARD_NORTH_SCHEMA,
    "card_stmt_coast": CARD_COAST_SCHEMA,
    "merchant_rules": MERCHANT_RULES_SCHEMA,
    "ledgers": LEDGERS_SCHEMA,
    "bank_stmt": BANK_STMT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``,
    which changes whenever the stored data does."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    listing = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    files = []
    while listing.hasNext():
        status = listing.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()
