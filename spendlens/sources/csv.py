"""Headed CSV in and out, text kept byte for byte."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def fields_span_lines(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether a quoted field holds a line break.  Then some line has an odd
    number of quotes; the search ends at the first one."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(paths).where(quotes % 2 == 1).isEmpty()


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of an export; all files of a folder share them."""
    first = spark.read.text(path).first()
    return next(csv.reader([first[0]])) if first else []


def read_csv_text(
    spark: SparkSession,
    paths: str | list[str],
    columns=None,
    schema: T.StructType | None = None,
    broken_column: str | None = None,
) -> DataFrame:
    """Read headed CSV with an explicit schema (all text by default).

    A doubled quote inside a quoted field is an escaped quote, quoted fields
    may span lines, and padding is kept.  Empty fields read as null.  Large
    files are read in parts by many tasks, unless a field spans lines.

    A line with too few or too many fields is an error.  If ``broken_column``
    is named, such a line is kept whole in that column, which is null for
    sound lines, to go to quarantine.
    """
    if schema is None:
        schema = _text_schema(columns)
    if broken_column:
        schema = T.StructType([*schema.fields, T.StructField(broken_column, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", fields_span_lines(spark, paths))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE" if broken_column else "FAILFAST")
        .option("columnNameOfCorruptRecord", broken_column or "_corrupt_record")
        .csv(paths)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier output there.

    There is no index column.  Values keep their leading and trailing spaces
    (the writer would otherwise trim them); null and empty text are both
    written as an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_export_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Transaction exports stored as headed CSV, in the ledger_txns layout.

    Every business column stays text, exactly as exported; ``ledger_id``
    and ``loaded_at`` are converted as the table stores them.  Pass the
    result to :func:`spendlens.operators.cleaning.scan_nulls` and the rest of
    the cleaning chain like the Parquet table.
    """
    from spendlens.sources.tables import LEDGER_TXNS_SCHEMA

    text = read_csv_text(spark, paths, columns=LEDGER_TXNS_SCHEMA.fieldNames())
    return text.withColumns(
        {
            "ledger_id": F.col("ledger_id").cast("bigint"),
            "loaded_at": F.to_timestamp_ntz(F.col("loaded_at")),
        }
    )
