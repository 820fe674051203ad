"""Plain exports of any bank: four known columns and whatever else there is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parsing import YEAR_FIRST, parse_amount, parse_date
from spendlens.functions.text import null_if_token
from spendlens.operators.cleaning import normalize_text, validity
from spendlens.operators.enrich import backfill_spend_type
from spendlens.sources.csv import csv_header, read_csv_text

REQUIRED = ("date", "description", "amount", "category")
BROKEN = "_broken_line"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export as text, its columns named by its own header.
    Lines with too few or too many fields are whole in :data:`BROKEN`."""
    columns = csv_header(spark, path)
    missing = [c for c in REQUIRED if c not in columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return read_csv_text(spark, path, columns, broken_column=BROKEN)


def _parsed(export: DataFrame, layouts) -> DataFrame:
    scanned = export.withColumns({c: null_if_token(c) for c in (*REQUIRED, *(c for c in ("spend_type",) if c in export.columns))})
    return scanned.withColumns({"date": parse_date("date", layouts), "amount": parse_amount("amount")}).transform(normalize_text)


def _sound(export: DataFrame) -> Column:
    return validity() & (F.col(BROKEN).isNull() if BROKEN in export.columns else F.lit(True))


def clean_export(export: DataFrame, layouts=(YEAR_FIRST,)) -> DataFrame:
    """Clean lines of one export whose dates are in one of ``layouts``.

    Only the :data:`REQUIRED` columns must be there, in any order.  A missing
    ``spend_type`` follows from the category.  Further columns are kept as
    they are and, being part of a line, keep repeat purchases apart.
    """
    lines = _parsed(export, layouts).where(_sound(export)).drop(BROKEN).transform(backfill_spend_type)
    extra = [c for c in lines.columns if c not in (*REQUIRED, "spend_type")]
    return lines.select(*REQUIRED, "spend_type", *extra).distinct()


def rejected_lines(export: DataFrame, layouts=(YEAR_FIRST,)) -> DataFrame:
    """Lines of one export, as text, that :func:`clean_export` leaves out."""
    own = F.struct(*(F.col(f"`{c}`") for c in export.columns))
    return _parsed(export.withColumn("_raw", own), layouts).where(~_sound(export)).select("_raw.*")


def import_exports(exports: list[tuple[DataFrame, tuple]]) -> DataFrame:
    """One table from several (export, date layouts).  Columns that an export
    lacks are null on its lines; a line in two exports counts once."""
    cleaned = [clean_export(export, layouts) for export, layouts in exports]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cleaned).distinct()


def run_import(spark: SparkSession, exports: list[tuple[str, tuple]], output_dir: str) -> DataFrame:
    """Import the exports at the given addresses: write ``clean`` and
    ``quarantine`` under ``output_dir`` and return the clean table."""
    read = [(read_export(spark, path), layouts) for path, layouts in exports]
    import_exports(read).write.parquet(f"{output_dir}/clean")
    rejected = [rejected_lines(export, layouts) for export, layouts in read]
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejected).write.parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/clean")
