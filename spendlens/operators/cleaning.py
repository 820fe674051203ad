"""Cleaning of raw transaction exports.

The chain is scan -> parse dates -> parse amounts -> normalise text -> drop
invalid rows -> drop duplicate lines.  Every step is a projection or filter
that runs inside one whole-stage-codegen span; deduplication is the only
shuffle.  Most lines have no copy, so they are not compared before it, where
a task would hold all lines of its files in memory or spill them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parsing import MONTH_FIRST, YEAR_FIRST, parse_amount, parse_date, parse_marked_amount
from spendlens.functions.text import NULL_TOKENS, null_if_token, strip_ws, title_case
from spendlens.sources.versions import new_version, record_version

# Columns that arrive as text and may hold null tokens.
TEXT_COLUMNS = ("date", "description", "amount", "category", "spend_type", "account")
# The columns of a clean ledger line; two lines are copies when all are equal.
LINE_COLUMNS = ("ledger_id", "date", "description", "amount", "category", "spend_type", "account")
# Load bookkeeping, dropped before deduplication.
LOAD_COLUMNS = ("source_file", "loaded_at")
# Lines that one task compares with each other.
LINES_PER_TASK = 200_000


def dealt_by(df: DataFrame, columns, rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, with rows that are equal in ``columns``
    in one partition, and as many partitions as keep each of them small."""
    return df.repartition(rows // LINES_PER_TASK + 1, *columns)


def scan_nulls(df: DataFrame, columns=TEXT_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Turn exact null tokens (``NA``, ``null``, empty text, ...) into nulls.

    Matching is exact and case-sensitive; every other value is kept byte for
    byte.  Applying it twice changes nothing.
    """
    return df.withColumns({c: null_if_token(c, tokens) for c in columns})


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """``column`` as DATE; invalid dates become null."""
    return df.withColumn(column, parse_date(column))


def parse_amounts(df: DataFrame, column: str = "amount", precision: int = 18, scale: int = 2) -> DataFrame:
    """``column`` as DECIMAL(precision, scale); invalid amounts become null."""
    return df.withColumn(column, parse_amount(column, precision, scale))


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip ``description``; strip and title-case ``category``.

    ``spend_type`` and the other columns are left exactly as they are.
    """
    return df.withColumns(
        {
            "description": strip_ws("description"),
            "category": title_case(strip_ws("category")),
        }
    )


def validity(date: str = "date", amount: str = "amount", category: str = "category") -> Column:
    """True when the row has a date, an amount and a category."""
    return F.col(date).isNotNull() & F.col(amount).isNotNull() & F.col(category).isNotNull()


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose date, amount and category are present.

    An empty category is present; a null description never drops a row.
    """
    return df.where(validity())


def drop_exact_duplicates(df: DataFrame, subset=None) -> DataFrame:
    """One row per set of rows equal in ``subset`` (all columns by default);
    nulls compare equal.  Copies are identical, so which one survives does
    not matter."""
    keys = list(subset) if subset else df.columns
    return dealt_by(df, keys, df.count()).dropDuplicates(keys)


def prepare_lines(raw: DataFrame) -> DataFrame:
    """Scan, parse and normalise raw export rows (nothing dropped yet)."""
    return raw.transform(scan_nulls).transform(parse_dates).transform(parse_amounts).transform(normalize_text)


def valid_lines(raw: DataFrame) -> DataFrame:
    """The rows of :func:`prepare_lines` that are valid.

    Normalising never makes a text null, so invalid rows are dropped before it
    and the filter does not normalise every row once more.
    """
    return raw.transform(scan_nulls).transform(parse_dates).transform(parse_amounts).where(validity()).transform(normalize_text)


def load_and_clean(raw: DataFrame) -> DataFrame:
    """The typed, deduplicated ledger table that every later job reads.

    Rows are validated, the load bookkeeping columns are dropped and lines
    equal in all seven remaining columns collapse to one, so copies from
    overlapping statements, files loaded twice and lines that differ only in
    padding or category case count once.  The result does not depend on row
    order or load time.
    """
    return dealt_by(valid_lines(raw).select(*LINE_COLUMNS), LINE_COLUMNS, raw.count()).distinct()


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Quarantine list: raw rows that validation rejects, exactly as stored,
    with one flag per failed check."""
    flags = {
        "bad_date": parse_date(null_if_token("date")).isNull(),
        "bad_amount": parse_amount(null_if_token("amount")).isNull(),
        "bad_category": null_if_token("category").isNull(),
    }
    return raw.withColumns(flags).where(F.col("bad_date") | F.col("bad_amount") | F.col("bad_category"))


def reread_rejected(raw: DataFrame) -> DataFrame:
    """Quarantined rows, as stored, with ``_date``, ``_amount`` and
    ``_category`` read with more layouts: month/day/year dates and amounts
    with currency marks, grouped digits or brackets."""
    wider = {
        "_date": parse_date(null_if_token("date"), (YEAR_FIRST, MONTH_FIRST)),
        "_amount": parse_marked_amount(null_if_token("amount")),
        "_category": null_if_token("category"),
    }
    return invalid_rows(raw).withColumns(wider)


def recover_rejected_rows(raw: DataFrame) -> DataFrame:
    """Distinct clean lines won back from quarantine that the clean ledger
    lacks, so that appending them to it adds no copies."""
    found = reread_rejected(raw).where(validity("_date", "_amount", "_category"))
    lines = normalize_text(found.transform(scan_nulls)).withColumns({"date": F.col("_date"), "amount": F.col("_amount")})
    return lines.select(*LINE_COLUMNS).subtract(valid_lines(raw).select(*LINE_COLUMNS))


def still_rejected(raw: DataFrame) -> DataFrame:
    """Quarantined rows that no layout explains, with their failed checks."""
    rows = reread_rejected(raw).where(~validity("_date", "_amount", "_category"))
    return rows.drop("_date", "_amount", "_category")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per ledger: raw, invalid, duplicate and clean row counts.

    ``raw_rows = invalid_rows + duplicate_rows + clean_rows`` always holds.
    Distinct clean lines are counted in one aggregation
    (invalid rows fold into a single group per ledger), then rolled up per
    ledger; a ledger whose rows are all invalid keeps a row with 0 clean rows.
    """
    valid = validity()
    prepared = prepare_lines(raw).withColumn("_valid", valid)
    line_keys = [F.when(F.col("_valid"), F.col(c)).alias(c) for c in LINE_COLUMNS[1:]]
    keys = ["ledger_id", "_valid", *LINE_COLUMNS[1:]]
    dealt = dealt_by(prepared.select("ledger_id", "_valid", *line_keys), keys, raw.count())
    lines = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    audit = lines.groupBy("ledger_id").agg(
        F.sum("_n").alias("raw_rows"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_n"))), F.lit(0)).cast("long").alias("invalid_rows"),
        F.count_if(F.col("_valid")).alias("clean_rows"),
    )
    return audit.select(
        "ledger_id",
        "raw_rows",
        "invalid_rows",
        (F.col("raw_rows") - F.col("invalid_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "clean_rows",
    )


def duplicate_review(raw: DataFrame) -> DataFrame:
    """Clean lines that occur more than once before deduplication, with the
    number of copies, so genuine repeat purchases can be checked by hand."""
    valid = dealt_by(valid_lines(raw).select(*LINE_COLUMNS), LINE_COLUMNS, raw.count())
    return valid.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """Missing values per column, as ``(column_name, null_count)`` rows.

    One aggregation over the table, then the single result row is unpivoted.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def run_cleaning(raw: DataFrame, output_dir: str, state: str = "") -> dict[str, DataFrame]:
    """The cleaning job: write the clean ledger table, the quarantine table
    of rejected rows and the per-ledger audit (``clean``, ``quarantine``,
    ``audit``) as a new version under ``output_dir`` and return the three
    tables read back.  Tables of earlier runs stay readable.

    Only the clean table needs a line-level shuffle; the audit counts the
    ledger column of the input and of the two written tables.
    """
    spark = raw.sparkSession
    version = new_version(output_dir)
    load_and_clean(raw).write.parquet(f"{version}/clean")
    invalid_rows(raw).write.parquet(f"{version}/quarantine")
    counted = [
        rows.select("ledger_id", *[F.lit(int(name == n)).alias(n) for n in ("raw_rows", "invalid_rows", "clean_rows")])
        for name, rows in (
            ("raw_rows", raw),
            ("invalid_rows", spark.read.parquet(f"{version}/quarantine")),
            ("clean_rows", spark.read.parquet(f"{version}/clean")),
        )
    ]
    sums = reduce(DataFrame.unionByName, counted).groupBy("ledger_id").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("invalid_rows").alias("invalid_rows"), F.sum("clean_rows").alias("clean_rows")
    )
    duplicates = (F.col("raw_rows") - F.col("invalid_rows") - F.col("clean_rows")).alias("duplicate_rows")
    sums.select("ledger_id", "raw_rows", "invalid_rows", duplicates, "clean_rows").write.parquet(f"{version}/audit")
    record_version(spark, version, state)
    return cleaned_tables(spark, version)


def cleaned_tables(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The tables that one cleaning run wrote."""
    return {name: spark.read.parquet(f"{version}/{name}") for name in ("clean", "quarantine", "audit")}
