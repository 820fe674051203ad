"""Card-statement jobs: stack issuers, classify merchants, write and review."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import classify
from spendlens.session import sub_dir
from spendlens.sources.csv import read_csv_text, write_csv
from spendlens.sources.tables import read_table
from spendlens.sources.versions import address_tag


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both issuers' statement lines stacked by column name."""
    return classify.union_statements(read_table(spark, data_dir, "card_stmt_north"), read_table(spark, data_dir, "card_stmt_coast"))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_rules")


def categorize_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.categorize_merchants(union_statements(spark, data_dir), rules(spark, data_dir))


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classification_breakdown(categorize_merchants(spark, data_dir))


def unclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.unclassified_rows(categorize_merchants(spark, data_dir))


def manual_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.manual_review_rows(categorize_merchants(spark, data_dir))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.rule_hits(union_statements(spark, data_dir), rules(spark, data_dir))


def write_categorized_csv(categorized: DataFrame, path: str) -> DataFrame:
    """Write categorised lines as a headed CSV folder (replacing earlier
    output) and return the folder read back as text."""
    write_csv(categorized, path)
    return read_csv_text(categorized.sparkSession, path, columns=categorized.columns)


def csv_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the categorised statement lines as CSV and read them back."""
    path = output_dir or sub_dir(spark, "statements", address_tag(spark, data_dir), "categorized_csv")
    return write_categorized_csv(categorize_merchants(spark, data_dir), path)


def run_statement_job(
    north: DataFrame, coast: DataFrame, rule_table: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """The whole statement job.

    Stacks both layouts, classifies every line, writes the categorised CSV
    to ``output_dir/categorized_csv`` and the three review tables as Parquet
    beside it.  The categorised lines are persisted once so the four outputs
    share one classification pass.  Returns the categorised rows and the
    review tables read back from storage.
    """
    spark = north.sparkSession
    categorized = classify.categorize_merchants(classify.union_statements(north, coast), rule_table)
    categorized = categorized.persist(StorageLevel.MEMORY_AND_DISK)
    write_csv(categorized, os.path.join(output_dir, "categorized_csv"))
    reviews = {
        "classification_breakdown": classify.classification_breakdown(categorized),
        "unclassified_rows": classify.unclassified_rows(categorized),
        "manual_review_rows": classify.manual_review_rows(categorized),
    }
    out = {"categorized": categorized}
    for name, df in reviews.items():
        path = os.path.join(output_dir, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def statement_categorization(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the statement job and return the categorised lines."""
    output_dir = output_dir or sub_dir(spark, "statements", address_tag(spark, data_dir), "job")
    result = run_statement_job(
        read_table(spark, data_dir, "card_stmt_north"),
        read_table(spark, data_dir, "card_stmt_coast"),
        rules(spark, data_dir),
        output_dir,
    )
    return result["categorized"]


def statement_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger, how much of the statement activity no merchant rule
    classifies."""
    return classify.rule_coverage(categorize_merchants(spark, data_dir))
