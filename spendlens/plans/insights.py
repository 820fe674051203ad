"""Jobs that explain spending: regular charges, refunds, changes since last
month, peers, and categories for lines without a rule."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import bank, comparison, recurring, refunds, suggest
from spendlens.plans.ledger import clean_transactions, enriched_transactions
from spendlens.plans.statements import unclassified_rows
from spendlens.session import sub_dir
from spendlens.sources.tables import read_table


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and regular bills, and how their price has moved."""
    return recurring.recurring_charges(enriched_transactions(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the matched refunds, and monthly spend with each refund in the
    month of its purchase, under ``output_dir``; return the matched refunds."""
    out = output_dir or sub_dir(spark, "refunds", uuid4().hex)
    lines = enriched_transactions(spark, data_dir)
    refunds.match_refunds(lines, f"{out}/turns").write.parquet(f"{out}/matched")
    matched = spark.read.parquet(f"{out}/matched")
    refunds.monthly_spend_after_refunds(lines, matched).write.parquet(f"{out}/monthly_spend")
    return matched


def explain_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories moved a ledger's spend since the month before."""
    return comparison.explain_month_change(enriched_transactions(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's division of spending beside ledgers of its kind."""
    return comparison.peer_comparison(enriched_transactions(spark, data_dir), read_table(spark, data_dir, "ledgers"))


def suggest_categories(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write suggestions for unclassified card lines, and the accuracy on
    held-out descriptions, under ``output_dir``; return the suggestions."""
    out = output_dir or sub_dir(spark, "suggestions", uuid4().hex)
    columns = ("description", "category")
    banked = bank.import_bank_statements(read_table(spark, data_dir, "bank_stmt"))
    labelled = clean_transactions(spark, data_dir).select(*columns).unionByName(banked.select(*columns))
    suggest.description_counts(labelled).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    suggest.held_out_accuracy(counts).write.parquet(f"{out}/accuracy")
    suggest.suggest_categories(unclassified_rows(spark, data_dir), counts).write.parquet(f"{out}/suggestions")
    return spark.read.parquet(f"{out}/suggestions")
