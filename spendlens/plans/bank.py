"""Bank-account jobs: clean statements, cash flow, joint spending table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import bank
from spendlens.plans.statements import categorize_merchants
from spendlens.session import sub_dir
from spendlens.sources.tables import read_table


def import_bank_statements(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean bank table and the quarantine table of rejected lines
    under ``output_dir``; return the clean table."""
    out = output_dir or sub_dir(spark, "bank", uuid4().hex)
    raw = read_table(spark, data_dir, "bank_stmt")
    bank.import_bank_statements(raw).write.parquet(f"{out}/clean")
    bank.rejected_bank_lines(raw).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger's monthly income, spending and net change at the bank."""
    return bank.cash_flow(bank.import_bank_statements(read_table(spark, data_dir, "bank_stmt")))


def assemble_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the spending table of all cards and bank accounts."""
    out = output_dir or sub_dir(spark, "spending", uuid4().hex)
    lines = bank.import_bank_statements(read_table(spark, data_dir, "bank_stmt"))
    bank.assemble_transactions(categorize_merchants(spark, data_dir), lines).write.parquet(out)
    return spark.read.parquet(out)
