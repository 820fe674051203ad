"""Bank statements: cleaning, monthly cash flow and the joint spending table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import money
from spendlens.functions.parsing import MONTH_FIRST, YEAR_FIRST, parse_date
from spendlens.functions.text import strip_ws
from spendlens.operators.classify import UNCLASSIFIED
from spendlens.operators.cleaning import normalize_text, parse_amounts, scan_nulls, validity
from spendlens.operators.enrich import backfill_spend_type

TEXT_COLUMNS = ("date", "description", "amount", "direction", "kind", "category")
BANK_COLUMNS = ("ledger_id", "account", "reference", "date", "description", "amount", "kind", "category", "spend_type")
SPENDING_COLUMNS = ("ledger_id", "date", "description", "amount", "category", "spend_type", "account", "reference", "source")
# Kinds of bank lines that are spending.  Paying the card bill is spending
# only where the card's own lines are not counted.
SPENDING_KINDS = ("purchase", "refund", "cash", "fee")


def _prepared(raw: DataFrame) -> DataFrame:
    code = lambda name: F.lower(strip_ws(name))
    return (
        scan_nulls(raw, TEXT_COLUMNS)
        .withColumns({"date": parse_date("date", (YEAR_FIRST, MONTH_FIRST)), "direction": code("direction")})
        .withColumn("kind", F.nullif(code("kind"), F.lit("")))
        .transform(parse_amounts)
        .transform(normalize_text)
    )


def _accepted() -> Column:
    return validity() & F.coalesce(F.col("direction").isin("debit", "credit"), F.lit(False))


def import_bank_statements(raw: DataFrame) -> DataFrame:
    """Typed bank lines, money out positive.

    Lines equal in every column collapse to one, so overlapping statements
    count once while the bank's reference keeps real repeat purchases apart.
    """
    signed = F.when(F.col("direction") == "credit", -F.col("amount")).otherwise(F.col("amount"))
    lines = _prepared(raw).where(_accepted()).withColumn("amount", signed.cast("decimal(18,2)"))
    return lines.transform(backfill_spend_type).select(*BANK_COLUMNS).distinct()


def rejected_bank_lines(raw: DataFrame) -> DataFrame:
    """Lines without a usable date, amount, category or direction, as stored."""
    stored = F.struct(*raw.columns).alias("_raw")
    return _prepared(raw.select("*", stored)).where(~_accepted()).select("_raw.*")


def cash_flow(lines: DataFrame, by=("ledger_id",)) -> DataFrame:
    """Monthly spending, income, transfers, loans and net change per ledger.

    ``spend`` is money out less refunds and includes card bills when they are
    paid; the other columns are positive for money in, and
    ``net_change = income + transfers + loans + other - spend``.
    """
    groups = {
        "income": ("payroll",),
        "spend": (*SPENDING_KINDS, "card_payment"),
        "transfers": ("transfer",),
        "loans": ("loan",),
    }
    group = F.lit("other")
    for name, kinds in groups.items():
        group = F.when(F.col("kind").isin(*kinds), name).otherwise(group)
    money_in = F.when(group == "spend", F.col("amount")).otherwise(-F.col("amount"))
    total = lambda of: F.coalesce(F.sum(of), F.lit(0).cast("decimal(28,2)"))
    names = ("income", "spend", "transfers", "loans", "other")
    sums = lines.groupBy(*by, F.trunc("date", "month").alias("year_month")).agg(
        *[money(total(F.when(group == name, money_in))).alias(name) for name in names],
        money(total(-F.col("amount"))).alias("net_change"),
    )
    return sums.select(*by, "year_month", *names, "net_change")


def assemble_transactions(categorized_cards: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """One spending table from classified card lines and clean bank lines.

    Card bills are left out on both sides, as are payroll, transfers and
    loans.  Equal lines collapse to one, so loading a statement twice changes
    nothing.
    """
    cards = categorized_cards.select(
        "ledger_id",
        parse_date("date").alias("date"),
        strip_ws("description").alias("description"),
        F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        "category",
        "spend_type",
        "account",
        F.lit(None).cast("long").alias("reference"),
        F.lit("card").alias("source"),
    )
    bill = (F.col("amount") < 0) & (F.col("category") == UNCLASSIFIED)
    spent = bank_lines.where(F.col("kind").isin(*SPENDING_KINDS)).withColumn("source", F.lit("bank"))
    return cards.where(validity() & ~bill).unionByName(spent.select(*SPENDING_COLUMNS)).distinct()
