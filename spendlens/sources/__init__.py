"""Readers and writers for the ledger tables, statements and CSV exports."""

from spendlens.sources.tables import (
    CARD_NORTH_SCHEMA,
    CARD_COAST_SCHEMA,
    LEDGER_TXNS_SCHEMA,
    LEDGERS_SCHEMA,
    MERCHANT_RULES_SCHEMA,
    read_table,
)
from spendlens.sources.csv import read_csv_text, write_csv

__all__ = [
    "CARD_NORTH_SCHEMA",
    "CARD_COAST_SCHEMA",
    "LEDGER_TXNS_SCHEMA",
    "LEDGERS_SCHEMA",
    "MERCHANT_RULES_SCHEMA",
    "read_table",
    "read_csv_text",
    "write_csv",
]
