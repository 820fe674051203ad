"""Bank statements, quarantine recovery and missing months on small tables.

All statement lines here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from spendlens.operators import bank, cleaning, coverage
from spendlens.sources.tables import BANK_STMT_SCHEMA, LEDGER_TXNS_SCHEMA, LEDGERS_SCHEMA

D = datetime.date
LINES = [
    (1, "chk", 10, "03/07/2025", "corner shop", "20.00", "debit", "purchase", "groceries"),
    (1, "chk", 10, " 2025-03-07", "corner shop ", "20.00", "DEBIT ", "Purchase", " GROCERIES"),
    (1, "chk", 11, "03/07/2025", "corner shop", "20.00", "debit", "purchase", "groceries"),
    (1, "chk", 12, "03/09/2025", "corner shop", "5.50", "credit", "refund", "groceries"),
    (1, "chk", 13, "03/28/2025", "wages", "900", "credit", "payroll", "income"),
    (1, "chk", 14, "03/29/2025", "card bill", "100", "debit", "card_payment", "transfer"),
    (1, "chk", 15, "03/30/2025", "to savings", "50", "debit", "transfer", "transfer"),
    (1, "chk", 16, "03/30/2025", None, "1", "credit", None, "misc"),
    (1, "chk", 17, "02/30/2025", "no such day", "1", "debit", "fee", "fees"),
    (1, "chk", 18, "03/30/2025", "no direction", "1", None, "fee", "fees"),
    (1, "chk", 19, "03/30/2025", "marked amount", "$5", "debit", "fee", "fees"),
]


def test_import_merges_copies_and_keeps_repeat_purchases(spark):
    raw = spark.createDataFrame(LINES, BANK_STMT_SCHEMA)
    clean = {r["reference"]: r for r in bank.import_bank_statements(raw).collect()}
    assert sorted(clean) == [10, 11, 12, 13, 14, 15, 16]
    assert bank.import_bank_statements(raw.unionByName(raw)).count() == 7
    assert clean[12]["amount"] == Decimal("-5.50") and clean[10]["date"] == D(2025, 3, 7)
    assert (clean[10]["category"], clean[10]["spend_type"]) == ("Groceries", "Uncategorized")
    rejected = bank.rejected_bank_lines(raw).collect()
    assert sorted(tuple(r) for r in rejected) == sorted(LINES[-3:])


def test_cash_flow_adds_up(spark):
    flow = bank.cash_flow(bank.import_bank_statements(spark.createDataFrame(LINES, BANK_STMT_SCHEMA))).collect()
    assert [tuple(r) for r in flow] == [(1, D(2025, 3, 1), 900.0, 134.5, -50.0, 0.0, 1.0, 716.5)]


def test_spending_table_leaves_card_bills_out_on_both_sides(spark):
    cards = spark.createDataFrame(
        [
            (1, "2025-03-02", " CAFE ", 4.125, "Dining Out", "Avoidable", "card"),
            (1, "2025-03-02", "CAFE", 4.125, "Dining Out", "Avoidable", "card"),
            (1, "2025-03-03", "PAYMENT THANKS", -100.0, "Unclassified", "Uncategorized", "card"),
            (1, "2025-03-04", "CAFE", -4.0, "Dining Out", "Avoidable", None),
            (1, "2025-03-05", "CAFE", float("nan"), "Dining Out", "Avoidable", "card"),
            (1, "pending", "CAFE", 4.0, "Dining Out", "Avoidable", "card"),
        ],
        "ledger_id long, date string, description string, amount double, category string, spend_type string, account string",
    )
    lines = bank.import_bank_statements(spark.createDataFrame(LINES, BANK_STMT_SCHEMA))
    found = bank.assemble_transactions(cards, lines).collect()
    assert sorted((r["source"], r["amount"]) for r in found) == [
        ("bank", Decimal("-5.50")),
        ("bank", Decimal("20.00")),
        ("bank", Decimal("20.00")),
        ("card", Decimal("-4.00")),
        ("card", Decimal("4.13")),
    ]


def _exported(date, amount, category="Gas"):
    return (1, date, "pump", amount, category, None, "card", "f", datetime.datetime(2025, 4, 1))


def test_recovery_reads_more_layouts_and_adds_no_copies(spark):
    amounts = {
        "$5": "5.00", "USD 5": "5.00", "1,064.00": "1064.00", "($1,064.00)": "-1064.00", "$-6": "-6.00",
        "(12.00)": "-12.00", "-$5": None, "10,64": None, "(-5)": None, "inf": None, "$": None,
    }
    rows = [_exported("2025-03-01", a) for a in amounts]
    rows += [_exported("3/7/2025", "8"), _exported("03/08/2025", "8"), _exported("2025-03-08", "8"), _exported("13/01/2025", "8")]
    rows += [_exported("03/09/2025", "8", None), _exported("2025-03-10", "9")]
    raw = spark.createDataFrame(rows, LEDGER_TXNS_SCHEMA)
    won = cleaning.recover_rejected_rows(raw)
    expected = {(D(2025, 3, 1), Decimal(a)) for a in amounts.values() if a} | {(D(2025, 3, 7), Decimal("8.00"))}
    assert sorted((r["date"], r["amount"]) for r in won.collect()) == sorted(expected)
    clean = cleaning.load_and_clean(raw)
    both = clean.unionByName(won)
    assert both.count() == both.distinct().count() == clean.count() + len(expected)
    stays = {(r["date"], r["amount"]) for r in cleaning.still_rejected(raw).collect()}
    assert stays == {("2025-03-01", a) for a, v in amounts.items() if v is None} | {("13/01/2025", "8"), ("03/09/2025", "8")}


def test_cleaning_job_audit_matches_the_audit_query(spark, scratch):
    raw = spark.createDataFrame(
        [_exported("2025-03-01", "5"), _exported("2025-03-01", "5.0"), _exported("bad", "5"), (2, *_exported("bad", "5")[1:])],
        LEDGER_TXNS_SCHEMA,
    )
    audit = cleaning.run_cleaning(raw, scratch)["audit"]
    expected = [(1, 3, 1, 1, 1), (2, 1, 1, 0, 0)]
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, cleaning.cleaning_audit(raw).collect())) == expected


def test_gaps_are_whole_runs_of_open_months(spark):
    ledgers = spark.createDataFrame(
        [
            (1, None, None, D(2024, 11, 20), None, ["a", "b", None, "a"]),
            (2, None, None, D(2023, 1, 1), D(2025, 2, 3), ["a"]),
            (3, None, None, D(2026, 1, 1), None, ["late"]),
            (4, None, None, D(2023, 1, 1), None, None),
        ],
        LEDGERS_SCHEMA,
    )
    days = [(1, "a", D(2024, 12, 5)), (1, "a", D(2025, 3, 5)), (1, None, D(2025, 1, 1)), (2, "a", D(2025, 2, 28))]
    lines = spark.createDataFrame(days, "ledger_id long, account string, date date")
    gaps = coverage.export_gaps(ledgers, lines, D(2024, 10, 1), D(2025, 4, 1)).collect()
    assert sorted(map(tuple, gaps)) == [
        (1, "a", D(2024, 11, 1), D(2024, 11, 1), 1),
        (1, "a", D(2025, 1, 1), D(2025, 2, 1), 2),
        (1, "a", D(2025, 4, 1), D(2025, 4, 1), 1),
        (1, "b", D(2024, 11, 1), D(2025, 4, 1), 6),
        (2, "a", D(2024, 10, 1), D(2025, 1, 1), 4),
    ]
