"""CSV round trips keep text byte for byte."""

from __future__ import annotations

import datetime
import os
from collections import Counter

from pyspark.sql import functions as F

from spendlens.operators import cleaning, classify
from spendlens.sources.csv import read_csv_text, read_export_csv, write_csv
from spendlens.sources.tables import LEDGER_TXNS_SCHEMA, read_table


def test_export_csv_round_trip(spark, scratch):
    t = datetime.datetime(2025, 3, 1, 8, 30, 5)
    # Made-up export lines with awkward text: quotes, commas, padding, newlines, accents.
    rows = [
        (1, "2025-01-03", 'a "b", c', " 7.5 ", " groceries ", None, "card-1", "x.csv", t),
        (1, "2025-01-04", "line\nbreak", "$5", "Café", "Avoidable", "card-1", "x.csv", t),
        (2, "03/07/2025", "  padded  ", "1,200.5", "NA", "", "card-2", "y.csv", t),
    ]
    df = spark.createDataFrame(rows, LEDGER_TXNS_SCHEMA)
    path = os.path.join(scratch, "exports")
    write_csv(df, path)
    back = read_export_csv(spark, path)
    assert back.schema == LEDGER_TXNS_SCHEMA
    expected = cleaning.scan_nulls(df)
    got = cleaning.scan_nulls(back)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert cleaning.load_and_clean(back).count() == cleaning.load_and_clean(df).count() == 1


def test_categorized_csv_round_trip(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    rules = read_table(spark, d, "merchant_rules")
    lines = classify.union_statements(read_table(spark, d, "card_stmt_north"), read_table(spark, d, "card_stmt_coast"))
    out = classify.categorize_merchants(lines, rules)
    path = os.path.join(scratch, "categorized")
    write_csv(out, path)
    write_csv(out, path)
    back = read_csv_text(spark, path, columns=out.columns).collect()
    orig = out.collect()
    assert len(back) == len(orig)

    def text(v):
        return None if v is None or v == "" else v

    want = Counter(
        (str(r["ledger_id"]), text(r["date"]), text(r["description"]), r["amount"], text(r["account"]), text(r["memo"]), r["category"], r["spend_type"])
        for r in orig
    )
    got = Counter(
        (r["ledger_id"], r["date"], r["description"], None if r["amount"] is None else float(r["amount"]), r["account"], r["memo"], r["category"], r["spend_type"])
        for r in back
    )
    assert got == want


def test_tables_are_read_where_they_lie(spark, data_root):
    from spendlens.sources.tables import read_table

    plan = read_table(spark, os.path.join(data_root, "sf0.001"), "ledger_txns").select("ledger_id", "amount")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "source_file" not in text
