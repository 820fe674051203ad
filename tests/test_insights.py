"""Regular charges, refunds, month changes, peers and suggested categories.

All transactions here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from spendlens.functions.text import merchant_name, single_spaced
from spendlens.operators import comparison, enrich, recurring, refunds, suggest
from spendlens.plans import insights

D = datetime.date
TXN = "ledger_id long, date date, description string, amount decimal(18,2), category string, spend_type string, account string"


def _lines(spark, rows):
    """Enriched rows from (ledger, date, description, amount, category)."""
    full = [(i, d, text, Decimal(a), c, None, None) for i, d, text, a, c in rows]
    return enrich.enrich_transactions(spark.createDataFrame(full, TXN), persist=False)


def test_merchant_names_end_before_numbers_and_memos(spark):
    names = {
        "Strmflix 800-555-0199": "STRMFLIX",
        " Shop \t Mart  #12 Town": "SHOP MART",
        "7Eleven Store": "7ELEVEN STORE",
        "MEMO pad memo long text": "MEMO PAD",
        "Memory Lane MEMO": "MEMORY LANE",
        "A MEMOIR B2 C": "A MEMOIR",
        " \t": None,
        "": None,
        None: None,
        "word " * 50_000 + "#": " ".join(["WORD"] * 50_000),
    }
    rows = spark.createDataFrame([(k,) for k in names], "text string").select("text", merchant_name("text")).collect()
    assert {r[0]: r[1] for r in rows} == names


def test_series_break_at_gaps_double_charges_and_jumps(spark):
    def charges(merchant, amounts):
        return [(1, D(2025, month, 3), f"{merchant} #{month}", a, "Fun") for month, a in amounts]

    rows = charges("EXACT", [(1, "10"), (2, "12"), (3, "9.60")]) + charges("JUMP", [(1, "10"), (2, "12.01"), (3, "12"), (4, "12")])
    rows += charges("GAP", [(1, "5"), (2, "5"), (4, "5"), (5, "5")]) + charges("TWICE", [(1, "5"), (2, "5"), (2, "6"), (3, "5")])
    found = recurring.recurring_charges(_lines(spark, rows)).collect()
    assert sorted((r["merchant"], r["first_month"].month, r["months"], r["first_amount"], r["last_amount"], r["total_spend"]) for r in found) == [
        ("EXACT", 1, 3, Decimal("10.00"), Decimal("9.60"), 31.6),
        ("JUMP", 2, 3, Decimal("12.01"), Decimal("12.00"), 36.01),
    ]


def test_merchant_names_are_worked_out_once_for_each_line(spark):
    found = recurring.recurring_charges(_lines(spark, [(1, D(2025, 1, 3), "SHOP #1", "5", "Fun")]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("(MEMO(?=") == 1


def test_single_spacing_of_any_white_space(spark):
    texts = ["a b", "a  b", "a\tb", "a \xa0b", "a\u3000 b", "a\u2003\u2003b c", " a\n\n\nb "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(single_spaced("text")).collect()
    assert [r[0] for r in rows] == [" ".join(t.split()) for t in texts]


def _refunds_one_by_one(rows):
    """Refunds matched in plain Python, one after the other."""
    bought = [[i, m, d, a, a] for i, d, m, a in rows if a > 0]
    out = []
    for i, d, m, a in sorted((r for r in rows if r[3] < 0), key=lambda r: (r[1], r[3])):
        fits = [p for p in bought if p[:2] == [i, m] and m and p[2] <= d and p[4] >= -a]
        best = min(fits, key=lambda p: (-p[2].toordinal(), p[4], p[3]), default=None)
        if best:
            best[4] += a
        out.append((i, m, d, -a, best and best[2], best and best[3]))
    return Counter(out)


@pytest.mark.parametrize("block_lines", [3, 40, refunds.BLOCK_LINES])
def test_refunds_match_one_by_one_in_blocks_of_any_size(spark, scratch, block_lines):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        amount = Decimal(rng.choice([5, 8, 10, 10, 20, 35, -3, -5, -5, -10, -30, -90]))
        rows.append((rng.choice([1, 1, 1, 2]), D(2025, 1, 1) + datetime.timedelta(rng.randrange(90)), rng.choice(["A", "A", "B", None]), amount))
    rows.append((3, D(2025, 1, 1), "ONLY REFUND", Decimal(-1)))
    lines = spark.createDataFrame(rows, "ledger_id long, date date, description string, amount decimal(18,2)")
    matched = refunds.match_refunds(lines, os.path.join(scratch, "turns"), block_lines)
    assert Counter(map(tuple, matched.collect())) == _refunds_one_by_one(rows)
    moved = refunds.monthly_spend_after_refunds(lines, matched).collect()
    assert sum(r["total_spend"] for r in moved) == float(sum(r[3] for r in rows))


def test_many_merchants_are_matched_in_one_call():
    rows = [(1, "A", 0, 1, 500), (1, "A", 0, 2, -300), (1, "B", 0, 2, -500), (2, "A", 0, 3, -100), (2, "A", 1, 3, 100)]
    lines = pd.DataFrame(rows, columns=["ledger_id", "merchant", "block", "day", "cents"])
    lines = lines.assign(left=lines["cents"].clip(lower=0), bought_on=0, bought_for=0, part=0)
    found = refunds._matcher()(lines)
    assert found[found["cents"] < 0].sort_index()[["bought_on", "bought_for"]].values.tolist() == [[1, 500], [0, 0], [0, 0]]


def test_refunds_of_an_empty_table(spark, scratch):
    lines = spark.createDataFrame([], "ledger_id long, date date, description string, amount decimal(18,2)")
    assert refunds.match_refunds(lines, os.path.join(scratch, "turns")).count() == 0


def test_month_change_splits_into_count_and_price(spark):
    rows = [(1, D(2025, 1, d), f"a{d}", a, "Gas") for d, a in ((1, "10.01"), (2, "20.00"))]
    rows += [(1, D(2025, 2, d), f"b{d}", "15", "Gas") for d in (1, 2, 3)] + [(1, D(2025, 2, 4), "c", "7", "Fun"), (2, D(2025, 2, 4), "c", "7", "Fun")]
    found = comparison.explain_month_change(_lines(spark, rows)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("Fun", 0.0, 7.0, 7.0, 7.0, 0.0), ("Gas", 30.01, 45.0, 14.99, 15.0, -0.01)]


def test_peers_count_ledgers_without_the_category(spark):
    rows = [(1, D(2025, 1, 1), "a", "75", "Gas"), (1, D(2025, 1, 1), "b", "25", "Fun"), (2, D(2025, 1, 1), "a", "5", "Gas")]
    rows += [(3, D(2025, 1, 1), "a", "-5", "Pets"), (4, D(2025, 1, 1), "a", "5", "Fun")]
    ledgers = spark.createDataFrame([(1, "joint"), (2, "joint"), (3, "joint"), (4, "retired"), (5, "joint")], "ledger_id long, kind string")
    found = comparison.peer_comparison(_lines(spark, rows), ledgers).collect()
    assert sorted(map(tuple, found)) == [
        (1, "joint", "Fun", 25.0, 2, 12.5, 1),
        (1, "joint", "Gas", 75.0, 2, 87.5, 0),
        (2, "joint", "Fun", 0.0, 2, 12.5, 0),
        (2, "joint", "Gas", 100.0, 2, 87.5, 1),
        (4, "retired", "Fun", 100.0, 1, 100.0, 0),
    ]


def test_suggestions_follow_known_descriptions_and_words(spark):
    seen = [("Corner Cafe", "Dining")] * 3 + [("corner cafe ", "Gas"), ("Fuel Stop North", "Gas"), ("Fuel Stop South", "Gas"), (" ", "Gas"), ("x", "")]
    counts = suggest.description_counts(spark.createDataFrame(seen, "description string, category string"))
    asked = ["CORNER CAFE", "pos  corner cafe", "Fuel Stop West", "never seen", None, "  ", "CORNER CAFE"]
    lines = spark.createDataFrame([(t,) for t in asked], "description string")
    found = suggest.suggest_categories(lines, counts).collect()
    assert Counter(r["description"] for r in found) == Counter(asked)
    by_text = {r["description"]: r for r in found}
    assert tuple(by_text["CORNER CAFE"])[1:] == tuple(by_text["pos  corner cafe"])[1:] == ("Dining", 0.75)
    assert by_text["Fuel Stop West"]["suggested_category"] == "Gas"
    assert by_text["never seen"]["suggested_category"] and 0 <= by_text["never seen"]["confidence"] <= 1
    assert tuple(by_text[None])[1:] == tuple(by_text["  "])[1:] == (None, None)
    assert suggest.suggest_categories(lines, counts.limit(0)).where("suggested_category is not null").count() == 0


def test_suggestion_job_reports_its_accuracy(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    first = insights.suggest_categories(spark, os.path.join(data_root, "sf0.01"), out)
    assert first.where("description is not null and trim(description) != '' and suggested_category is null").count() == 0
    total = spark.read.parquet(f"{out}/accuracy").selectExpr("sum(correct) / sum(lines)").first()[0]
    assert total > 0.7
