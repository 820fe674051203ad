"""Merchant classification: rule order, lookahead and a brute-force check."""

from __future__ import annotations

import os
import re

from spendlens.operators import classify
from spendlens.sources.tables import read_table

# Made-up rules and statement lines: a lookahead rule shadows a later one.
RULES = [(1, r"ACME(?! FUEL)", "Groceries", "Necessary"), (2, r"ACME FUEL", "Gas", "Necessary"), (3, r"ACME\.COM", "Shopping", "Avoidable")]


def test_first_match_semantics(spark):
    rules = spark.createDataFrame(RULES, "priority int, pattern string, category string, spend_type string")
    lines = spark.createDataFrame(
        [(1, "d", "pos acme 12", 1.0, "a", None), (1, "d", "ACME FUEL 7", 2.0, "a", None), (1, "d", "ACME.COM", 3.0, "a", None),
         (1, "d", "other", 4.0, "a", None), (1, "d", None, None, "a", None)],
        "ledger_id bigint, date string, description string, amount double, account string, memo string",
    )
    out = classify.categorize_merchants(lines, rules).select("description", "category", "spend_type").collect()
    assert [(r[1], r[2]) for r in out] == [
        ("Groceries", "Necessary"), ("Gas", "Necessary"), ("Groceries", "Necessary"),
        ("Unclassified", "Uncategorized"), ("Unclassified", "Uncategorized"),
    ]
    hits = {r["priority"]: r["hits"] for r in classify.rule_hits(lines, rules).collect()}
    assert hits == {1: 2, 2: 1, 3: 0, None: 2}
    breakdown = {(r[0], r[1]): (r[2], r[3]) for r in classify.classification_breakdown(classify.categorize_merchants(lines, rules)).collect()}
    assert breakdown[("Unclassified", "Uncategorized")] == (4.0, 1)


def _brute_force(description, rules):
    """Python's re with IGNORECASE, rule by rule."""
    if description is None:
        return ("Unclassified", "Uncategorized")
    for _, pattern, category, spend_type in rules:
        if re.search(pattern, description, re.IGNORECASE):
            return (category, spend_type)
    return ("Unclassified", "Uncategorized")


def test_matches_python_regex_on_statements(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        rules_df = read_table(spark, d, "merchant_rules")
        rules = sorted(tuple(r) for r in rules_df.collect())
        lines = classify.union_statements(read_table(spark, d, "card_stmt_north"), read_table(spark, d, "card_stmt_coast"))
        out = classify.categorize_merchants(lines, rules_df).select("description", "category", "spend_type").collect()
        assert len(out) == lines.count()
        for r in out:
            assert (r["category"], r["spend_type"]) == _brute_force(r["description"], rules), r["description"]
        hits = classify.rule_hits(lines, rules_df).collect()
        assert sum(h["hits"] for h in hits) == len(out)


def test_union_keeps_every_line(spark, data_root):
    d = os.path.join(data_root, "odd")
    north, coast = read_table(spark, d, "card_stmt_north"), read_table(spark, d, "card_stmt_coast")
    both = classify.union_statements(north, coast)
    assert both.columns == ["ledger_id", "date", "description", "amount", "account", "memo"]
    assert both.count() == north.count() + coast.count()


def test_rule_coverage_matches_unclassified_rows(spark, data_root):
    from pyspark.sql import functions as F

    d = os.path.join(data_root, "odd")
    rules = read_table(spark, d, "merchant_rules")
    lines = classify.union_statements(read_table(spark, d, "card_stmt_north"), read_table(spark, d, "card_stmt_coast"))
    cat = classify.categorize_merchants(lines, rules)
    cov = {r["ledger_id"]: r for r in classify.rule_coverage(cat).collect()}
    per_ledger = {r["ledger_id"]: r["count"] for r in classify.unclassified_rows(cat).groupBy("ledger_id").count().collect()}
    totals = {r["ledger_id"]: r["count"] for r in lines.groupBy("ledger_id").count().collect()}
    assert set(cov) == set(totals)
    for ledger_id, row in cov.items():
        assert row["lines"] == totals[ledger_id]
        assert row["unclassified_lines"] == per_ledger.get(ledger_id, 0)
        assert 0 <= row["unclassified_share"] <= 100
    assert F is not None
