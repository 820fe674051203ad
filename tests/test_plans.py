"""Physical plans stay in the JVM and keep windows off raw transactions."""

from __future__ import annotations

import os

import pytest

from spendlens.functions.dates import date_feature_columns
from spendlens.plans import forecasting, ledger, statements

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LEDGER_JOBS = [
    n
    for n in """csv_scan parse_dates parse_amounts normalize_text drop_invalid_rows drop_exact_duplicates load_and_clean
    cleaning_audit invalid_rows duplicate_review null_counts backfill_spend_type date_features enrich_transactions
    filter_category filter_amount flag_large savings_opportunities category_stats category_summary
    category_summary_pooled spend_type_summary weekend_summary inefficiency_score inefficiency_score_pooled
    describe_amounts describe_amounts_approx largest_transaction top_transactions avoidable_transactions top_avoidable
    transaction_anomalies monthly_features drop_partial_month outlier_months_std outlier_months_median lag_features
    rolling_spend next_month_target monthly_history monthly_extremes spending_trend month_over_month
    ledger_scorecard""".split()
]
JOBS = [(ledger, n) for n in LEDGER_JOBS] + [
    (statements, n) for n in ("union_statements", "categorize_merchants", "classification_breakdown", "rule_hits")
] + [(forecasting, n) for n in ("feature_matrix", "chronological_split", "correlation_matrix", "collinear_pairs")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_python_operators(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_transaction_windows_are_partitioned(spark, data_root):
    """Windows that read enriched transactions are partitioned by ledger; only
    windows over aggregated rows (months, categories) may be global."""
    d = os.path.join(data_root, "sf0.001")
    for name in ("top_transactions", "largest_transaction", "top_avoidable", "transaction_anomalies", "describe_amounts"):
        plan = getattr(ledger, name)(spark, d)._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.split("\n"):
            if "windowspecdefinition(" in line:
                assert "windowspecdefinition(ledger_id" in line or "windowspecdefinition(_all" in line, line


def test_month_and_day_names_are_looked_up_not_formatted(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2024-12-25', DATE'2026-01-07')) AS date")
    named = days.select("date", *[c.alias(n) for n, c in date_feature_columns().items()])
    assert "date_format" not in named._jdf.queryExecution().executedPlan().toString()
    for row in named.collect():
        assert (row["month_name"], row["day_name"]) == (f"{row['date']:%B}", f"{row['date']:%A}")
