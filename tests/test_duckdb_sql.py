"""Every job with a DuckDB SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import duckdb
import pytest

from spendlens.plans import duckdb_sql, forecasting, insights, ledger, statements
from tests.conftest import assert_same_rows

TABLES = ("ledger_txns", "card_stmt_north", "card_stmt_coast", "merchant_rules", "ledgers")
JOBS = {
    **{
        n: getattr(ledger, n)
        for n in """csv_scan parse_dates parse_amounts normalize_text drop_invalid_rows drop_exact_duplicates
        load_and_clean cleaning_audit invalid_rows duplicate_review null_counts backfill_spend_type date_features
        enrich_transactions filter_category filter_amount flag_large savings_opportunities category_stats
        category_summary category_summary_pooled spend_type_summary weekend_summary inefficiency_score
        inefficiency_score_pooled describe_amounts largest_transaction top_transactions avoidable_transactions
        top_avoidable transaction_anomalies monthly_features drop_partial_month outlier_months_std
        outlier_months_median lag_features rolling_spend next_month_target monthly_history monthly_extremes
        spending_trend month_over_month ledger_scorecard merge_statement_batches monthly_restatements
        merged_monthly_features""".split()
    },
    **{
        n: getattr(forecasting, n)
        for n in "feature_matrix chronological_split chronological_split_shared_cutoff correlation_matrix collinear_pairs".split()
    },
    **{n: getattr(insights, n) for n in "recurring_charges explain_month_change peer_comparison".split()},
    "union_statements": statements.union_statements,
}
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql(spark, data_root, duck, folder, name):
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    expected = duck[folder].sql(sql).fetchall()
    df = JOBS[name](spark, os.path.join(data_root, folder))
    assert_same_rows(df.collect(), expected)
