"""Transaction-ledger jobs: cleaning, enrichment, summaries, months, anomalies."""

from __future__ import annotations

import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import __version__
from spendlens.operators import anomalies, cleaning, coverage, enrich, features, monthly, summaries
from spendlens.session import store_dir, sub_dir
from spendlens.sources.tables import input_state, read_table, table_path
from spendlens.sources.versions import address_tag, current_version, new_version, record_version
from spendlens.streaming import merge


# ------------------------------------------------------------ shared inputs


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ledger_txns as stored, read with its explicit all-text schema."""
    return read_table(spark, data_dir, "ledger_txns")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger table: the one that the cleaning job wrote for the
    export files as they are now, or else cleaned on the way."""
    written = current_version(spark, store_dir(spark, "cleaning", address_tag(spark, data_dir)), _state(spark, data_dir))
    if written:
        return cleaning.cleaned_tables(spark, written)["clean"]
    return cleaning.load_and_clean(raw_transactions(spark, data_dir))


def _state(spark: SparkSession, data_dir: str) -> str:
    """The state of the export files and of the code that reads them."""
    return f"{__version__} {input_state(spark, table_path(data_dir, 'ledger_txns'))}"


# Folders of enriched tables, by application and state of their input.
_ENRICHED: dict[tuple[str, str], str] = {}


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with date features and spend types.

    They are written as a table once for each state of the export files, and
    read by every job after that, also in later applications.
    """
    state = _state(spark, data_dir)
    key = (spark.sparkContext.applicationId, state)
    if key not in _ENRICHED:
        base = store_dir(spark, "enriched", address_tag(spark, data_dir))
        path = current_version(spark, base, state)
        if path is None:
            path = new_version(base)
            enrich.enrich_transactions(clean_transactions(spark, data_dir), persist=False).write.parquet(f"{path}/lines")
            record_version(spark, path, state)
        _ENRICHED[key] = f"{path}/lines"
    return spark.read.parquet(_ENRICHED[key])


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted monthly history of every ledger."""
    return monthly.monthly_history(enriched_transactions(spark, data_dir))


def _retained(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = monthly.monthly_features(enriched_transactions(spark, data_dir))
    return monthly.drop_partial_month(feats)


# ---------------------------------------------------------------- cleaning


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows with null tokens turned into nulls, text untouched."""
    return cleaning.scan_nulls(raw_transactions(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_dates(csv_scan(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_amounts(csv_scan(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(csv_scan(spark, data_dir))


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_invalid_rows(cleaning.prepare_lines(raw_transactions(spark, data_dir)))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact copies (all nine stored columns) removed."""
    return cleaning.drop_exact_duplicates(raw_transactions(spark, data_dir))


def load_and_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the cleaning job (a new version of the clean table, the quarantine
    table and the audit) and return the clean ledger table."""
    out = output_dir or store_dir(spark, "cleaning", address_tag(spark, data_dir))
    return cleaning.run_cleaning(raw_transactions(spark, data_dir), out, _state(spark, data_dir))["clean"]


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(raw_transactions(spark, data_dir))


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.invalid_rows(raw_transactions(spark, data_dir))


def recover_rejected_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines won back from quarantine and those that stay in it
    under ``output_dir``; return the lines won back."""
    out = output_dir or sub_dir(spark, "recovered", uuid4().hex)
    raw = raw_transactions(spark, data_dir)
    cleaning.recover_rejected_rows(raw).write.parquet(f"{out}/recovered")
    cleaning.still_rejected(raw).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/recovered")


def export_gaps(
    spark: SparkSession,
    data_dir: str,
    first_month: datetime.date = datetime.date(2024, 1, 1),
    last_month: datetime.date = datetime.date(2026, 5, 1),
) -> DataFrame:
    """Runs of months without transactions of accounts that were open."""
    lines = enriched_transactions(spark, data_dir)
    return coverage.export_gaps(read_table(spark, data_dir, "ledgers"), lines, first_month, last_month)


def duplicate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_review(raw_transactions(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_counts(clean_transactions(spark, data_dir))


# -------------------------------------------------------------- enrichment


def backfill_spend_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.backfill_spend_type(clean_transactions(spark, data_dir))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.date_features(clean_transactions(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_transactions(spark, data_dir)


# ----------------------------------------------------------------- filters


def filter_category(spark: SparkSession, data_dir: str, category: str = "Groceries") -> DataFrame:
    return summaries.filter_category(enriched_transactions(spark, data_dir), category)


def filter_amount(spark: SparkSession, data_dir: str, threshold: str = "100.00") -> DataFrame:
    return summaries.filter_amount(enriched_transactions(spark, data_dir), threshold)


def flag_large(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.flag_large(enriched_transactions(spark, data_dir))


def savings_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.savings_opportunities(enriched_transactions(spark, data_dir))


# --------------------------------------------------------------- summaries


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_stats(enriched_transactions(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_summary(enriched_transactions(spark, data_dir))


def category_summary_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_summary(enriched_transactions(spark, data_dir), by=())


def spend_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.spend_type_summary(enriched_transactions(spark, data_dir))


def weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekend_summary(enriched_transactions(spark, data_dir))


def inefficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.inefficiency_score(enriched_transactions(spark, data_dir))


def inefficiency_score_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.inefficiency_score(enriched_transactions(spark, data_dir), by=(), fail_on_nonpositive=True)


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.describe_amounts(enriched_transactions(spark, data_dir))


def describe_amounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.describe_amounts(enriched_transactions(spark, data_dir), approx=True)


def largest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.largest_transaction(enriched_transactions(spark, data_dir))


def top_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return summaries.top_transactions(enriched_transactions(spark, data_dir), n)


def avoidable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.avoidable_transactions(enriched_transactions(spark, data_dir))


def top_avoidable(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return summaries.top_avoidable(enriched_transactions(spark, data_dir), n)


def transaction_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    return anomalies.transaction_anomalies(enriched_transactions(spark, data_dir), threshold)


# ------------------------------------------------------------------ months


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_features(enriched_transactions(spark, data_dir))


def drop_partial_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _retained(spark, data_dir)


def outlier_months_std(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _retained(spark, data_dir)
    return r.select("ledger_id", "year_month", "total_spend", monthly.outlier_months_std(r).alias("is_outlier_month_std"))


def outlier_months_median(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _retained(spark, data_dir)
    return r.select("ledger_id", "year_month", "total_spend", monthly.outlier_months_median(r).alias("is_outlier_month"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.lag_features(_retained(spark, data_dir)).select(
        "ledger_id", "year_month", "lag_total_spend", "lag_avg_transaction", "lag_num_transactions"
    )


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.rolling_spend(_retained(spark, data_dir)).select("ledger_id", "year_month", "rolling_3m_spend")


def next_month_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.next_month_target(_retained(spark, data_dir)).select("ledger_id", "year_month", "next_month_spend")


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir)


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_extremes(history(spark, data_dir))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.spending_trend(history(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.month_over_month(history(spark, data_dir))


def ledger_scorecard(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """One row per ledger: inefficiency score and verdict, highest and lowest
    month, recent trend, month-over-month change and anomaly count.

    Each part is a per-ledger table; they are joined on ledger_id, small
    enough for adaptive execution to broadcast at this size and shuffled
    on the ledger key otherwise.
    """
    enriched = enriched_transactions(spark, data_dir)
    hist = history(spark, data_dir)
    score = summaries.inefficiency_score(enriched)
    extremes = monthly.monthly_extremes(hist).select("ledger_id", "highest_month", "highest_spend", "lowest_month", "lowest_spend")
    trend = monthly.spending_trend(hist)
    mom = monthly.month_over_month(hist)
    counts = (
        anomalies.z_scores(enriched)
        .where(F.col("z_score") > F.lit(threshold))
        .groupBy("ledger_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )
    out = (
        score.join(extremes, "ledger_id", "left")
        .join(trend, "ledger_id", "left")
        .join(mom, "ledger_id", "left")
        .join(counts, "ledger_id", "left")
    )
    return out.select(
        "ledger_id",
        "total_spend",
        "necessary_spend",
        "avoidable_spend",
        "inefficiency_pct",
        "verdict",
        "highest_month",
        "highest_spend",
        "lowest_month",
        "lowest_spend",
        "recent_trend",
        "mom_change_pct",
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
    )


def merge_statement_batches(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the new and changed load months of ledger_txns into a persistent
    clean ledger table, inserting only unseen lines; returns the table
    afterwards."""
    base = _merged(spark, data_dir, target_dir)
    return merge.read_ledger_table(spark, f"{base}/table")


def _merged(spark: SparkSession, data_dir: str, target_dir: str | None) -> str:
    """The folder of the merged table, after a merge of what is new."""
    base = target_dir or store_dir(spark, "merged", __version__, address_tag(spark, data_dir))
    merge.merge_statement_batches(raw_transactions(spark, data_dir), f"{base}/table", f"{base}/quarantine")
    return base


def monthly_restatements(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """How each load of exports changed the months reported before it."""
    return merge.monthly_restatements(spark, f"{_merged(spark, data_dir, target_dir)}/table")


def merged_monthly_features(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Monthly features from the totals that merges keep; a new load reads and
    adds to the months it touches only."""
    return merge.merged_monthly_features(spark, f"{_merged(spark, data_dir, target_dir)}/table")


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with a sparse vector for their category and weekday."""
    lines = enriched_transactions(spark, data_dir)
    return features.one_hot_vectors(lines, features.one_hot_vocabulary(lines))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with 0/1 columns per observed category and weekday."""
    return features.one_hot_encode(enriched_transactions(spark, data_dir))
