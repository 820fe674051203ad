"""The spending report: every report section in one run, plus text briefs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import anomalies, monthly, summaries
from spendlens.operators import report as report_ops
from spendlens.plans import forecasting
from spendlens.plans.ledger import enriched_transactions, history, ledger_scorecard


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_next_month(spark, data_dir)


def report_sections(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> dict[str, DataFrame]:
    """The six report sections as named tables, from one cleaning pass and
    one monthly history (both persisted) and one forest fit: where the money
    goes, the inefficiency score, monthly extremes with trend and
    month-over-month change, anomalies, the top avoidable transactions and
    next month's forecast."""
    enriched = enriched_transactions(spark, data_dir)
    hist = history(spark, data_dir)
    trends = (
        monthly.monthly_extremes(hist)
        .join(monthly.spending_trend(hist), "ledger_id", "left")
        .join(monthly.month_over_month(hist), "ledger_id", "left")
    )
    return {
        "category_summary": summaries.category_summary(enriched),
        "inefficiency_score": summaries.inefficiency_score(enriched),
        "monthly_trends": trends,
        "anomalies": anomalies.transaction_anomalies(enriched, threshold),
        "top_avoidable": summaries.top_avoidable(enriched),
        "forecast": _forecast(spark, data_dir),
    }


def spending_report(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """One summary row per ledger drawing on every report section: the
    scorecard, its largest category, its largest avoidable transaction and
    next month's forecast range."""
    enriched = enriched_transactions(spark, data_dir)
    card = ledger_scorecard(spark, data_dir, threshold)
    tops = report_ops.largest_category(summaries.category_summary(enriched))
    biggest_avoidable = summaries.top_avoidable(enriched, 1).select(
        "ledger_id", F.col("amount").cast("double").alias("top_avoidable_amount")
    )
    fc = _forecast(spark, data_dir)
    out = card.join(tops, "ledger_id", "left").join(biggest_avoidable, "ledger_id", "left").join(fc, "ledger_id", "left")
    return out.select(
        "ledger_id",
        "total_spend",
        "inefficiency_pct",
        "verdict",
        "top_category",
        "highest_month",
        "lowest_month",
        "recent_trend",
        "mom_change_pct",
        "anomaly_count",
        "top_avoidable_amount",
        "forecast_month",
        "predicted",
        "low",
        "high",
    )


def insight_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short text brief per ledger from its category summary, score and
    forecast."""
    enriched = enriched_transactions(spark, data_dir)
    return report_ops.insight_brief(
        summaries.category_summary(enriched), summaries.inefficiency_score(enriched), _forecast(spark, data_dir)
    )

