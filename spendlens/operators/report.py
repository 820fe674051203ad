"""Per-ledger report sections and a short text brief."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _money(c) -> F.Column:
    return F.format_string("$%,.2f", c)


def _share(c) -> F.Column:
    """A percentage; a ledger whose total is 0 has none."""
    return F.when(c.isNull(), "n/a").otherwise(F.format_string("%.2f%%", c))


def largest_category(category_summary: DataFrame) -> DataFrame:
    """Each ledger's category with the highest spend over all spend types."""
    totals = category_summary.groupBy("ledger_id", "category").agg(F.sum("total_spend").alias("_total"))
    first = F.min_by("category", F.struct(-F.col("_total"), F.col("category")))
    return totals.groupBy("ledger_id").agg(first.alias("top_category"))


def all_categories(category_summary: DataFrame) -> DataFrame:
    """Each ledger's (category, spend type) rows as one array, largest first."""
    w = Window.partitionBy("ledger_id").orderBy(F.col("total_spend").desc(), "category", "spend_type")
    top = category_summary.withColumn("_rank", F.row_number().over(w))
    gathered = top.groupBy("ledger_id").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "category", "spend_type", "total_spend", "pct_of_total"))).alias("top")
    )
    return gathered


def insight_brief(category_summary: DataFrame, score: DataFrame, forecast: DataFrame) -> DataFrame:
    """One plain-text brief per ledger: total, necessary and avoidable spend
    with the verdict, every category with its share, and next month's
    forecast range.  Built with SQL string functions on per-ledger rows."""
    tops = all_categories(category_summary)
    line = F.transform(
        F.col("top"),
        lambda r: F.format_string("%s (%s) %s, %s", r["category"], r["spend_type"], _money(r["total_spend"]), _share(r["pct_of_total"])),
    )
    joined = score.join(tops, "ledger_id", "left").join(forecast, "ledger_id", "left")
    head = F.format_string(
        "Total spend %s, of which %s necessary and %s avoidable (%s%%, %s).",
        _money("total_spend"),
        _money("necessary_spend"),
        _money("avoidable_spend"),
        F.coalesce(F.format_number("inefficiency_pct", 2), F.lit("n/a")),
        F.coalesce(F.col("verdict"), F.lit("no verdict")),
    )
    cats = F.concat(F.lit(" Categories: "), F.array_join(line, "; "), F.lit("."))
    fc = F.format_string(
        " Forecast for %s: %s (range %s to %s).",
        F.date_format("forecast_month", "yyyy-MM"),
        _money("predicted"),
        _money("low"),
        _money("high"),
    )
    brief = F.concat(
        head,
        F.when(F.col("top").isNotNull(), cats).otherwise(F.lit("")),
        F.when(F.col("predicted").isNotNull(), fc).otherwise(F.lit(" Not enough months for a forecast.")),
    )
    return joined.select("ledger_id", brief.alias("brief"))
