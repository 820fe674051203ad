"""Enrichment of clean transactions: calendar features and spend types."""

from __future__ import annotations

from itertools import chain

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_feature_columns
from spendlens.functions.text import strip_ws

# Category -> spend type used to fill missing spend types.
SPEND_TYPE_BY_CATEGORY = {
    "Food": "Necessary",
    "Housing": "Necessary",
    "Transportation": "Necessary",
    "Healthcare": "Necessary",
    "Utilities": "Necessary",
    "Entertainment": "Avoidable",
    "Shopping": "Avoidable",
    "Dining Out": "Avoidable",
    "Subscriptions": "Avoidable",
    "Travel": "Avoidable",
}
UNCATEGORIZED = "Uncategorized"


def date_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Append year, month, month_name, day, day_of_week (Monday 0),
    day_name and is_weekend."""
    return df.withColumns(date_feature_columns(date_col))


def backfill_spend_type(df: DataFrame, lookup: dict[str, str] | None = None) -> DataFrame:
    """Fill a missing or blank ``spend_type`` from the category lookup.

    A non-blank value is kept exactly as it is (``avoidable`` stays
    lowercase).  Categories outside the lookup, the empty one included, give
    Uncategorized.  A table without the column gets it.  The lookup is a literal map, evaluated inside the
    generated code with no join.
    """
    lookup = SPEND_TYPE_BY_CATEGORY if lookup is None else lookup
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(lookup.items())])
    st = F.col("spend_type") if "spend_type" in df.columns else F.lit(None).cast("string")
    keep = st.isNotNull() & (strip_ws(st) != "")
    filled = F.coalesce(F.try_element_at(mapping, F.col("category")), F.lit(UNCATEGORIZED))
    return df.withColumn("spend_type", F.when(keep, st).otherwise(filled))


def enrich_transactions(clean: DataFrame, persist: bool = True) -> DataFrame:
    """Clean rows with date features and back-filled spend types.

    This is the input of every summary, monthly, anomaly and forecasting job.
    It is persisted (memory, spilling to disk) so those jobs share one
    cleaning pass; Spark's cache manager also matches later, identical plans
    to the stored data.
    """
    enriched = clean.transform(date_features).transform(backfill_spend_type)
    if persist:
        enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    return enriched
