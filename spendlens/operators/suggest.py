"""Suggested categories for lines that no merchant rule matches."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import single_spaced, strip_ws

# Words that card issuers put before the merchant.
ISSUER_PREFIX = r"^(POS|RECURRING)\s+"
# One description in this many is held out to measure accuracy.
HELD_OUT = 5


def _key(c: Column | str) -> Column:
    return F.nullif(F.upper(strip_ws(c)), F.lit(""))


def _plain(key: str) -> Column:
    return F.regexp_replace(key, ISSUER_PREFIX, "")


def _with_words(keys: DataFrame) -> DataFrame:
    return keys.withColumn("_words", F.array_distinct(F.split(single_spaced(_plain("_key")), " ")))


def description_counts(labelled: DataFrame) -> DataFrame:
    """How often each description has each category."""
    usable = _key("description").isNotNull() & (strip_ws("category") != "")
    return labelled.where(usable).groupBy(_key("description").alias("_key"), "category").agg(F.count(F.lit(1)).alias("_n"))


def fit_words(counts: DataFrame) -> PipelineModel:
    """A naive Bayes model of the words in each category's descriptions."""
    stages = [
        StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=2**16, binary=True),
        NaiveBayes(labelCol="_label", featuresCol="_features", weightCol="_n", probabilityCol="_odds", predictionCol="_predicted"),
    ]
    return Pipeline(stages=stages).fit(_with_words(counts))


def _predict(model: PipelineModel, keys: DataFrame) -> DataFrame:
    """``keys`` with the likeliest category by words and its probability."""
    names = F.array(*[F.lit(name) for name in model.stages[0].labels])
    scored = PipelineModel(model.stages[1:]).transform(_with_words(keys))
    return scored.select(
        *keys.columns,
        F.element_at(names, F.col("_predicted").cast("int") + 1).alias("_by_words"),
        F.least(F.lit(1.0), F.array_max(vector_to_array("_odds"))).alias("_odds"),
    )


def suggest_categories(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``lines`` with a suggested category and the confidence in it.

    A description seen before gets its commonest category, also where only the
    issuer's opening word differs; any other gets the likeliest by its words.
    Lines without a description, and all lines if ``counts`` is empty, get
    nulls.  Each different description is judged once.
    """
    if counts.isEmpty():
        return lines.withColumns({"suggested_category": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    commonest = F.min(F.struct((-F.col("_n")).alias("n"), "category"))
    known = counts.groupBy("_key").agg(commonest.alias("_top"), F.sum("_n").alias("_all")).select(
        "_key", F.struct(F.col("_top.category").alias("category"), (-F.col("_top.n") / F.col("_all")).alias("share")).alias("_known")
    )
    keys = lines.select(_key("description").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    plain = known.select(F.col("_key").alias("_plain"), F.col("_known").alias("_known_plain"))
    judged = (
        _predict(fit_words(counts), keys)
        .withColumn("_plain", _plain("_key"))
        .join(known, "_key", "left")
        .join(plain, "_plain", "left")
        .withColumn("_seen", F.coalesce("_known", "_known_plain"))
        .select(
            "_key",
            F.coalesce("_seen.category", "_by_words").alias("suggested_category"),
            F.coalesce("_seen.share", "_odds").alias("confidence"),
        )
    )
    return lines.withColumn("_key", _key("description")).join(judged, "_key", "left").select(*lines.columns, "suggested_category", "confidence")


def held_out_accuracy(counts: DataFrame) -> DataFrame:
    """Per category, the lines whose descriptions were kept from the model and
    how many of them it gets right by their words alone."""
    held = F.crc32("_key") % HELD_OUT == 0
    learned, asked = counts.where(~held), counts.where(held)
    if learned.isEmpty():
        return counts.sparkSession.createDataFrame([], "category string, lines long, correct long, accuracy double")
    right = F.sum(F.when(F.col("_by_words") == F.col("category"), F.col("_n")).otherwise(0))
    return (
        _predict(fit_words(learned), asked)
        .groupBy("category")
        .agg(F.sum("_n").alias("lines"), right.alias("correct"), (right / F.sum("_n")).alias("accuracy"))
    )
