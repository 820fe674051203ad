"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as a table in the shared working folder.  Null and empty
texts fail the quality rules.  Empty tables stay empty, and columns besides
those of ``documents`` are kept, whatever their names, up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import jobs, language, lines, near_duplicates, packing, tokens
from spendlens.llm.storage import free_name, join_measured, stored

# A document whose most likely language is less probable than this is
# rejected, like one without a letter.
MIN_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    gone = jobs.judge_quality(docs).where(~F.col("kept")).select("doc_id").distinct()
    return join_measured(docs, stored(gone, "poor"), ["doc_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages; all of them where
    no document has a label."""
    jobs.ship_package(spark)
    network = language.fit(docs)
    if network is None:
        return docs
    found = language.identify(docs, network)
    unknown = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return join_measured(docs, stored(found.where(unknown).select("doc_id").distinct(), "unknown"), ["doc_id"], "left_anti")


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those with no line left go."""
    listed = free_name(docs, "removed_lines")
    cleaned = lines.without_repeated_lines(docs, listed)
    emptied = (F.size(listed) > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = F.when(F.size(listed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", changed).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.kept_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_definition(jobs.tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
