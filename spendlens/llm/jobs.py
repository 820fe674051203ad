"""The operators applied to a folder of tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import language, lines, near_duplicates, packing, quality, quality_model, sharding, token_files, tokens
from spendlens.llm.storage import ship_package, stored
from spendlens.session import sub_dir
from spendlens.sources.tables import table_path

SHARDS = 16
# Texts that score at least this much count as good.
GOOD_SCORE = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    counts = stored(quality.measured(docs), "measures")
    return quality.apply_rules(counts, quality.thresholds(stored(quality.sketches(counts), "sketches")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return judge_quality(documents(spark, data_dir))


def held_out() -> Column:
    """A quarter of the documents, chosen by a checksum of doc_id, whose labels
    are kept from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    described = stored(quality_model.features(documents(spark, data_dir)), "features")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    scores = quality_model.scored(described, quality_model.fit(described, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = documents(spark, data_dir)
    found = language.identify(docs, language.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every text's token ids, of the characters where tokens
    begin and of the bytes decoded from the ids."""
    definition = tokens.tokenizer_definition(tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = tokens.encode_texts(documents(spark, data_dir).select("doc_id", "text"), definition, starts=True).drop("text")
    decoded = tokens.decode_ids(encoded, definition)
    return decoded.select(
        "doc_id",
        tokens.n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("starts", 256).alias("starts_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard were there one more."""
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = stored(sharding.place(rows, SHARDS), "shards")
    return sharding.with_slots(placed, ["doc_id", "size", "text_crc32"])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens."""
    definition = tokens.tokenizer_definition(tokenizer_path("byte_bpe_50k.json"))
    return packing.pack_documents(documents(spark, data_dir), definition)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = sub_dir(spark, "llm", f"token-files-{uuid4().hex}")
    definition = tokens.tokenizer_definition(tokenizer_path("byte_bpe_50k.json"))
    token_files.write_token_files(documents(spark, data_dir), path, definition)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return lines.without_repeated_lines(docs).withColumn("n_removed", F.size("removed_lines"))
