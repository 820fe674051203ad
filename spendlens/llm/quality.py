"""Quality rules whose cutoffs follow each language and source.

Every document is measured once.  Each measure gets a quantile sketch per
(lang, source), a histogram over fixed buckets, so sketches of different days
or parts merge by adding counts and do not depend on how rows are dealt.  A
document is rejected when a measure lies far above what is usual for its
group, or when it breaks one of two plain rules: too few words, or mostly
repeated phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A group's usual values of a measure end where so wide a stretch above them is
# next to empty.  Documents beyond that stretch are rejected.
STRETCHES = {"symbols_per_word": 0.2, "word_length": 0.8, "dup_line_share": 0.3, "repeat_share": 0.4}
EMPTY_SHARE = 0.002
# Buckets of a sketch in each stretch: limits are exact to a hundredth of it.
BUCKETS = 100
# The limits of a language count as much as so many documents of a group.
LANGUAGE_WEIGHT = 100
TEXTS_AT_ONCE = 256

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_SCHEMA = (
    "doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, "
    "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for at in compress(range(len(windows)), (counts[w] > 1 for w in windows)):
        covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: bytes | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.split()
    visible = text.translate(None, _SPACES)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(visible.decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            rows = [measure(text) for text in part["text"].cast(pa.binary()).to_pylist()]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], part["source"], *columns], ["doc_id", "lang", "source", *names])


def measured(docs: DataFrame) -> DataFrame:
    """One row of counts for each document; a null text counts as empty."""
    columns = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string")
    )
    return columns.mapInArrow(_measure_batches, _SCHEMA)


def _ratios() -> dict[str, Column]:
    def per(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))

    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "word_length": per("word_chars", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def sketches(counts: DataFrame) -> DataFrame:
    """Sketch rows (lang, source, measure, bucket, rows) of measured documents
    that pass the plain rules.  Merge sketches by summing ``rows``."""
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.floor(ratio / STRETCHES[name] * BUCKETS).alias("bucket")) for name, ratio in _ratios().items()))
    return (
        counts.where(~base_failed())
        .select("lang", "source", F.inline(values))
        .groupBy("lang", "source", "measure", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _usual_end(sketch: DataFrame, by: list[str]) -> DataFrame:
    """Where the usual values of each group end, as the bucket after the first
    near-empty stretch from the median on.  Bad documents beyond such a stretch
    don't move it while they are fewer than half."""
    group = Window.partitionBy(*by, "measure")
    merged = sketch.groupBy(*by, "measure", "bucket").agg(F.sum("rows").alias("rows"))
    counted = merged.select(
        *by,
        "measure",
        "bucket",
        F.sum("rows").over(group.orderBy("bucket")).alias("upto"),
        F.coalesce(F.sum("rows").over(group.orderBy("bucket").rangeBetween(1, BUCKETS)), F.lit(0)).alias("beyond"),
        F.sum("rows").over(group).alias("size"),
    )
    ends = (F.col("upto") >= 0.5 * F.col("size")) & (F.col("beyond") < EMPTY_SHARE * F.col("size"))
    return counted.groupBy(*by, "measure").agg(
        (F.min(F.when(ends, F.col("bucket"))) + BUCKETS + 1).alias("end"), F.max("size").alias("size")
    )


def thresholds(sketch: DataFrame) -> DataFrame:
    """One row per (lang, source) with the highest accepted value of each
    measure: the mean of the group's own limit and its language's, which
    weighs as much as :data:`LANGUAGE_WEIGHT` documents."""
    own = _usual_end(sketch, ["lang", "source"])
    wider = _usual_end(sketch, ["lang"]).select(F.col("lang").alias("_lang"), F.col("measure").alias("_measure"), F.col("end").alias("_end"))
    both = own.join(wider, own["lang"].eqNullSafe(wider["_lang"]) & (own["measure"] == wider["_measure"]))
    mean = (F.col("size") * F.col("end") + LANGUAGE_WEIGHT * F.col("_end")) / (F.col("size") + LANGUAGE_WEIGHT)
    wide = both.select("lang", "source", "measure", mean.alias("limit")).groupBy("lang", "source")
    return wide.agg(
        *(F.max(F.when(F.col("measure") == name, F.col("limit") * width / BUCKETS)).alias(f"max_{name}") for name, width in STRETCHES.items())
    )


def apply_rules(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed``, ``kept`` and the limits applied.

    Null languages and sources form groups of their own.  A group without a
    limit has no document that passes the plain rules.
    """
    keys = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = counts["lang"].eqNullSafe(keys["_lang"]) & counts["source"].eqNullSafe(keys["_source"])
    usual = F.lit(True)
    for name, ratio in _ratios().items():
        usual = usual & F.coalesce(ratio <= F.col(f"max_{name}"), F.lit(True))
    return (
        counts.join(keys, same, "left")
        .drop("_lang", "_source")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~base_failed() & usual)
    )
