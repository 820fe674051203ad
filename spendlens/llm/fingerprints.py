"""Bottom-k fingerprints of documents.

A fingerprint is the number of shingles kept and the ``SKETCH`` smallest
32-bit hashes of a text's five-word shingles, in base64.  Fingerprints of
parts merge into the fingerprint of the whole, and two of them estimate how
alike two texts are, how much of one lies in the other and how many distinct
shingles a text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.llm.words import shingles

SKETCH = 256
TEXTS_AT_ONCE = 256
_SPAN = float(2**32)


def sketch(text: bytes | None) -> np.ndarray:
    """The smallest distinct 32-bit shingle hashes, ascending."""
    lowest = shingles(text)[: SKETCH + 8]
    return np.unique((lowest >> np.uint64(32)).astype("<u4"))[:SKETCH]


def packed(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def unpacked(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both shingle sets together."""
    return np.union1d(a, b)[:SKETCH]


def distinct_count(hashes: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below :data:`SKETCH`."""
    if len(hashes) < SKETCH:
        return float(len(hashes))
    return (SKETCH - 1) * _SPAN / (float(hashes[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shared part of all shingles of two texts, 0 to 1.  Two texts
    without a word are alike; one of them is unlike any text with words."""
    union = merged(a, b)
    if not len(union):
        return 1.0
    shared = np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)
    return len(shared) / len(union)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated part of the first text's shingles that the second has."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b) * distinct_count(merged(a, b))
    return min(1.0, shared / distinct_count(a))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null is fingerprinted as empty text."""

    @F.arrow_udf(T.StringType())
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # A few texts at a time: a copy of a whole batch can be large.
            parts = (texts.slice(i, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist() for i in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array([packed(sketch(text)) for part in parts for text in part], pa.string())

    return of(text)


def _pairwise(estimate, a: Column, b: Column) -> Column:
    @F.arrow_udf(T.DoubleType())
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for first, second in batches:
            pairs = zip(first.to_pylist(), second.to_pylist(), strict=True)
            yield pa.array([estimate(unpacked(x or ""), unpacked(y or "")) for x, y in pairs], pa.float64())

    return of(a, b)


def resemblance_of(a: Column, b: Column) -> Column:
    return _pairwise(resemblance, a, b)


def containment_of(a: Column, b: Column) -> Column:
    return _pairwise(containment, a, b)


def distinct_of(a: Column) -> Column:
    return _pairwise(lambda x, _: distinct_count(x), a, a)


def compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with fingerprints in the place of their text columns.

    Adds ``fingerprint`` and ``distinct_shingles`` of the column ``text`` and,
    for each column ``c`` of ``others``, ``c_fingerprint``, the likeness
    ``near_c`` and ``kept_in_c``, the part of the text's shingles found in c.
    Null counts as empty text.
    """
    kept = [field for field in rows.schema if field.name not in (text, *others)]
    names = [("fingerprint", T.StringType()), ("distinct_shingles", T.DoubleType())]
    for other in others:
        names += [(f"{other}_fingerprint", T.StringType()), (f"near_{other}", T.DoubleType()), (f"kept_in_{other}", T.DoubleType())]
    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in names)])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring rows often have a text in common.
        recent = lru_cache(maxsize=4)(sketch)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = []
                for own, *versions in zip(*(part[c].cast(pa.binary()).to_pylist() for c in (text, *others)), strict=True):
                    first = recent(own)
                    row = [packed(first), distinct_count(first)]
                    for version in map(recent, versions):
                        row += [packed(version), resemblance(first, version), containment(first, version)]
                    found.append(row)
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *columns], schema.names)

    return rows.mapInArrow(of, schema)


def merge_all(fingerprints: DataFrame, by: list[str], column: str = "fingerprint") -> DataFrame:
    """One fingerprint for each group of the ``by`` columns.

    Hashes are made distinct before the smallest are picked, and every task
    passes on at most :data:`SKETCH` hashes of a group.
    """

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def opened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array([unpacked(v or "").tolist() for v in values.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf(T.StringType())
    def closed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array([packed(np.array(sorted(v), "<u4")) for v in values.to_pylist()], pa.string())

    lowest = Window.partitionBy(*by).orderBy("_hash")
    return (
        fingerprints.select(*by, F.explode_outer(opened(F.col(column))).alias("_hash"))
        .distinct()
        .withColumn("_place", F.row_number().over(lowest))
        .where(F.col("_place") <= SKETCH + 1)
        .groupBy(*by)
        .agg(F.slice(F.sort_array(F.collect_list("_hash")), 1, SKETCH).alias("_hashes"))
        .select(*by, closed(F.col("_hashes")).alias(column))
    )
