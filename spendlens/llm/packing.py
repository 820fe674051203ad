"""Packing of documents into sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
then its smallest piece is exchanged for two unpacked pieces that fill the
gap more tightly.  Only lengths matter for this, and there are at most
``capacity`` of them, so the plan is made from a table of counts.  A sequence
that can be filled the same way many times is planned once.  Spark then deals
the pieces into the planned places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.numbering import numbered
from spendlens.llm.storage import ship_package, stored
from spendlens.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2


def piece_ends(length: int, capacity: int = CAPACITY) -> range:
    """Where the pieces of ``length`` tokens end: all but the first are full."""
    return range((length - 1) % capacity + 1, length + 1, capacity)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids of every document's pieces.

    A document is its token ids and ``end_id``; a null text is empty.  One
    longer than ``capacity`` is cut into pieces of that length, of which only
    the first may be shorter.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                encoded = encoder(definition).encode([text or "" for text in part["text"].to_pylist()])
                rows = [
                    (doc, piece, max(stop - capacity, 0), ids[4 * max(stop - capacity, 0) : 4 * stop])
                    for doc, ids in zip(part["doc_id"].to_pylist(), (ids + end for ids in encoded), strict=True)
                    for piece, stop in enumerate(piece_ends(len(ids) // 4, capacity))
                ]
                doc, piece, at, ids = zip(*rows, strict=True)
                columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(at, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, ids binary")
    return pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths for the next sequence, by best-two-fit from the counts ``left``."""
    chosen: list[int] = []
    rest = left.copy()
    gap = capacity
    while gap:
        fitting = np.flatnonzero(rest[: gap + 1])
        if not len(fitting):
            break
        length = int(fitting[-1])
        chosen.append(length)
        rest[length] -= 1
        gap -= length
    if gap and chosen:
        smallest = chosen[-1]
        room = gap + smallest
        best = smallest
        there = np.flatnonzero(rest[: room + 1])
        for first in there[::-1]:
            if 2 * first <= best:
                break
            second = there[(there <= min(first, room - first))]
            if len(second) and second[-1] == first and rest[first] < 2:
                second = second[:-1]
            if len(second) and first + second[-1] > best:
                best = int(first + second[-1])
                pair = [int(first), int(second[-1])]
        if best > smallest:
            chosen[-1:] = pair
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first number, end number, first
    sequence, offset).

    Piece number n of a length goes to the entry whose numbers hold n, into
    sequence ``first sequence + n - first number``.  Each filling is repeated
    as long as the counts allow, so the plan's size depends on ``capacity``
    and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    given = np.zeros_like(left)
    places = []
    sequence = 0
    while left.any():
        chosen = _fill(left, capacity)
        times = int(min(left[length] // uses for length, uses in Counter(chosen).items()))
        offset = 0
        for length in chosen:
            places.append((length, int(given[length]), int(given[length]) + times, sequence, offset))
            given[length] += times
            left[length] -= times
            offset += length
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place there.

    ``pieces`` is a stored table with doc_id, piece and length (1 to
    ``capacity``); other columns are carried along.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = pieces.sparkSession.createDataFrame(
        plan(counts, capacity), "_length bigint, low bigint, high bigint, first bigint, offset bigint"
    )
    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_number")
    inside = (F.col("_number") >= F.col("low")) & (F.col("_number") < F.col("high"))
    # The plan's size is bounded by the capacity, see plan().
    placed = ranked.drop("offset", "sequence_id").join(F.broadcast(places), (F.col("length") == F.col("_length")) & inside)
    return placed.withColumn("sequence_id", F.col("first") + F.col("_number") - F.col("low")).drop(
        "_number", "_length", "low", "high", "first"
    )


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack whole documents: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset of every piece."""
    pieces = token_pieces(docs, definition, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"), capacity)
