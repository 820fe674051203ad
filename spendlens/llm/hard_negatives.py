"""Hard negatives: rows of another label that score almost like a positive.

Vectors hold whole numbers and are scored by their inner product.  A vector is
rotated and written as a few one-bit codes, each for what the codes before it
leave over, with the vector's alignment to each code.  Counting common bits of
a code and an anchor's bit planes estimates a score, and by the
Cauchy-Schwarz inequality what the codes leave over bounds the error.  Rows
whose interval of possible scores can't matter are skipped; the others are
scored exactly, so the result is that of comparing every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import stored

# One code leaves about 60 % of a vector's length over, six about 5 %.
CODES = 6
PLANES = 8
# A task searches at least so many rows, as every part lists its own best ones,
# and at most so many, about 600 bytes each.
LEAST_ROWS, MOST_ROWS = 4_000, 200_000
# Anchors, and rows of a part, that are compared at a time.
ANCHORS_AT_ONCE = 32
ROWS_AT_ONCE = 8_192


def rotations(size: int) -> list[np.ndarray]:
    """A random rotation for each code, the same in every process."""
    draw = np.random.default_rng(size)
    return [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(CODES)]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits in 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    short = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, short)]).view(np.uint64)


class CodedVectors:
    """One-bit codes of ``vectors``, with alignments and what is left over.

    What a code leaves over is rotated anew before the next one, which then
    takes as large a share of it as the first code does of the vector.
    """

    def __init__(self, vectors: np.ndarray, turns: list[np.ndarray]) -> None:
        left = vectors
        self.turns, self.codes, self.alignments = turns, [], []
        self.lengths = np.linalg.norm(vectors, axis=1)
        for turn in turns:
            left = left @ turn
            self.codes.append(_words(left >= 0))
            self.alignments.append(np.abs(left).mean(axis=1))
            left = left - np.where(left >= 0, 1, -1) * self.alignments[-1][:, None]
        self.over = np.linalg.norm(left, axis=1)

    def bounds(self, anchors: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor with each row."""
        size, half = anchors.shape[1], 2 ** (PLANES - 1)
        length = np.linalg.norm(anchors, axis=1)[:, None]
        estimate = np.zeros((len(anchors), len(self.over[rows])))
        error = length * (self.over[rows] + 1e-9 * self.lengths[rows]) + 1e-6
        turned = anchors
        for turn, code, alignment in zip(self.turns, self.codes, self.alignments, strict=True):
            turned = turned @ turn
            step = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-9) / (half - 1)
            level = np.rint(turned / step).astype(np.int64) + half
            rounding = np.linalg.norm(turned - (level - half) * step, axis=1, keepdims=True)
            common = np.zeros(estimate.shape, np.int32)
            for k in range(PLANES):
                plane = _words((level >> k & 1).astype(bool))
                for word in range(plane.shape[1]):
                    common += np.left_shift(np.bitwise_count(plane[:, word, None] & code[rows, word]), k, dtype=np.int32)
            ones = np.bitwise_count(code[rows]).sum(axis=1, dtype=np.int32)
            signed = 2 * (common - half * ones) - (level.sum(axis=1, keepdims=True) - half * size)
            estimate += signed * (step * alignment[rows])
            error += rounding * (alignment[rows] * np.sqrt(size))
        return estimate - error, estimate + error


def _highest(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th highest value of each row, or minus infinity."""
    if values.shape[1] < count:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -count, axis=1)[:, -count, None]


def _search(table: DataFrame, anchors: DataFrame, size: int, schema: str, pick: Callable, count: int) -> DataFrame:
    """Hold every anchor against every row of ``table`` (id, label, vector).

    Rows are dealt into parts and anchors are copied to each of them.  A task
    keeps one part in memory while the anchors pass by.  ``pick`` says which
    rows may matter, given the bounds of their scores, and lists results.
    """
    turns = rotations(size)
    spark = table.sparkSession
    parts = max(min(int(spark.conf.get("spark.sql.shuffle.partitions")), count // LEAST_ROWS + 1), count // MOST_ROWS + 1)
    extra = [c for c in anchors.columns if c not in table.columns]
    rows = table.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "anchor": F.lit(False)})
    every = anchors.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "anchor": F.lit(True)})
    both = rows.unionByName(every, allowMissingColumns=True).repartitionByRange(parts, "part").sortWithinPartitions("part", "anchor", "id")

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["vector"].flatten().to_numpy().reshape(-1, size)

    def compare(part: list[pa.RecordBatch], coded: CodedVectors, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = part
        for start in range(0, len(batch), ANCHORS_AT_ONCE):
            some = batch.slice(start, ANCHORS_AT_ONCE)
            own = matrix(some)
            bounds = [coded.bounds(own.astype(float), slice(i, i + ROWS_AT_ONCE)) for i in range(0, len(ids), ROWS_AT_ONCE)]
            low, high = (np.concatenate(b, axis=1) for b in zip(*bounds, strict=True))
            same = some["label"].to_numpy()[:, None] == labels
            itself = some["id"].to_numpy()[:, None] == ids

            def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return np.concatenate([np.einsum("ij,ij->i", own[a[i : i + 65536]], vectors[b[i : i + 65536]]) for i in range(0, len(a) or 1, 65536)])

            yield pick(some, ids, low, high, same, itself, scores)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, part, coded, current = [], None, None, None
        for batch in batches:
            numbers, is_anchor = batch["part"].to_numpy(), batch["anchor"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if numbers[start] != current:
                    gathered, part, current = [], None, numbers[start]
                if not is_anchor[start]:
                    gathered.append((piece["id"].to_numpy(), piece["label"].to_numpy(), matrix(piece)))
                elif gathered:
                    if part is None:
                        part = [np.concatenate(column) for column in zip(*gathered, strict=True)]
                        coded = CodedVectors(part[2].astype(float), turns)
                    yield from compare(part, coded, piece)

    return both.select("part", "anchor", "id", "label", "vector", *extra).mapInArrow(search, schema)


def _positives(count: int) -> Callable:
    def pick(some, ids, low, high, same, itself, scores) -> pa.RecordBatch:
        able = same & ~itself
        a, b = np.nonzero(able & (high >= _highest(np.where(able, low, -np.inf), count)))
        columns = [some["id"].take(pa.array(a)), some["label"].take(pa.array(a)), some["vector"].take(pa.array(a)), pa.array(ids[b]), pa.array(scores(a, b))]
        return _best(columns, ["id", "label", "vector", "positive_id", "positive_score"], a, count)

    return pick


def _best(columns: list[pa.Array], names: list[str], group: np.ndarray, count: int) -> pa.RecordBatch:
    """The ``count`` rows of each group with the highest scores (the last
    column), ties by the smaller id beside it."""
    order = np.lexsort((columns[-2].to_numpy(), -columns[-1].to_numpy(), group))
    group = group[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    taken = pa.array(order[place < count])
    return pa.RecordBatch.from_arrays([column.take(taken) for column in columns], names)


def _negatives(count: int, least: int, most: int) -> Callable:
    def pick(some, ids, low, high, same, itself, scores) -> pa.RecordBatch:
        lists = some["positives"]
        owner = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
        positive_ids, positive = (lists.flatten().field(i).to_numpy() for i in (0, 1))
        pairs_a, pairs_b = [], []
        for at in range(len(owner)):
            i, floor, ceiling = owner[at], least * positive[at] / 100, most * positive[at] / 100
            sure = ~same[i] & (low[i] >= floor) & (high[i] <= ceiling)
            needed = max(floor, _highest(np.where(sure, low[i], -np.inf)[None], count)[0, 0])
            found = np.flatnonzero(~same[i] & (high[i] >= needed - 1e-6) & (low[i] <= ceiling + 1e-6))
            pairs_a.append(np.full(len(found), at))
            pairs_b.append(found)
        a, b = (np.concatenate(p) if p else np.empty(0, np.int64) for p in (pairs_a, pairs_b))
        exact = scores(owner[a], b)
        inside = (least * positive[a] <= 100 * exact) & (100 * exact <= most * positive[a])
        a, b, exact = a[inside], b[inside], exact[inside]
        columns = [some["id"].take(pa.array(owner[a])), pa.array(positive_ids[a]), pa.array(positive[a]), pa.array(ids[b]), pa.array(exact)]
        return _best(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], a, count)

    return pick


def whole_vectors(vectors: DataFrame, scale: int, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(id, label, vector) with each component times ``scale``, rounded down.

    Rows without a label, a vector or with a null or infinite component are
    left out.  Of rows that share an id the smallest one is taken.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    rows = vectors.where(F.col(label).isNotNull() & F.col(id).isNotNull() & sound).select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole)
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*")


def hard_negatives(table: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores.

    ``table`` has :func:`whole_vectors`; the SQL condition ``is_anchor`` picks
    the anchors.  An anchor's positives are the rows of its label with the
    highest scores.  Its hard negatives for one of them are the rows of other
    labels with the highest scores between ``least`` and ``most`` percent of
    the positive's.  Ties go to the smaller id.  Shorter vectors are filled up
    with zeros.  Anchors without positives or negatives have no rows.
    """
    rows = stored(table, "vectors")
    count, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
    rows = rows.select("id", "label", filled)

    found = _search(rows, rows.where(is_anchor), size, "id long, label long, vector array<long>, positive_id long, positive_score long", _positives(positives), count)
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= positives)
    grouped = first.groupBy("id").agg(
        F.min("label").alias("label"), F.min("vector").alias("vector"), F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")
    )
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    near = _search(rows, stored(grouped, "positives"), size, schema, _negatives(negatives, least, most), count)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
