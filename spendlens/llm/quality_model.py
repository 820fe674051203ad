"""Text quality scores from an additive model with pairwise interactions.

Each text becomes a few shares and ratios.  Every feature is cut into bins,
and the model is one table of numbers for each feature and for a few pairs of
features.  Shallow trees, fitted in turn to what the other tables leave
unexplained, shape the tables.  Scoring adds up one entry of each table, so a
score can be read as a sum of reasons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored

FEATURES = [
    "log_words", "word_length", "distinct_words", "distinct_lines", "upper", "digits", "symbols", "marks", "stops", "beyond_ascii", "longest_word",
]
# The model learns from at most so many labelled texts, those with the lowest
# hashes of doc_id.
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
# Weight of the assumption that an entry is zero, in rows of curvature.
SHRINK = 2.0
TEXTS_AT_ONCE = 256

_CLASSES = np.zeros((256, 6))
for _column, _bytes in enumerate([range(65, 91), range(48, 58), b"#*$%&|<>{}[]\\^~=@_", b"!?", b".,;:", range(0xC2, 0xF5)]):
    _CLASSES[list(_bytes), _column] = 1


def describe(text: bytes | None) -> list[float]:
    """The :data:`FEATURES` of one text; null and wordless texts have zeros."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    visible = sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line]
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / visible
    # Long texts repeat common words, so distinct words are held against the
    # root of the length.
    return [
        float(np.log1p(len(words))), visible / len(words), len(set(words)) / len(words) ** 0.75, len(set(lines)) / len(lines),
        *shares.tolist(), float(np.log1p(max(map(len, words)))),
    ]


def features(docs: DataFrame) -> DataFrame:
    """doc_id and ``features``, an array in the order of :data:`FEATURES`."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                rows = [describe(text) for text in part["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(of, "doc_id bigint, features array<double>")


@dataclass
class AdditiveModel:
    """``edges`` cut features into bins, ``coarse`` into the fewer bins of
    pairs; ``tables`` and ``pair_tables`` hold what each bin adds."""

    intercept: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for table, edges, column in zip(self.tables, self.edges, values.T, strict=True):
            total += table[np.searchsorted(edges, column, side="right")]
        places = _bins(values, self.coarse)
        for table, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[places[:, a], places[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T, strict=True)], axis=1)


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope**2 / (curve + SHRINK)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of ``depth`` over ordered bins adds to each of them."""
    below, under = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    if depth and len(below):
        gains = _gain(below, under) + _gain(slope.sum() - below, curve.sum() - under)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(slope.sum(), curve.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), -slope.sum() / (curve.sum() + SHRINK))


def _quarters(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quarters: its gain and what it adds."""

    def sums(grid: np.ndarray) -> np.ndarray:
        corner = grid.cumsum(axis=0).cumsum(axis=1)
        left, top, whole = corner[:, -1:], corner[-1:], corner[-1, -1]
        return np.stack([corner, left - corner, top - corner, whole - left - top + corner])[:, :-1, :-1]

    slopes, curves = sums(slope), sums(curve)
    gains = _gain(slopes, curves).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    step = -slopes[:, i, j] / (curves[:, i, j] + SHRINK)
    added = np.repeat(np.repeat(step.reshape(2, 2), [i + 1, len(slope) - i - 1], axis=0), [j + 1, slope.shape[1] - j - 1], axis=1)
    return float(gains[i, j]), added


def train(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit to the features of labelled texts (``good`` is 0 or 1).

    First every feature's table takes small steps in turn.  Then the pairs
    that explain most of the rest are boosted the same way.  Without labels
    every text scores 0.5, and with one kind of label all score alike.
    """
    count = values.shape[1]
    rate = (good.sum() + 0.5) / (len(good) + 1)
    edges, coarse = ([_edges(c, n) if len(c) else np.empty(0) for c in values.T] for n in (BINS, PAIR_BINS))
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, coarse, np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(good)) < 2:
        return model
    total = np.full(len(good), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return chance - good, chance * (1 - chance)

    places = _bins(values, edges)
    for _ in range(ROUNDS):
        for k in range(count):
            used = len(edges[k]) + 1
            step = RATE * _tree(*(np.bincount(places[:, k], part, used) for part in slopes()))
            model.tables[k, :used] += step
            total += step[places[:, k]]

    cells = _bins(values, coarse)
    both = {(a, b): cells[:, a] * PAIR_BINS + cells[:, b] for a, b in combinations(range(count), 2)}

    def quarters(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quarters(*(np.bincount(both[pair], part, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for part in slopes()))

    model.pairs = sorted(both, key=lambda pair: -quarters(pair)[0])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 3):
        for k, pair in enumerate(model.pairs):
            step = RATE * quarters(pair)[1]
            model.pair_tables[k] += step
            total += step.ravel()[both[pair]]
    return model


def fit(described: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train on the stored :func:`features` of texts whose ``quality`` in
    ``labels`` is 0 or 1, at most :data:`TRAINING_ROWS` of them."""
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(TRAINING_ROWS), "labels")
    # The chosen labels are few by the bound above.
    table = described.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "features").toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])
    values = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return train(values, table["good"].to_numpy())


def scored(described: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and ``score``, the probability (0 to 1) of good quality."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.probabilities(values))], ["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(of, "doc_id bigint, score double")
