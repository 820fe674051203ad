"""Language identification by a small byte convolutional network.

Texts are cut into windows of fixed length.  Bytes are embedded, filters of
two, three and four bytes slide over each window, the strongest response of
each filter is kept, and a softmax gives the languages' probabilities.  A
text's language is the one with the highest mean probability over all its
windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import join_measured, stored

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
# Bounds of the training sample: texts per language, characters of each.
TEXTS_PER_LANGUAGE = 400
SAMPLE_CHARS = 1_500
# Windows that pass through the network at a time.
WINDOWS_AT_ONCE = 128


@dataclass
class Network:
    """Weights; ``filters`` has the narrow filters padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.embedding[windows].reshape(len(windows), -1)
        size = max(WIDTHS) * EMBEDDING
        return np.ascontiguousarray(sliding_window_view(embedded, size, axis=1)[:, ::EMBEDDING])

    def responses(self, windows: np.ndarray) -> np.ndarray:
        return self.patches(windows) @ self.filters

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(windows).max(axis=1) + self.bias, 0)
        return _softmax(pooled @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """All windows of a text, the last one padded with zero bytes."""
    padded = np.zeros(-(-max(len(text), 1) // WINDOW) * WINDOW, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 7) -> Network:
    """Fit the network with Adam on labelled texts."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut = [windows_of(text.encode()) for text in texts]
    windows = np.concatenate(cut)
    wanted = np.repeat([languages.index(label) for label in labels], [len(w) for w in cut])
    count, size = len(WIDTHS) * FILTERS, max(WIDTHS) * EMBEDDING
    mask = np.zeros((size, count), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    net = Network(
        languages, draw(256, EMBEDDING), draw(size, count) * mask, np.zeros(count, np.float32),
        draw(count, len(languages)), np.zeros(len(languages), np.float32),
    )
    names = ["embedding", "filters", "bias", "output", "output_bias"]
    first = {name: np.zeros_like(getattr(net, name)) for name in names}
    second = {name: np.zeros_like(getattr(net, name)) for name in names}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            step += 1
            chosen = order[start : start + 64]
            for name, slope in _gradients(net, windows[chosen], wanted[chosen], mask).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope**2
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                change = rate * first[name] / (np.sqrt(second[name]) + 1e-7)
                setattr(net, name, (getattr(net, name) - change).astype(np.float32))
    return net


def _gradients(net: Network, windows: np.ndarray, wanted: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean cross-entropy; only each filter's strongest place
    in a window takes part."""
    rows = np.arange(len(windows))
    patches = net.patches(windows)
    responses = patches @ net.filters
    place = responses.argmax(axis=1)
    raised = np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + net.bias
    pooled = np.maximum(raised, 0)
    error = _softmax(pooled @ net.output + net.output_bias)
    error[rows, wanted] -= 1
    error /= len(windows)
    back = (error @ net.output.T) * (raised > 0)
    strongest = patches[rows[:, None], place]
    embedding = np.zeros_like(net.embedding)
    toward = (back[:, :, None] * net.filters.T).reshape(*place.shape, max(WIDTHS), EMBEDDING)
    seen = windows[rows[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))]
    np.add.at(embedding, seen, toward)
    return {
        "embedding": embedding,
        "filters": np.einsum("bf,bfs->sf", back, strongest) * mask,
        "bias": back.sum(axis=0),
        "output": pooled.T @ error,
        "output_bias": error.sum(axis=0),
    }


def training_sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """At most :data:`TEXTS_PER_LANGUAGE` (text, lang) pairs of each language.

    Rows with the lowest hash of ``doc_id`` are taken, and of each a stretch of
    :data:`SAMPLE_CHARS` characters that begins anywhere in the text.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("_hash", F.xxhash64("doc_id"))
    lowest = Window.partitionBy("lang").orderBy("_hash")
    taken = usable.select("lang", "_hash").withColumn("_place", F.row_number().over(lowest)).where(F.col("_place") <= TEXTS_PER_LANGUAGE)
    limits = stored(taken.groupBy("lang").agg(F.max("_hash").alias("_most")), "samples")
    begin = F.pmod(F.col("_hash"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = (
        join_measured(usable, limits, ["lang"], "inner")
        .where(F.col("_hash") <= F.col("_most"))
        .select(F.col("text").substr(begin, F.lit(SAMPLE_CHARS)).alias("text"), "lang", "_hash")
        .orderBy("_hash", "lang")
        .collect()
    )
    return [(row["text"], row["lang"]) for row in rows]


def fit(labelled: DataFrame) -> Network | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang); None if
    no labelled text has a letter."""
    pairs = training_sample(labelled)
    return None if not pairs else train(*map(list, zip(*pairs, strict=True)))


def _scores(net: Network | None, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
    cut = [windows_of(text) for text in texts if text and net]
    if not cut:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    windows = np.concatenate(cut)
    found = np.concatenate(
        [net.probabilities(windows[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE)]
    )
    counts = np.array([len(w) for w in cut])
    mean = np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]
    best = iter(zip(mean.argmax(axis=1), mean.max(axis=1), strict=True))
    pairs = [(net.languages[at], min(float(score), 1.0)) if text else (UNDETERMINED, 0.0) for text in texts for at, score in [next(best) if text else (0, 0)]]
    return [lang for lang, _ in pairs], [score for _, score in pairs]


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Null texts and texts without a letter are ``und`` with score 0, and so are
    all texts where no language was learned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            languages: list[str] = []
            scores: list[float] = []
            for start in range(0, len(texts), 256):
                more = _scores(net, texts[start : start + 256].to_pylist())
                languages += more[0]
                scores += more[1]
            columns = [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lettered).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
