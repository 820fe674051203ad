"""Spelling variants: words that differ by one character, grouped by form.

A vocabulary is searched with an FM-index in both reading directions.  If two
words differ by one inserted, deleted or replaced character, then the first or
the last half of the searched word is intact in the other.  One direction
matches the last half exactly and goes on to the left with one error; the
other does the same on words written backwards.  An index has the characters
before all sorted word endings, so a match is an interval of ranks and costs
the same in small and large vocabularies.

Words that share the half that must match exactly are dealt to the same index.
A half that very many words share is split over several indexes, and searched
in each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import join_measured, stored

MIN_LENGTH = 7
MIN_OCCURRENCES = 2
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
WORDS_PER_INDEX = 20_000
SEARCHED_AT_ONCE = 4_096
TEXTS_AT_ONCE = 256
# Distinct words counted in a task before they are passed on.
COUNTED_AT_ONCE = 200_000


def word_counts(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", min_length: int = MIN_LENGTH, min_n: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n): runs of ``letters`` in whole texts with A-Z lower-cased, of
    at least ``min_length`` characters, that occur ``min_n`` times or more.
    Null texts have no words."""
    pattern = f"[{letters}]{{{min_length},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(pattern)
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                for text in batch["text"].slice(start, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist():
                    # Lower-casing bytes changes A-Z alone.
                    found.update(runs.findall(text.lower().decode() if text else ""))
                if len(found) > COUNTED_AT_ONCE:
                    yield rows()
                    found.clear()
        yield rows()

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_n)


class WordIndex:
    """FM-index over sorted distinct words, each ended by a delimiter (0)."""

    def __init__(self, words: list[str]) -> None:
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        self.alphabet = np.unique(np.append(points, 0))
        codes = np.searchsorted(self.alphabet, points)
        self.size, self.symbols = len(codes), len(self.alphabet)
        # Delimiters rank as their words do, so that endings never tie.
        rank = codes + len(words)
        rank[codes == 0] = np.arange(len(words))
        width = 1
        while True:
            after = np.append(rank[width:], np.zeros(min(width, self.size), rank.dtype))
            key = rank * (self.size + self.symbols + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            if rank[order[-1]] == self.size - 1:
                break
            width *= 2
        self.before = codes[order - 1]
        self.keys = np.sort(self.before * self.size + np.arange(self.size))
        self.moved = np.empty(self.size, np.int64)
        self.moved[self.keys % self.size] = np.arange(self.size)
        self.words = len(words)

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Symbols of characters; those of no word get one of their own."""
        at = np.minimum(np.searchsorted(self.alphabet, points), self.symbols - 1)
        return np.where(self.alphabet[at] == points, at, self.symbols)

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the endings with ``symbol`` put before them."""
        # Most intervals hold one ending, whose character is known.
        start = self.moved[low]
        end = start + (self.before[low] == symbol)
        wide = np.flatnonzero(high - low > 1)
        start[wide] = np.searchsorted(self.keys, symbol[wide] * self.size + low[wide])
        end[wide] = np.searchsorted(self.keys, symbol[wide] * self.size + high[wide])
        return start, end

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every way to put one character before each interval: the interval's
        place, the symbol and the new interval.  Short intervals are read row
        by row, long ones are asked for every symbol."""
        short = high - low <= self.symbols
        width = np.where(short, high - low, self.symbols)
        which = np.repeat(np.arange(len(low)), width)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width)
        row = np.where(short[which], low[which] + inner, 0)
        symbol = np.where(short[which], self.before[row], inner)
        start = np.where((width == 1)[which], self.moved[row], 0)
        wide = np.flatnonzero((width != 1)[which])
        start[wide] = np.searchsorted(self.keys, symbol[wide] * self.size + low[which[wide]])
        # A symbol that is there twice in a short interval counts once.
        new = (symbol > 0) & (~short[which] | (start == self.moved[row]))
        which, symbol, start = which[new], symbol[new], start[new]
        end = start + 1
        wide = np.flatnonzero(width[which] != 1)
        end[wide] = np.searchsorted(self.keys, symbol[wide] * self.size + high[which[wide]])
        found = end > start
        return which[found], symbol[found], start[found], end[found]


def near_words(index: WordIndex, searched: list[str], change: np.ndarray, backwards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``searched``, place of an indexed word) one edit apart.

    ``change`` is the length of the wanted words minus that of the searched
    one: -1, 0 or 1.  ``backwards`` tells which words are written backwards;
    it decides which half must match exactly, and to which direction an edit
    between the halves belongs.  Each pair is found in one direction, once.
    """
    length = np.array([len(word) for word in searched], np.int64)
    codes = index.encode(np.frombuffer("".join(searched).encode("utf-32-le"), "<u4"))
    # With a guard behind the last word, which has no neighbour to the right.
    codes = np.append(codes, index.symbols)
    start = np.cumsum(length) - length
    border = np.where(backwards, length - length // 2, length // 2)

    def exact(state: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        word, low, high, at = state
        low, high = index.step(codes[start[word] + at - 1], low, high)
        return only((word, low, high, at - 1), high > low)

    def only(state: tuple[np.ndarray, ...], chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(part[chosen] for part in state)

    def joined(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(parts) for parts in zip(*states, strict=True))

    count = len(searched)
    intact = (np.arange(count), np.zeros(count, np.int64), np.full(count, index.words), length.copy())
    ready = []
    while len(intact[0]):
        reached = intact[3] == border[intact[0]]
        ready.append(only(intact, reached))
        intact = exact(only(intact, ~reached))
    intact = joined(*ready) if ready else intact

    edited = only(intact, np.zeros(len(intact[0]), bool))
    matches = []
    while len(intact[0]) or len(edited[0]):
        done = edited[3] == 0
        matches.append(only(edited, done))
        edited = exact(only(edited, ~done))
        word, low, high, at = intact
        kind, left = change[word], at > 0
        own = codes[start[word] + np.maximum(at - 1, 0)]
        right = codes[start[word] + at]
        # An edit in a run of equal characters is made at its right end only.
        at_border = (at == border[word]) & ~backwards[word]
        dropped = only((word, low, high, at - 1), (kind == -1) & left & (at_border | (own != right)))
        tried = np.flatnonzero((kind == 1) | ((kind == 0) & left))
        which, symbol, new_low, new_high = index.extensions(low[tried], high[tried])
        which = tried[which]
        added = kind[which] == 1
        first = (at == border[word])[which] & backwards[word][which]
        allowed = np.where(added, at_border[which] | (~first & (symbol != right[which])), symbol != own[which])
        replaced = only((word[which], new_low, new_high, at[which] - ~added), allowed)
        edited = joined(edited, dropped, replaced)
        intact = exact(only(intact, left))
    word, low, high, _ = joined(*matches) if matches else edited
    low, high = index.step(np.zeros(len(word), np.int64), low, high)
    return word[high > low], low[high > low]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the words of each block, then look up those searched in it."""
    gathered: list[pa.RecordBatch] = []
    block = index = None
    for batch in batches:
        blocks, wanted = batch["block"].to_numpy(), batch["change"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (wanted[1:] != wanted[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start == end:
                continue
            if blocks[start] != block:
                gathered, index, block = [], None, blocks[start]
            piece = batch.slice(start, end - start)
            if not wanted[start]:
                gathered.append(piece.select(["spelled", "backwards", "n"]))
            elif gathered:
                if index is None:
                    members = pa.Table.from_batches(gathered).sort_by([("spelled", "ascending"), ("backwards", "ascending")])
                    index = [(way, part) for way in (False, True) if len(part := members.filter(pa.compute.equal(members["backwards"], way)))]
                    index = [(way, WordIndex(part["spelled"].to_pylist()), part["n"].to_numpy(), part["spelled"].to_pylist()) for way, part in index]
                for way, words, n, spelled in index:
                    own = piece.filter(pa.compute.equal(piece["backwards"], way))
                    for first in range(0, len(own), SEARCHED_AT_ONCE):
                        yield _nearest(words, n, spelled, own.slice(first, SEARCHED_AT_ONCE), way)


def _nearest(index: WordIndex, n: np.ndarray, spelled: list[str], searched: pa.RecordBatch, backwards: bool) -> pa.RecordBatch:
    """word, number of near words, and the most frequent of those."""
    texts = searched["spelled"].to_pylist()
    word, near = near_words(index, texts, searched["change"].to_numpy(), np.full(len(texts), backwards))
    turn = slice(None, None, -1 if backwards else 1)
    # Indexed words are sorted as they are written; ties need the plain order.
    names = np.array([spelled[i][turn] for i in near.tolist()], object)
    alphabetical = np.argsort(names, kind="stable") if len(names) else np.empty(0, np.int64)
    order = alphabetical[np.lexsort((-n[near[alphabetical]], word[alphabetical]))]
    word, near, names = word[order], near[order], names[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([texts[i][turn] for i in word[first].tolist()], pa.string()),
            pa.array(np.diff(first, append=len(word)), pa.int64()),
            pa.array(n[near[first]], pa.int64()),
            pa.array(names[first].tolist(), pa.string()),
        ],
        ["word", "n_near", "near_n", "near"],
    )


def _half(spelled: Column, length: Column) -> Column:
    """What words near a word of ``length`` must share with it: the length,
    and as many last characters as any search for it matches exactly."""
    shared = F.floor((length - 1) / 2).cast("int")
    return F.xxhash64(length, F.substring(spelled, F.length(spelled) - shared + 1, shared))


def nearest_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) of every word of the stored table ``words``
    (word, n; distinct words of 3 characters or more) that has a near one.
    ``near`` is the most frequent near word, the first of equals."""
    ways = F.explode(F.array(F.struct(F.col("word").alias("spelled"), F.lit(False).alias("backwards")), F.struct(F.reverse("word").alias("spelled"), F.lit(True).alias("backwards"))))
    both = words.select("n", ways.alias("_way")).select("n", "_way.*")
    members = both.withColumn("half", F.xxhash64("backwards", _half(F.col("spelled"), F.length("spelled"))))
    crowded = members.groupBy("half").count().where(F.col("count") > WORDS_PER_INDEX)
    crowded = stored(crowded.select("half", F.ceil(F.col("count") / WORDS_PER_INDEX).cast("int").alias("parts")), "crowded-halves")
    blocks = 2 * words.count() // WORDS_PER_INDEX + 1

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        placed = join_measured(rows, crowded, ["half"], "left").withColumn("part", part)
        # Part 0 shares an index with other halves, further ones have their own.
        block = F.when(F.col("part") == 0, F.pmod("half", F.lit(blocks))).otherwise(F.xxhash64("half", "part"))
        return placed.select(block.alias("block"), "change", "spelled", "backwards", "n")

    parts = F.coalesce("parts", F.lit(1))
    indexed = dealt(members.withColumn("change", F.lit(None).cast("int")), F.pmod(F.xxhash64("spelled"), parts).cast("int"))
    changes = both.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("change"))
    wanted = changes.withColumn("half", F.xxhash64("backwards", _half(F.col("spelled"), F.length("spelled") + F.col("change"))))
    searched = dealt(wanted, F.explode(F.sequence(F.lit(0), parts - 1)))
    tasks = indexed.unionByName(searched).repartition(blocks, "block").sortWithinPartitions("block", F.col("change").asc_nulls_first())
    found = tasks.mapInArrow(_search, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("_best.less")).alias("near_n"), "_best.near")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words``.

    ``words`` has distinct words and their occurrences (``word``, ``n``), as
    :func:`word_counts` gives them.  A word's form is its most frequent near
    word, if that has at least ``ratio`` (2 or more) times its occurrences.
    ``root`` is where the forms lead in the end, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    near = stored(nearest_words(words), "near-words")
    formed = F.col("near_n") >= ratio * F.col("n")
    table = words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n")
    )
    table = stored(table, "forms")
    # Occurrences grow at least ``ratio``-fold with each form, which bounds the
    # steps; every round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = table.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
