"""Removal of lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join over lines.  A line is the set of its five-word
shingles, put in one order for the whole corpus, rarest first.  Two sets with
a Jaccard similarity of 0.75 or more must share a shingle among the first
quarter or so of each, so only those prefixes are matched.  Length and
position bounds discard most matches, and the rest are confirmed on the full
sets.  Of two similar lines the later one, by doc_id and place, is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.near_duplicates import MIN_PERCENT, confirmed
from spendlens.llm.storage import BROADCAST_BYTES_TO_TEXTS, discard, free_name, join_measured, ship_package, stored
from spendlens.llm.words import SHINGLE_WORDS, mixed, words_of_lines

# Shorter lines say too little to call one a copy of another.
MIN_WORDS = 3
# Shingles are counted in so many groups, a table of fixed size.
RARITY_BITS = 18
COUNTERS_PER_ROW = 1024
# Lines that share one prefix shingle are split into parts of about this size.
LINES_PER_PART = 50_000
# Prefix shingles brought together in one task, about 40 bytes each.
SHINGLES_PER_TASK = 1_000_000
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 16

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_SHIFT = np.uint64(64 - RARITY_BITS)
_HASH_BITS = np.uint64((1 << 56) - 1)
_PLACED = ["shingle", "doc_id", "line", "size", "place", "first_doc_id", "first_line", "first_size", "first_place"]


def line_shingles(text: bytes, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all lines of ``text``, each with the number of its line.

    A line with fewer than five words is one shingle; one with fewer than
    ``min_words`` has none.
    """
    flat, counts = words_of_lines(text)
    line = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(flat), np.uint64)
    for k in range(SHINGLE_WORDS):
        total *= _FACTOR
        inside = line[k:] == line[: max(len(line) - k, 0)]
        total[: len(inside)] += flat[k:] * inside
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.repeat(counts, counts)
    whole = (place <= size - SHINGLE_WORDS) | ((place == 0) & (size >= min_words))
    return mixed(total[whole]), line[whole]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts, a few megabytes at a time; null is empty."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size) - size) // BYTES_AT_ONCE
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        for start, stop in pairwise(edges):
            rows = batch.slice(start, stop - start)
            yield rows, [text or b"" for text in rows["text"].cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << RARITY_BITS, np.int64)
    for _, texts in _groups(batches):
        found, _ = line_shingles(b"\n".join(texts))
        total += np.bincount((found >> _BUCKET_SHIFT).astype(np.int64), minlength=len(total))
    yield from _packed_counts(total)


def _packed_counts(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts in blocks of many counters, so that few rows are shuffled."""
    blocks = total.reshape(-1, COUNTERS_PER_ROW)
    used = np.flatnonzero(blocks.any(axis=1))
    counts = pa.array([block.tobytes() for block in blocks[used]], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), counts], ["block", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << RARITY_BITS, np.int64)
    blocks = total.reshape(-1, COUNTERS_PER_ROW)
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            blocks[block] += np.frombuffer(counts, np.int64)
    yield from _packed_counts(total)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of shingles by the leading bits of their hash, over the
    whole corpus; the table has 2 ** :data:`RARITY_BITS` entries at any size."""
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    schema = "block bigint, counts binary"
    found = texts.select("text").mapInArrow(_count, schema).repartition("block").mapInArrow(_add_counts, schema)
    for block, part in found.collect():
        counts.reshape(-1, COUNTERS_PER_ROW)[block] = np.frombuffer(part, np.int64)
    return counts


def distinct_in_lines(value: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each line in ascending order, with its number."""
    order = np.argsort(value)
    small = np.uint16 if not len(line) or line[-1] < 1 << 16 else np.int64
    order = order[np.argsort(line[order].astype(small), kind="stable")]
    value, line = value[order], line[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (line[1:] != line[:-1])
    return value[new], line[new]


def ordered_sets(text: bytes, rarity: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each line, rarest first, with their line's number.

    ``rarity`` has a class from 0 to 255 for each group of shingles.  It takes
    the place of a hash's leading bits, so sorted values are in rarity order.
    """
    found, line = line_shingles(text, min_words)
    value = (rarity[(found >> _BUCKET_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found & _HASH_BITS)
    return distinct_in_lines(value, line)


def prefix_length(size: np.ndarray) -> np.ndarray:
    """Shingles of a set among which any similar set must match one."""
    return size - -(-size * MIN_PERCENT // 100) + 1


def line_sets(texts: DataFrame, rarity: np.ndarray, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, line, two halves of a hash of the set, its size and prefix."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _groups(batches):
            value, line = ordered_sets(b"\n".join(texts), rarity, min_words)
            if not len(value):
                continue
            counts = np.array([text.count(b"\n") + 1 for text in texts])
            text = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.flatnonzero(np.diff(line, prepend=-1))
            size = np.diff(starts, append=len(line))
            keys = [np.add.reduceat(mixed(value ^ np.uint64(seed)), starts).view(np.int64) for seed in (1, 2)]
            rank = np.arange(len(line)) - np.repeat(starts, size)
            most = prefix_length(size)
            prefix = value[rank < np.repeat(most, size)].view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(most)]).astype(np.int32)
            own = line[starts]
            doc = batch["doc_id"].take(pa.array(text[own]))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(place[own], pa.int32()), *map(pa.array, keys), pa.array(size, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix))],
                ["doc_id", "line", "key1", "key2", "size", "prefix"],
            )

    return texts.mapInArrow(of, "doc_id bigint, line int, key1 bigint, key2 bigint, size int, prefix array<bigint>")


def full_sets(texts: DataFrame) -> DataFrame:
    """(node, shingles) of the lines listed in ``wanted`` of each document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _groups(batches):
            wanted = batch["wanted"].to_pylist()
            divided = (text.split(b"\n") for text in texts)
            chosen = [lines[at] for lines, places in zip(divided, wanted, strict=True) for at in places]
            value, line = distinct_in_lines(*line_shingles(b"\n".join(chosen), 1))
            offsets = np.searchsorted(line, np.arange(len(chosen) + 1)).astype(np.int32)
            doc = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(wanted)), [len(places) for places in wanted])))
            node = pa.StructArray.from_arrays([doc, pa.array(list(chain.from_iterable(wanted)), pa.int32())], ["doc_id", "line"])
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([node, sets], ["node", "shingles"])

    return texts.mapInArrow(of, "node struct<doc_id: bigint, line: int>, shingles array<bigint>")


def _may_match(size_a: str, place_a: str, size_b: str, place_b: str) -> Column:
    """Length and position bounds of a pair whose first common shingle is at
    the given places of its ordered sets."""
    a, b = F.col(size_a), F.col(size_b)
    most = 1 + F.least(a - F.col(place_a) - 1, b - F.col(place_b) - 1)
    long_enough = (100 * F.least(a, b)) >= (MIN_PERCENT * F.greatest(a, b))
    return long_enough & ((100 + MIN_PERCENT) * most >= MIN_PERCENT * (a + b))


def _by_shingle(batches: Iterator[pa.RecordBatch], buckets: int, common_class: int) -> Iterator[pa.RecordBatch]:
    """The prefix shingles of many lines, those of one bucket in one row,
    without those of ``common_class`` or more.

    A block holds the columns shingle, doc_id, line, size and place, byte by
    byte, so that the bytes that are the same all over compress to nothing.
    """
    for batch in batches:
        count = pc.list_value_length(batch["prefix"]).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(batch)), count)
        shingle = batch["prefix"].flatten().to_numpy()
        columns = [shingle, *(batch[c].to_numpy().astype(np.int64)[row] for c in ("doc_id", "line", "size"))]
        columns.append(np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
        bucket = (shingle.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        common = shingle.view(np.uint64) >> np.uint64(56) >= common_class
        order = np.argsort(bucket, kind="stable")
        order = order[~common[order]]
        table = np.stack(columns)[:, order]
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
        blocks = [np.ascontiguousarray(table[:, a:b]).view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in pairwise(edges)]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), pa.array(blocks, pa.binary())], ["bucket", "block"])


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of two lines or more, from all blocks of some buckets."""
    blocks = [block for batch in batches for block in batch["block"].to_pylist()]
    if not blocks:
        return
    tables = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(np.int64).reshape(5, -1) for b in blocks]
    del blocks
    table = np.concatenate(tables, axis=1)
    del tables
    table = table[:, np.argsort(table[0])]
    same = table[0, 1:] == table[0, :-1]
    table = table[:, np.r_[False, same] | np.r_[same, False]]
    table = table[:, np.lexsort((table[2], table[1], table[0]))]
    starts = np.flatnonzero(np.r_[True, table[0, 1:] != table[0, :-1]][: table.shape[1]])
    first = np.repeat(starts, np.diff(starts, append=table.shape[1]))
    for at in range(0, table.shape[1], ROWS_AT_ONCE):
        own, other = table[:, at : at + ROWS_AT_ONCE], table[1:, first[at : at + ROWS_AT_ONCE]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*own, *other)], _PLACED)


def _postings(firsts: DataFrame) -> DataFrame:
    """Prefix shingles that two lines or more have, with the earliest of
    those lines.

    Most shingles belong to one line, which shows only where all lines with it
    meet.  They travel there in compact blocks.  From ``common_class`` on, more
    than LINES_PER_PART lines may share a shingle.  Those are counted first and
    dealt into parts, each with an earliest line of its own.
    """
    spark = firsts.sparkSession
    total = firsts.agg(F.sum(F.size("prefix"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHINGLES_PER_TASK + 1)
    flat = firsts.select("at.doc_id", "at.line", "size", "prefix")
    common_class = int(4 * np.log2(LINES_PER_PART))
    blocks = flat.mapInArrow(lambda batches: _by_shingle(batches, 4 * partitions, common_class), "bucket bigint, block binary")
    schema = ", ".join(f"{name} bigint" for name in _PLACED)
    rare = blocks.repartition(partitions, "bucket").mapInArrow(_shared_shingles, schema)

    def line(start: str) -> list[Column]:
        at = F.struct(F.col(f"{start}doc_id").alias("doc_id"), F.col(f"{start}line").cast("int").alias("line")).alias("at")
        return [at, *(F.col(f"{start}{c}").cast("int").alias(c) for c in ("size", "place"))]

    rare = rare.select("shingle", *line(""), F.lit(1).alias("parts"), F.lit(0).alias("part"), F.struct(*line("first_")).alias("first"))

    rows = firsts.select("at", "size", F.posexplode("prefix").alias("place", "shingle"))
    rows = rows.where(F.shiftrightunsigned("shingle", 56) >= common_class)
    repeated = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("lines"))
    parts = F.ceil(F.col("lines") / LINES_PER_PART).cast("int").alias("parts")
    shared = stored(repeated.where("lines > 1").select("shingle", parts), "repeated-shingles")
    dealt = join_measured(rows, shared, ["shingle"], "inner").withColumn("part", F.pmod(F.xxhash64("at"), "parts").cast("int"))
    group = Window.partitionBy("shingle", "part").orderBy("at")
    common = dealt.withColumn("first", F.first(F.struct("at", "size", "place")).over(group))
    return rare.unionByName(common)


def rarity_classes(counts: np.ndarray) -> np.ndarray:
    """Eight classes for each doubling of the count, rare ones lowest."""
    return np.minimum(np.log2(counts + 1) * 4, 255).astype(np.uint8)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line) of every line that is similar to an earlier one.

    Lines are numbered from 0 within their text.  A null text has no lines.
    Lines of fewer than ``min_words`` words are never listed, even when they
    repeat exactly: most are ends of wrapped sentences.  1 lists them too.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = shingle_counts(texts)
    sets = stored(line_sets(texts, rarity_classes(counts), min_words), "line-sets")
    at = F.struct("doc_id", "line").alias("at")
    key = ["key1", "key2", "size"]
    firsts = sets.select(*key, "prefix", at).groupBy(*key).agg(F.min(F.struct("at", "prefix")).alias("_first"))
    firsts = stored(firsts.select("size", "_first.at", "_first.prefix"), "distinct-lines")
    first = sets.groupBy(*key).agg(F.min(at).alias("_first"), F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    copies = stored(sets.select(*key, at).join(first, key).where(F.col("at") > F.col("_first")).select("at"), "copies")
    discard(sets)
    postings = stored(_postings(firsts), "postings")
    discard(firsts)

    wanted = postings.select("at").distinct().groupBy("at.doc_id").agg(F.collect_list("at.line").alias("wanted"))
    chosen = join_measured(texts, stored(wanted, "wanted"), ["doc_id"], "inner", 32 + 8 * F.size("wanted"), BROADCAST_BYTES_TO_TEXTS)
    full = stored(full_sets(chosen), "shingles")

    # Most copies resemble the earliest line of their group.
    nearest = postings.where((F.col("first.at") < F.col("at")) & _may_match("first.size", "first.place", "size", "place"))
    found = stored(confirmed(nearest.select(F.col("first.at").alias("a"), F.col("at").alias("b")).distinct(), full), "found")
    # The others are held against every earlier line of their groups, in all parts.
    open_lines = postings.join(found.select(F.col("b").alias("at")).distinct(), "at", "left_anti")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    late = open_lines.select("shingle", every, F.col("at").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"))
    early = postings.select("shingle", "part", F.col("at").alias("a"), "size", "place")
    pairs = late.join(early, ["shingle", "part"]).where((F.col("a") < F.col("b")) & _may_match("size", "place", "size_b", "place_b"))
    more = confirmed(pairs.select("a", "b").distinct(), full)

    similar = found.select(F.col("b").alias("at")).union(more.select(F.col("b").alias("at")))
    return copies.union(similar).distinct().select("at.doc_id", "at.line")


def without_repeated_lines(docs: DataFrame, listed: str = "removed_lines", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and listed, ascending, in
    the column ``listed`` (empty where none are), which replaces any such one.

    Lines of fewer than ``min_words`` words always stay, even when they repeat
    exactly.  Other columns and the order of lines stay.  A text that loses all
    its lines becomes empty; a null text stays null.
    """
    own = docs.drop(listed)
    name = free_name(own, "_removed")
    removed = repeated_lines(docs, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias(name))
    joined = join_measured(own, stored(removed, "removed"), ["doc_id"], "left", 32 + 4 * F.size(name), BROADCAST_BYTES_TO_TEXTS)
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(name, i))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({"text": text, listed: F.coalesce(name, F.array().cast("array<int>"))}).drop(name)
