"""Near-duplicate documents by a MinHash forest.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  Candidates come from a forest of sorted orders:
each tree orders the documents by eight of their MinHash values, so documents
that share many shingles tend to share a long beginning and stand side by
side.  Documents for which the orders may miss a partner, in crowded regions
and with few shingles, are also joined exactly.  Every candidate is confirmed
on the full shingle sets.

Documents with equal sets are joined first and enter the forest once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spendlens.llm.components import components
from spendlens.llm.prefixes import pairs_between_groups
from spendlens.llm.storage import join_measured, ship_package, stored
from spendlens.llm.words import in_parts, mixed, shingles

MIN_PERCENT = 75
TREES = 32
LEVELS = 8
# Documents with fewer shared levels are not compared.
MIN_LEVELS = 3
# Neighbours looked at on each side.  A document with more that share enough
# levels is crowded, and its remaining partners are found by an exact join.
NEIGHBOURS = 4
# Smaller sets fill too few bins for the trees to be independent, so all trees
# can miss a pair together.  They are joined exactly as well.
SMALL_SET = 64

_BINS = TREES * LEVELS
_EDGES = np.arange(_BINS, dtype=np.uint64) << np.uint64(56)
_PLACES = np.random.default_rng(11).permutation(_BINS)


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """One value for each of 256 bins: the smallest shingle hash of the bin
    or, if it has none, that of the next bin that has one.

    ``hashes`` are sorted, so a bin's smallest is the first from its edge on.
    """
    first = np.searchsorted(hashes, _EDGES)
    own = hashes[first % len(hashes)]
    gap = ((own >> np.uint64(56)) - np.arange(_BINS, dtype=np.uint64)) & np.uint64(0xFF)
    return mixed(own + gap * np.uint64(0x9E3779B97F4A7C15))[_PLACES]


def tree_keys(values: np.ndarray) -> list[int]:
    """Two 64-bit integers for each tree: eight levels of 16 bits."""
    return (values >> np.uint64(48)).astype(">u2").view(">i8").tolist()


def outline(values: np.ndarray) -> bytes:
    """One bit of every MinHash value, to estimate a pair's similarity."""
    return np.packbits((values & np.uint64(1)).astype(bool)).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            hashes = shingles(text)
            if len(hashes):
                values = minhashes(hashes)
                rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), tree_keys(values), outline(values)))
            else:
                rows.append((0, None, None, None))
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "set_key", "trees", "outline"])


def _similar_outlines(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether outlines agree as often as similar sets' do, with five standard
    deviations to spare; small sets fill few bins and so vary more."""
    bits = 8 * a.shape[1]
    agree = 1 - np.bitwise_count(a ^ b).sum(axis=1) / bits
    expected = (1 + MIN_PERCENT / 100) / 2
    independent = bits * (1 - np.exp(-sizes / bits)) / 1.5
    return agree >= expected - 5 * np.sqrt(expected * (1 - expected) / np.maximum(independent, 1))


def _together(table: pa.Table | pa.RecordBatch, near: slice, far: slice) -> np.ndarray:
    """Whether rows share a tree and enough levels of it."""
    tree, high = table["tree"].to_numpy(), table["high"].to_numpy()
    return ((high[near] ^ high[far]).view(np.uint64) >> np.uint64(64 - 16 * MIN_LEVELS) == 0) & (tree[near] == tree[far])


def _crowded(docs: np.ndarray) -> pa.RecordBatch:
    own = pa.array(np.unique(docs), pa.int64())
    return pa.RecordBatch.from_arrays([own, own, pa.array(np.zeros(len(own), np.int64))], ["a", "b", "differ"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by (tree, high, low), and a pair of
    each crowded document with itself.

    What lies beyond the first and the last row is not known, so those rows
    and the ones beside them that share their levels count as crowded.
    """
    last = None
    for batch in batches:
        table = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks()
        if not len(table):
            continue
        if last is None:
            yield _crowded(table["rep"].to_numpy()[: NEIGHBOURS + 1][_together(table, slice(NEIGHBOURS + 1), slice(1))])
        last = table.slice(max(0, len(table) - NEIGHBOURS - 1)).combine_chunks().to_batches()[0]
        doc, size = (table[c].to_numpy() for c in ("rep", "n_shingles"))
        lines = np.frombuffer(b"".join(table["outline"].to_pylist()), np.uint8).reshape(len(table), -1)
        if len(table) > NEIGHBOURS + 1:
            beyond = np.flatnonzero(_together(table, slice(NEIGHBOURS + 1, None), slice(None, -NEIGHBOURS - 1)))
            yield _crowded(np.concatenate([doc[beyond], doc[beyond + NEIGHBOURS + 1]]))
        found = []
        for apart in range(1, min(NEIGHBOURS, len(table) - 1) + 1):
            near, far = slice(apart, None), slice(None, -apart)
            small, large = np.minimum(size[near], size[far]), np.maximum(size[near], size[far])
            at = np.flatnonzero(_together(table, near, far) & (100 * small >= MIN_PERCENT * large))
            at = at[_similar_outlines(lines[at], lines[at + apart], small[at])]
            agree = np.bitwise_count(lines[at] ^ lines[at + apart]).sum(axis=1, dtype=np.int64)
            found.append((np.minimum(doc[at], doc[at + apart]), np.maximum(doc[at], doc[at + apart]), agree))
        if found:
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "differ"])
    if last is not None:
        yield _crowded(last["rep"].to_numpy()[_together(last, slice(None), slice(-1, None))])


def candidates(sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, differ) of documents that stand close together
    in some tree; ``differ`` counts the differing bits of their outlines.
    Crowded documents, which may have more partners, are paired with themselves.

    The orders are cut into ranges of rows, whatever their keys, so a large
    group of copies is shared out.  Documents that a cut may part from a
    partner count as crowded.
    """
    trees = F.expr(f"transform(sequence(0, {TREES - 1}), i -> struct(i AS tree, trees[2 * i] AS high, trees[2 * i + 1] AS low))")
    rows = sets.select("rep", F.col("n_shingles"), "outline", F.inline(trees))
    order = ["tree", "high", "low", "rep"]
    pairs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a bigint, b bigint, differ bigint")
    return pairs.groupBy("a", "b").agg(F.min("differ").alias("differ"))


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        lists = [shingles(text).view(np.int64) for text in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lists, pa.list_(pa.int64()))], ["node", "shingles"])


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets (node, shingles) are similar
    enough.  Only sets of listed pairs are moved, once for each pair."""
    sides = stored(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")), "pairs")
    both = join_measured(full, sides, ["node"], "inner", 64).groupBy("a", "b")
    sets = both.agg(*(F.collect_list(F.when(F.col("node") == F.col(c), F.col("shingles")))[0].alias(f"_{c}") for c in "ab"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return sets.where(100 * shared >= MIN_PERCENT * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def _parent_candidates(pairs: DataFrame) -> DataFrame:
    """For each document the earlier one it resembles most."""
    return pairs.groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a"))


def _with_first_members(apart: DataFrame) -> DataFrame:
    """Pairs between groups, and the same with each group's first document:
    the text that copies were made from is close to all of them, but may have
    no place beside each in any tree."""
    ends = [F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")) for a in ("a", "a_name") for b in ("b", "b_name")]
    return apart.select(F.inline(F.array(*ends))).distinct()


def _named(column: str, names: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the component of ``column``, itself if it has none."""
    named = pairs.join(names.toDF(column, "_name"), column, "left")
    return named.withColumn(f"{column}_name", F.coalesce("_name", column)).drop("_name")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``
    (doc_id, text); other columns are not read.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included; ``kept`` marks that document.  Null and wordless texts have
    no shingles and no links.  Rows that repeat a doc_id share one result.

    Most links of a large group are needless once the group hangs together.
    So each document is first compared with its most similar earlier
    candidate.  After that only candidates in different groups are compared,
    and the first documents of their groups.  Last, crowded documents and small
    sets are joined exactly with those of other groups.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, set_key binary, trees array<bigint>, outline binary"
    signed = stored(texts.mapInArrow(_sign, schema), "signatures")
    members = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    members = stored(signed.select("doc_id", "n_shingles", "set_key").join(members, "set_key", "left").drop("set_key"), "members")
    alone = members.where(F.col("doc_id") == F.col("rep")).select("rep").distinct()
    sets = signed.where("n_shingles > 0").withColumnRenamed("doc_id", "rep").dropDuplicates(["rep"])
    sets = stored(join_measured(sets, alone, ["rep"], "left_semi"), "sets")
    met = stored(candidates(sets), "candidates")
    pairs = met.where("a < b")
    small = sets.where(F.col("n_shingles") < SMALL_SET).select("rep")
    exact = stored(met.where("a = b").select("a").union(small).distinct().toDF("node"), "exact")

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(exact).distinct(), "wanted")
    chosen = join_measured(texts, wanted, ["doc_id"], "left_semi")
    full = stored(chosen.mapInArrow(_shingle_lists, "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "shingles")

    links = stored(confirmed(_parent_candidates(pairs), full), "links")
    groups = components(links)
    apart = _named("b", groups, _named("a", groups, pairs)).where(F.col("a_name") != F.col("b_name"))
    more = stored(confirmed(_with_first_members(apart), full), "links")
    groups = components(links.union(more))
    rest = pairs_between_groups(join_measured(full, exact, ["node"], "left_semi"), groups, MIN_PERCENT)
    rest = stored(confirmed(rest.join(pairs, ["a", "b"], "left_anti"), full), "links")
    groups = components(links.union(more).union(rest))

    named = members.join(groups.toDF("rep", "component"), "rep", "left")
    component = F.coalesce("component", "rep", "doc_id").alias("component_id")
    return named.select("doc_id", "n_shingles", component).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, all columns as they are."""
    dropped: Column = ~F.col("kept")
    gone = stored(near_duplicate_groups(docs).where(dropped).select("doc_id").distinct(), "near-duplicates")
    return join_measured(docs, gone, ["doc_id"], "left_anti")
