"""Pairs of sets that may be similar, by an exact join on their prefixes.

All sets put their shingles in one order, rarest first.  Two sets with a
Jaccard similarity of ``percent`` or more have their first common shingle
early in both: within about a seventh of the smaller one and a quarter of the
larger one, at 75 percent.  Text that many sets share comes later in the order,
so it brings no pairs together unless little else is in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import join_measured, stored

# Shingles are counted in so many groups, a table of fixed size.
RARITY_BITS = 18

_BUCKET_SHIFT = np.uint64(64 - RARITY_BITS)
_HASH_BITS = np.uint64((1 << 56) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        found = batch["shingles"].flatten().to_numpy().view(np.uint64)
        total += np.bincount((found >> _BUCKET_SHIFT).astype(np.int64), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "sets"])


def rarity_classes(sets: DataFrame) -> np.ndarray:
    """A class from 0 to 255 for each group of shingles, rare ones lowest."""
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    found = sets.select("shingles").mapInArrow(_count, "bucket bigint, sets bigint").groupBy("bucket").agg(F.sum("sets"))
    table = found.toArrow()
    counts[table[0].to_numpy()] = table[1].to_numpy()
    return np.minimum(np.log2(counts + 1) * 8, 255).astype(np.uint8)


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """node, size and the ordered shingles among which a similar set must
    match one."""
    rarity = rarity_classes(sets)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts = [], []
            for row in batch["shingles"]:
                found = row.values.to_numpy().view(np.uint64)
                group = rarity[(found >> _BUCKET_SHIFT).astype(np.int64)].astype(np.uint64)
                ordered = np.sort((group << np.uint64(56)) | (found & _HASH_BITS))
                sizes.append(len(found))
                firsts.append(ordered[: len(found) - -(-len(found) * percent // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))], ["node", "size", "prefix"]
            )

    return sets.select("node", "shingles").mapInArrow(of, "node bigint, size bigint, prefix array<bigint>")


def pairs_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that hold every pair of similar ``sets`` (node,
    shingles) whose nodes are in different ``groups`` (node, component).

    A node without a group is one of its own.  For each shingle the largest
    group is set apart: its members are only held against the other nodes, so
    many copies of one text are not held against each other.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    named = prefixes(sets, percent).join(groups, "node", "left").join(sizes, "component", "left")
    group = F.struct(F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("component", "node").alias("name")).alias("group")
    rows = stored(named.select("node", "size", group, "prefix"), "prefixes").select(
        "node", "size", "group", F.posexplode("prefix").alias("place", "shingle")
    )
    # Only here can the first common shingle with a set of this size or more be.
    leads = 2 * percent * F.col("size") <= (100 + percent) * (F.col("size") - F.col("place"))
    rows = rows.withColumn("leads", leads)
    met = rows.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("main"), F.max("leads").alias("led"))
    met = stored(met.where(F.col("led") & (F.col("least") != F.col("main"))).select("shingle", "main"), "shared-shingles")
    rows = stored(join_measured(rows, met, ["shingle"], "inner", 48).withColumn("apart", F.col("group") != F.col("main")), "postings")

    small = rows.where("leads").select("shingle", "apart", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "place", "group")))
    large = rows.select("shingle", "apart", *(F.col(c).alias(f"{c}_b") for c in ("node", "size", "place", "group")))
    a, b = F.col("size_a"), F.col("size_b")
    most = F.least(a - F.col("place_a"), b - F.col("place_b"))
    fits = (a <= b) & (100 * a >= percent * b) & ((100 + percent) * most >= percent * (a + b)) & (F.col("group_a") != F.col("group_b"))
    pairs = small.where("apart").drop("apart").join(large.drop("apart"), "shingle").where(fits)
    pairs = pairs.union(small.where("NOT apart").drop("apart").join(large.where("apart").drop("apart"), "shingle").where(fits))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
