"""Document placement by a weighted hash tree.

Storage is described as regions that hold racks that hold shards, each shard
with a weight.  A document descends the tree: at every level each branch
draws a number from the document's key and the branch's name, scaled by the
branch's weight, and the best draw wins.  The key alone decides, so documents
keep their place when others come or go.  When a weight changes, documents
move only into or out of the branches whose weight changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.numbering import numbered

# A tree is a weight-to-be-summed number for a shard, or a dict of branches.
Tree = dict


def balanced_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Equal shards numbered from 0, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own.

    No other branch changes its weight, so the new shard takes documents from
    all others and none moves between those.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def tree_for(shards: int, first: int = 16) -> Tree:
    """The tree for any number of shards in a store that began with ``first``.

    Shards added since then have regions of their own, so that one more shard
    takes documents only into itself, time after time.
    """
    tree = balanced_tree(min(shards, first))
    for shard in range(first, shards):
        tree = with_new_shard(tree, shard)
    return tree


def weight_of(branch: Tree | float) -> float:
    return sum(map(weight_of, branch.values())) if isinstance(branch, dict) else branch


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential draw at rate ``weight``: the lowest one wins a branch in
    proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.ln(uniform) / F.lit(float(weight))


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard number that ``key`` reaches in ``tree``."""
    names = [name for name in tree if weight_of(tree[name]) > 0]
    draws = [F.struct(_draw(key, f"{path}/{name}", weight_of(tree[name])), F.lit(i)) for i, name in enumerate(names)]
    winner = F.array_min(F.array(*draws))["col2"]
    ends = [shard_of(key, tree[n], f"{path}/{n}") if isinstance(tree[n], dict) else F.lit(int(n)) for n in names]
    return reduce(lambda rest, i: F.when(winner == i, ends[i]).otherwise(rest), range(len(ends) - 1), ends[-1])


def place(docs: DataFrame, shards: int, first: int = 16, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, and ``grown_shard``: where each document would
    be with one more shard.  A null key is a key.  See :func:`tree_for`."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return docs.withColumns({"shard": shard_of(text, tree_for(shards, first)), "grown_shard": shard_of(text, tree_for(shards + 1, first))})


def with_slots(placed: DataFrame, order: list[str]) -> DataFrame:
    """``placed``, a stored table, with gapless ``slot`` numbers per shard."""
    return numbered(placed, ["shard"], order, "slot")
