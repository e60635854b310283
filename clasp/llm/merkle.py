"""A Merkle manifest that stores every tenth level and makes the others anew for proofs.

Each row's digest is a leaf of its group's tree, and the roots of those trees are the leaves
of one more tree, whose root stands for the whole table.  A tree is cut into aligned subtrees
of ``LEVELS`` levels.  Only the subtrees' leaves and roots are stored: a proof takes the
siblings within a subtree from interior nodes that are computed again from its stored leaves
and dropped at once.  So the manifest is hardly larger than the leaves, and no task ever holds
more than one subtree, however large a group is.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clasp.session import written_table

#: Levels from one stored level to the next: subtrees have up to 2 ** LEVELS leaves.
LEVELS = 10
PROOF = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """Stored levels, from the leaves up: of the groups' trees, and of the tree above them."""

    groups: list[DataFrame]
    above: list[DataFrame]
    root: str | None
    apart: int


def leaf_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _interior(leaves: list[str], width: int, apart: int) -> list[list[str]]:
    """All levels of a subtree, from its leaves up; ``width`` nodes stand in the whole tree at the leaves' level."""
    levels = [leaves]
    for _ in range(min(apart, (width - 1).bit_length())):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k : k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return levels


def _subtree_root(apart: int, key: tuple, nodes: pa.Table) -> pa.Table:
    tree, width, block = (k.as_py() for k in key)
    top = _interior(nodes.sort_by("position")["digest"].to_pylist(), width, apart)[-1]
    return pa.table({"tree": [tree], "position": [block], "width": [-(-width >> apart)], "digest": top})


def _subtree_proofs(apart: int, nodes: pa.Table, parent: pa.Table) -> pa.Table:
    """Append each node's way to the root: siblings within the subtree, then the parent's way."""
    nodes = nodes.sort_by("position")
    levels = _interior(nodes["digest"].to_pylist(), nodes["width"][0].as_py(), apart)
    way = parent["proof"][0].as_py()
    height, at = len(levels) - 1, np.arange(len(nodes))
    # Places in one pool of digests; place 0 is the missing sibling.
    pool, sides = [""], np.zeros((2, len(nodes), height + len(way)), np.int64)
    for k, level in enumerate(levels[:-1]):
        other = (at >> k) ^ 1
        place = np.where(other < len(level), len(pool) + other, 0)
        is_right = (at >> k) & 1 == 1
        sides[0, is_right, k], sides[1, ~is_right, k] = place[is_right], place[~is_right]
        pool += level
    for k, step in enumerate(way, height):
        sides[:, :, k] = [[len(pool)], [len(pool) + 1]]
        pool += [step["left"], step["right"]]
    pool = pa.array(pool, pa.string())
    steps = pa.StructArray.from_arrays([pool.take(pa.array(side.ravel())) for side in sides], names=["left", "right"])
    proofs = pa.ListArray.from_arrays(np.arange(len(nodes) + 1, dtype=np.int32) * (height + len(way)), steps)
    return nodes.append_column("proof", proofs)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``position`` of each row in its ``tree`` by ``order``, gap-free from 0, and the tree's ``width``.

    Equal rows are told apart by the row number they were written with, so that ranges can part them.
    """
    rows = written_table(rows.withColumn("_llm_row", F.monotonically_increasing_id()), "manifest-rows")
    keys = ["tree", *order, "digest", "_llm_row"]
    ranges = written_table(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_llm_row")
        .withColumn("_llm_at", F.monotonically_increasing_id()), "manifest-ranges")
    ranges = ranges.withColumn("_llm_range", F.shiftright("_llm_at", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_llm_range").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each tree and range, so small next to the rows.
    sizes = ranges.groupBy("tree", "_llm_range").agg(F.min("_llm_at").alias("_llm_first"), F.count("*").alias("n"))
    offsets = sizes.select("tree", "_llm_range", F.sum("n").over(whole).alias("width"), (
        F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_llm_first")).alias("_llm_shift"))
    return ranges.join(offsets, ["tree", "_llm_range"]).withColumn(
        "position", F.col("_llm_at") + F.col("_llm_shift")).drop("_llm_at", "_llm_range", "_llm_shift")


def _stored_levels(leaves: DataFrame, apart: int) -> list[DataFrame]:
    """Every ``apart``-th level of all trees; a tree's last stored level is its root alone."""
    levels = [written_table(leaves, "manifest-level")]
    while not (open_ := levels[-1].where("width > 1")).isEmpty():
        block = F.shiftright("position", apart).alias("block")
        levels.append(written_table(
            open_.select("tree", "width", "position", "digest").groupBy("tree", "width", block)
            .applyInArrow(lambda key, nodes: _subtree_root(apart, key, nodes),
                          "tree string, position bigint, width bigint, digest string"), "manifest-level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("width = 1").select("tree", "digest") for level in levels])


def store_manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf",
                   apart: int = LEVELS) -> Manifest:
    """Build the trees over ``leaves``: one for each ``group_col`` (null is a group), by ``order_col``, null first.

    Groups are ordered by name as bytes, null first.  Rows that repeat an ``order_col`` are ordered by
    leaf.  Other columns of ``leaves`` are kept beside their leaf.
    """
    # A mark before each name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order_col).alias("_llm_order"), F.col(leaf_col).alias("digest"),
                         F.struct(*[F.col(c) for c in leaves.columns]).alias("row"))
    groups = _stored_levels(_numbered(rows, ["_llm_order"]).drop("_llm_order"), apart)
    names = _roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    above = _stored_levels(_numbered(names, ["name"]), apart)
    root = above[-1].first()
    return Manifest(groups, above, root and root["digest"], apart)


def _with_proofs(levels: list[DataFrame], roots: DataFrame, apart: int) -> DataFrame:
    """The first of ``levels`` with each node's proof; ``roots`` has ``tree`` and the ``proof`` of its root."""
    parents = None
    for level in reversed(levels):
        proved = level.where("width = 1").join(roots, "tree").select(*level.columns, "proof")
        if parents is not None:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema) + f", proof {PROOF}"
            proved = proved.union(
                level.where("width > 1").groupBy("tree", F.shiftright("position", apart).alias("block"))
                .cogroup(parents.groupBy("tree", F.col("position").alias("block")))
                .applyInArrow(lambda nodes, parent: _subtree_proofs(apart, nodes, parent), schema))
        parents = proved.select("tree", "position", "proof")
    return proved


def extract_proofs(manifest: Manifest) -> DataFrame:
    """Every leaf's row, its group's ``subroot``, and its ``proof``: per level the digests left and right of it.

    A node without a sibling has two empty strings.  ``fold_proof`` leads from a leaf to the root.
    """
    empty = F.array().cast(PROOF)
    top = manifest.above[0].select("tree").distinct().select("tree", empty.alias("proof"))
    names = written_table(_with_proofs(manifest.above, top, manifest.apart).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof"), "manifest-subroots")
    proved = _with_proofs(manifest.groups, names.select("tree", "proof"), manifest.apart)
    return proved.join(names.select("tree", "subroot"), "tree").select("row.*", "subroot", "proof")
