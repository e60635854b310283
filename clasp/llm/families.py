"""Groups of similar rows: connected components, and exact comparison within large groups.

A family is a set of rows that candidate links connect.  Its rows are compared exactly in
blocks: a family over the block limit is cut into chunks, and every pair of chunks meets in
a block of its own.  So no task holds more than two chunks, and no pair goes unseen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.session import written_table

BLOCK_KEYS = ["_llm_bundle", "_llm_i", "_llm_j"]
#: Most rows of a few numbers and digests that are sent to every executor, where they take about 50 MB.
BROADCAST_ROWS = 500_000


def small_side(table: DataFrame) -> DataFrame:
    """A written table of narrow rows, to be joined by broadcast while it has ``BROADCAST_ROWS`` rows at most.

    The other side, such as whole texts, then stays where it is.  With more rows Spark shuffles both.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links ``a[k] - b[k]`` lead to, for rows 0 to n - 1."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from bigint columns ``src`` and ``dst``.

    Alternating stars: every node's larger neighbours, then its smaller ones, are hung on the
    smallest.  A node with very many links costs a row for each, never a group in memory.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
    links = written_table(
        edges.where("src <> dst").select(pair("src", "dst").alias("e")).select("e.*").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("dst", "src")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("low"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("src"), F.least("u", "low").alias("dst"))
        hung = written_table(hung.distinct(), "links")
        least = hung.groupBy("src").agg(F.min("dst").alias("low"))
        ends = F.explode(F.array("src", "dst")).alias("src")
        small = hung.join(least, "src").select(ends, F.col("low").alias("dst"))
        links = written_table(small.where("src <> dst").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)


def comparison_blocks(members: DataFrame, limit: int, weight: str = "weight") -> DataFrame:
    """Repeat rows so that any two of one ``component`` meet in a group of ``BLOCK_KEYS``.

    A block holds rows of about ``limit`` in weight, or two chunks of that.  Small families share
    blocks.  ``_llm_side`` tells the chunks apart: pairs within side 0 are compared in the block of
    that chunk alone, where every row has side 0.
    """
    sizes = written_table(members.groupBy("component").agg(F.sum(weight).alias("_llm_weight")), "family-sizes")
    bundles = int((sizes.where(F.col("_llm_weight") <= limit).agg(F.sum("_llm_weight")).first()[0] or 0) // limit) + 1
    chunks = F.ceil(F.col("_llm_weight") / limit).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_llm_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_llm_chunks") - 1))
    return (
        members.join(sizes, "component").withColumn("_llm_chunks", chunks)
        .withColumn("_llm_own", own).withColumn("_llm_other", other)
        .withColumns({
            "_llm_bundle": F.when(F.col("_llm_chunks") > 1, F.col("component")).otherwise(
                -1 - F.pmod(F.xxhash64("component"), F.lit(bundles))),
            "_llm_i": F.least("_llm_own", "_llm_other"),
            "_llm_j": F.greatest("_llm_own", "_llm_other"),
            "_llm_side": (F.col("_llm_own") > F.col("_llm_other")).cast("int"),
        })
        .drop("_llm_weight", "_llm_chunks", "_llm_own", "_llm_other")
    )
