"""Byte-balanced shards by multiway Karmarkar-Karp differencing.

Equal texts form one indivisible group.  Each group starts as a partial partition
``(size, 0, ..., 0)``; the two partial partitions with the largest spread are combined
again and again, one laid largest-first against the other smallest-first, until one is
left.  Groups are differenced in hash blocks on the workers, then the blocks' own partial
partitions are differenced the same way, level by level, so no task ever sees more than
``block_size`` of them however many groups there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.llm.columns import refuse_clashes
from clasp.operators.ordinals import dense_ordinal
from clasp.session import written_table

#: Partial partitions differenced in one task.
BLOCK_SIZE = 1 << 14


def difference(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of ``parts`` sums) into one.

    Returns an array of the same shape: the final part that each input part joins.
    Ties are broken by row order, so the result depends on the input alone.
    """
    n, parts = partials.shape
    order = np.argsort(-partials, axis=1, kind="stable")
    sums = list(np.take_along_axis(partials, order, 1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]
        rank = np.argsort(-joined, kind="stable")
        joined = joined[rank]
        merges.append((a, b, rank))
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(joined[-1] - joined[0]), len(sums)))
        sums.append(joined)
    labels: list = [None] * len(sums)
    labels[-1] = np.arange(parts)
    for node in range(len(merges) - 1, -1, -1):  # from the last merge down to the inputs
        a, b, rank = merges[node]
        final, labels[n + node] = labels[n + node], None
        labels[a], labels[b] = np.empty(parts, int), np.empty(parts, int)
        labels[a][rank] = final
        labels[b][parts - 1 - rank] = final
    out = np.empty((n, parts), int)
    np.put_along_axis(out, order, np.array(labels[:n]).reshape(n, parts), 1)
    return out


def _difference_groups(parts: int):
    def solve(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_llm_group", ignore_index=True)
        partials = np.zeros((len(block), parts), np.int64)
        partials[:, 0] = block["_llm_bytes"]
        return block.assign(_llm_part=difference(partials)[:, 0])

    return solve


def _difference_blocks(parts: int):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        names = np.sort(rows["_llm_block"].unique())
        partials = np.zeros((len(names), parts), np.int64)
        at = np.searchsorted(names, rows["_llm_block"]), rows["_llm_part"].to_numpy()
        partials[at] = rows["_llm_bytes"]
        return rows.assign(_llm_next=difference(partials)[at])

    return solve


def _assign_groups(groups: DataFrame, parts: int, block_size: int) -> DataFrame:
    """``_llm_group``, ``shard`` for groups with ``_llm_bytes``."""
    spark = groups.sparkSession
    blocks = groups.count() // block_size + 1
    block = F.pmod(F.xxhash64("_llm_group"), F.lit(blocks)).alias("_llm_block")
    schema = "_llm_group binary, _llm_bytes bigint, _llm_block bigint, _llm_part int"
    placed = written_table(
        groups.select("_llm_group", "_llm_bytes", block).groupBy("_llm_block")
        .applyInPandas(_difference_groups(parts), schema), "shard-groups")
    while blocks > 1:
        # One row for each block and part: a table smaller than the groups by about block_size / parts.
        partials = placed.groupBy("_llm_block", "_llm_part").agg(F.sum("_llm_bytes").alias("_llm_bytes"))
        fewer = blocks // block_size + 1
        moves = partials.withColumn("_llm_above", F.pmod(F.xxhash64("_llm_block"), F.lit(fewer))).groupBy(
            "_llm_above").applyInPandas(
            _difference_blocks(parts),
            "_llm_block bigint, _llm_part int, _llm_bytes bigint, _llm_above bigint, _llm_next int")
        placed = written_table(
            placed.join(moves.drop("_llm_bytes"), ["_llm_block", "_llm_part"]).select(
                "_llm_group", "_llm_bytes", F.col("_llm_above").alias("_llm_block"),
                F.col("_llm_next").alias("_llm_part")), "shard-groups")
        blocks = fewer
    return placed.select("_llm_group", F.col("_llm_part").alias("shard"))


def shard_documents(
    docs: DataFrame, shards: int = 24, text_col: str = "text", row_overhead: int = 8, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus ``row_overhead``), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (the row's place in its shard, gapless from 0) and drops the text.

    Rows with equal texts share a shard.  A null text counts as the empty one.  A group
    larger than an even share fills its shard alone.  Repeated rows each get a slot; an
    empty table gives an empty result.  An input column named like an added one is an error.
    """
    refuse_clashes(docs, ["size", "text_crc32", "shard", "slot"], text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = written_table(
        docs.withColumns({
            "size": (F.octet_length(text) + row_overhead).cast("bigint"),
            "text_crc32": F.crc32(text).cast("bigint"),
            "_llm_group": F.unhex(F.md5(text)),
            "_llm_row": F.monotonically_increasing_id(),
        }).drop(text_col), "shard-rows")
    groups = rows.groupBy("_llm_group").agg(F.sum("size").alias("_llm_bytes"))
    placed = written_table(rows.join(_assign_groups(groups, shards, block_size), "_llm_group"), "shard-placed")
    return dense_ordinal(placed, ["shard"], "_llm_row", "slot").drop("_llm_group", "_llm_row")
