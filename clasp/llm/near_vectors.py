"""Embedding near-duplicates by sorted projection passes.

Each pass signs every vector with random hyperplanes, orders all vectors by the signs read
as one number, and compares each with its next neighbours.  Close vectors agree on most
signs, so they lie close together in most passes.  Verified pairs of all passes are united
into families, whose members are then compared with each other exactly: a vector with more
close partners than a window holds still finds all of them.

The chance to meet falls with the number of vectors and with how crowded they lie.  So a few
made-up twins, each just close enough to a vector of the table, take part in the passes, and
passes are added until nearly all twins have joined their vector's family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.llm.families import BLOCK_KEYS, comparison_blocks, connected_components, local_components
from clasp.llm.workers import once_per_worker
from clasp.session import written_table

#: Passes of the first turn, and the neighbours that each vector is compared with.
PASSES, WINDOW = 12, 40
#: Vectors that get a twin, and the share of twins that must be found.
TWINS, LEAST_FOUND = 2000, 0.995
#: Added to a vector's node for its twin.
TWIN = 1 << 62
#: Rows in one task of a pass.  Windows end with a task, which few pairs of so many rows notice.
ROWS_PER_TASK = 20_000
#: Vectors in one chunk of a family.
CHUNK = 1024


@once_per_worker
def _planes(first: int, passes: int, dimension: int) -> np.ndarray:
    return np.random.default_rng([first, dimension]).standard_normal((dimension, passes * 63)).astype(np.float32)


def _unit(vectors: list | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded to one length, and their true lengths."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    padded = np.zeros((len(vectors), lengths.max(initial=1)))
    for row, vector in zip(padded, vectors):
        row[: len(vector)] = vector
    padded /= np.abs(padded).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return padded / np.linalg.norm(padded, axis=1, keepdims=True), lengths


def _sign(first: int, passes: int):
    @F.arrow_udf("array<bigint>")
    def sign(vectors: pa.Array) -> pa.Array:
        unit, lengths = _unit(vectors.to_numpy(zero_copy_only=False))
        keys = np.zeros((len(unit), passes), np.int64)
        for length in np.unique(lengths):
            at = lengths == length
            signs = (unit[at, :length].astype(np.float32) @ _planes(first, passes, int(length)) > 0).reshape(-1, passes, 63)
            keys[at] = signs @ (1 << np.arange(62, -1, -1, dtype=np.int64))
        return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, passes, dtype=np.int32), keys.ravel())

    return sign


def _twin(least: float):
    @F.arrow_udf("array<double>")
    def twin(vectors: pa.Array) -> pa.Array:
        """A vector in a random direction from each, at a cosine just over ``least``."""
        unit, lengths = _unit(vectors.to_numpy(zero_copy_only=False))
        aside = np.random.default_rng(len(unit)).standard_normal(unit.shape)
        aside[np.arange(unit.shape[1]) >= lengths[:, None]] = 0
        aside -= np.einsum("ij,ij->i", aside, unit)[:, None] * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = min(least + 1e-6, 1.0)
        both = cosine * unit + np.sqrt(1 - cosine**2) * aside
        return pa.array([row[:length] for row, length in zip(both, lengths)], pa.list_(pa.float64()))

    return twin


def _compare_neighbours(least: float, window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows in; of the pairs that verify, enough to connect all that are connected."""
        node, turn, vectors = np.empty(0, np.int64), np.empty(0, np.int64), []
        for batch in batches:
            node = np.append(node[-window:], batch.column("node").to_numpy())
            turn = np.append(turn[-window:], batch.column("turn").to_numpy())
            vectors = [*vectors[-window:], *batch.column("vector").to_numpy(zero_copy_only=False)]
            unit, lengths = _unit(vectors)
            a, b = [], []
            for step in range(1, min(window, len(node) - 1) + 1):
                close = np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least
                hit = np.flatnonzero(close & (turn[:-step] == turn[step:]) & (lengths[:-step] == lengths[step:]))
                a.append(hit)
                b.append(hit + step)
            if a:
                low = local_components(len(node), np.concatenate(a), np.concatenate(b))
                hung = np.flatnonzero(low != np.arange(len(low)))
                yield pa.RecordBatch.from_arrays([pa.array(node[hung]), pa.array(node[low[hung]])], names=["src", "dst"])

    return compare


def _compare_family(least: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector in this block, and a link to the smallest row it leads to."""
        out = []
        for _, family in block.groupby("component", sort=False):
            unit, lengths = _unit(family["vector"].to_list())
            side, node = family["_llm_side"].to_numpy(), family["node"].to_numpy()
            copies = family["copies"].to_numpy()
            left, right = (side == 0, side == 1) if side.any() else (side == 0, side == 0)
            rows, columns = np.flatnonzero(left), np.flatnonzero(right)
            close = (unit[rows] @ unit[columns].T >= least) & (lengths[rows][:, None] == lengths[columns])
            close &= rows[:, None] != columns
            links = np.zeros(len(node), np.int64)
            links[rows] += close @ copies[columns]
            if side.any():
                links[columns] += close.T @ copies[rows]
            a, b = np.nonzero(close)
            low = local_components(len(node), rows[a], columns[b])
            out.append(pd.DataFrame({"node": node, "links": links, "low": node[low]}))
        return pd.concat(out)

    return compare


def _families(distinct: DataFrame, least: float, passes: int, window: int) -> DataFrame:
    """``node`` and ``component`` of all vectors that verified pairs connect; twins are among them."""
    kind = distinct.schema["vector"].dataType
    twins = written_table(distinct.orderBy("key", "node").limit(TWINS).select(
        (F.col("node") + TWIN).alias("node"), _twin(least)("vector").cast(kind).alias("vector")), "vector-twins")
    rows, count, planted = distinct.select("node", "vector").union(twins), distinct.count(), twins.count()
    families, done = None, 0
    while True:
        signed = rows.select("node", "vector", F.posexplode(_sign(done, passes)("vector")).alias("turn", "sign"))
        tasks = (count + planted) * passes // ROWS_PER_TASK + 1
        ordered = signed.repartitionByRange(tasks, "turn", "sign").sortWithinPartitions("turn", "sign", "node")
        found = ordered.select("node", "turn", "vector").mapInArrow(
            _compare_neighbours(least, window), "src bigint, dst bigint")
        families = written_table(connected_components(found.union(families) if families else found), "vector-families")
        done += passes
        joined = twins.select("node").join(families, "node").select((F.col("node") - TWIN).alias("node"), "component")
        met = joined.join(families, ["node", "component"]).count()
        missed = 1 - met / max(planted, 1)
        if not planted or missed <= 1 - LEAST_FOUND:
            return families
        if done * window >= count:  # comparing all with all costs no more than further passes
            return distinct.select("node", F.lit(0).cast("bigint").alias("component"))
        # As many more as would do if all twins had the same chance, and at most twice those done.
        needed = done * np.log((1 - LEAST_FOUND) / 2) / np.log(min(missed, 0.99))
        passes = int(np.clip(np.ceil(needed - done), 4, 2 * done))


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and keep one of each connected group.

    Returns ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable) and ``kept``.  Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, and so do vectors of different lengths.  Every row counts: rows that repeat an
    id are rows of their own, and of those with the component's smallest id all are kept.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = written_table(table.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.when(sound, F.col(vector_col)).alias("vector")), "vector-rows")
    # Equal vectors are compared once, with their number.
    key = F.xxhash64("vector")
    distinct = written_table(
        rows.where("vector is not null").groupBy(key.alias("key"), "vector")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies")), "vectors")
    families = _families(distinct, least, passes, window)
    members = distinct.drop("key").join(families, "node").withColumn("weight", F.lit(1))
    compared = written_table(
        comparison_blocks(members, CHUNK).groupBy(*BLOCK_KEYS)
        .applyInPandas(_compare_family(least), "node bigint, links bigint, low bigint"), "vector-links")
    groups = connected_components(compared.select(F.col("node").alias("src"), F.col("low").alias("dst")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    settled = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "key", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    placed = written_table(
        rows.withColumn("key", key).join(settled, ["key", "vector"], "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")),
        "vectors-placed")
    names = written_table(placed.groupBy("component").agg(F.min("id").alias("component_id")), "group-names")
    return placed.join(names, "component").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
