"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

All rows are ordered by label and place on a Hilbert curve, and cut into blocks.  A block's zone
map holds the least and greatest value of each dimension, so interval arithmetic bounds the
inner product of an anchor with any row of the block.  A search reads the few most promising
blocks first; the scores found there tell which other blocks can still hold something better,
and only those are read.  So the result is that of a comparison with every row.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clasp.session import written_table

#: Rows in a block, and rows whose anchors search together (both powers of two).
BLOCK, STRETCH = 1 << 8, 1 << 15
#: Zone maps and blocks that one task looks at together.
PAGE, BUNDLE = 2048, 64
#: Blocks that every search reads first.
SEEDS = 2
#: Bits of each dimension in a row's place on the curve.
BITS = 2
#: Greatest component; inner products then fit 64 bits for any length up to 64, and nearly any beyond.
LARGEST = 1 << 28
NO_FLOOR, NO_CEILING = -(1 << 62), 1 << 62


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid of 2 ** bits cells a side, as bytes that sort.

    The bits are turned level by level, from the coarsest, so that neighbouring places lie in neighbouring cells.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = np.concatenate([(x >> level) & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(planes.T.astype(np.uint8), axis=1)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector; zeros follow those shorter than the longest."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _same_width(a: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    width = max(x.shape[1] for x in (a, *others))
    return [np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, *others)]


@F.arrow_udf(BinaryType())
def _place(vectors: pa.Array) -> pa.Array:
    # Components of a unit vector, times the root of their number, spread about like the normal distribution.
    x = _matrix(vectors).astype(float)
    x *= np.sqrt(x.shape[1]) / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    edges = [NormalDist().inv_cdf(k / (1 << BITS)) for k in range(1, 1 << BITS)]
    return pa.array([place.tobytes() for place in curve_places(np.searchsorted(edges, x), BITS)], pa.binary())


def _zone(key: tuple, rows: pa.Table) -> pa.Table:
    vectors, labels = _matrix(rows["vector"]), rows["label"].to_numpy()
    return pa.table({
        "block": [key[0].as_py()], "least": [vectors.min(0)], "most": [vectors.max(0)],
        "least_label": [labels.min()], "most_label": [labels.max()]})


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where that is exact, as it is much faster."""
    a, b = _same_width(a, b)
    if a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _choose_blocks(same_label: bool, seeds: int | None):
    def choose(zones: pa.Table, searches: pa.Table) -> pa.Table:
        """Blocks that may hold rows for one of the searches, or for each search its most promising ones."""
        blocks, needed = zones["block"].to_numpy(), np.zeros(len(zones), bool)
        if len(zones) and len(searches):
            vectors, least, most = _same_width(
                _matrix(searches["vector"]), _matrix(zones["least"]), _matrix(zones["most"]))
            first, last = zones["least_label"].to_numpy(), zones["most_label"].to_numpy()
            for at in range(0, len(searches), 1024):
                part = searches.slice(at, 1024)
                v = vectors[at : at + 1024].astype(float)
                up, down = np.maximum(v, 0), np.minimum(v, 0)
                slack = 1e-9 * (np.abs(v) @ np.maximum(np.abs(least), np.abs(most)).T)
                highest, lowest = up @ most.T + down @ least.T + slack, up @ least.T + down @ most.T - slack
                label = part["label"].to_numpy()[:, None]
                fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
                fits &= (highest >= part["floor"].to_numpy()[:, None]) & (lowest <= part["ceiling"].to_numpy()[:, None])
                if seeds and seeds < len(zones):
                    highest[~fits] = -np.inf
                    best = np.argpartition(-highest, seeds - 1, axis=1)[:, :seeds]
                    chosen = np.zeros_like(fits)
                    np.put_along_axis(chosen, best, True, axis=1)
                    fits &= chosen
                needed |= fits.any(0)
        stretch = searches["stretch"][:1].to_pylist() * int(needed.sum())
        return pa.table({"stretch": pa.array(stretch, pa.int64()), "block": blocks[needed]})

    return choose


def _best_rows(same_label: bool, best: int):
    def find(rows: pa.Table, searches: pa.Table) -> pa.Table:
        """The best rows for each search, among these."""
        out = [np.empty((0, 4), np.int64)]
        if len(rows) and len(searches):
            row, ids, labels = (rows[c].to_numpy() for c in ("row", "id", "label"))
            candidates = _matrix(rows["vector"])
            names = ("search", "anchor", "label", "floor", "ceiling")
            search = np.stack([searches[c].to_numpy() for c in names], 1)
            anchors, first, which = np.unique(search[:, 1], return_index=True, return_inverse=True)
            vectors = _matrix(searches["vector"].combine_chunks().take(pa.array(first)))
            for at in range(0, len(anchors), 256):
                scores = _inner(vectors[at : at + 256], candidates)
                for k in np.flatnonzero((which >= at) & (which < at + 256)):
                    name, anchor, label, floor, ceiling = search[k]
                    score = scores[which[k] - at]
                    fits = (labels == label) == same_label
                    hit = np.flatnonzero(fits & (row != anchor) & (score >= floor) & (score <= ceiling))
                    if len(hit) > best:  # ties with the last one stay until ids decide
                        hit = hit[score[hit] >= np.partition(score[hit], len(hit) - best)[len(hit) - best]]
                    hit = hit[np.lexsort((row[hit], ids[hit], -score[hit]))[:best]]
                    out.append(np.stack([np.full(len(hit), name), row[hit], ids[hit], score[hit]], 1))
        found = np.concatenate(out)
        return pa.table(dict(zip(("search", "row", "id", "score"), found.T.copy())))

    return find


class _Blocks:
    """All rows in blocks, with their zone maps."""

    def __init__(self, rows: DataFrame):
        placed = written_table(rows.withColumns(
            {"place": _place("vector"), "row": F.monotonically_increasing_id()}), "placed-vectors")
        keys = ["label", "place", "row"]
        at = F.monotonically_increasing_id()
        ordered = written_table(
            placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("place").withColumn("at", at), "curve")
        inside = F.col("at").bitwiseAND((1 << 33) - 1)
        stretches = (ordered.agg(F.max(inside)).first()[0] or 0) // STRETCH + 1
        self.rows = ordered.select(
            "row", "id", "label", "vector", "anchor", F.floor(F.col("at") / BLOCK).alias("block"),
            (F.shiftright("at", 33) * stretches + F.floor(inside / STRETCH)).alias("stretch"))
        self.stretches = (self.rows.agg(F.max("stretch")).first()[0] or 0) + 1
        self.zones = written_table(self.rows.select("block", "label", "vector").groupBy("block").applyInArrow(
            _zone, "block bigint, least array<bigint>, most array<bigint>, least_label bigint, most_label bigint"),
            "zone-maps")
        self.pages = self.zones.count() // PAGE + 1

    def _read(self, searches: DataFrame, same_label: bool, best: int, seeds: int | None) -> DataFrame:
        """``best`` rows for each search, from the blocks that zone maps and floors leave."""
        page = F.pmod(F.xxhash64("block"), F.lit(self.pages)).alias("page")
        zones = self.zones.select("*", page, F.explode(F.sequence(F.lit(0), F.lit(self.stretches - 1))).alias("stretch"))
        asked = searches.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.pages - 1))).alias("page"))
        chosen = written_table(
            zones.groupBy("stretch", "page").cogroup(asked.groupBy("stretch", "page"))
            .applyInArrow(_choose_blocks(same_label, seeds), "stretch bigint, block bigint"), "chosen-blocks")
        sizes = chosen.groupBy("stretch").agg(F.ceil(F.count("*") / BUNDLE).alias("bundles"))
        read = chosen.join(sizes, "stretch").select(
            "stretch", "block", F.pmod(F.xxhash64("block"), "bundles").alias("bundle")).join(
            self.rows.select("block", "row", "id", "label", "vector"), "block")
        asked = searches.join(sizes, "stretch").withColumn(
            "bundle", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bundles") - 1)))
        found = read.groupBy("stretch", "bundle").cogroup(asked.groupBy("stretch", "bundle")).applyInArrow(
            _best_rows(same_label, best), "search bigint, row bigint, id bigint, score bigint")
        order = Window.partitionBy("search").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    def search(self, searches: DataFrame, same_label: bool, best: int) -> DataFrame:
        """``search``, ``rank``, ``row``, ``id`` and ``score`` of the ``best`` rows from ``floor`` to ``ceiling``."""
        seeded = self._read(searches, same_label, best, SEEDS).where(F.col("rank") == best)
        floors = seeded.select("search", F.col("score").alias("reached"))
        raised = searches.join(floors, "search", "left").withColumn(
            "floor", F.greatest("floor", F.coalesce("reached", "floor"))).drop("reached")
        return self._read(written_table(raised, "searches"), same_label, best, None)


def whole_components(vector: Column | str, scale: int = 256) -> Column:
    """``scale`` times each component, rounded down; null if the vector or a component is null or not finite."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), scale * x)))
    return F.when(finite, F.transform(vector, whole))


def mine_hard_negatives(table: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within ``window``.

    A row's score is its inner product with the anchor, both as ``whole_components``; components beyond
    ``LARGEST`` count as that.  Higher scores come first, ties by the smaller id.  Positives are other rows of
    the anchor's label; negatives are rows of other labels whose score is between ``window`` percent of
    the positive's.  Rows with a null id, label, vector or component, or one that isn't finite, take no part.
    Zeros follow vectors shorter than others.  Rows that repeat an id are rows of their own.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = table.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        whole_components(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    blocks = _Blocks(rows.where("id is not null and label is not null and vector is not null"))
    anchors = written_table(blocks.rows.where("anchor").select(
        "stretch", F.col("row").alias("search"), F.col("row").alias("anchor"), F.col("id").alias("anchor_id"),
        "label", "vector", F.lit(NO_FLOOR).alias("floor"), F.lit(NO_CEILING).alias("ceiling")), "anchors")
    liked = blocks.search(anchors.drop("anchor_id"), True, positives).select(
        "search", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    least, most = window
    pairs = written_table(anchors.drop("floor", "ceiling").join(liked, "search").withColumns({
        "search": F.monotonically_increasing_id(),
        # Whole scores s with least * positive <= 100 * s <= most * positive.
        "floor": -F.expr(f"floor(-{least} * cast(positive_score as decimal(38, 0)) / 100)").cast("bigint"),
        "ceiling": F.expr(f"floor({most} * cast(positive_score as decimal(38, 0)) / 100)").cast("bigint"),
    }), "anchor-positives")
    asked = pairs.select("stretch", "search", "anchor", "label", "vector", "floor", "ceiling")
    found = blocks.search(asked, False, negatives)
    return found.join(pairs.select("search", "anchor_id", "positive_id", "positive_score"), "search").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
