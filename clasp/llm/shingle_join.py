"""N-gram Jaccard join: T-occurrence search with DivideSkip inside candidate families.

Two sets that overlap enough share at least T shingles, so a set's partners are found by
counting how often each document occurs in the inverted lists of its shingles.  DivideSkip
merges the short lists only, and looks up in the long ones just the documents that the
short lists leave in play.

Candidates come first, so that a search sees only documents that may match.  Every set is
read in the order of its shingles' hashes; short runs of shingles that follow each other there
are its signatures.  Sets with a Jaccard index of 0.85 share more than half of their
runs, and texts that merely share a passage next to none.  Where a signature recurs, its
documents are compared with one of them by a 128-bit sketch; those unlike it meet again under
another one, until none are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.llm.families import BLOCK_KEYS, comparison_blocks, connected_components, local_components, small_side
from clasp.session import written_table

#: Signatures by set size: (least size, size limit, shingles in a run, runs taken from the start).
#: At a Jaccard index of 0.85 a run of r stays whole with a chance of 0.85 ** r, so that all of a set's
#: runs miss with a chance of 1e-9 (5e-8 at 0.8, the least index allowed), falling steeply above.  Sets under 40 take every shingle and
#: share a signature always.  Ranges overlap by more than linked sets differ in size.
RUNS = ((1, 40, 1, 40), (30, 100, 2, 30), (80, 1 << 62, 4, 75))
#: Sketches of linked sets differ in about 17 of 128 bits (standard deviation 4), of unlike ones in 64.
SKETCH_BITS_APART = 42
#: Documents this close to a signature's head need no other head: what is like them is like the head too.
SETTLED_BITS_APART = 21
#: Heads a signature has before what is left is dealt anew, by this signature and each other one of the document.
HEADS = 200
#: Signatures of each document that meet first.
FIRST_RUNS = 6
#: Shingles of the documents in one chunk of a family.
CHUNK_SHINGLES = 1 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[0]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int = 4) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A-Z are lower-cased and ASCII white space parts words.  A text with fewer than ``width`` words is
    one shingle; null texts and texts without words have none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = pc.list_flatten(split).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], np.uint64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = hashes[codes] if len(codes) else np.empty(0, np.uint64)
    real = words != 0  # splitting leaves empty words at the ends
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words[real]
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = _mix(rolled + words[k : len(words) - width + 1 + k] + _ODD[k % 4])
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(b - a):
                short = _mix(short + words[a + k] + _ODD[k % 4])
            sets.append(_mix(short + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sketch(shingles: np.ndarray) -> bytes:
    """128 bits, each the sign of a sum over the set of one random sign per shingle."""
    bits = np.unpackbits(np.stack([shingles, _mix(shingles + _ODD[1])], 1).view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(shingles)).tobytes()


def _signatures(shingles: np.ndarray) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for least, limit, run, taken in RUNS:
        if least <= len(shingles) < limit:
            count = min(taken, len(shingles) - run + 1)
            rolled = np.full(count, run, np.uint64)
            for k in range(run):
                rolled = _mix(rolled + shingles[k : count + k])
            found.append(rolled)
    return np.concatenate(found).view(np.int64)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = shingle_sets(batch.column("text"), width)
                runs = [_signatures(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), batch.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([_sketch(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)], dtype=np.int32),
                                             np.concatenate([np.empty(0, np.int64), *runs])),
                ], names=["id", "text_hash", "n_shingles", "set_hash", "sketch", "runs"])

    return describe


def _meet_heads(rows: np.ndarray, heads: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Links among the groups of like rows, and the rows that ``heads`` heads leave.

    Rows hold signature, node, group and sketch, sorted by signature.  Links only have to connect, so each
    group gets one at most, to the smallest group that it leads to.
    """
    links, turn = [np.empty((0, 2), np.int64)], 0
    while len(rows) and turn != heads:
        begins = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        head = np.repeat(begins, np.diff(np.append(begins, len(rows))))
        apart = np.bitwise_count((rows[:, 3:] ^ rows[head, 3:]).view(np.uint64)).sum(1, dtype=np.int64)
        near = (apart <= SKETCH_BITS_APART) & (rows[:, 2] != rows[head, 2])
        links.append(np.stack([rows[head[near], 2], rows[near, 2]], 1))
        rows, turn = rows[apart > SETTLED_BITS_APART], turn + 1
    groups, at = np.unique(np.concatenate(links), return_inverse=True)
    low = local_components(len(groups), *at.reshape(-1, 2).T)
    hung = np.flatnonzero(low != np.arange(len(groups)))
    return np.stack([groups[hung], groups[low[hung]]], 1), rows


def _meet(heads: int | None):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by signature in; links of like documents, and rows left over with their signature as ``run``."""
        def settle(rows: np.ndarray) -> pa.RecordBatch:
            links, left = _meet_heads(rows, heads)
            none = lambda n: pa.nulls(n, pa.int64())
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(links[:, 0]), pa.array(left[:, 1])]),
                pa.concat_arrays([pa.array(links[:, 1]), none(len(left))]),
                pa.concat_arrays([none(len(links)), pa.array(left[:, 0])])], names=["src", "dst", "run"])

        held = []  # rows of the last signature, which may go on in the next batch
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], 1)
            if not len(rows):
                continue
            if not held or rows[-1, 0] != held[0][0, 0]:
                cut = np.flatnonzero(rows[:, 0] != rows[-1, 0])
                cut = cut[-1] + 1 if len(cut) else 0
                if held or cut:
                    yield settle(np.concatenate([*held, rows[:cut]]))
                held, rows = [], rows[cut:]
            held.append(rows)
        if held:
            yield settle(np.concatenate(held))

    return meet


def _like_texts(described: DataFrame, sets: DataFrame) -> DataFrame:
    """``src``, ``dst`` of nodes that share a signature and have like sketches, enough to connect all such.

    Most like texts share one of their first signatures.  What those connect is a group, and the other
    signatures add only links between groups, so a family of many near copies gives few of them.
    """
    half = lambda at: F.conv(F.hex(F.substring("sketch", at, 8)), 16, -10).cast("bigint")
    nodes = written_table(described.join(small_side(sets.select(F.col("node").alias("row"))), "row").select(
        F.col("row").alias("node"), F.col("row").alias("group"), half(1).alias("a"), half(9).alias("b"), "runs"), "signatures")
    meet = lambda rows, heads: rows.repartition("run").sortWithinPartitions("run").select(
        "run", "node", "group", "a", "b").mapInArrow(_meet(heads), "src bigint, dst bigint, run bigint")
    first = meet(nodes.withColumn("run", F.explode(F.slice("runs", 1, FIRST_RUNS))), HEADS)
    begun = written_table(connected_components(first.where("run is null")), "first-groups")
    groups = small_side(begun)
    regroup = lambda rows: rows.join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "group")).drop("component")
    met = written_table(meet(regroup(nodes).withColumn("run", F.explode("runs")), HEADS), "signature-links")
    # Two like texts are still apart only if all signatures they share have left both over.  They share
    # several, so they meet under a pair of those.
    left = met.where("run is not null").groupBy(F.col("src").alias("node")).agg(F.collect_set("run").alias("runs"))
    pairs = left.where(F.size("runs") > 1).select("node", "runs", F.explode("runs").alias("one")).select(
        "node", "one", F.explode(F.filter("runs", lambda run: run > F.col("one"))).alias("other"))
    again = regroup(pairs.select("node", F.xxhash64("one", "other").alias("run")).join(nodes.drop("runs"), "node"))
    links = met.where("run is null").select("src", "dst").union(meet(again, None).select("src", "dst"))
    return links.union(begun.toDF("src", "dst")).distinct()


class OccurrenceSearch:
    """Inverted lists over the shingle sets of one block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets)
        order = np.lexsort((owner, shingles))
        self.documents = owner[order]
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(self.starts, len(order))
        # One sorted key per (list, document), for binary probes of any list.
        lists = np.repeat(np.arange(len(self.shingles)), np.diff(self.starts))
        self.keys = lists * len(sets) + self.documents

    def partners(self, query: np.ndarray, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Documents of ``wanted`` whose Jaccard index with ``query`` is at least ``percent`` / 100."""
        n = len(query)
        fits = wanted & (100 * np.minimum(self.sizes, n) >= percent * np.maximum(self.sizes, n))
        if not fits.any():
            return np.empty(0, np.int64)
        at = np.searchsorted(self.shingles, query)
        at = at[(at < len(self.shingles)) & (self.shingles[np.minimum(at, len(self.shingles) - 1)] == query)]
        need = -(-percent * (n + self.sizes) // (100 + percent))  # T for each document's size
        least = int(need[fits].min())
        if len(at) < least:
            return np.empty(0, np.int64)
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        # DivideSkip's balance: the more a merge would cost, the more lists are probed instead.
        long = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) + 1)))
        short, probed = at[: len(at) - long], at[len(at) - long :]
        merged = np.concatenate([self.documents[self.starts[k] : self.starts[k + 1]] for k in short])
        count = np.bincount(merged, minlength=len(self.sizes))
        left = np.flatnonzero(fits & (count >= np.maximum(need - long, 1)))
        if len(left) and long:
            probes = (probed[:, None] * len(self.sizes) + left).ravel()
            spot = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            count[left] += (self.keys[spot] == probes).reshape(long, -1).sum(0)
        return left[100 * count[left] >= percent * (n + self.sizes[left] - count[left])]


def _search_block(percent: int):
    def link(family: pd.DataFrame) -> np.ndarray:
        """The smallest row that each row's links lead to."""
        sets = [np.frombuffer(x, np.uint64) for x in family["shingles"]]
        side = family["_llm_side"].to_numpy()
        group = np.arange(len(sets))
        search = OccurrenceSearch(sets)
        across = side.any()
        for row in range(len(sets)):
            wanted = group != group[row]  # what is connected already needs no search
            if across:
                wanted &= side != side[row]
            if wanted.any():
                for other in search.partners(sets[row], wanted, percent):
                    a, b = sorted((group[row], group[other]))
                    group[group == b] = a
        return group

    def search(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in block.groupby("component", sort=False):
            node = family["node"].to_numpy()
            out.append(pd.DataFrame({"src": node, "dst": node[link(family)]}))
        return pd.concat(out)

    return search


def _members_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``members`` with the shingles of their texts, made anew from the texts of members only."""
    texts = docs.join(small_side(members), "text_hash")

    @F.arrow_udf("binary")
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for at in range(0, len(column), 512)
                         for s in shingle_sets(column.slice(at, 512), width)], pa.binary())

    # Copies of a text give equal rows; one of them goes on.
    one = texts.groupBy("text_hash", "node", "component", "weight").agg(F.first("text").alias("text"))
    return one.select("node", "component", "weight", shingles("text").alias("shingles"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``id``, ``row``, ``text_hash``, ``n_shingles`` and ``component`` (a row number) of every row."""
    if percent < 80:
        raise ValueError("signatures are made for a Jaccard index of 0.8 or more")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    source = source.withColumn("text_hash", F.unhex(F.md5("text")))
    described = written_table(
        source.mapInArrow(_describe(width), "id bigint, text_hash binary, n_shingles bigint, set_hash binary, "
                                            "sketch binary, runs array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    # Documents with equal sets are one node.
    sets = written_table(
        described.where("n_shingles > 0").groupBy("set_hash").agg(
            F.min(F.struct("row", "text_hash", "n_shingles", "sketch")).alias("s"))
        .select("set_hash", "s.*").withColumnRenamed("row", "node"), "distinct-sets")
    families = written_table(connected_components(_like_texts(described, sets)), "text-families")
    # Written, so that its size is known before texts are joined to it.
    members = written_table(sets.join(families, "node").select(
        "text_hash", "node", "component", F.col("n_shingles").alias("weight")), "family-members")
    blocks = comparison_blocks(written_table(_members_sets(source, members, width), "family-sets"), CHUNK_SHINGLES)
    links = blocks.groupBy(*BLOCK_KEYS).applyInPandas(_search_block(percent), "src bigint, dst bigint")
    groups = connected_components(links)
    nodes = sets.select("set_hash", "node").join(groups, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component"))
    return written_table(
        described.select("id", "row", "text_hash", "n_shingles",
                         F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash"))
        .join(nodes, "set_hash", "left").drop("set_hash")
        .withColumn("component", F.coalesce("component", "row")), "texts-placed")


def join_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                       percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard index of ``percent`` / 100 or more.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.  Texts
    that are null or without words have no shingles and link with nothing.  Rows that repeat an id are
    rows of their own.
    """
    placed = _grouped(docs, id_col, text_col, width, percent)
    names = written_table(placed.groupBy("component").agg(F.min("id").alias("component_id")), "group-names")
    return placed.join(names, "component").select(F.col("id").alias(id_col), "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                           percent: int = 85) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the one with the smallest id stays.

    A null id comes last.  Of rows that repeat both id and text one stays.
    """
    placed = _grouped(docs, id_col, text_col, width, percent)
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row", "text_hash")).alias("first")
    kept = placed.groupBy("component").agg(first).select(
        F.col("first.id").alias("_llm_kept_id"), F.col("first.text_hash").alias("_llm_kept_hash"))
    keyed = docs.withColumn("_llm_hash", F.unhex(F.md5(F.col(text_col).cast("string"))))
    same = keyed[id_col].eqNullSafe(kept["_llm_kept_id"]) & keyed["_llm_hash"].eqNullSafe(kept["_llm_kept_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_llm_hash"]).drop("_llm_hash")
