"""Removal of text that occurs elsewhere, by maximal repeats of an enhanced suffix array.

A corpus has far too many suffixes to sort, so only suffixes at anchors are.  The anchor of a
window of ``length`` bytes is its gram with the smallest hash: equal windows have it at the same
place, wherever they lie.  A run of windows with one anchor is a block.

* Blocks that recur whole need no sorting: all their bytes go.
* Where an anchor's gram recurs in different blocks, the suffixes from the anchor on are sorted,
  and a stack scan over their common prefixes visits every interval of the prefix tree.  An
  interval's members share their text to the right.  How far they share it to the left, which is
  where they are diverse, gives its maximal repeats, with all occurrences.
* Anchors with more blocks than one task should hold are settled by counting the fingerprints of
  their windows instead, which gives the same spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clasp.llm.columns import refuse_clashes
from clasp.session import written_table

GRAM = 32
#: Blocks of one anchor that are sorted together, and blocks sorted in one task.
MOST_BLOCKS, TASK_BLOCKS = 1 << 16, 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.ones(max(n, 1 << 16), np.uint64)
        have[1:] = np.uint64(base)
        have = _POWERS[base] = np.multiply.accumulate(have)
    return have[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def cut_at_anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, block hash, anchor place, first and last window start of each block of a text."""
    n = len(text)
    if n < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32, np.int32))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    back = _powers(_INVERSE, n)
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * back[: n - GRAM + 1])
    place = np.uint64((1 << 28) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & place).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    block = _mix((sums[last + length] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    at = anchor[first]
    return grams[at].view(np.int64), block.view(np.int64), at.astype(np.int32), first.astype(np.int32), last.astype(np.int32)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _blocks(length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "block", "place", "first", "last"]
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                cuts = [cut_at_anchors(_bytes(t), length) for t in batch.column("text").to_pylist()]
                key = np.repeat(batch.column("key").to_numpy(), [len(c[0]) for c in cuts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), *(pa.array(np.concatenate(x)) for x in zip(*cuts))], names=["key", *names])

    return blocks


def _contexts(length: int):
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each open block's text."""
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                out = []
                for key, text, blocks in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "blocks"))):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    out += [(b["gram"], b["blocks"], key, b["place"] - b["first"], b["first"],
                             data[b["first"] : b["last"] + length]) for b in blocks]
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                        names=["gram", "blocks", "key", "left", "first", "context"])

    return contexts


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes each row of ``a`` shares with that of ``b`` from the start; 0 pads and never matches."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


def _intervals(prefixes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, last, common prefix) of each interval of the prefix tree over sorted suffixes.

    ``prefixes[i]`` is what suffixes i and i + 1 share.
    """
    stack = [(0, 0)]
    for at, shared in enumerate([*prefixes.tolist(), -1], 1):
        first = at - 1
        while stack and stack[-1][1] > shared:
            first, depth = stack.pop()
            yield first, at - 1, depth
        if not stack or stack[-1][1] < shared:
            stack.append((first, shared))
    # The root, where nothing is shared, holds no repeat.


def _maximal_repeats(length: int):
    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans of each block's text that occur in another block of the same anchor."""
        left = rows["left"].to_numpy()
        before = np.zeros((len(rows), length), np.uint8)
        after = np.zeros((len(rows), length), np.uint8)
        for i, (context, k) in enumerate(zip(rows["context"], left)):
            data = np.frombuffer(context, np.uint8) + 1  # UTF-8 has no byte 255
            before[i, :k] = data[:k][::-1]
            after[i, : len(data) - k] = data[k:]
        gram = rows["gram"].to_numpy()
        order = np.lexsort((after.view(f"S{length}").ravel(), gram))  # the suffix array
        gram, left, before, after = gram[order], left[order], before[order], after[order]
        prefixes = _shared(after[:-1], after[1:])
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1], [True]]))
        found = []  # (row, bytes before the anchor, bytes after it)
        two = starts[:-1][np.diff(starts) == 2]
        both = _shared(before[two], before[two + 1])
        for side in (two, two + 1):  # most anchors have two blocks: one interval each
            found.append(np.stack([side, both, prefixes[two]], 1))
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a < 3:
                continue
            names = before[a:b].view(f"S{length}").ravel()
            rank = np.empty(b - a, np.int64)
            rank[np.argsort(names, kind="stable")] = np.arange(b - a)
            for first, last, depth in _intervals(prefixes[a : b - 1]):
                if depth < GRAM:
                    continue
                member = first + np.argsort(rank[first : last + 1])
                extends = _shared(before[a + member[:-1]], before[a + member[1:]])
                widest = np.maximum(np.append(extends, 0), np.concatenate([[0], extends]))
                found.append(np.stack([a + member, widest, np.full(len(member), depth)], 1))
        at, back, ahead = np.concatenate(found).T
        long = back + ahead >= length
        at, back, ahead = at[long], back[long], ahead[long]
        begin = rows["first"].to_numpy()[order][at] + left[at] - back
        return pd.DataFrame({"key": rows["key"].to_numpy()[order][at], "begin": begin, "end": begin + back + ahead})

    return repeats


def _fingerprints(length: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each window of each block."""
        for batch in batches:
            for key, first, context in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "context"))):
                data = np.frombuffer(context, np.uint8)
                prints = []
                for base in (_BASE, _BASE ^ 0xFF00):  # two independent hashes
                    sums = np.zeros(len(data) + 1, np.uint64)
                    np.cumsum((data + np.uint64(1)) * _powers(base, len(data)), out=sums[1:])
                    unshift = _powers(pow(base, -1, 1 << 64), len(data) - length + 1)
                    prints.append(_mix((sums[length:] - sums[:-length]) * unshift).view(np.int64))
                begin = first + np.arange(len(prints[0]), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(begin), key)), pa.array(begin), *map(pa.array, prints)],
                    names=["key", "begin", "one", "two"])

    return fingerprints


def _with_counts(rows: DataFrame, counts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Join ``rows`` with how often their keys occur in them.

    A key that holds over a thousandth of all rows is one of under a thousand such keys.  These are
    broadcast, so that no task gathers the rows of one.
    """
    total = counts.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col(count) * 1000 > total))
    rest = rows.join(frequent, keys, "left_anti").join(counts.where(F.col(count) * 1000 <= total), keys)
    return rows.join(frequent, keys).unionByName(rest)


def repeated_spans(texts: DataFrame, length: int, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``key``, ``begin``, ``end`` of spans that occur elsewhere, for rows of ``key`` and ``text``.

    Together the spans cover every byte of every window of ``length`` bytes that occurs twice or
    more.  Rows with equal keys hold equal texts, and count as occurrences each.
    """
    blocks = texts.mapInArrow(_blocks(length), "key bigint, gram bigint, block bigint, place int, first int, last int")
    # Counted first, so that an anchor or block with very many copies is a small number of rows to
    # count, and a join that Spark can split.
    grams = written_table(blocks.groupBy("gram").agg(F.count("*").alias("grams")).where("grams > 1"), "shared-grams")
    shared = written_table(blocks.join(grams, "gram"), "shared-blocks")
    same = written_table(shared.groupBy("gram", "block").agg(F.count("*").alias("same")), "same-blocks")
    shared = _with_counts(shared, same, ["gram", "block"], "same")
    whole = shared.where("same > 1").select("key", "first", (F.col("last") + length).alias("end"))
    # One of each block is enough to compare with the anchor's other blocks.
    open_blocks = written_table(shared.where("same < grams").dropDuplicates(["gram", "block"]), "open-blocks")
    counts = open_blocks.groupBy("gram").agg(F.count("*").alias("blocks"))
    wanted = open_blocks.join(counts, "gram").groupBy("key").agg(
        F.collect_list(F.struct("gram", "blocks", "place", "first", "last")).alias("blocks"))
    contexts = written_table(
        texts.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key").mapInArrow(
            _contexts(length), "gram bigint, blocks bigint, key bigint, left int, first int, context binary"),
        "block-texts")
    small = contexts.where(F.col("blocks") <= most_blocks)
    tasks = small.count() // TASK_BLOCKS + 1
    sorted_spans = small.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks)).alias("task")).applyInPandas(
        _maximal_repeats(length), "key bigint, begin bigint, end bigint")
    windows = contexts.where(F.col("blocks") > most_blocks).mapInArrow(
        _fingerprints(length), "key bigint, begin bigint, one bigint, two bigint")
    recurring = windows.groupBy("one", "two").count().where("count > 1")
    counted = windows.join(recurring, ["one", "two"]).select("key", "begin", (F.col("begin") + length).alias("end"))
    return whole.toDF("key", "begin", "end").union(sorted_spans).union(counted)


def _cut(whole_characters: bool, columns: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sizes, kept, removed = [], [], []
                for text, spans in zip(batch.column("_llm_text").to_pylist(), batch.column("_llm_spans")):
                    data = _bytes(text)
                    runs = np.empty((0, 2), np.int64)
                    if spans.is_valid:
                        flat = spans.values.flatten()
                        begin, end = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in flat)
                        order = np.argsort(begin, kind="stable")
                        begin, end = begin[order], np.maximum.accumulate(end[order])
                        new = np.concatenate([[True], begin[1:] > end[:-1]])
                        runs = np.stack([begin[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]], 1)
                    if whole_characters and len(runs):
                        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                        runs = np.stack([starts[np.searchsorted(starts, runs[:, 0])],
                                         starts[np.searchsorted(starts, runs[:, 1], "right") - 1]], 1)
                    edges = np.concatenate([[0], runs.ravel(), [len(data)]]).reshape(-1, 2)
                    sizes.append(len(data))
                    kept.append(b"".join(data[a:b].tobytes() for a, b in edges))
                    removed.append([{"begin": int(a), "end": int(b)} for a, b in runs])
                spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(removed, spans_type)], names=[*columns, "n_bytes", "kept_bytes", "removed"])

    return cut


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, whole_characters: bool = False,
                   most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Adds ``n_bytes``, ``kept_bytes`` (what is left, joined) and ``removed`` (the maximal removed runs)
    and drops the text.  Strings are judged on the texts as given, never across two texts, and may
    overlap.  So all copies of a long text lose all of it.  With ``whole_characters`` runs shrink to
    character borders, so that ``kept_bytes`` is valid UTF-8.  A null text counts as the empty one.
    An input column named like an added one is an error.
    """
    refuse_clashes(docs, ["n_bytes", "kept_bytes", "removed"], text_col)
    columns = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(*columns, text.alias("_llm_text"), F.xxhash64(text).alias("_llm_key"))
    spans = repeated_spans(keyed.select(F.col("_llm_key").alias("key"), F.col("_llm_text").alias("text")), length,
                           most_blocks)
    by_text = spans.groupBy(F.col("key").alias("_llm_key")).agg(
        F.collect_set(F.struct("begin", "end")).alias("_llm_spans"))
    added = StructType.fromDDL("n_bytes bigint, kept_bytes binary, removed array<struct<begin: bigint, end: bigint>>")
    return keyed.join(by_text, "_llm_key", "left").mapInArrow(
        _cut(whole_characters, columns), StructType([*docs.select(*columns).schema, *added]))
