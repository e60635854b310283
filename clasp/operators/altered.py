"""Pairs of slightly different texts: an edit-distance join over text segments.

A text cut into one more segment than the edits allowed keeps at least one segment whole, and near its
place.  So each text of one side is found by its segments, and each of the other by its substrings at the
few places where a segment can have moved to.  Only texts that meet this way are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clasp.session import written_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Begin and end of ``edits`` + 1 segments of nearly equal length."""
    cuts = [length * k // (edits + 1) for k in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def _own_keys(text: str, edits_of) -> Iterator[int]:
    edits = edits_of(len(text))
    if edits:
        for k, (begin, end) in enumerate(_segments(len(text), edits)):
            yield xxhash.xxh3_64_intdigest(text[begin:end].encode(), len(text) * 64 + k)


def _moved_keys(text: str, edits_of, most: int) -> Iterator[int]:
    """Keys of the segments that texts of about this length may share with it.

    With k segments before it whole or not, a segment has moved by k places at most, counted from the start;
    the same holds from the end.
    """
    for length in range(max(len(text) - most, 1), len(text) + most + 1):
        edits, longer = edits_of(length), len(text) - length
        if abs(longer) > edits or not edits:
            continue
        for k, (begin, end) in enumerate(_segments(length, edits)):
            first = max(begin - k, begin + longer - (edits - k), 0)
            last = min(begin + k, begin + longer + (edits - k), len(text) - (end - begin))
            for at in range(first, last + 1):
                yield xxhash.xxh3_64_intdigest(text[at : at + end - begin].encode(), length * 64 + k)


def _common(a: str, i: int, b: str, j: int) -> int:
    """How many characters ``a`` from ``i`` and ``b`` from ``j`` have in common, compared in growing slices."""
    begin, most, step = i, min(len(a), len(b) - j + i), 1
    while step:
        if i + step <= most and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, step * 2
        else:
            step //= 2
    return i - begin


def bounded_distance(a: str, b: str, most: int) -> int | None:
    """The insertions, deletions and replacements of a character that part two texts, or None beyond ``most``.

    With each further edit it keeps how far into ``a`` one gets while ``b`` is ahead by ``lead`` characters.
    So the work depends on the edits, and on the length only through comparisons of slices.
    """
    reached = {0: -1}
    for edits in range(most + 1):
        further = {}
        for lead in range(-edits, edits + 1):
            steps = (reached.get(lead, -2) + 1, reached.get(lead - 1, -1), reached.get(lead + 1, -2) + 1)
            at = min(max(steps), len(a), len(b) - lead)
            if at >= 0 and at + lead >= 0:
                further[lead] = at + _common(a, at, b, at + lead)
        if further.get(len(b) - len(a)) == len(a):
            return edits
        reached = further
    return None


def _keyed(texts: DataFrame, keys) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [np.unique(np.fromiter(keys(text), np.uint64)) for text in part.column("text").to_pylist()]
                ids = np.repeat(part.column("id").to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(np.concatenate(found).view(np.int64))], names=["id", "key"])

    return texts.select("id", "text").mapInArrow(run, "id bigint, key bigint")


def pair_altered_texts(before: DataFrame, after: DataFrame, most: int = 5, chars_per_edit: int = 10) -> DataFrame:
    """``id_a``, ``id_b`` and ``distance`` of texts of two runs that differ by a few characters.

    Both sides have ``id`` and ``text``.  Texts that occur on both sides are unchanged and left out; of a text's
    rows the smallest id stands for it, and null texts are left out.  Two texts pair if at most ``most``
    insertions, deletions and replacements of a character part them, and the longer has ``chars_per_edit``
    characters for each.
    """
    distinct = lambda rows: rows.where("text IS NOT NULL").groupBy("text").agg(F.min("id").alias("id"))
    sides = distinct(before).withColumnRenamed("id", "id_a").join(
        distinct(after).withColumnRenamed("id", "id_b"), "text", "full_outer")
    changed = written_table(sides.where("id_a IS NULL OR id_b IS NULL"), "changed-texts")
    a = changed.where("id_a IS NOT NULL").select(F.col("id_a").alias("id"), "text")
    b = changed.where("id_b IS NOT NULL").select(F.col("id_b").alias("id"), "text")

    # A partner can be longer by ``most`` characters, and then allows more edits.
    edits_of = lambda length: min(most, (length + most) // chars_per_edit)
    own = _keyed(a, lambda text: _own_keys(text, edits_of)).withColumnRenamed("id", "id_a")
    moved = _keyed(b, lambda text: _moved_keys(text, edits_of, most)).withColumnRenamed("id", "id_b")
    met = own.join(moved, "key").select("id_a", "id_b").distinct()
    texts = met.join(a.toDF("id_a", "text_a"), "id_a").join(b.toDF("id_b", "text_b"), "id_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for id_a, id_b, text_a, text_b in zip(*batch.columns):
                x, y = text_a.as_py(), text_b.as_py()
                distance = bounded_distance(x, y, min(most, max(len(x), len(y)) // chars_per_edit))
                if distance is not None:
                    found.append({"id_a": id_a.as_py(), "id_b": id_b.as_py(), "distance": distance})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"id_a": pa.int64(), "id_b": pa.int64(), "distance": pa.int32()}))

    return texts.select("id_a", "id_b", "text_a", "text_b").mapInArrow(compare, "id_a bigint, id_b bigint, distance int")
