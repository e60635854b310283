"""Best-fit packing of tokenized documents into training sequences, by bin completion.

How pieces pack depends on their lengths alone, and a capacity of C tokens allows only C
lengths.  So Spark counts the pieces of each length, and the search runs on that small
histogram whatever the corpus holds: around the largest piece left it enumerates the
fillings that no other filling dominates, applies the chosen one as often as the counts
allow, and branches.  Branches that cannot beat the incumbent by their waste bound are
pruned; the first incumbent is the best-fit descent.  Pieces then find their sequence by
their rank among pieces of equal length.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from operator import neg

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clasp.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from clasp.llm.columns import refuse_clashes
from clasp.llm.workers import once_per_worker
from clasp.operators.ordinals import dense_ordinal
from clasp.session import written_table

#: Search effort: steps looking for one filling, fillings tried per branch, and branches in all.
#: They bound the driver's time, not the input: every piece is packed at any setting.
FILL_STEPS, FILLINGS, BRANCHES = 4_000, 3, 2_000

Filling = tuple[tuple[int, int], ...]  # (length, pieces of that length in one sequence)


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that ``counts[length]`` pieces need."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])  # pieces at least so long
    tokens = np.concatenate([np.cumsum((counts * lengths)[::-1])[::-1], [0]])
    best = -(-int(tokens[0]) // capacity)
    half = capacity // 2 + 1  # no two pieces from here on share a sequence
    for small in range(1, half):
        # Pieces over capacity - small leave no room for one of ``small`` or more.
        middle = int(number[half] - number[capacity - small + 1])
        room = middle * capacity - int(tokens[half] - tokens[capacity - small + 1])
        over = int(tokens[small] - tokens[half]) - room
        best = max(best, int(number[half]) + max(0, -(-over // capacity)))
    return best


def fillings(counts: np.ndarray, largest: int) -> list[Filling]:
    """The best undominated fillings of a sequence that holds a piece of ``largest``, fullest first."""
    room = len(counts) - 1 - largest
    left = counts.copy()
    left[largest] -= 1
    lengths = [int(x) for x in np.flatnonzero(left[: room + 1])[::-1]]
    if room in lengths[:1]:
        return [((largest, 1), (room, 1))] if room != largest else [((largest, 2),)]  # one exact piece dominates all
    found: dict[Filling, int] = {}
    steps = 0

    def extend(at: int, free: int, chosen: Filling) -> bool:
        """Fill ``free`` tokens with lengths from ``at`` on, longest first; True when enough is found."""
        nonlocal steps
        for k in range(bisect_left(lengths, -free, at, key=neg), len(lengths)):
            length = lengths[k]
            for n in range(min(int(left[length]), free // length), 0, -1):
                steps += 1
                if extend(k + 1, free - n * length, (*chosen, (length, n))) or steps > FILL_STEPS:
                    return True
        taken = dict(chosen)
        if not any(left[x] > taken.get(x, 0) for x in lengths[bisect_left(lengths, -free, key=neg) :]):
            found[chosen] = free  # else one more piece goes in, which dominates this filling
        return free == 0 and len(found) >= FILLINGS

    extend(0, room, ())
    best = sorted(found or {(): room}, key=lambda c: (found.get(c), sum(n for _, n in c), tuple((-x, -n) for x, n in c)))
    whole = []
    for chosen in best[:FILLINGS]:
        taken = dict(chosen)
        taken[largest] = taken.get(largest, 0) + 1
        whole.append(tuple(sorted(taken.items(), reverse=True)))
    return whole


def complete_bins(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, so that all of ``counts[length]`` are packed."""
    goal = least_sequences(counts)
    best: list[tuple[Filling, int]] = []
    fewest = None
    # A stack of branches, the best-fit one on top: what is left, the fillings so far and their sequences.
    stack = [(counts.astype(np.int64), None, 0)]
    tried = 0
    while stack:
        left, path, used = stack.pop()
        tried += 1
        if fewest is not None and (tried > BRANCHES or fewest <= goal):
            break
        if fewest is not None and used + least_sequences(left) >= fewest:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            fewest, best = used, []
            while path:
                path, step = path
                best.append(step)
            best.reverse()
            continue
        for filling in reversed(fillings(left, int(present[-1]))):
            times = min(int(left[length]) // n for length, n in filling)
            rest = left.copy()
            for length, n in filling:
                rest[length] -= n * times
            stack.append((rest, (path, (filling, times)), used + times))
    return best


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to pieces of 1 to ``capacity`` tokens.

    Other columns are kept.  A null length or one outside that range raises; an empty table
    gives an empty result.
    """
    ok = F.col(length_col).between(1, capacity)
    checked = F.when(ok, F.col(length_col).cast("bigint")).otherwise(
        F.raise_error(F.lit(f"piece lengths must be 1 to {capacity}")).cast("bigint"))
    numbered = written_table(
        pieces.withColumns({length_col: checked, "_llm_row": F.monotonically_increasing_id()}), "packing-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in numbered.groupBy(length_col).count().collect():  # at most ``capacity`` rows
        counts[length] = n
    taken = np.zeros(capacity + 1, np.int64)
    runs, first = [], 0  # runs of ranks within one length that one filling takes
    for filling, times in complete_bins(counts):
        offset = 0
        for length, n in filling:
            runs.append((length, taken[length], n, first, offset))
            taken[length] += n * times
            offset += n * length
        first += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    starts = [table[table[:, 0] == length] for length in range(capacity + 1)]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            own, ranks = starts[size], rank.to_numpy()[at]
            _, begin, each, sequence, offset = own[np.searchsorted(own[:, 1], ranks, "right") - 1].T
            out[at, 0] = sequence + (ranks - begin) // each
            out[at, 1] = offset + (ranks - begin) % each * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (
        dense_ordinal(numbered, [length_col], "_llm_row", "_llm_rank")
        .withColumn("_llm_place", place(length_col, "_llm_rank"))
        .withColumns({"sequence_id": F.col("_llm_place.sequence_id"), "offset": F.col("_llm_place.offset")})
        .drop("_llm_row", "_llm_rank", "_llm_place")
    )


@once_per_worker
def load_encoder(path: str):
    """The encoder of a byte-level ``tokenizer.json`` whose ids are its merge ranks.

    ``tiktoken`` gives the ids that the ``tokenizers`` library gives for such a file, at six
    times its speed.  Names of special tokens that occur in a text are ordinary text.
    """
    import json

    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    bytes_of = {character: b for b, character in enumerate(byte_characters())}
    ranks = {
        bytes(map(bytes_of.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= bytes_of.keys()
    }
    ranks.pop(b"<|endoftext|>", None)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text_col: str = "text"
) -> DataFrame:
    """Tokenize texts and cut those over ``capacity`` tokens into pieces.

    Replaces the text by ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit ids, as binary).  Every document ends
    with ``end_id``, so null and empty texts give one piece of one token.  Only the first piece
    of a cut document is shorter than ``capacity``.
    """
    kept = [c for c in docs.columns if c != text_col]
    made = ["piece", "start", "length", "ids"]
    refuse_clashes(docs, made, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for row, text in enumerate(batch.column("_llm_text").to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    begins = [0, *ends[:-1]]
                    rows += [(row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(begins, ends))]
                source, piece, start, length, data = zip(*rows)
                out = batch.select(kept).take(pa.array(source)).columns if kept else []
                columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                           pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays([*out, *columns], names=[*kept, *made])

    added = StructType.fromDDL("piece int, start bigint, length bigint, ids binary")
    schema = StructType([*docs.select(*kept).schema, *added])
    return docs.select(*kept, F.col(text_col).cast("string").alias("_llm_text")).mapInArrow(cut, schema)
