"""Byte-level BPE: encode whole texts to token ids, and decode ids to bytes.

The vocabulary is a rank file: one token's bytes and its id per line.  The
``tokenizers`` library works on characters, so every byte is shown to it as one
printable character and every token is spelt in those characters.  Texts are split by
the pattern first; each distinct split of an Arrow batch is encoded once, which is
what makes encoding fast, since words recur.  Decoding reverses the byte table, so a
character split over several tokens comes out whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clasp.llm.columns import refuse_clashes
from clasp.llm.workers import once_per_worker

#: How texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Splits whose ids a worker keeps; beyond it the table starts anew.
KEPT_SPLITS = 600_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte 0 to 255."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        shown = byte_characters()
        spell = lambda token: "".join(map(shown.__getitem__, token))
        merges = []
        for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
            # Any two tokens that give this one may merge, at this token's rank.
            cuts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
            merges += [(spell(a), spell(b)) for a, b in sorted(cuts, key=lambda c: (ranks[c[0]], ranks[c[1]]))]
        self._library = Tokenizer(models.BPE({spell(t): i for t, i in ranks.items()}, merges, cache_capacity=0))
        self._library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._ids: dict[str, bytes] = {}
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, b"", object)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids.  A split's ids are kept as packed integers, so a text's are their join."""
        splits, known = [self._split(text) for text in texts], self._ids
        if len(known) > KEPT_SPLITS:
            known.clear()
        new = list(set(chain.from_iterable(splits)).difference(known))
        if new:
            # One call for all of them: the library tells which split each token is of.
            found = self._library.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            ends = (ids.itemsize * np.cumsum(np.bincount(found.word_ids, minlength=len(new)))).tolist()
            packed = ids.tobytes()
            known.update((split, packed[a:b]) for split, a, b in zip(new, [0, *ends], ends))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in splits]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


@once_per_worker
def load_bpe(path: str) -> ByteBpe:
    """The encoder of a rank file, built once per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(read_ranks(path))


def encode_texts(docs: DataFrame, path: str, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Replace the text by ``token_ids`` (array<int>), and with ``offsets`` add ``token_starts``.

    ``token_starts`` holds each token's first byte in the UTF-8 text.  Null texts count as
    empty and give an empty array.  ``path`` must be readable on every worker.
    """
    kept = [c for c in docs.columns if c != text_col]
    made = ["token_ids", "token_starts"][: 1 + offsets]
    refuse_clashes(docs, made, text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        lengths = np.fromiter(map(len, bpe.tokens), np.int32)
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                ids = bpe.encode([t or "" for t in batch.column("_llm_text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *ids])
                columns = [pa.ListArray.from_arrays(ends, flat)]
                if offsets:
                    starts = [np.cumsum(lengths[i], dtype=np.int32) - lengths[i] for i in ids]
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *starts])))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *made])

    schema = docs.select(*kept).schema
    for name in made:
        schema = schema.add(name, ArrayType(IntegerType()))
    return docs.select(*kept, F.col(text_col).cast("string").alias("_llm_text")).mapInArrow(encode, schema)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The bytes that an array of token ids stands for; null for null."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        bpe = load_bpe(path)
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return pa.array([bpe.decode(flat[a:b]) if known else None for a, b, known in
                         zip(ends, ends[1:], column.is_valid().to_pylist())], pa.binary())

    return decode(ids)
