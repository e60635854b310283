"""License scan: MinHash bands over overlapping windows find notices, containment verifies them.

Windows as long as a notice slide over the text word by word, wherever a word pair stands that the
notice cannot miss.  A window and a notice that share a band of MinHash values are compared exactly.
Only the notice's own word pairs are hashed: with ``BANDS`` bands of ``ROWS`` values, a window with a
share of 0.8 of them is found with a chance of 1 - (1 - 0.8 ** ROWS) ** BANDS, above 0.9999999; a
notice quoted word for word is always found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clasp.llm.columns import refuse_clashes
from clasp.llm.license_notices import NOTICES, TELLING
from clasp.llm.workers import once_per_worker

BANDS, ROWS = 16, 2
#: Marks around words, and those that begin the lines of comments.
PUNCTUATION = ".,;:!?()[]\"'“”‘’*#/<>|%`_-"


def _words(texts: pa.Array) -> pa.ListArray:
    return pc.utf8_split_whitespace(pc.fill_null(texts, ""))


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION)


class Notice:
    """One wording: its word pairs, their MinHash bands and the words it must hold."""

    def __init__(self, name: str, words: list[str], codes: np.ndarray, pairs: np.ndarray):
        self.name, self.length, self.width = name, len(words), len(pairs)
        self.pairs = np.unique(pairs)
        self.telling = np.unique([c for w, c in zip(words, codes) if w in TELLING or any(map(str.isdigit, w))])
        random = np.random.default_rng(0)
        self.hashes = random.integers(1, 1 << 62, (BANDS * ROWS, len(self.pairs) + 1))
        self.hashes[:, -1] = 1 << 62  # every other pair
        self.bands = self.hashes.min(1).reshape(BANDS, ROWS, 1)

    def shares(self, windows: np.ndarray) -> Iterator[tuple[int, float]]:
        """Windows that share a band, with the share of word pairs they hold."""
        at = np.minimum(np.searchsorted(self.pairs, windows), len(self.pairs) - 1)
        at = np.where(self.pairs[at] == windows, at, len(self.pairs))
        least_hashes = self.hashes[:, at].min(2).reshape(BANDS, ROWS, -1)
        for k in np.flatnonzero((least_hashes == self.bands).all(1).any(0)):
            yield int(k), float(np.isin(self.pairs, windows[k]).mean())


class NoticeIndex:
    """All wordings, by the word pairs of which a match must hold one."""

    def __init__(self, notices: tuple[tuple[str, str], ...], least: float):
        lists = [_plain(pc.list_flatten(_words(pa.array([t])))).to_pylist() for _, t in notices]
        lists = [[w for w in words if w] for words in lists]
        self.words = pa.array(sorted({w for words in lists for w in words}))
        self.size = len(self.words) + 1  # 0 stands for every other word
        self.least, self.notices, self.anchors = least, [], {}
        for (name, _), words in zip(notices, lists):
            codes = self.codes(pa.array(words))
            pairs = self.word_pairs(codes)
            self.notices.append(Notice(name, words, codes, pairs))
            # A match lacks so many pairs at most, so it holds one of any set of more.  Long words are rare.
            lacks = int((1 - least) * len(self.notices[-1].pairs) + 1e-9)
            rare = {int(p): len(a) + len(b) for p, a, b in zip(pairs, words, words[1:])}
            for pair in sorted(rare, key=rare.get, reverse=True)[: lacks + 1]:
                self.anchors.setdefault(pair, []).append(len(self.notices) - 1)
        self.anchored = np.zeros(self.size * self.size, bool)
        self.anchored[list(self.anchors)] = True
        self.widest = max(n.width for n in self.notices)

    def codes(self, words: pa.Array) -> np.ndarray:
        """Each word's number, and -1 for those of punctuation only."""
        codes = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        return np.where(pc.equal(words, "").to_numpy(zero_copy_only=False).astype(bool), -1, codes)

    def word_pairs(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * self.size + codes[1:]

    def find(self, codes: np.ndarray) -> list[dict]:
        """Notices in one text; where they overlap, the one with the most word pairs found."""
        place = np.flatnonzero(codes >= 0)
        codes = codes[place]
        pairs = self.word_pairs(codes)
        near, found = {}, []
        for k in np.flatnonzero(self.anchored[pairs]):
            for notice in self.anchors[int(pairs[k])]:
                near.setdefault(notice, []).append(k)
        if not near:
            return []
        last, pairs = len(pairs), np.append(pairs, np.zeros(self.widest, np.int64))  # a notice may be cut at the end
        for number, at in near.items():
            notice = self.notices[number]
            starts = np.unique((np.array(at)[:, None] - np.arange(notice.width)).ravel())
            starts = starts[(starts >= 0) & (starts < last)]
            for begin in np.split(starts, range(4096, len(starts), 4096)):
                for k, share in notice.shares(pairs[begin[:, None] + np.arange(notice.width)]):
                    first = int(begin[k])
                    if share >= self.least and np.isin(notice.telling, codes[first : first + notice.length]).all():
                        found.append((-share * len(notice.pairs), -share, first, notice.length, notice.name))
        taken, kept = np.zeros(len(codes), bool), []
        for _, share, first, length, name in sorted(found):
            if not taken[first : first + length].any():
                taken[first : first + length] = True
                kept.append({"license": name, "word": int(place[first]), "share": -share})
        return sorted(kept, key=lambda m: m["word"])


@once_per_worker
def _index(notices: tuple, least: float) -> NoticeIndex:
    return NoticeIndex(notices, least)


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: dict[str, list[str]] = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """Replace the text by ``notices``: each notice's license, first word and share of word pairs found.

    ``notices`` has the wordings of each license.  Case and punctuation around words don't count.  Where
    notices overlap, the one with the most word pairs found stays.  Null and empty texts have none; every row is returned.
    Notices need two words or more.  An input column called ``notices`` is an error.
    """
    refuse_clashes(docs, ["notices"], text_col)
    columns, named = [c for c in docs.columns if c != text_col], tuple(
        (name, wording) for name, wordings in notices.items() for wording in wordings)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(named, least)
        kind = pa.list_(pa.struct([("license", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                words = _words(batch.column("_llm_text"))
                coded = pc.list_flatten(words).dictionary_encode()
                table = index.codes(_plain(coded.dictionary))
                codes = table[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.empty(0, np.int64)
                ends = words.offsets.to_numpy() - words.offsets[0].as_py()
                found = [index.find(codes[a:b]) if b > a else [] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(found, kind)], names=[*columns, "notices"])

    added = StructType.fromDDL("notices array<struct<license: string, word: bigint, share: double>>")
    return docs.select(*columns, F.col(text_col).cast("string").alias("_llm_text")).mapInArrow(
        scan, StructType([*docs.select(*columns).schema, *added]))
