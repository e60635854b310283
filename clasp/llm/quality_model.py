"""Quality classifier whose verdicts lean on what a document's site is like.

A logistic model over hashed words and word shapes gives each document's own evidence.
Grouped sums of that evidence over all documents give every host and every path below it a
rate of good documents.  Empirical Bayes sets how far a rate is drawn to the level above:
a path with few documents takes its host's rate, and a sparse host the global one.
The document's evidence then updates the rate of the other documents of its path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clasp.llm.columns import refuse_clashes
from clasp.session import written_table

BUCKETS = 1 << 17
#: Labelled documents that the model is fitted on, chosen by a hash of their id.
MAX_TRAINING_ROWS = 12_000
#: A bucket gets a weight only if its share of good documents is this many standard errors off.
LEAST_DEVIATION = 4.5
PUNCTUATION, SIGNS = ".,;:!?\"'()", "!?#*$%&<>|_~^+="
#: Distinct words whose buckets a worker keeps.
KEPT_WORDS = 1_000_000

_KNOWN: dict[str, tuple[int, int]] = {}


def _buckets(word: str) -> tuple[int, int]:
    """The word's own bucket, and one for its shape: its case and the signs that follow it."""
    bare = word.strip(PUNCTUATION)
    signs = word[len(word.rstrip(SIGNS)) :]
    kind = "a" if bare.islower() else "A" if bare.isupper() and len(bare) > 1 else "Aa" if bare.istitle() else "0"
    return crc32(bare.lower().encode("utf-8", "replace")) % BUCKETS, crc32(f"\0{kind}{signs}".encode()) % BUCKETS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) pairs, sorted and distinct; null and empty texts have none."""
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    owner = pc.list_parent_indices(words).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(words).dictionary_encode()
    if len(_KNOWN) > KEPT_WORDS:
        _KNOWN.clear()
    found = []
    for word in coded.dictionary.to_pylist():
        pair = _KNOWN.get(word)
        if pair is None:
            pair = _KNOWN[word] = _buckets(word) if word else (0, 0)
        found.append(pair)
    table = np.array(found, np.int64).reshape(-1, 2)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1]))  # a word said twice running
    keys = np.concatenate([
        owner * BUCKETS + table[codes, 0], owner * BUCKETS + table[codes, 1], owner[again] * BUCKETS + 1])
    return np.divmod(np.unique(keys), BUCKETS)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    base_rate: float  # of good documents among those it was fitted on

    def logits(self, texts: pa.Array) -> np.ndarray:
        owner, bucket = features(texts)
        return self.bias + np.bincount(owner, self.weights[bucket], minlength=len(texts))


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "good", id_col: str = "doc_id",
        max_rows: int = MAX_TRAINING_ROWS, epochs: int = 40) -> QualityModel:
    """Fit on the documents that at most ``max_rows`` labels name; null labels are left out.

    Without labels of both kinds the model knows nothing, and only site rates count.
    """

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        owner, bucket = features(texts)
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32),
                                        bucket.astype(np.int32))

    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    # ``max_rows`` bounds what is broadcast, so no text is moved to find its label.
    sample = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(chosen), id_col).select("label", buckets("text").alias("buckets")).toArrow()
    label = sample["label"].to_numpy().astype(float)
    rate = (label.sum() + 1) / (len(label) + 2)
    weights, bias = np.zeros(BUCKETS), float(np.log(rate / (1 - rate)))
    if 0 < label.sum() < len(label):
        rows = [np.asarray(x, np.int64) for x in sample["buckets"].to_pylist()]
        seen = np.bincount(np.concatenate(rows), minlength=BUCKETS)
        good = np.bincount(np.concatenate([x for x, y in zip(rows, label) if y]), minlength=BUCKETS)
        telling = np.abs(good - seen * rate) >= LEAST_DEVIATION * np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
        rows = [x[telling[x]] for x in rows]
        weights, bias = _descend(rows, label, weights, bias, epochs)
    return QualityModel(weights.astype(np.float32), bias, float(rate))


def _descend(rows, label, weights, bias, epochs, rate=0.3, decay=1e-6):
    """Logistic regression by AdaGrad over batches of 64 documents."""
    order, seen = np.random.default_rng(0), np.full(len(weights), 1e-4)
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(len(rows)), -(-len(rows) // 64)):
            bucket = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            logit = bias + np.bincount(owner, weights[bucket], minlength=len(batch))
            error = label[batch] - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            touched, at = np.unique(bucket, return_inverse=True)
            slope = np.bincount(at, error[owner]) / len(batch) - decay * weights[touched]
            seen[touched] += slope**2
            weights[touched] += rate * slope / np.sqrt(seen[touched])
            bias += 0.1 * error.mean()
    return weights, bias


def evidence(model: QualityModel, text_col: str = "text") -> Column:
    """A document's own evidence: how many nats it speaks for a good document, at even odds."""
    offset = float(np.log(model.base_rate / (1 - model.base_rate)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([  # in slices, for long texts
            np.empty(0), *(model.logits(texts.slice(at, 512)) - offset for at in range(0, len(texts), 512))]))

    return score(F.col(text_col).cast("string"))


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_llm_of_{k}"]) for k in keys])


def _prior_strength(rates: DataFrame) -> float:
    """Documents that the level above is worth, from how much the rates of its groups really differ."""
    n, good = F.col("n"), F.col("good")
    row = rates.agg(F.sum(n), F.sum(good), F.sum(good * good / n), F.count("*"), F.sum(n * n)).first()
    total, kept, squares, groups, sizes = (float(x or 0) for x in row)
    if groups < 2 or not 0 < kept < total:
        return 100.0
    mean = kept / total
    spare = total - sizes / total  # moments of a beta-binomial with unequal group sizes
    between = (squares - total * mean**2 - (groups - 1) * mean * (1 - mean)) / max(spare, 1e-9)
    return float(np.clip(mean * (1 - mean) / between - 1, 1, 10_000)) if between > 0 else 10_000.0


def _good(score_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(score_col)))


def site_rates(scored: DataFrame, levels: list[str], score_col: str = "_llm_evidence") -> DataFrame:
    """``_llm_levels`` of each lowest-level group: ``n``, ``good`` and ``strength`` from all documents down.

    ``strength`` is the number of documents that the rate above counts for.  Groups compare nulls as equal.
    """
    leaves = written_table(
        scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(_good(score_col)).alias("good")), "site-rates")
    total = leaves.agg(F.sum("n"), F.sum("good")).first()
    level = lambda n, good, strength: F.struct(
        n.cast("double").alias("n"), good.cast("double").alias("good"), F.lit(float(strength)).alias("strength"))
    rates = leaves.withColumn("_llm_levels", F.array(level(F.lit(total[0] or 0), F.lit(total[1] or 0.0), 2)))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        group = leaves.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        group = group.select(*(F.col(k).alias(f"_llm_of_{k}") for k in keys),
                             level(F.col("n"), F.col("good"), _prior_strength(group)).alias("_llm_level"))
        rates = rates.join(group, _same(rates, group, keys)).withColumn(
            "_llm_levels", F.array_append("_llm_levels", F.col("_llm_level"))).drop(*group.columns)
    return rates.select(*(F.col(k).alias(f"_llm_of_{k}") for k in levels), "_llm_levels")


def add_rate_of_others(scored: DataFrame, levels: list[str], score_col: str = "_llm_evidence") -> DataFrame:
    """Add ``_llm_rate``: how many of the other documents around each are good, shrunk level by level.

    A document's own evidence is added to this rate later, so it must not be part of it.  Rates
    never reach 0 or 1.
    """
    rates = site_rates(scored.select(*levels, score_col), levels, score_col)
    rate = F.aggregate("_llm_levels", F.lit(0.5), lambda above, level: (
        above * level["strength"] + F.greatest(level["good"] - _good(score_col), F.lit(0.0))
    ) / (level["strength"] + level["n"] - 1))
    return scored.join(rates, _same(scored, rates, levels), "left").select(*scored.columns, rate.alias("_llm_rate"))


def judge_quality(docs: DataFrame, model: QualityModel, levels: list[str], text_col: str = "text",
                  least: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add ``site_rate``, ``good_probability`` and ``kept`` (a probability of ``least`` or more).

    ``site_rate`` is the rate of good documents among the others of the site.

    ``levels`` are the site's columns from the host down.  Every row gets a verdict: null sites form
    a group of their own, and a null or empty text has only the model's bias and its site to go by.
    Scored rows are written once, since the rates and the verdicts both read them; without
    ``keep_text`` that copy and the result hold no texts.  An input column named like an added one is
    an error.
    """
    refuse_clashes(docs, ["site_rate", "good_probability", "kept"], None if keep_text else text_col)
    kept = [c for c in docs.columns if keep_text or c != text_col]
    scored = written_table(docs.select(*kept, evidence(model, text_col).alias("_llm_evidence")), "quality-scores")
    rate = F.col("_llm_rate")
    probability = 1 / (1 + F.exp(-(F.log(rate / (1 - rate)) + F.col("_llm_evidence"))))
    return add_rate_of_others(scored, levels).withColumns({
        "site_rate": rate, "good_probability": probability, "kept": probability >= least,
    }).select(*kept, "site_rate", "good_probability", "kept")
