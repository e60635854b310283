"""Exported neural classifiers (ONNX) run in micro-batches on the executors.

A classifier is given as files: an ONNX graph that maps token ids to one row of
class logits per text, a ``tokenizer.json`` for the ``tokenizers`` library, the
label list by class index and a length limit.  ``classify_onnx`` scores a text
column with an iterator pandas UDF:

* the session and tokenizer are loaded once per Python worker and cached, so a
  task pays the load only on the worker's first batch;
* texts are tokenized with truncation to ``max_length`` (special tokens count
  towards the limit, as the tokenizer defines them);
* each Arrow batch is sorted by token length and run in micro-batches of
  ``batch_size`` with padding only to the longest text of the micro-batch, then
  put back in row order;
* only the inputs the graph declares are fed (``input_ids``, ``attention_mask``,
  ``token_type_ids``).

Files reach the executors by path (shared storage, or ``SparkContext.addFile``,
resolved with ``SparkFiles.get``) or as content, which Spark ships with the function.  NULL text gives NULL logits and label; the
label is the largest logit, ties to the lowest class index.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clasp.operators.model import LOGITS_TYPE, label_from_logits

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Loaded sessions live for the whole Python worker process (workers are reused
# across tasks), keyed by file and settings.
_CACHE_ATTR = "_clasp_onnx_sessions"


@dataclass(frozen=True)
class OnnxClassifier:
    """A classifier's graph and tokenizer, each a file's path or its content, and its settings."""

    graph: str | bytes
    tokenizer: str | bytes
    labels: tuple[str, ...]
    max_length: int
    batch_size: int = 32
    threads: int = 1

    def label_of(self, logits: Column) -> Column:
        return label_from_logits(logits, F.array(*[F.lit(x) for x in self.labels]))


def _resolve(path: str | bytes) -> str | bytes:
    if isinstance(path, str) and "/" not in path:
        try:
            from pyspark import SparkFiles

            return SparkFiles.get(path)
        except Exception:
            return path
    return path


def _tokenizer(source: str | bytes):
    from tokenizers import Tokenizer

    found = _resolve(source)
    return Tokenizer.from_buffer(found) if isinstance(found, bytes) else Tokenizer.from_file(found)


def _load(spec: OnnxClassifier):
    cache = getattr(sys, _CACHE_ATTR, None)
    if cache is None:
        cache = {}
        setattr(sys, _CACHE_ATTR, cache)
    key = (spec.graph, spec.tokenizer, spec.max_length, spec.threads)
    if key not in cache:
        import onnxruntime as ort

        options = ort.SessionOptions()
        options.intra_op_num_threads = spec.threads
        options.inter_op_num_threads = 1
        session = ort.InferenceSession(_resolve(spec.graph), options, providers=["CPUExecutionProvider"])
        tokenizer = _tokenizer(spec.tokenizer)
        tokenizer.enable_truncation(spec.max_length)
        tokenizer.no_padding()
        cache[key] = (session, tokenizer, {i.name for i in session.get_inputs()})
    return cache[key]


def _run(spec: OnnxClassifier, texts: list[str]) -> np.ndarray:
    """Logits for non-NULL texts, in the order given."""
    session, tokenizer, wanted = _load(spec)
    # Of an encoding, which is many times larger, only the numbers that the graph reads are kept.
    encoded = [np.array([e.ids, e.attention_mask, e.type_ids], dtype=np.int32)
               for at in range(0, len(texts), spec.batch_size) for e in tokenizer.encode_batch(texts[at : at + spec.batch_size])]
    lengths = np.array([e.shape[1] for e in encoded])
    order = np.argsort(lengths, kind="stable")
    out = None
    for start in reversed(range(0, len(order), spec.batch_size)):  # memory for the longest texts serves the others
        chunk = order[start : start + spec.batch_size]
        width = max(1, int(lengths[chunk].max()))
        ids = np.zeros((len(chunk), width), dtype=np.int64)
        mask = np.zeros((len(chunk), width), dtype=np.int64)
        types = np.zeros((len(chunk), width), dtype=np.int64)
        for row, i in enumerate(chunk):
            n = lengths[i]
            ids[row, :n], mask[row, :n], types[row, :n] = encoded[i]
        feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": types}
        logits = session.run(None, {k: v for k, v in feed.items() if k in wanted})[0]
        if out is None:
            out = np.zeros((len(texts), logits.shape[1]), dtype=np.float64)
        out[chunk] = logits
    return out if out is not None else np.zeros((0, len(spec.labels)))


def _scorer(spec: OnnxClassifier):
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            present = texts.notna().to_numpy()
            result = pd.Series([None] * len(texts), dtype=object)
            if present.any():
                logits = _run(spec, texts[present].tolist())
                result[present] = pd.Series(list(logits.tolist()), dtype=object).to_numpy()
            yield result

    return score


def onnx_logits(df: DataFrame, spec: OnnxClassifier, text_col: str = "text", out_col: str = "logits") -> DataFrame:
    """Add the classifier's logits per class; row-local, no shuffle."""
    if out_col in df.columns:
        raise ValueError(f"output column {out_col!r} already exists")
    # Nondeterministic so that the network is never re-run inside a pushed filter.
    udf = F.pandas_udf(_scorer(spec), LOGITS_TYPE).asNondeterministic()
    return df.withColumn(out_col, udf(F.col(text_col)))


def classify_onnx(df: DataFrame, spec: OnnxClassifier, text_col: str = "text", output_col: str = "label") -> DataFrame:
    """Append the classifier's top label as ``output_col``; one row out per row in."""
    if output_col in df.columns:
        raise ValueError(f"output column {output_col!r} clashes with an input column")
    scored = onnx_logits(df, spec, text_col, "_logits")
    return scored.withColumn(output_col, spec.label_of(F.col("_logits"))).drop("_logits")


def token_counts(df: DataFrame, spec: OnnxClassifier, text_col: str = "text") -> DataFrame:
    """Tokens per text under the classifier's tokenizer, before and after truncation."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(spec.tokenizer)
        tokenizer.no_truncation()
        for texts in batches:
            present = texts.notna().to_numpy()
            full = np.full(len(texts), -1, dtype=np.int64)
            if present.any():
                full[present] = [len(e.ids) for e in tokenizer.encode_batch(texts[present].tolist())]
            kept = np.minimum(full, spec.max_length)
            yield pd.DataFrame({
                "n_tokens": pd.Series(full, dtype="Int64").where(present),
                "truncated": pd.Series(full > spec.max_length, dtype="boolean").where(present),
                "kept_tokens": pd.Series(kept, dtype="Int64").where(present),
            })

    udf = F.pandas_udf(count, "n_tokens BIGINT, truncated BOOLEAN, kept_tokens BIGINT")
    return df.withColumn("_tc", udf(F.col(text_col))).select("*", "_tc.*").drop("_tc")
