"""Linear token-weight text classifiers.

A model is a label list, a token limit and a table of weights keyed by
``(token, class_index)``.  A text is read as its first ``max_tokens`` tokens; the
logit of a class is the sum of the weights of those tokens (repeats counted,
absent pairs weigh 0), and the label is the class with the largest logit, ties
going to the lowest class index.

Two exact execution paths share that definition:

* ``score_logits`` / ``classify`` / ``classify_by_model`` (default): tokens are
  extracted and truncated in the JVM, and an iterator Arrow UDF looks the kept
  tokens up in the model's vocabulary with one vectorised hash lookup per
  thousand rows and sums their weights with ``numpy.bincount``.  Each row is
  scored where it lies: no shuffle, no join of the corpus, carried columns
  untouched.  The weights reach each executor once, as a broadcast variable,
  so this path is used only while the models' weight count is at most
  ``MAX_BROADCAST_WEIGHTS``.
* ``score_logits_by_join``: explode the kept tokens, join them to the weight
  table (Spark picks broadcast or shuffle from the weights' size), aggregate
  per row and class, and join the logits back by key.  Models of any size are
  scored this way, and it serves as an independent check of the fast path.

Logits are sums of multiples of 1/8, which doubles add exactly, so both paths
give identical labels regardless of batch size, partitioning or row order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clasp.functions.tokens import kept_tokens, tokens

# Largest number of (token, class) weights shipped to executors as a broadcast.
MAX_BROADCAST_WEIGHTS = 5_000_000

# Rows scored at once, which bounds the memory of a task.
ROWS_PER_LOOKUP = 1000

LOGITS_TYPE = T.ArrayType(T.DoubleType())

# Executors need not have this package installed: the scoring code is shipped
# inside the task closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinearModel:
    """A token-weight model: labels by class index, a token limit, weights."""

    model_id: int
    name: str
    labels: list[str]
    max_tokens: int
    weights: DataFrame = field(repr=False)
    weight_count: int = 0

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    @classmethod
    def load(cls, models: DataFrame, token_weights: DataFrame, model_id: int) -> "LinearModel":
        """Look a model up by id; fails on an unknown id."""
        found = ModelSet.load(models, token_weights, [model_id])
        return found.models[int(model_id)]

    def label_of(self, logits: Column) -> Column:
        """Label of the largest logit; ties go to the lowest class index."""
        labels = F.array(*[F.lit(x) for x in self.labels])
        return label_from_logits(logits, labels)

    def class_index_of(self, logits: Column) -> Column:
        return argmax(logits)


def argmax(logits: Column) -> Column:
    """0-based index of the largest logit (first one on ties); NULL for NULL."""
    return F.when(logits.isNotNull(), (F.array_position(logits, F.array_max(logits)) - 1).cast("int"))


def label_from_logits(logits: Column, labels: Column) -> Column:
    return F.when(logits.isNotNull(), F.element_at(labels, argmax(logits) + 1))


@dataclass
class ModelSet:
    """Several models, scored together by one UDF keyed by a model-id column."""

    models: dict[int, LinearModel]

    @classmethod
    def load(cls, models: DataFrame, token_weights: DataFrame, model_ids) -> "ModelSet":
        ids = sorted({int(m) for m in model_ids})
        rows = models.where(F.col("model_id").isin(ids)).collect()
        by_id: dict[int, list] = {}
        for r in rows:
            by_id.setdefault(int(r["model_id"]), []).append(r)
        counts = {
            int(r["model_id"]): int(r["n"])
            for r in token_weights.where(F.col("model_id").isin(ids))
            .groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
        out = {}
        for m in ids:
            if len(by_id.get(m, [])) != 1:
                raise ValueError(f"model {m} not found exactly once in the model table")
            spec = by_id[m][0]
            out[m] = LinearModel(
                model_id=m,
                name=spec["name"],
                labels=list(spec["labels"]),
                max_tokens=int(spec["max_tokens"]),
                weights=token_weights.where(F.col("model_id") == F.lit(m)).select("token", "class_index", "weight"),
                weight_count=counts.get(m, 0),
            )
        return cls(out)

    @property
    def weight_count(self) -> int:
        return sum(m.weight_count for m in self.models.values())

    def specs(self, spark: SparkSession, model_col: str) -> DataFrame:
        """One small row per model: id, labels and token limit (size known)."""
        return spark.createDataFrame(
            [(m.model_id, m.labels, m.max_tokens) for m in self.models.values()],
            f"{model_col} BIGINT, _labels ARRAY<STRING>, _max_tokens INT",
        )


def _all_weights(models: list[LinearModel]) -> DataFrame:
    """The weights of ``models``: token, class_index, weight, _model."""
    return reduce(DataFrame.unionByName, (m.weights.withColumn("_model", F.lit(m.model_id).cast("bigint")) for m in models))


def _vocabularies(models: list[LinearModel]) -> dict[int, tuple[list[str], np.ndarray]]:
    """Each model's vocabulary and dense weight matrix, in one collect (their total size was checked)."""
    rows: dict[int, list] = {m.model_id: [] for m in models}
    for r in _all_weights(models).collect():
        rows[r["_model"]].append(r)
    out = {}
    for m in models:
        vocab = sorted({r["token"] for r in rows[m.model_id]})
        position = {t: i for i, t in enumerate(vocab)}
        matrix = np.zeros((len(vocab) + 1, m.n_classes), dtype=np.float64)
        for r in rows[m.model_id]:
            c = int(r["class_index"])
            if 0 <= c < m.n_classes:
                matrix[position[r["token"]], c] += float(r["weight"])
        out[m.model_id] = (vocab, matrix)
    return out


def _logits_for(toks: pa.ListArray, vocab: pa.Array, matrix: np.ndarray) -> pa.ListArray:
    """A row of logits for each token array, none of which is NULL."""
    n, n_classes = len(toks), matrix.shape[1]
    codes = pc.index_in(toks.flatten(), value_set=vocab).fill_null(len(vocab)).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(n), toks.value_lengths().to_numpy(zero_copy_only=False))
    out = np.empty((n, n_classes), dtype=np.float64)
    for c in range(n_classes):
        out[:, c] = np.bincount(rows, weights=matrix[codes, c], minlength=n)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * n_classes), pa.array(out.ravel()))


def _scorer(payload):
    """Iterator Arrow UDF body over (model id, kept tokens) batches."""

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = payload.value if hasattr(payload, "value") else payload
        prepared = {m: (pa.array(v, pa.string()), w) for m, (v, w) in tables.items()}
        for model_ids, toks in batches:
            parts = [pa.array([], pa.list_(pa.float64()))]
            for begin in range(0, len(toks), ROWS_PER_LOOKUP):
                ids, sub = (x.slice(begin, ROWS_PER_LOOKUP) for x in (model_ids, toks))
                found, place, filled = [pa.nulls(1, pa.list_(pa.float64()))], np.zeros(len(sub), dtype=np.int64), 1
                for m in ids.unique().drop_null().to_pylist():
                    at = np.flatnonzero(pc.and_(pc.equal(ids, m), sub.is_valid()).fill_null(False).to_numpy(zero_copy_only=False))
                    found.append(_logits_for(sub.take(pa.array(at)), *prepared[m]))
                    place[at] = np.arange(filled, filled + len(at))
                    filled += len(at)
                parts.append(pa.concat_arrays(found).take(pa.array(place)))
            yield pa.concat_arrays(parts)

    return score


def _scoring_udf(spark: SparkSession, models: list[LinearModel]):
    tables = _vocabularies(models)
    try:
        payload = spark.sparkContext.broadcast(tables)
    except Exception:
        payload = tables
    # Nondeterministic on purpose: Spark then never copies the model call into a
    # pushed-down filter (such as the one it infers for an explode of the
    # logits), so each row is scored exactly once.
    return F.arrow_udf(_scorer(payload), LOGITS_TYPE).asNondeterministic()


def score_logits(
    df: DataFrame, model: LinearModel, text_col: str = "text", out_col: str = "logits", key: str | list[str] | None = None
) -> DataFrame:
    """Add ``out_col``: the model's logits per class; NULL for NULL text.

    Row-local (no shuffle) while the model's weights are within the broadcast
    bound.  A larger model is scored by joins (see ``score_logits_by_join``).
    """
    if out_col in df.columns:
        raise ValueError(f"output column {out_col!r} already exists")
    if model.weight_count > MAX_BROADCAST_WEIGHTS:
        return score_logits_by_join(df, model, key, text_col, out_col)
    udf = _scoring_udf(df.sparkSession, [model])
    return df.withColumn(out_col, udf(F.lit(model.model_id), kept_tokens(text_col, model.max_tokens)))


def classify(
    df: DataFrame, model: LinearModel, text_col: str = "text", output_col: str = "label", key: str | list[str] | None = None
) -> DataFrame:
    """Append the model's label for ``text_col`` as ``output_col``.

    One row out per row in; duplicates stay; NULL text gives a NULL label.  An
    output name that clashes with an existing column is an error.  ``key``
    (unique per row) saves a model too large to broadcast the hashing of texts.
    """
    if output_col in df.columns:
        raise ValueError(f"output column {output_col!r} clashes with an input column")
    scored = score_logits(df, model, text_col, "_logits", key)
    return scored.withColumn(output_col, model.label_of(F.col("_logits"))).drop("_logits")


def classify_by_model(
    df: DataFrame, models: ModelSet, model_col: str = "model_id", text_col: str = "text", output_col: str = "label"
) -> DataFrame:
    """Label each row with the model named in its ``model_col``, in one pass.

    The model specs (labels, token limit) join the rows, and a single UDF holds
    every model's vocabulary; models too large to broadcast are scored by joins.
    Rows whose model is not in the set get a NULL label.
    """
    if output_col in df.columns:
        raise ValueError(f"output column {output_col!r} clashes with an input column")
    spark = df.sparkSession
    joined = df.join(models.specs(spark, "_mid"), F.col(model_col) == F.col("_mid"), "left")
    kept = F.slice(tokens(text_col), 1, F.col("_max_tokens"))
    listed = list(models.models.values())
    if models.weight_count > MAX_BROADCAST_WEIGHTS:
        scored = _join_logits(joined, _all_weights(listed), F.col("_mid"), F.size("_labels"), kept, None, text_col, "_logits")
    else:
        scored = joined.withColumn("_logits", _scoring_udf(spark, listed)(F.col("_mid"), kept))
    return (
        scored.withColumn(output_col, label_from_logits(F.col("_logits"), F.col("_labels")))
        .drop("_mid", "_labels", "_max_tokens", "_logits")
    )


def score_logits_by_join(
    df: DataFrame, model: LinearModel, key: str | list[str] | None = None, text_col: str = "text", out_col: str = "logits"
) -> DataFrame:
    """Exact logits through explode + join + aggregate, for models of any size.

    ``key`` identifies rows uniquely; without one, each distinct text is scored
    once and found again by its digest.
    """
    if out_col in df.columns:
        raise ValueError(f"output column {out_col!r} already exists")
    kept = kept_tokens(text_col, model.max_tokens)
    model_id = F.lit(model.model_id).cast("bigint")
    return _join_logits(df, _all_weights([model]), model_id, F.lit(model.n_classes), kept, key, text_col, out_col)


def _join_logits(
    df: DataFrame, weights: DataFrame, model_id: Column, n_classes: Column, kept: Column,
    key: str | list[str] | None, text_col: str, out_col: str,
) -> DataFrame:
    """Add the logits of each row's model.

    Tokens are exploded from a narrow projection, so carried columns are not
    copied per token; the partial aggregate collapses tokens to one value per
    row and class before the shuffle, and the logits are joined back by key.
    """
    keys = [key] if isinstance(key, str) else list(key or ["_text_key"])
    if key is None:
        df = df.withColumn("_text_key", F.sha2(F.col(text_col), 256))
    narrow = df.select(*keys, model_id.alias("_model"), kept.alias("_kept"))
    if key is None:
        narrow = narrow.dropDuplicates(["_text_key", "_model"])
    sums = (
        narrow.select(*keys, "_model", F.explode("_kept").alias("token"))
        .join(weights, ["_model", "token"])
        .groupBy(*keys, "_model", "class_index")
        .agg(F.sum("weight").alias("logit"))
        .groupBy(*keys, "_model")
        .agg(F.map_from_entries(F.collect_list(F.struct("class_index", "logit"))).alias("_m"))
        .withColumnsRenamed({k: f"_key_{k}" for k in keys})
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])  # a NULL key is a key
    joined = df.join(sums, same & (model_id == F.col("_model")), "left")
    logits = F.when(
        F.col(text_col).isNotNull() & model_id.isNotNull(),
        F.transform(F.sequence(F.lit(0), n_classes - 1), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))),
    )
    return joined.withColumn(out_col, logits).drop("_m", "_model", "_text_key", *(f"_key_{k}" for k in keys))


def class_scores(df: DataFrame, model: LinearModel, key: str | list[str], text_col: str = "text") -> DataFrame:
    """Long form: one row per (row, class) with logit, softmax score and rank.

    rank is 1 plus the number of classes with a larger logit, or an equal logit
    and a lower index.  Scores subtract the largest logit before ``exp``, the same
    softmax without overflow.  Everything is per row: no shuffle.  NULL texts give
    no rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    scored = score_logits(df.select(*keys, text_col).where(F.col(text_col).isNotNull()), model, text_col, "logits")
    labels = F.array(*[F.lit(x) for x in model.labels])
    top = F.array_max("logits")
    denom = F.aggregate(F.col("logits"), F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    exploded = scored.select(*keys, "logits", F.posexplode("logits").alias("class_index", "logit"))
    idx = F.col("class_index")
    rank = F.lit(1) + F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(model.n_classes - 1)),
            lambda j: (F.col("logits")[j] > F.col("logit"))
            | ((F.col("logits")[j] == F.col("logit")) & (j < idx)),
        )
    )
    return exploded.select(
        *keys,
        idx.cast("int").alias("class_index"),
        F.element_at(labels, idx + 1).alias("label"),
        F.col("logit"),
        (F.exp(F.col("logit") - top) / denom).alias("score"),
        rank.cast("int").alias("rank"),
    )


def top_labels(scores: DataFrame, key: str | list[str], k: int = 2) -> DataFrame:
    """The best ``k`` classes per row from ``class_scores`` output."""
    keys = [key] if isinstance(key, str) else list(key)
    return scores.where(F.col("rank") <= k).select(*keys, "rank", "label", "score")


def load_model(spark: SparkSession, base_dir: str, model_id: int) -> LinearModel:
    from clasp.sources.tables import read_table

    return LinearModel.load(read_table(spark, base_dir, "models"), read_table(spark, base_dir, "token_weights"), model_id)


def load_models(spark: SparkSession, base_dir: str, model_ids) -> ModelSet:
    from clasp.sources.tables import read_table

    return ModelSet.load(read_table(spark, base_dir, "models"), read_table(spark, base_dir, "token_weights"), model_ids)
