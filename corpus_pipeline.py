"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result and reads it back for the next one, so a lost executor repeats one stage's
tasks at most, and a stage's result can be inspected afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.llm import jobs, line_templates, repeated_text, shingle_join
from clasp.session import written_table
from clasp.sources.tables import read_table


#: What the stages read.  Other columns go along under names that no operator uses.
READ = ("doc_id", "text", "source", "lang", "n_chars")


def _carrying_others(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        names = {c: f"_llm_other_{k}" for k, c in enumerate(docs.columns) if c not in READ}
        done = stage(spark, docs.withColumnsRenamed(names), base_dir)
        return done.withColumnsRenamed({inner: c for c, inner in names.items()})

    return run_stage


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, its lengths renewed."""
    rest = changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else changed
    return rest.select(*docs.columns)


@_carrying_others
def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return jobs.quality_texts(docs, base_dir).where("kept").select(*docs.columns)


@_carrying_others
def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that were nothing else go."""
    changed = line_templates.drop_recurring_lines(docs)
    return _with_text(changed.where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")), docs)


@_carrying_others
def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, a Jaccard index of 0.8."""
    return shingle_join.keep_one_of_each_group(docs, width=5, percent=80).select(*docs.columns)


@_carrying_others
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without passages that occur elsewhere; documents that were nothing else go."""
    changed = repeated_text.remove_repeats(docs, length=200, whole_characters=True)
    left = changed.withColumn("text", F.col("kept_bytes").cast("string"))
    return _with_text(left.where((F.size("removed") == 0) | F.col("text").rlike(r"\S")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's token pieces in sequences of at most 2048 tokens."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
