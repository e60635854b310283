"""The operators applied to the ``documents`` and ``embeddings`` tables of a folder.

Each function takes ``(spark, base_dir)``, works on the whole table and returns one row per
document, piece or vector.  Long outputs (token ids, cleaned texts) are returned as digests,
so that two runs, or two engines, can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.llm import (
    byte_bpe, hard_negatives, licenses, line_templates, merkle, packing, personal_data, quality_model, quality_rules,
    repeated_text, sharding, shingle_join)
from clasp.llm.near_vectors import near_vectors as near_duplicate_vectors
from clasp.sources.tables import read_table


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes; equal texts share a shard."""
    placed = sharding.shard_documents(_texts(spark, base_dir), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes decoded from them."""
    path = byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(_texts(spark, base_dir), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids("token_ids", path), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces, placed in sequences of at most 2048 tokens."""
    return pack_texts(_texts(spark, base_dir), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = byte_bpe.vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.token_pieces(docs.select("doc_id", "text"), path, capacity=2048)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids").cast("bigint")).drop("ids")
    return packing.pack(digests, capacity=2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures, and whether each document passes the line-first quality rules."""
    return quality_rules.judge_texts(_texts(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("lost_share", 6).alias("lost_share"))


def drop_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_texts(spark, base_dir))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of being good (labelled fit, and not toxic), and the verdict."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return quality_texts(docs, base_dir, keep_text=False)


def quality_texts(docs: DataFrame, base_dir: str, keep_text: bool = True) -> DataFrame:
    """Judge ``docs`` with a model fitted on those of them that the ``labels`` table covers."""
    labels = read_table(docs.sparkSession, base_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    model = quality_model.fit(docs, labels)
    return quality_model.judge_quality(docs, model, levels=["source", "lang"], keep_text=keep_text)


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding, at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), least=0.95)


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard index of 0.85 or more."""
    return shingle_join.join_similar_texts(_texts(spark, base_dir), width=4, percent=85)


def remove_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere too."""
    removed = F.col("removed")
    cut = F.aggregate(removed, F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["begin"])
    return repeated_text.remove_repeats(_texts(spark, base_dir), length=200).select(
        "doc_id", "n_bytes", cut.alias("n_removed"), F.size(removed).cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    return licenses.scan_licenses(_texts(spark, base_dir)).select(
        "doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's leaf and proof, and what the proof makes of rows that were altered afterwards.

    Rows whose id has a CRC-32 divisible by 7 stand for altered ones: a character is added to their count.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaf, later = merkle.leaf_digest(columns), merkle.leaf_digest([*columns[:3], F.col("n_chars") + 1, "text"])
    leaves = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(altered, later).alias("altered_leaf"))
    manifest = merkle.store_manifest(leaves, group_col="lang", order_col="doc_id")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return merkle.extract_proofs(manifest).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.fold_proof(F.coalesce("altered_leaf", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    common = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_texts(spark, base_dir))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in common],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        listed("personal_data").alias("spans"))


def mine_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh took the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, anchor=F.col("vec_id") % 100 == 0)
