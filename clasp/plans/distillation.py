"""A fast stand-in for the supplied transformer, and how often the two agree."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clasp.operators.distil import train_student
from clasp.operators.model import classify
from clasp.operators.onnx_model import classify_onnx
from clasp.operators.parallel import balance
from clasp.plans.classification import load_artifact
from clasp.session import written_table
from clasp.sources.tables import read_table

log = logging.getLogger(__name__)


def distil_reference_model(spark: SparkSession, base_dir: str, artifact_id: int = 1) -> DataFrame:
    """The labels of teacher and student on every text of the test splits: row_id, teacher_label, student_label.

    The student learns from all other splits, without texts that a test split holds too.  The teacher
    reads each distinct text once.  The share of test rows where both agree is logged.
    """
    teacher = load_artifact(spark, base_dir, artifact_id)
    corpus = read_table(spark, base_dir, "review_corpus").where(F.col("text").isNotNull())
    tested = F.coalesce(F.col("split") == "test", F.lit(False))
    texts = corpus.groupBy(F.sha2("text", 256).alias("digest")).agg(F.first("text").alias("text"), F.max(tested).alias("tested"))
    taught = written_table(classify_onnx(balance(texts), teacher, output_col="teacher_label"), "teacher-labels")
    student = train_student(taught.where("NOT tested"), list(teacher.labels), "teacher_label")
    judged = classify(taught.where("tested"), student, output_col="student_label", key="digest").drop("text", "tested")
    rows = corpus.where(tested).select("row_id", F.sha2("text", 256).alias("digest"))
    both = written_table(rows.join(judged, "digest").select("row_id", "teacher_label", "student_label"), "both-labels")
    agreed = both.agg(F.avg((F.col("teacher_label") == F.col("student_label")).cast("int"))).first()[0]
    log.info("teacher and student agree on %s of the test rows", agreed)
    return both
