"""File-based sources: dataset split folders and user CSV files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clasp.sources.csvfiles import read_user_csv
from clasp.sources.datasets import read_split_files, scan_dataset, split_from_file
from clasp.sources.tables import read_table


@pytest.fixture(scope="module")
def split_folder(spark, small_dir):
    """The filmreviews rows written back as one Parquet file per split file name."""
    corpus = read_table(spark, small_dir, "review_corpus").where(F.col("dataset") == "filmreviews")
    folder = tempfile.mkdtemp(prefix="clasp-splits-")
    names = [r[0] for r in corpus.select(F.substring_index("source_file", "/", -1)).distinct().collect()]
    for name in names:
        part = corpus.where(F.substring_index("source_file", "/", -1) == name).select("row_id", "text", "gold_label")
        part.toPandas().to_parquet(os.path.join(folder, name), index=False)
    return folder, corpus


def test_read_all_splits(spark, split_folder):
    folder, corpus = split_folder
    got = sorted((r["row_id"], r["split"], r["text"]) for r in read_split_files(spark, folder, keep=["row_id"]).collect())
    expected = sorted((r["row_id"], r["split"], r["text"]) for r in scan_dataset(corpus, "filmreviews").collect())
    assert got == expected


def test_read_chosen_split_and_unknown_split(spark, split_folder):
    folder, _ = split_folder
    rows = read_split_files(spark, folder, splits=["test"], keep=["row_id"])
    assert {r["split"] for r in rows.collect()} == {"test"}
    with pytest.raises(ValueError):
        read_split_files(spark, folder, splits=["nosuch"]).collect()


def test_user_csv_file_round_trip(spark):
    # A made-up upload file with quotes, commas, a CRLF inside a field and padding.
    content = 'text,rating\n"a, ""b""",1\n"l1\r\nl2",2\n  pad  ,3\n'
    folder = tempfile.mkdtemp(prefix="clasp-user-")
    with open(os.path.join(folder, "up.csv"), "w", newline="") as fh:
        fh.write(content)
    rows = read_user_csv(spark, folder, ["text", "rating"]).select("text", "rating").collect()
    assert [tuple(r) for r in rows] == [('a, "b"', "1"), ("l1\r\nl2", "2"), ("  pad  ", "3")]


def test_split_name_from_path(spark):
    df = spark.createDataFrame([("hub/org/name/validation-00001-of-00002.parquet",)], "p STRING")
    assert df.select(split_from_file("p")).first()[0] == "validation"


def test_new_job_ids_are_unique_and_parse_back(spark):
    from clasp.functions.jobs import job_id_from_path, new_job_id

    ids = {new_job_id() for _ in range(50)}
    assert len(ids) == 50 and all("_" not in i and len(i.split("-")[0]) == 14 for i in ids)
    some = sorted(ids)[0]
    df = spark.createDataFrame([(f"inbox/{some}_reviews.csv",)], "path STRING")
    assert df.select(job_id_from_path("path")).first()[0] == some


def test_sql_identifiers_are_checked():
    from clasp.sinks.jdbc import check_identifier

    assert check_identifier("prediction") == "prediction"
    for bad in ("prediction; DROP TABLE x", "a b", "x'--"):
        with pytest.raises(ValueError):
            check_identifier(bad)
