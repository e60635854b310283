"""Estimated overlaps of jobs against exact counts."""

from __future__ import annotations

from itertools import combinations

import pytest

from clasp.operators.overlap import SUMMARY_SIZE, add_job_summaries, shared_texts, summarise_jobs
from clasp.plans.history import shared_texts_between_jobs
from clasp.sources.tables import read_table


def assert_close(found, texts: dict[str, set]) -> None:
    got = {(r.jobid_a, r.jobid_b): r.shared for r in found.collect()}
    for a, b in combinations(sorted(texts), 2):
        both, either = len(texts[a] & texts[b]), len(texts[a] | texts[b])
        assert abs(got.pop((a, b), 0) - both) <= max(2, either / 10), (a, b)
        assert both or (a, b) not in got
    assert not got


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_history_overlaps(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts: dict[str, set] = {}
    for r in read_table(spark, base, "prediction_history").where("jobid is not null and text is not null").collect():
        texts.setdefault(r.jobid, set()).add(r.text)
    assert_close(shared_texts_between_jobs(spark, base), texts)


def test_large_jobs_and_jobs_added_later(spark, tmp_path):
    spans = {"": (0, 20_000), "a": (10_000, 40_000), "b": (39_000, 60_000), "B": (15_000, 15_500), "c": (0, 20_000)}
    rows = {job: spark.range(*span).selectExpr(f"'{job}' as jobid", "cast(id as string) as text") for job, span in spans.items()}
    store = str(tmp_path / "summaries")
    for job in rows:
        add_job_summaries(rows[job].union(rows[job].limit(5)), store)
    add_job_summaries(rows["a"].where("text > '2'"), store)  # as after a stopped run
    stored = spark.read.parquet(store)
    assert stored.selectExpr("max(size(hashes))").first()[0] == SUMMARY_SIZE
    assert_close(shared_texts(stored), {job: {str(i) for i in range(*span)} for job, span in spans.items()})


def test_nothing_to_share(spark):
    empty = spark.createDataFrame([(None, "x"), ("a", None)], "jobid string, text string")
    assert shared_texts(summarise_jobs(empty)).count() == 0
