"""Bucketed ordinals, gap-free ids and repeated-append detection against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import reduce

from clasp.operators.history import job_copies, rows_to_delete
from clasp.operators.ids import assign_ids
from clasp.operators.ordinals import dense_ordinal

HISTORY = "id BIGINT, text STRING, label STRING, jobid STRING"


def test_dense_ordinal_equals_row_number(spark):
    rng = random.Random(5)
    ids = rng.sample(range(1, 5000), 400)
    rows = [(i, rng.choice(["a", "b", None, "hot", "hot", "hot"])) for i in ids]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING")
    got = {r["id"]: r["ordinal"] for r in dense_ordinal(df, ["g"], "id", bucket_width=16).collect()}
    expected = {}
    by_group = defaultdict(list)
    for i, g in rows:
        by_group[g].append(i)
    for members in by_group.values():
        for k, i in enumerate(sorted(members)):
            expected[i] = k
    assert got == expected


def test_assign_ids_gap_free_in_order(spark):
    rows = [("j2", 1, 5), ("j1", 2, 1), ("j1", 1, 2), ("j1", 1, 1), (None, 0, 1), ("j2", 1, 1)]
    df = spark.createDataFrame(rows, "jobid STRING, part INT, line BIGINT")
    got = sorted((r["id"], r["jobid"], r["part"], r["line"]) for r in assign_ids(df, ["jobid", "part"], "line", 100).collect())
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    assert [g[0] for g in got] == list(range(101, 107))
    assert [(g[1], g[2], g[3]) for g in got] == order


def _made_up_history():
    # Made-up history: job a appended twice, b three times, c once, NULL texts and labels included.
    base_a = [("x", "POSITIVE"), ("y", "NEGATIVE"), (None, None), ("x", "POSITIVE")]
    base_b = [("p", "neutral"), ("q", None)]
    base_c = [("z", "POSITIVE"), ("z", "NEGATIVE"), ("w", "POSITIVE")]
    rows, next_id = [], 1
    for job, base, times in (("a", base_a, 2), ("b", base_b, 3), ("c", base_c, 1), (None, [("n", "x")], 2)):
        for _ in range(times):
            for text, label in base:
                rows.append((next_id, text, label, job))
                next_id += 1
    return rows


def test_copies_and_rows_to_delete(spark):
    rows = _made_up_history()
    df = spark.createDataFrame(rows, HISTORY)
    copies = {r["jobid"]: r["copies"] for r in job_copies(df).collect()}
    pairs = defaultdict(Counter)
    for _, text, label, job in rows:
        pairs[job][(text, label)] += 1
    expected = {job: reduce(math.gcd, c.values()) for job, c in pairs.items()}
    assert copies == expected
    deleted = {r["id"] for r in rows_to_delete(df).collect()}
    keep_expected, seen = set(), defaultdict(int)
    for i, text, label, job in sorted(rows):
        n, c = pairs[job][(text, label)], expected[job]
        seen[(job, text, label)] += 1
        if c < 2 or seen[(job, text, label)] <= n // c:
            keep_expected.add(i)
    assert deleted == {r[0] for r in rows} - keep_expected


def test_rows_to_delete_from_written_pair_counts(spark):
    from clasp.operators.history import pair_counts
    from clasp.session import written_table

    df = spark.createDataFrame(_made_up_history(), HISTORY)
    direct = sorted(tuple(r) for r in rows_to_delete(df).collect())
    pairs = written_table(pair_counts(df), "test-pair-counts")
    assert sorted(tuple(r) for r in rows_to_delete(df, pairs).collect()) == direct
    assert direct
