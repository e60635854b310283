"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from clasp.llm import hard_negatives


def expected(rows, positives=5, negatives=10):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, label, vector) in enumerate(sound):
        if anchor % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, k != a, own)
                        for k, (i, own, v) in enumerate(sound))
        for score, positive, *_ in [s for s in scored if s[2] and s[3] == label][:positives]:
            fits = [s for s in scored if s[3] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out += [(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_those_of_all_rows(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 12))
    vectors = centres[random.integers(0, 6, 3000)] + 0.7 * random.standard_normal((3000, 12))
    vectors[500:900] = vectors[500]  # copies, so that many scores tie
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(k, v.tolist(), int(random.integers(0, 4))) for k, v in enumerate(vectors)]
    rows += [(4000, None, 1), (4020, [float("nan")] * 12, 1), (4040, [None] * 12, 1), (4060, [0.5, 0.5], 2),
             (4080, [], 0), (4100, rows[7][1], None), (None, rows[7][1], 2), (40, rows[9][1], 3), (40, rows[9][1], 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(5)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)
    nothing = hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0)
    assert nothing.count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = [place.tobytes() for place in hard_negatives.curve_places(cells, bits)]
        assert len(set(places)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
