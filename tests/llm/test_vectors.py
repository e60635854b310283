"""Near-duplicate vectors against all pairs compared at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

from clasp.llm.families import connected_components, local_components
from clasp.llm.near_vectors import near_vectors


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((80, 16))
    near = np.repeat(base[:4], [3, 10, 60, 2], 0)
    vectors = np.concatenate([base, near + 0.03 * random.standard_normal(near.shape), base[:2], 7 * base[5:6]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    group = local_components(len(unit), *np.nonzero(close))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 0.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert got == {i: (int(close[i].sum()), int(group[i]), group[i] == i) for i in range(len(unit))} | {
        1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert near_vectors(table.limit(0)).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_pairs_among_crowded_vectors_are_found(spark):
    """Vectors of one topic, where the first passes alone miss many pairs."""
    random, count, pairs = np.random.default_rng(1), 20_000, 1000
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(0.55 * unit(random.standard_normal((count, 48))) + 0.84 * np.eye(48)[0])
    aside = random.standard_normal((pairs, 48))
    aside = unit(aside - (aside * vectors[:pairs]).sum(1, keepdims=True) * vectors[:pairs])
    vectors[-pairs:] = 0.955 * vectors[:pairs] + np.sqrt(1 - 0.955**2) * aside
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(count), "embedding": vectors.tolist()}))
    found = near_vectors(table).where(f"n_links > 0 and vec_id >= {count - pairs}").count()
    assert found >= 0.99 * pairs
