"""The manifest and its proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clasp.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the leaves up."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += [nodes[other] for other in run if other != node]
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_whole_trees(spark, levels):
    rows = [(k, ["en", "de", None, "", "é"][min(k % 11, 4)], "words " * (k % 5)) for k in range(150)]
    rows += [(200, "one", None), (None, "en", "no key"), (3, "en", "key again"), (4, "é", "same"), (4, "é", "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("proof_of", F.lit(1))
    leaves = docs.withColumn("leaf", merkle.leaf_digest(["doc_id", "lang", "text"]))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest(*map(value, row)), row))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf[2] for leaf in sorted(groups[name], key=lambda leaf: leaf[:3])]) for name in order}
    root, above = tree([trees[name][0] for name in order])
    wanted = sorted(
        (repr(leaf[3]), leaf[2], trees[name][0], "".join(own + above[at]))
        for at, name in enumerate(order)
        for leaf, own in zip(sorted(groups[name], key=lambda leaf: leaf[:3]), trees[name][1]))

    manifest = merkle.store_manifest(leaves, "lang", "doc_id", apart=levels)
    proved = merkle.extract_proofs(manifest).withColumn("folded", merkle.fold_proof("leaf"))
    assert manifest.root == root
    got = proved.collect()
    assert sorted((repr((r.doc_id, r.lang, r.text)), r.leaf, r.subroot, "".join(s.left + s.right for s in r.proof))
                  for r in got) == wanted
    assert {r.folded for r in got} == {root}
    forged = proved.select(merkle.fold_proof(F.sha2("leaf", 256)).alias("folded"))
    assert forged.where(F.col("folded") == root).count() == 0


def test_a_table_without_rows_has_no_root(spark):
    leaves = spark.createDataFrame([], "doc_id bigint, lang string, leaf string")
    manifest = merkle.store_manifest(leaves, "lang", "doc_id")
    assert manifest.root is None
    assert merkle.extract_proofs(manifest).count() == 0
