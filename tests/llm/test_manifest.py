"""Manifests against a tree built in one place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cabflow.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, at int, digest string"


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def fold(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes, and each node's siblings from the lowest level up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for low in under[i]:
                    siblings[low] += [nodes[j] for j in run if j != i]
        under = [[low for i in run for low in under[i]] for run in runs]
        nodes = [sha(nodes[i] for i in run) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("height", [2, manifest.BLOCK_HEIGHT])
def test_rows_lead_to_the_root(spark, height):
    sizes = {"hot": 200, None: 10, "é": 1, "b": 9, "a": 27, "B": 28, "": 2} | {f"s{i}": 1 + i % 3 for i in range(12)}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009, f"text\n{n}\né" if n % 5 else None, "en", source, n, 0, "x"))
    rows.append((None, "", None, "hot", None, 0, "x"))
    rows += [rows[0], (rows[1][0], "same id", "en", rows[1][3], 1, 0, "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    # The changed text is made up for the test.
    changed = F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))
    got = manifest.prove_rows(docs, {"text": changed}, height=height).collect()
    trees = {}
    for row in docs.collect():
        trees.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row.doc_id))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    folded = [fold([x[2] for x in sorted(trees[s], key=lambda x: x[:3])]) for s in order]
    root, above = fold([subroot for subroot, _ in folded])
    expected = []
    for source, (subroot, siblings), more in zip(order, folded, above):
        for (_, _, digest, doc_id), own in zip(sorted(trees[source], key=lambda x: x[:3]), siblings):
            expected.append((doc_id, digest, subroot, root, sha(own + more)))
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", None, None, 1, 0, "x")], DOCS)
    row = manifest.prove_rows(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha([])
    assert manifest.prove_rows(one.limit(0)).count() == 0
