"""Merkle roots and proofs against a tree that is built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm.merkle import folded, prove_rows, record_hash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The last node, and for each leaf its neighbours on the way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for side in (0, 1)[:len(nodes) - i]:
                other = nodes[i + 1 - side] if i + 1 - side < len(nodes) else None
                for leaf in below[i + side]:
                    paths[leaf].append(other)
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("step", [1, 2, 5])
def test_proofs_equal_a_whole_tree(spark, step):
    # Groups of 1, 2, 9 and 70 rows, one without a name; repeated rows, nulls, an empty and a very long text.
    sizes = {None: 9, "": 2, "z": 70, "é": 1}
    rows = [(g, i // 2 if g == "z" else i, ("x" * 3_000_000, None, "", "é")[min(i, 3)], g) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "lang string, id long, text string, position string").repartition(5)
    found = prove_rows(table, record_hash(F.col("id"), F.col("text")), F.col("lang"), F.col("id"), ["lang", "id", "position"], step)
    found = found.withColumn("up", folded(F.col("leaf"), F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {g: [leaf for _, leaf in sorted((i, sha(field(i) + field(t))) for h, i, t, _ in rows if h == g)] for g in sizes}
    trees = {g: tree(leaves[g]) for g in sizes}
    root, tops = tree([trees[g][0] for g in sizes])
    expected = [(g or "", g is None, leaf, trees[g][0], root, [n or "" for n in path + top])
                for g, top in zip(sizes, tops) for leaf, path in zip(leaves[g], trees[g][1])]
    assert sorted((r.lang or "", r.lang is None, r.leaf, r.subroot, r.root, [s.node or "" for s in r.path]) for r in found) == sorted(expected)
    assert all(r.up == root and r.position == r.lang for r in found)


def test_changed_rows_and_no_rows(spark):
    rows = spark.range(20).withColumn("copy", F.when(F.col("id") == 7, record_hash(F.lit("other"))))
    found = prove_rows(rows, record_hash(F.col("id")), F.lit("a"), F.col("id"), ["id", "copy"], 2)
    wrong = found.where(folded(F.coalesce("copy", "leaf"), F.col("path")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]
    assert prove_rows(rows.where("false"), record_hash(F.col("id")), F.lit("a"), F.col("id"), ["id"]).count() == 0
