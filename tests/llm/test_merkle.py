"""Merkle manifest against a tree built by hand. All rows are made up."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartwright.llm.merkle import dataset_manifest, fold_proof, proof_digest

SCHEMA = "doc_id long, source string, text string, leaf int, node string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i:i + fanout]) for i in range(0, len(last), fanout)])
    return levels


def expected(rows, fanout: int) -> Counter:
    """``(doc_id, leaf, subroot, root, digest of all siblings)`` of every row."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((ordered, climb([leaf_of(r) for r in ordered], fanout)))
    top, found = climb([levels[-1][0] for _, levels in trees], fanout), Counter()
    for group, (ordered, levels) in enumerate(trees):
        for place, row in enumerate(ordered):
            siblings = []
            for tree, at in ((levels, place), (top, group)):
                for nodes in tree[:-1]:
                    first = at - at % fanout
                    siblings += nodes[first:at] + nodes[at + 1:first + fanout]
                    at //= fanout
            found[row[0], leaf_of(row), levels[-1][0], top[-1][0], digest(*siblings)] += 1
    return found


@pytest.mark.parametrize("fanout, chunk_levels", [(2, 1), (3, 2), (16, 3)])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, chunk_levels):
    rows = [(i * 7 % 101, "hot", f"text {i}", 1, "x") for i in range(70)]
    rows += [(i, f"s{i % 5}", "é" * i, None, None) for i in range(23)]
    rows += [(None, None, None, 1, "y"), (None, "hot", "", 1, "y"), (5, "", "lone", 1, "y")]
    rows += [rows[3]] * 5
    proven = dataset_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source", "text"],
                              fanout=fanout, chunk_levels=chunk_levels)
    folded = fold_proof(F.col("leaf"), F.col("proof"))
    got = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                        folded == F.col("root")).collect()
    assert all(r[-1] for r in got)
    assert Counter(tuple(r[:5]) for r in got) == expected(rows, fanout)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.createDataFrame([(i, "a", f"text {i}", i, "") for i in range(20)], SCHEMA)
    changed = F.sha2(F.concat(F.lit("changed "), "text"), 256)
    proven = dataset_manifest(rows.withColumn("copy", changed), ["doc_id", "text"], keep=["copy"])
    assert proven.where(fold_proof(F.col("copy"), F.col("proof")) == F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "x", 1, "")], SCHEMA)
    row = dataset_manifest(one, ["doc_id", "source", "text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert dataset_manifest(one.limit(0), ["doc_id"]).count() == 0
