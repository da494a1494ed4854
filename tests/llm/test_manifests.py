"""Merkle proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketframe.llm import merkle


def parent(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([parent(levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], leaf: int) -> list[str]:
    found = []
    for nodes in levels[:-1]:
        found += [d for k, d in enumerate(nodes) if k // 3 == leaf // 3 and k != leaf]
        leaf //= 3
    return found


def test_log_positions_follow_from_subtree_sizes():
    for count in [*range(1, 90), 242, 243, 244, 729]:
        levels = levels_of([parent([str(k)]) for k in range(count)])
        log = merkle.postorder_log(levels[0], merkle.height(count))
        assert len(log) == sum(map(len, levels))
        for level, nodes in enumerate(levels):
            assert [log[p] for p in merkle.log_positions(count, level)] == nodes


@pytest.mark.parametrize("block_levels", [1, 6])
def test_proofs_equal_plain_trees(spark, block_levels):
    groups = {None: [5], "": [2, 9, 4], "b": list(range(100, 131)), "a": list(range(40, 60)), "é": [1, 3]}
    rows = [(k, g, parent([f"{g}{k}"]), "x") for g, ids in groups.items() for k in ids]
    table = spark.createDataFrame(rows, "id bigint, tree string, digest string, root string").repartition(5)
    proofs = merkle.merkle_proofs(table, "digest", "tree", "id", block_levels=block_levels).withColumn("again", merkle.folded(F.col("digest"), F.col("steps")))
    found = {r.id: r for r in proofs.collect()}
    trees = {g: levels_of([parent([f"{g}{k}"]) for k in sorted(ids)]) for g, ids in groups.items()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    top = levels_of([trees[g][-1][0] for g in order])
    for group, ids in groups.items():
        for place, k in enumerate(sorted(ids)):
            row = found.pop(k)
            assert (row.tree, row.subroot, row.root, row.again) == (group, trees[group][-1][0], top[-1][0], top[-1][0])
            expected = siblings(trees[group], place) + siblings(top, order.index(group))
            assert "".join(s.before + s.after for s in row.steps) == "".join(expected)
    assert not found


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, "a", "z"), (2, "a", None)]
    table = spark.createDataFrame(rows, "id bigint, tree string, text string").withColumn("digest", merkle.row_digest("id", "text"))
    proofs = merkle.merkle_proofs(table, "digest", "tree", "id").withColumn("again", merkle.folded(F.col("digest"), F.col("steps")))
    found = proofs.collect()
    assert len(found) == 5 and all(r.again == r.root == r.subroot for r in found)
    assert merkle.merkle_proofs(table.limit(0), "digest", "tree", "id").isEmpty()


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest("a", "b")).collect()]
    written = ["2:ab1:c", "1:a2:bc", "-1:-", "1:--", "2:é0:"]
    assert found == [sha256(w.encode()).hexdigest() for w in written]
