"""Merkle trees over table rows: one tree per group, their roots joined in one more tree, and a proof for every row.

Trees are written as logs in postorder, so each node follows its children and a node's place in the log is known from
the sizes of the subtrees before it.  A long tree is built in aligned blocks, each of which is a full subtree but for the last: a block's
nodes are nodes of the whole tree, and its last one is a leaf of the next, much shorter stage.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.work import map_rows, settle

FAN = 3
#: Nodes in a full subtree of each height.
SIZES = list(accumulate(FAN**k for k in range(20)))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, in hex, of values with their byte lengths in front; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its way up."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def height(leaves: int) -> int:
    """Levels above the leaves until a single node is left."""
    return next(h for h in range(64) if FAN**h >= leaves)


def postorder_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to ``levels`` above the leaves, each written as soon as its last child is."""
    log, runs = [], [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        node = sha256("".join(runs[level]).encode()).hexdigest()
        runs[level].clear()
        log.append(node)
        runs[level + 1].append(node)

    for leaf in leaves:
        log.append(leaf)
        runs[0].append(leaf)
        level = 0
        while level < levels and len(runs[level]) == FAN:
            close(level)
            level += 1
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def log_positions(leaves: int, level: int) -> np.ndarray:
    """Where the nodes of one level stand in the log of a tree.

    Before a leaf stand the full subtrees that its number counts out in base ``FAN``; a node follows its last leaf
    and the nodes between the two.
    """
    last = np.minimum(np.arange(FAN**level, leaves + FAN**level, FAN**level), leaves) - 1
    return sum(last // FAN**k % FAN * size for k, size in enumerate(SIZES)) + level


def sibling_steps(log: list[str], leaves: int, levels: int) -> list[tuple[list[str], list[str]]]:
    """For each level, what stands before and after every leaf's node in its run of siblings."""
    steps = []
    for level in range(levels):
        nodes = [log[p] for p in log_positions(leaves, level).tolist()]
        runs = [nodes[k - k % FAN : k - k % FAN + FAN] for k in range(len(nodes))]
        before = ["".join(run[: k % FAN]) for k, run in enumerate(runs)]
        after = ["".join(run[k % FAN + 1 :]) for k, run in enumerate(runs)]
        above = range(leaves) if level == 0 else (np.arange(leaves) // FAN**level).tolist()
        steps.append(([before[k] for k in above], [after[k] for k in above]))
    return steps


def _numbered(rows: DataFrame, order: list[str], job: str, name: str) -> DataFrame:
    """``rows`` with ``index`` from 0 within ``tree`` and the tree's ``size``; no task gets a whole tree."""
    laid = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = settle(laid.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), job, name)
    parts = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return laid.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _levels(size: int, leaves: int, block_levels: int) -> int:
    """Levels that a block of ``leaves`` adds in a tree of ``size`` leaves."""
    return block_levels if size > FAN**block_levels else height(leaves)


def _logs(nodes: DataFrame, block_levels: int) -> DataFrame:
    """``(tree, size, block, kept, log)`` of nodes ``(tree, size, index, digest, kept)``."""
    blocks = nodes.groupBy("tree", "size", F.expr(f"index div {FAN**block_levels}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("index", "digest", "kept"))).alias("nodes")
    )
    blocks = blocks.select("tree", "size", "block", F.col("nodes.digest").alias("digests"), F.col("nodes.kept").alias("kept"))

    def make(batch: pa.RecordBatch) -> dict:
        logs = [postorder_log(d, _levels(n, len(d), block_levels)) for n, d in zip(batch["size"].to_pylist(), batch["digests"].to_pylist())]
        return {c: batch[c] for c in ("tree", "size", "block", "kept")} | {"log": pa.array(logs, pa.list_(pa.string()))}

    schema = f"tree string, size bigint, block bigint, kept {dict(blocks.dtypes)['kept']}, log array<string>"
    return map_rows(blocks, blocks.columns, make, schema)


def _steps_of_leaves(logs: DataFrame, block_levels: int) -> DataFrame:
    """``(tree, index, kept, roots, steps)`` for every leaf of logs that come with the ``steps`` above them."""

    def make(batch: pa.RecordBatch) -> dict:
        row, before, after, ends = [], [], [], []
        sizes, logs, above = (batch[c].to_pylist() for c in ("size", "log", "steps"))
        leaves = np.diff(batch["kept"].offsets.to_numpy()).tolist()
        for k, (size, log, count) in enumerate(zip(sizes, logs, leaves)):
            steps = sibling_steps(log, count, _levels(size, count, block_levels))
            shared = [[[s[side]] * count for s in above[k]] for side in ("before", "after")]
            for side, joined in enumerate((before, after)):
                joined.extend(x for leaf in zip(*[s[side] for s in steps], *shared[side]) for x in leaf)
            ends += [len(steps) + len(above[k])] * count
            row += [k] * count
        offsets = pa.array(np.cumsum([0, *ends]), pa.int32())
        step = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        row = pa.array(row, pa.int64())
        first = pa.array(np.concatenate([np.arange(n) for n in leaves]) if leaves else [], pa.int64())
        return {
            "tree": batch["tree"].take(row), "index": pc.add(pc.multiply(batch["block"].take(row), FAN**block_levels), first),
            "kept": batch["kept"].flatten(), "roots": batch["roots"].take(row), "steps": pa.ListArray.from_arrays(offsets, step),
        }

    types = dict(logs.dtypes)
    kept = types["kept"].removeprefix("array<")[:-1]
    return map_rows(
        logs, ["size", "tree", "block", "kept", "log", "roots", "steps"], make,
        f"tree string, index bigint, kept {kept}, roots array<string>, steps array<struct<before:string,after:string>>",
    )


def _grown(nodes: DataFrame, job: str, name: str, block_levels: int) -> list[DataFrame]:
    """Written logs of all trees, stage by stage, until every tree is a single node."""
    stages = []
    while True:
        stages.append(settle(_logs(nodes, block_levels), job, f"{name}_log_{len(stages)}"))
        longest = stages[-1].agg(F.max("size")).first()[0] or 0
        if longest <= FAN**block_levels:
            return stages
        nodes = stages[-1].select(
            "tree", F.ceil(F.col("size") / FAN**block_levels).alias("size"), F.col("block").alias("index"),
            F.element_at("log", -1).alias("digest"), F.struct(F.lit(0).alias("none")).alias("kept"),
        )


def _traced(stages: list[DataFrame], ends: DataFrame, block_levels: int) -> DataFrame:
    """Steps of all leaves; ``ends(tree, roots, steps)`` is what lies above each tree."""
    above = ends.withColumn("index", F.lit(0).cast("long"))
    for logs in reversed(stages):
        above = above.select("tree", F.col("index").alias("block"), "roots", "steps")
        above = _steps_of_leaves(logs.join(above, ["tree", "block"]), block_levels)
    return above


def merkle_proofs(
    rows: DataFrame, digest_col: str, tree_col: str, order_col: str, job: str = "merkle_proofs", block_levels: int = 6
) -> DataFrame:
    """All columns of ``rows`` with ``steps``, ``subroot`` and ``root``.

    Rows with equal ``tree_col`` are the leaves of one tree, in the order of ``order_col``; a null is a tree of its own.
    Every three neighbours become a parent, the last one or two of a level as well, until one node is left: the
    tree's ``subroot``.  The subroots, in the byte order of ``tree_col`` with null first, grow to the ``root`` alike.
    ``steps`` holds, from the leaf up, the digests before and after the row's node in its run; ``folded`` turns
    them and a digest into a root again.  One task builds or reads ``3 ** block_levels`` leaves of a tree at a time.

    Repeated rows are leaves of their own; rows with a null ``order_col`` come first, ordered by their digest like others
    with equal order.  An empty table gives an empty result.  Columns of ``rows`` named like the new ones are replaced.
    """
    names = [c for c in rows.columns if c not in ("steps", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(order_col).alias("place"), F.col(digest_col).alias("digest"),
        F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(names)]).alias("kept"),
    )
    stages = _grown(_numbered(leaves, ["place", "digest"], job, "leaves").drop("place"), job, "tree", block_levels)
    subroots = stages[-1].select(
        F.lit("").alias("tree"), F.element_at("log", -1).alias("digest"), F.col("tree").alias("place"), F.struct("tree").alias("kept")
    )
    top = _grown(_numbered(subroots, ["place"], job, "subroots").drop("place"), job, "top", block_levels)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    ends = top[-1].select("tree", F.array(F.element_at("log", -1)).alias("roots"), no_steps.alias("steps"))
    above_trees = _traced(top, ends, block_levels).select(F.col("kept.tree").alias("tree"), "roots", "steps")
    own = stages[-1].select("tree", F.element_at("log", -1).alias("subroot"))
    above_trees = settle(above_trees.join(own, "tree").select("tree", F.array("subroot", F.col("roots")[0]).alias("roots"), "steps"), job, "above_trees")
    return _traced(stages, above_trees, block_levels).select(
        *[F.col("kept")[f"c{k}"].alias(c) for k, c in enumerate(names)],
        "steps", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
    )
