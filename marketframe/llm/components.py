"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.work import settle


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable from it.

    Every round lowers a label to the smallest one next to it and then follows
    the label once (pointer jumping), so the number of rounds grows with the
    logarithm of a chain's length.  Both sides of each join are written tables,
    so a hub with very many links is split over tasks.  An empty link table
    gives an empty result; links of an id to itself are ignored.
    """
    pairs = links.where("a != b")
    both = settle(pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), job, "both_ways")
    labels = settle(
        both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("label")), job, "labels"
    )
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        )
        lowered = settle(
            labels.join(near, "id").select("id", F.col("label").alias("before"), F.least("label", "near").alias("label")), job, "lowered"
        )
        follow = lowered.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = settle(lowered.join(follow, "label").select("id", "before", F.col("next").alias("label")), job, "labels")
        if labels.where("before != label").isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def local_labels(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Smallest index reachable from each of ``n`` items through the links ``(i, j)`` of one block."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = label[label]
        if np.array_equal(label, before):
            return label
