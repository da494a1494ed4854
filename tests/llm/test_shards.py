"""Shards stay even and keep linked rows together, for tables made up to be hard to deal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketframe.llm.sharding import balanced_shards

LINKS = {
    "pairs": "id div 2",
    "threes": "id div 3",
    "growing groups": "floor(sqrt(id))",
    "one third equal": "case when id % 3 = 0 then -1 when id % 3 = 1 then id div 9 end",
    "shard-sized groups": "id div 200",
    "all equal": "1",
}


@pytest.mark.parametrize("name", sorted(LINKS))
def test_counts_are_even_and_few_groups_are_cut(spark, name):
    rows = spark.range(2003).select(F.col("id").alias("doc_id"), F.expr(LINKS[name]).alias("text"))
    placed = balanced_shards(rows, "text", 10).toPandas()
    assert sorted(placed.doc_id) == list(range(2003))
    assert sorted(placed.groupby("shard").size()) == [200] * 7 + [201] * 3
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    sizes = placed.groupby("text").size()
    cut = placed.groupby("text").shard.nunique() > 1
    # At the end each shard may have too little room for the groups that are left.
    assert cut[sizes <= 200].sum() <= 10
    assert (name != "one third equal") or cut.sum() == 1


def test_repeated_rows_missing_ids_and_any_column_names(spark):
    rows = [(1, "a", 5)] * 3 + [(None, "a", 5), (None, None, 6), (2, None, 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, link string, shard int").withColumns({"part": F.lit(1), "before": F.lit(2), "kept": F.lit(3)})
    placed = balanced_shards(table, "link", 2)
    assert placed.columns == ["doc_id", "link", "part", "before", "kept", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in placed.collect()) == [(s, k) for s in (0, 1) for k in range(3)]
    assert balanced_shards(table.limit(0), "link", 2).isEmpty()
