"""Memory bounds of the Arrow batches that text operators work on."""

from __future__ import annotations

import pyarrow as pa

from marketframe.llm.work import bounded, map_rows


def test_long_texts_are_worked_on_a_few_at_a_time(spark):
    docs = spark.createDataFrame([(k, "word " * 1_000_000) for k in range(6)] + [(6, None), (7, "")], "id bigint, text string").coalesce(1)
    together = map_rows(docs, ["id", "text"], lambda batch: {"id": batch["id"], "rows": [len(batch)] * len(batch)}, "id bigint, rows bigint", sized_by="text")
    rows = {r.id: r.rows for r in together.collect()}
    assert sorted(rows) == list(range(8))
    assert max(rows.values()) <= 3


def test_slices_keep_all_rows_in_order():
    texts = ["a" * 9, None, "", "b" * 30, "c", "d" * 5, "e" * 5]
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": texts})
    parts = list(bounded([batch, batch.slice(0, 0)], "text", size=10))
    assert [part["id"].to_pylist() for part in parts] == [[0, 1, 2], [3], [4, 5], [6]]
