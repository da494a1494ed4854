"""Streaming jobs on small landing folders: stop, restart, late and repeated rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from marketframe.operators import bars as B
from marketframe.operators import feeds as D
from marketframe.sources.tables import PAYLOAD_SCHEMA, RAW_BARS_SCHEMA
from marketframe.streaming import jobs

T = dt.datetime(2024, 3, 1, 12, 0, 0)
QUOTE = '{"c":%s,"d":1,"dp":1,"h":1,"l":1,"o":1,"pc":1}'


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/" + name


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_decode_stream_drops_copies_across_batches_and_restarts(spark):
    landing, out, cp = folder("landing"), folder("out"), folder("cp")
    first = [(1, "quote", "AAA", T, T, QUOTE % 10), (2, "quote", "BBB", T, T, None)]
    second = [(1, "quote", "AAA", T, T, QUOTE % 10), (3, "intraday", "AAA", T, T, '{"Information":"x"}')]
    land(spark, first, PAYLOAD_SCHEMA, landing + "/b=1")
    jobs.stream_decode_payloads(spark, landing, out, cp).awaitTermination()
    land(spark, second, PAYLOAD_SCHEMA, landing + "/b=2")
    jobs.stream_decode_payloads(spark, landing, out, cp).awaitTermination()
    got = spark.read.parquet(out)
    everything = spark.createDataFrame(first + second, PAYLOAD_SCHEMA)
    want = D.decode_feed_payloads(everything).select(*got.columns)
    assert bag(got) == bag(want)
    assert got.count() == 3


def test_latest_price_stream_ignores_older_late_rows(spark):
    landing, root, cp = folder("landing"), folder("table"), folder("cp")
    later = T + dt.timedelta(hours=1)
    land(spark, [(1, "quote", "AAA", later, later, QUOTE % 11)], PAYLOAD_SCHEMA, landing + "/b=1")
    jobs.stream_latest_price(spark, landing, root, cp).awaitTermination()
    land(spark, [(2, "quote", "AAA", T, T, QUOTE % 9), (3, "quote", "BBB", T, T, QUOTE % 5)], PAYLOAD_SCHEMA,
         landing + "/b=2")
    jobs.stream_latest_price(spark, landing, root, cp).awaitTermination()
    got = {r.symbol: r.price for r in jobs.latest_prices(spark, root).collect()}
    assert got == {"AAA": 11.0, "BBB": 5.0}


LOG_SCHEMA = jobs.ORDER_LOG_SCHEMA


def entry(seq, op, symbol, logged):
    return (7, seq, op, "Buy", 10, "Stock", symbol, None, None, None, "Market", None, "GTC", None, None, "Pending",
            logged)


def test_a_replayed_batch_replaces_its_own_changes(spark):
    root = folder("table")
    spark.createDataFrame([(T, "quote", "ok", 9)], jobs.ERROR_COUNT_SCHEMA).write.parquet(f"{root}/batch=0")
    landing, cp = folder("landing"), folder("cp")
    rows = [(n, "quote", "AAA", T - dt.timedelta(days=9 * n), T, QUOTE % 10) for n in (0, 1)]
    land(spark, [rows[0], rows[0]], PAYLOAD_SCHEMA, landing + "/b=1")
    jobs.stream_feed_error_counts(spark, landing, root, cp).awaitTermination()
    land(spark, rows, PAYLOAD_SCHEMA, landing + "/b=2")
    jobs.stream_feed_error_counts(spark, landing, root, cp).awaitTermination()
    # The leftover of an earlier attempt at batch 0 is gone, and a response that is nine days late still counts.
    counts = {r.hour: r.requests for r in jobs.hourly_outcomes(spark, root).collect()}
    assert counts == {T: 1, T - dt.timedelta(days=9): 1}


def test_hourly_counts_tell_copies_apart_without_a_list_of_requests_in_memory(spark):
    landing, root, cp = folder("landing"), folder("table"), folder("cp")
    rows = [(n, "quote", "AAA", T, T, QUOTE % 10 if n else None) for n in range(3)]
    for batch, some in enumerate((rows[:2], rows)):
        land(spark, some, PAYLOAD_SCHEMA, f"{landing}/b={batch}")
        query = jobs.stream_feed_error_counts(spark, landing, root, cp)
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    assert bag(jobs.hourly_outcomes(spark, root)) == [(T, "quote", "ok", 2), (T, "quote", "request_failed", 1)]


def test_ingest_stream_moves_a_later_conflict_to_quarantine(spark):
    landing, root, cp = folder("landing"), folder("table"), folder("cp")
    batch1 = [("2024-01-02", "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 5), ("2024-01-03", "AAA", 2.0, 2.0, 2.0, 2.0, 2.0, 5)]
    batch2 = [("2024-01-02", "AAA", 1.5, 1.5, 1.0, 1.0, 1.0, 5), ("2024-01-03", "AAA", 2.0, 2.0, 2.0, 2.0, 2.0, 5)]
    land(spark, batch1, RAW_BARS_SCHEMA, landing + "/b=1")
    jobs.stream_ingest_bars(spark, landing, root, cp).awaitTermination()
    land(spark, batch2, RAW_BARS_SCHEMA, landing + "/b=2")
    jobs.stream_ingest_bars(spark, landing, root, cp).awaitTermination()
    clean = jobs.ingested_bars(spark, root)
    assert [str(r.date) for r in clean.collect()] == ["2024-01-03"]
    quarantine = jobs.quarantined_rows(spark, root).collect()
    assert {r.reason for r in quarantine} == {"conflict"} and len(quarantine) == 2
    want = B.clean_bars(spark.createDataFrame(batch1 + batch2, RAW_BARS_SCHEMA))
    assert bag(clean.select(*want.columns)) == bag(want)
