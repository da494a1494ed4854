"""Candle jobs over a hand-built feed with one time in microseconds, and results of repeated runs.

All responses and bars below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketframe.plans import feed_jobs, forecast_jobs
from marketframe.sources.tables import PAYLOAD_SCHEMA, RAW_BARS_SCHEMA

NOON = 1_719_144_000  # 2024-06-23 12:00 UTC


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    times = [NOON, NOON * 1_000_000]
    body = json.dumps({"s": "ok", "t": times, **{k: [1.5, 2.5] for k in "ohlc"}, "v": [10, 20]})
    at = dt.datetime(2024, 6, 24)
    spark.createDataFrame([(1, "candles", "QZV", at, at, body)], PAYLOAD_SCHEMA).write.parquet(f"{folder}/feed_payloads.parquet")
    return str(folder)


def test_a_time_beyond_the_calendar_keeps_its_row_and_stops_nothing(spark, feed_dir):
    rows = {r.pos: r.candle_time for r in feed_jobs.explode_candles(spark, feed_dir).collect()}
    assert rows[1] is not None and rows[2] is None
    assert [r.time_text for r in feed_jobs.format_epochs(spark, feed_dir).orderBy("pos").collect()] == ["2024-06-23 12:00:00", None]
    assert [r.close for r in feed_jobs.price_history(spark, feed_dir).collect()] == [1.5]
    assert [str(r.date) for r in feed_jobs.candles_to_daily_bars(spark, feed_dir).collect()] == ["2024-06-23"]
    assert feed_jobs.quote_and_history(spark, feed_dir).count() == 1


def test_no_symbols_means_no_rows(spark, feed_dir):
    assert feed_jobs.price_history(spark, feed_dir, symbols=[]).isEmpty()


def test_look_back_is_exact_when_local_clocks_go_back(spark):
    from marketframe.operators.candles import utc_instant

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = spark.range(1).select(utc_instant("2024-11-03 06:30:00").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 1_730_615_400


def test_an_earlier_result_stays_readable_after_the_next_run(spark, tmp_path):
    bars = [
        (f"2024-01-{d:02d}", s, 1.0 * d, 1.0 * d + k, 2.0 * d, 0.5 * d, 1.0 * d + d % 3, 100 * d + d * d)
        for k, s in enumerate(["QZV", "XJQ"]) for d in range(1, 29)
    ]
    spark.createDataFrame(bars, RAW_BARS_SCHEMA).write.parquet(f"{tmp_path}/daily_bars.parquet")
    first = forecast_jobs.same_day_one_symbol(spark, str(tmp_path), "QZV")
    second = forecast_jobs.same_day_one_symbol(spark, str(tmp_path), "XJQ")
    assert {r.symbol for r in first.select("symbol").collect()} == {"QZV"}
    assert {r.symbol for r in second.select("symbol").collect()} == {"XJQ"}
    assert forecast_jobs.multi_day_forecast(spark, str(tmp_path), horizon=0).isEmpty()
    chosen = forecast_jobs.multi_day_forecast(spark, str(tmp_path), horizon=2, symbols=["QZV"])
    assert sorted((r.symbol, r.step) for r in chosen.collect()) == [("QZV", 1), ("QZV", 2)]
