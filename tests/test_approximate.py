"""Approximate aggregates stay within their stated error of the exact answers; the split is unbiased."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from marketframe.plans import feed_jobs, forecast_jobs


def exact(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW feed_payloads AS SELECT * FROM read_parquet('{data_dir}/feed_payloads.parquet')")
    return con.execute(sql).df()


def test_distinct_symbols_by_day(spark, sf001):
    got = feed_jobs.approx_distinct_symbols_by_day(spark, sf001).toPandas().set_index("day")
    want = exact(sf001, "SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT symbol) AS n FROM feed_payloads GROUP BY 1")
    want = want.set_index("day")
    assert len(got) == len(want)
    for day, row in want.iterrows():
        est = got.loc[pd.Timestamp(day).date(), "symbols"]
        assert abs(est - row.n) <= 0.05 * row.n


def test_top_requested_symbols(spark, sf001):
    got = feed_jobs.approx_top_requested_symbols(spark, sf001).toPandas()
    counts = exact(sf001, "SELECT symbol, count(DISTINCT request_id) AS n FROM feed_payloads GROUP BY symbol")
    total = exact(sf001, "SELECT count(DISTINCT request_id) AS n FROM feed_payloads").n[0]
    truth = dict(zip(counts.symbol, counts.n))
    tenth = sorted(truth.values(), reverse=True)[9]
    assert list(got["rank"]) == list(range(1, 11))
    for _, r in got.iterrows():
        assert abs(r.est_requests - truth[r.symbol]) <= 0.001 * total
        assert truth[r.symbol] >= tenth - 0.002 * total
    listed = set(got.symbol)
    assert all(s in listed for s, n in truth.items() if n > tenth + 0.002 * total)


def _rank_ok(values: list[float], value: float, q: float) -> bool:
    n = len(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_latency_quantiles(spark, sf001):
    got = feed_jobs.approx_feed_latency_quantiles(spark, sf001).toPandas()
    rows = exact(sf001, "SELECT DISTINCT request_id, endpoint, "
                        "(epoch_us(received_at) - epoch_us(requested_at)) / 1000.0 AS ms FROM feed_payloads")
    for _, r in got.iterrows():
        values = list(rows[rows.endpoint == r.endpoint].ms)
        assert r.n == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, r[col], q)


def test_close_quantiles(spark, sf001):
    got = feed_jobs.approx_close_quantiles(spark, sf001).toPandas()
    clean = forecast_jobs.clean(spark, sf001).toPandas()
    for _, r in got.iterrows():
        closes = [c for c in clean[clean.symbol == r.symbol].close if c is not None and not math.isnan(c)]
        assert r.n == len(closes)
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(closes, r[col], q)


def test_random_split_share(spark, sf001):
    split = forecast_jobs.random_split(spark, sf001).toPandas()
    for _, g in split.groupby("symbol"):
        n = len(g)
        sd = math.sqrt(n * 0.2 * 0.8)
        assert abs(g.is_test.sum() - 0.2 * n) <= 4 * sd + 1
