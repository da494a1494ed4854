"""Jobs along time against brute force over the same rows. All orders, quotes, bars and articles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from marketframe.operators import market_events as M
from marketframe.operators import robust, similarity
from marketframe.operators.news import backtest_portfolio, diversified_portfolio, news_event_study, return_rows, with_news_indicators
from marketframe.streaming import jobs

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
DAY = START.date()
BARS = "symbol string, date date, close double"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def later(**units) -> dt.datetime:
    return START + dt.timedelta(**units)


def made_up_bars(rng: random.Random, symbols: str, days: int, missing: float = 0.2) -> list[tuple]:
    closes = [None, 0.0, float("nan"), float("inf")]
    found = []
    for s in symbols:
        first, last = rng.randrange(days // 4), days - rng.randrange(days // 4)
        found += [
            (s, DAY + dt.timedelta(days=d), rng.choice(closes) if rng.random() < 0.1 else round(rng.uniform(5, 50), 2))
            for d in range(first, last) if rng.random() > missing
        ]
    return found


def usable(bars: list[tuple]) -> dict[str, list[tuple]]:
    """Per symbol the dates, closes and returns of its usable bars."""
    found: dict[str, list[tuple]] = {}
    for s, day, close in sorted(b for b in bars if b[2] and math.isfinite(b[2]) and b[2] > 0):
        one = found.setdefault(s, [])
        one.append((day, close, close / one[-1][1] - 1 if one else None))
    return found


def test_orders_get_the_latest_quote_by_then(spark):
    rng = random.Random(1)
    quotes = [(rng.choice("AAAB"), later(minutes=13 * rng.randrange(900)), n, float(rng.randrange(9))) for n in range(250)]
    adds = [(1, n, rng.choice(["A", "B", "a", "C"]), later(minutes=13 * rng.randrange(950))) for n in range(200)]
    expected = []
    for p, n, s, at in adds:
        known = max(((q[1], q[2], q[3]) for q in quotes if q[0] == s and q[1] <= at), default=(None,) * 3)
        expected.append((p, n, s, known[2], known[0] and known[0].replace(tzinfo=None), known[1]))
    found = M.prices_when_placed(
        spark.createDataFrame(adds, "portfolio_id bigint, seq bigint, symbol string, logged_at timestamp"),
        spark.createDataFrame(quotes + quotes[:9], "symbol string, quoted_at timestamp, request_id bigint, price double"),
    )
    assert rows(found.drop("logged_at")) == sorted(expected, key=repr)


def test_bursts_end_at_silences(spark):
    rng = random.Random(2)
    moments = [(e, later(seconds=rng.randrange(400) * 450.5), rng.random() < 0.3) for e in "xxy" for _ in range(70)]
    moments += [("z", START, True), ("z", later(hours=1), False), ("z", later(hours=2, microseconds=1), None)]
    expected = []
    for e in "xyz":
        burst: list = []
        for _, at, failed in sorted((m for m in moments if m[0] == e), key=lambda m: m[1]):
            if burst and at - burst[-1][1] > dt.timedelta(hours=1):
                expected.append((e, burst))
                burst = []
            burst.append((e, at, failed))
        expected.append((e, burst))
    summary, ended = [], {}
    for e, burst in expected:
        silence = (burst[0][1] - ended[e]).total_seconds() if e in ended else None
        ended[e] = burst[-1][1]
        summary.append((e, burst[0][1].replace(tzinfo=None), ended[e].replace(tzinfo=None), len(burst), sum(bool(b[2]) for b in burst), silence))
    table = spark.createDataFrame(moments, "endpoint string, received_at timestamp, failed boolean")
    assert rows(M.feed_outages(table)) == sorted(summary, key=repr)


def test_robust_fit_ignores_how_far_outliers_lie(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 2)) * [1.0, 1e6]
    y = 3 + x @ [2.0, 5e-6] + rng.normal(0, 0.1, 300)
    y[:10] = 0.0
    table = spark.createDataFrame([("A", float(a), float(b), float(c)) for (a, b), c in zip(x, y)] + [("B", 1.0, 1.0, 4.0)] * 3, "symbol string, u double, v double, close double")
    found = {r.symbol: r for r in robust.robust_fit_by_symbol(table, ["u", "v"]).collect()}
    row = found["A"]
    assert abs(row.coefficients[0] - 2) < 0.05 and abs(row.coefficients[1] * 1e6 - 5) < 0.05 and 10 <= row.n_outliers <= 80
    whole = np.column_stack([np.ones(300), x / [1, 1e6]])
    loss = lambda b: robust.huber_loss((y - whole @ b) / row.scale).sum()
    best = np.array([row.intercept, row.coefficients[0], row.coefficients[1] * 1e6])
    assert all(loss(best) <= loss(best + step) * (1 + 1e-6) for step in rng.normal(0, 0.02, (300, 3)))
    assert found["B"].scale < 1e-6 and found["B"].n_outliers == 0


def test_event_study_counts_every_event_on_every_day(spark):
    rng = random.Random(7)
    bars = made_up_bars(rng, "ABC", 30)
    articles = [(n, 1, later(hours=rng.randrange(-60, 900)), rng.sample(["A", " b", "C", "D", None], 2), rng.choice([0.5, -0.2, 0.0, None, float("nan")])) for n in range(90)]
    series = usable(bars)
    by_day: dict = {}
    for one in series.values():
        for day, _, ret in one:
            if ret is not None:
                by_day.setdefault(day, []).append(ret)
    events: dict = {}
    for _, _, at, symbols, score in articles:
        for s in {s.strip().upper() for s in symbols if s} & set(series):
            one = series[s]
            if score is None or math.isnan(score) or not one[0][0] <= at.date() <= one[-1][0]:
                continue
            zero = next(k for k, b in enumerate(one) if b[0] >= at.date())
            tone = "positive" if score > 0 else "negative" if score < 0 else "neutral"
            for day in range(-5, 6):
                if 0 < zero + day < len(one):
                    date, _, ret = one[zero + day]
                    events.setdefault((tone, day), []).append((ret, ret - np.mean(by_day[date])))
    news = spark.createDataFrame(articles + articles[:5], "article_id bigint, revision bigint, published_at timestamp, symbols array<string>, sentiment double")
    found = {(r.tone, r.day): r for r in news_event_study(spark.createDataFrame(bars, BARS), news).collect()}
    assert {key: r.n_events for key, r in found.items()} == {key: len(e) for key, e in events.items()}
    for key, seen in events.items():
        assert np.allclose([found[key].mean_return, found[key].mean_excess], np.mean(seen, axis=0))


def test_best_peers_are_found_across_blocks(spark):
    rng = np.random.default_rng(11)
    common = rng.normal(0, 0.01, (3, 130))
    series = {f"S{k}": common[k % 3] + rng.normal(0, 0.01, 130) for k in range(23)}
    series |= {"flat": np.full(130, 0.01), "short": common[0][:50], "late": np.append(np.full(60, np.nan), common[1][60:])}
    table = spark.createDataFrame([(s, DAY + dt.timedelta(days=d), float(r)) for s, one in series.items() for d, r in enumerate(one) if r == r], "symbol string, date date, ret double")
    expected = {}
    for s, one in series.items():
        for t, other in series.items():
            n = min(len(one), len(other))
            both = ~np.isnan(one[:n]) & ~np.isnan(other[:n])
            if s != t and both.sum() >= 60 and "flat" not in (s, t):
                expected.setdefault(s, []).append((-np.corrcoef(one[:n][both], other[:n][both])[0, 1], t, both.sum()))
    for block in (1000, 6):
        found: dict = {}
        for r in similarity.similar_stocks(table, block=block).orderBy("symbol", "rank").collect():
            found.setdefault(r.symbol, []).append((-r.correlation, r.peer, r.n_days))
        assert set(found) == set(expected)
        for s, peers in found.items():
            best = sorted(expected[s])[:5]
            assert [p[1:] for p in peers] == [b[1:] for b in best] and np.allclose([p[0] for p in peers], [b[0] for b in best])


def test_backtest_uses_only_what_was_known_before_each_month(spark):
    rng = random.Random(12)
    bars = [(*b, 1.0) for b in made_up_bars(rng, "ABCDE", 130, 0.1)]
    articles = [(n, 1, later(hours=rng.randrange(3000)), [rng.choice("ABCDE")], rng.uniform(-1, 1)) for n in range(300)]
    bars, news = spark.createDataFrame(bars, BARS + ", volume double"), spark.createDataFrame(articles, "article_id bigint, revision bigint, published_at timestamp, symbols array<string>, sentiment double")
    rows = return_rows(with_news_indicators(bars, news)).cache()
    found = {r.month: r for r in backtest_portfolio(rows, bars).collect()}
    series, value = {r.symbol: [] for r in rows.select("symbol").distinct().collect()}, 1.0
    for r in rows.orderBy("date").collect():
        series[r.symbol].append((r.date, r.close))
    for month in sorted(found):
        known = bars.where(bars.date < month)
        last = known.agg({"date": "max"}).toDF("date")
        day = last.first()[0]
        chosen = diversified_portfolio(return_rows(with_news_indicators(known, news.where(news.published_at < month))), last).collect()
        gain = {}
        for s, one in series.items():
            before, during = [c for d, c in one if d < month], [c for d, c in one if d >= month and (d.year, d.month) == (month.year, month.month)]
            if len(before) > 3 and day in {d for d, _ in one}:
                gain[s] = during[-1] / before[-1] - 1 if during else 0.0
        total = sum(r.weight * gain[r.symbol] for r in chosen)
        value *= 1 + total
        row = found[month]
        assert row.n_stocks == len(chosen) and np.allclose([row.portfolio_return, row.value], [total, value], atol=1e-9)
        assert math.isclose(row.market_return, np.mean(list(gain.values())), abs_tol=1e-12) if gain else row.market_return is None
    assert len(found) >= 4


LOG = [(op, action, kind, s, q) for op in ("add", "add", "add", "remove") for action in ("Buy", "Sell") for kind in ("Stock", "Stock", "Bond") for s in "ABZ" for q in (5, 5, 7, -1)]


def logged(rng: random.Random, portfolio: int, count: int, log=LOG) -> list[tuple]:
    """Made-up log entries in any order of time."""
    found = []
    for seq in range(count):
        op, action, kind, s, q = rng.choice(log)
        found.append((portfolio, seq, op, action, q, kind, s, None, None, None, "Market", None, "GTC", None, None, "Pending", later(hours=rng.randrange(700))))
    return found


def test_quotes_after_orders_match_in_any_batches(spark, tmp_path):
    rng = random.Random(10)
    log = logged(rng, 1, 80, [("add", "Buy", k, s, 1) for k in ("Stock", "Stock", "StockOption") for s in "AB"] + [("remove", "Buy", "Stock", "A", 1)])
    body = '{"c":%s,"d":1,"dp":1,"h":1,"l":1,"o":1,"pc":1}'
    quotes = [(n, "quote", rng.choice("AB"), START, later(minutes=20 * rng.randrange(2100)), body % rng.choice([3, 4, '"x"'])) for n in range(1500)]
    expected = [
        (e[1], q[0], (q[4] - e[-1]).total_seconds()) for e in log for q in quotes
        if e[2] == "add" and e[5] == "Stock" and q[2] == e[6] and "x" not in q[5] and dt.timedelta(0) < q[4] - e[-1] <= dt.timedelta(hours=1)
    ]
    rng.shuffle(quotes)
    folders = [str(tmp_path / name) for name in ("orders", "quotes", "matches", "checkpoint")]
    # The second run brings the other half of both sides, and copies of the first.
    for k, (some_log, some_quotes) in enumerate([(log[:30], quotes[700:]), (log[20:], quotes[:750])]):
        spark.createDataFrame(some_log, jobs.ORDER_LOG_SCHEMA).write.parquet(f"{folders[0]}/b={k}")
        spark.createDataFrame(some_quotes, jobs.PAYLOAD_SCHEMA).write.parquet(f"{folders[1]}/b={k}")
        jobs.stream_quotes_after_orders(spark, *folders).awaitTermination()
    found = spark.read.parquet(folders[2])
    assert len(expected) > 20 and rows(found.select("seq", "request_id", "delay_seconds")) == sorted(expected, key=repr)
