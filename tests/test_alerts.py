"""Triggered alerts equal a search through all quotes, however the quotes are batched."""

from __future__ import annotations

import datetime as dt
import random

from marketframe.operators import alerts as A


def test_earliest_meeting_quote_in_any_batches(spark):
    # Made-up orders and quotes; small whole prices make ties and equal prices common.
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    quotes = [(rng.choice("AB"), start + dt.timedelta(minutes=7 * rng.randrange(60)), n, float(rng.randrange(90, 111))) for n in range(120)]
    orders = [(1, n, rng.choice("ABC"), rng.choice(["PriceAbove", "PriceBelow"]), float(rng.randrange(85, 116))) for n in range(60)]
    expected = {}
    for _, seq, symbol, kind, limit in orders:
        met = [(at, n, p) for s, at, n, p in quotes if s == symbol and (p > limit if kind == "PriceAbove" else p < limit)]
        if met:
            expected[seq] = min(met)[1:]
    watched = spark.createDataFrame(orders, "portfolio_id bigint, seq bigint, symbol string, trigger_kind string, trigger_price double")
    rng.shuffle(quotes)
    schema = "symbol string, received_at timestamp, request_id bigint, price double"
    first, second = (A.triggered(watched, spark.createDataFrame(part, schema)) for part in (quotes[:70], quotes[50:]))
    got = {r.seq: (r.request_id, r.price) for r in A.earliest(first.unionByName(second)).collect()}
    assert got == expected
