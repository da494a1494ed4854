"""Operators on a few rows whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketframe.operators import bars as B
from marketframe.operators import feed_stats, features, orders, regression

BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def day(number: int, month: int = 3) -> dt.date:
    return dt.date(2021, month, number)


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        ("AA", day(1), 1.0, 2.0, 0.5, 10.0, 100), ("AA", day(3), 2.0, 3.0, 1.5, None, None), ("AA", day(2), 1.5, math.nan, 1.0, 12.0, 50),
        ("BB", day(2), 5.0, 6.0, 4.0, 5.5, 7), (None, day(1), None, 1.0, 1.0, 1.0, 1),
    ]
    return spark.createDataFrame(rows, BARS)


def test_missing_cells_and_volume(bars):
    filled = B.cast_volume(B.fill_missing(bars))
    assert dict(filled.dtypes)["volume"] == "double"
    rows = {(r.symbol, r.date): tuple(r)[2:] for r in filled.collect()}
    assert rows["AA", day(3)] == (2.0, 3.0, 1.5, 0.0, 0.0)
    assert rows["AA", day(2)] == (1.5, 0.0, 1.0, 12.0, 50.0)
    assert rows[None, day(1)] == (0.0, 1.0, 1.0, 1.0, 1.0)


def test_counts_and_latest_bars(bars):
    assert {tuple(r) for r in B.count_rows(bars).collect()} == {("AA", 3), ("BB", 1), (None, 1)}
    assert [r.n for r in B.count_rows(bars, []).collect()] == [5]
    latest = {r.symbol: r for r in B.latest_bar(bars).collect()}
    assert (latest["AA"].date, latest["AA"].open, latest["AA"].close) == (day(3), 2.0, None)
    assert latest["BB"].volume == 7


def test_last_bars_are_held_out(bars):
    held = {(r.symbol, r.date.day) for r in features.holdout_last(bars.where("symbol is not null")).where("is_test").collect()}
    assert held == {("AA", 3), ("BB", 2)}


def test_prices_by_symbol(spark):
    quotes = spark.createDataFrame([("AA", 1.0), ("AA", 4.0), ("AA", None), ("BB", None)], "symbol string, price double")
    assert {tuple(r) for r in feed_stats.average_price(quotes).collect()} == {("AA", 2.5), ("BB", 0.0)}
    assert {tuple(r) for r in feed_stats.price_range(quotes).collect()} == {("AA", 1.0, 4.0), ("BB", 0.0, 0.0)}


def test_order_attributes_and_conditions(spark):
    plain = spark.createDataFrame([(1, "Market", None, "Day")], "id int, order_type string, order_price double, time_in_force string")
    stop = orders.with_order_attributes(plain, "Stop", 9.5).first()
    assert (stop.order_type, stop.order_price, stop.time_in_force) == ("Stop", 9.5, "GTC")
    assert orders.with_order_attributes(plain, "Market", 9.5, "IOC").first().order_price is None
    held = orders.with_order_conditions(plain, "FOK", "PriceAbove", 31.0).first()
    assert (held.time_in_force, held.trigger_kind, held.trigger_price) == ("FOK", "PriceAbove", 31.0)
    assert orders.with_order_conditions(plain, "FOK", None, 31.0).first().trigger_price is None


def test_coefficients_and_residuals_of_a_line(spark):
    points = spark.createDataFrame([("AA", x, 3.0 + 2.0 * x) for x in (0.0, 1.0, 4.0)], "symbol string, x double, label double")
    models = regression.fit_linear_by_symbol(points, ["x"], "label")
    terms = {r.term: r.value for r in regression.model_coefficients(models, ["x"]).collect()}
    assert terms == pytest.approx({"intercept": 3.0, "x": 2.0})
    off = spark.createDataFrame([("AA", 2.0, 8.5), ("BB", 1.0, 1.0)], "symbol string, x double, label double")
    left = {r.symbol: r.residual for r in regression.residuals(regression.predict(off, models, ["x"])).collect()}
    assert left["AA"] == pytest.approx(1.5) and left["BB"] is None
