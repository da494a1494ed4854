"""Orders: defaults, validation order, text rendering, keys, pricing, portfolios.

All orders, symbols and prices below are made up for the tests.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import strategies as st

from marketframe.functions.ranking import position_within
from marketframe.operators import orders as O
from marketframe.operators import pricing as PR
from marketframe.sources.tables import ORDER_SCHEMA


def order(pid, seq, action="Buy", qty=10, kind="Stock", sym="QAXO", opt=None, strike=None, expiry=None,
          otype="Market", price=None, tif="GTC", tkind=None, tprice=None, status="Pending"):
    return (pid, seq, action, qty, kind, sym, opt, strike, expiry, otype, price, tif, tkind, tprice, status)


def test_describe_and_summarize(spark):
    rows = [
        order(1, 1),
        order(1, 2, qty=20, kind="StockOption", sym="TRVK", opt="Call", strike=88.5, expiry="2025-06-20",
              otype="Limit", price=91.0),
        order(1, 3, otype=None),
        order(1, 4, action="Sell", qty=50, kind="StockOption", sym="VXQR", opt="Call", strike=310.0,
              expiry="2025-06-20"),
        order(1, 5, kind="StockOption", sym="X", opt="Put", strike=1.0e7, otype="Stop", price=float("nan")),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    lines = {r.seq: r.line for r in O.describe_orders(df).collect()}
    assert lines[1] == "Buy 10 of Stock(QAXO) as Market with GTC"
    assert lines[2] == "Buy 20 of StockOption(TRVK,Call,Some(88.5),Some(2025-06-20)) as Limit(91.0) with GTC"
    assert lines[3] == "Buy 10 of Stock(QAXO) with no specific order type"
    assert lines[5] == "Buy 10 of StockOption(X,Put,Some(1.0E7),None) as Stop(NaN) with GTC"
    summary = {r.seq: r.line for r in O.summarize_orders(df).collect()}
    assert summary[4] == (
        "Order(Sell,Quantity(50),StockOption(VXQR,Call,Some(310.0),Some(2025-06-20)),Some(Market),GTC,Pending)"
    )
    assert summary[3] == "Order(Buy,Quantity(10),Stock(QAXO),None,GTC,Pending)"


def test_validation_first_failure_wins(spark):
    rows = [
        order(1, 1, action="Sell", qty=-100, sym="", otype="Limit", price=-61.25),
        order(1, 2, sym=""),
        order(1, 3, kind="StockOption", opt="Call", strike=88.5, expiry="12/31/2024"),
        order(1, 4, kind="StockOption", opt="Call", strike=88.5, expiry="2024-99-99"),
        order(1, 5, kind="StockOption", opt="Call", strike=88.5, expiry="2025-06-20\n"),
        order(1, 6, otype="Limit", price=float("nan")),
        order(1, 7, action="Sell", sym="VXQR", otype="Stop", price=43.5, tif="FOK", tkind="PriceBelow", tprice=41.75),
        order(1, 8, tkind="PriceAbove", tprice=0.0),
        order(1, 9, action="buy"),
        order(1, 10, qty=None),
        order(1, 11, kind="StockOption", opt=None, strike=None),
        order(1, 12, tkind="PriceNear", tprice=0.0),
        order(1, 13, tkind="PriceNear", otype="Limit", price=-1.0),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    base = {r.seq: r.error for r in O.validate_orders(df).collect()}
    strict = {r.seq: r.error for r in O.validate_orders_strict(df).collect()}
    assert base[1] == strict[1] == "Quantity must be positive"
    assert base[2] is None and strict[2] == "Stock symbol must not be empty"
    assert base[3] is None and strict[3] == "Expiry date must be in format YYYY-MM-DD"
    assert strict[4] is None and strict[5] == "Expiry date must be in format YYYY-MM-DD"
    assert base[6] == "Price must be positive"
    assert base[7] == "Unknown time_in_force" and strict[7] is None
    assert strict[8] == "Trigger price (PriceAbove) must be positive" and base[8] is None
    assert base[9] == "Unknown action" and base[10] == "Quantity must be positive"
    assert base[11] == "Unknown option_type"
    # An unknown kind of trigger has no price rule of its own.
    assert strict[12] == "Unknown trigger_kind" and base[12] is None and strict[13] == "Price must be positive"
    reasons = {r.seq: r.error for r in O.split_valid(df)[1].collect()}
    assert reasons == {seq: error for seq, error in strict.items() if error}


def test_build_orders_defaults_only_absent(spark):
    df = spark.createDataFrame([(1, 1, "Buy", 5, "Stock", "A", None)],
                               "portfolio_id bigint, seq bigint, action string, quantity int, asset_kind string, "
                               "symbol string, order_type string")
    r = O.build_orders(df).collect()[0]
    assert r.order_type is None and r.time_in_force == "GTC" and r.status == "Pending"
    r2 = O.build_orders(df.drop("order_type")).collect()[0]
    assert r2.order_type == "Market"


def test_prices_and_keys(spark):
    book = spark.createDataFrame(
        [("QAXO", 61.5), ("VXQR", 388.2), ("ZEDU", 17.3), ("QAXO_PUT_75.0", 2.6), ("VXQR_CALL_420.0", 8.4)],
        "price_key string, price double",
    )
    rows = [
        order(1, 1),
        order(1, 2, kind="StockOption", sym="VXQR", opt="Call", strike=420.0, expiry="2030-01-01"),
        order(1, 3, kind="StockOption", sym="QAXO", opt="PUT", strike=75.0),
        order(1, 4, kind="StockOption", sym="QAXO", opt="Put", strike=None),
        order(1, 5, kind="Bond"),
    ]
    priced = {r.seq: r.price for r in PR.price_assets(spark.createDataFrame(rows, ORDER_SCHEMA), book).collect()}
    assert priced == {1: 61.5, 2: 8.4, 3: 2.6, 4: None, 5: None}


def test_price_service_tables(spark):
    feed = spark.createDataFrame([("QAXO", 61.25), ("VXQR", 420.0), ("PLYK", None)], "symbol string, price double")
    req = spark.createDataFrame([(1, "QAXO"), (1, "VXQR"), (1, "QAXO"), (2, "PLYK"), (2, None), (2, "ZZZ")],
                                "batch_id bigint, symbol string")
    found = sorted((r.batch_id, r.symbol, r.price) for r in PR.lookup_prices(req, feed).collect())
    assert found == [(1, "QAXO", 61.25), (1, "VXQR", 420.0)]
    errors = {(r.batch_id, r.symbol): r.error for r in PR.lookup_prices_or_null(req, feed).collect()}
    assert errors[(2, "PLYK")] == "source_failed" and errors[(2, None)] == "no_symbol"
    assert errors[(2, "ZZZ")] == "unknown_symbol" and errors[(1, "QAXO")] is None
    known = spark.createDataFrame([("QAXO", 61.75)], "symbol string, price double")
    nxt = {r.symbol: (r.price, r.source) for r in PR.resolve_prices(req, known, feed).collect()}
    assert nxt == {"QAXO": (61.75, "known"), "VXQR": (420.0, "feed")}
    again = PR.resolve_prices(req, PR.resolve_prices(req, known, feed).select("symbol", "price"), feed)
    assert again.count() == 2


ops = st.lists(st.tuples(st.sampled_from(["add", "remove"]), st.integers(0, 3)), min_size=1, max_size=25)


def test_position_within_large_group_over_many_partitions(spark):
    pdf = pd.DataFrame({"g": [1] * 500 + [2] * 3 + [3] * 200, "s": list(range(1000, 1500)) + [5, 1, 9] + list(range(200))})
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=1))
    got = position_within(df, "g", "s", "pos", span=100).toPandas()
    want = pdf.assign(pos=pdf.groupby("g").s.rank().astype(int))
    merged = got.merge(want, on=["g", "s"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged.pos == merged.pos_want).all()


def test_position_within_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(1, 2, float("nan")), (1, 1, None), (2, 1, 1.5)], "g long, s long, x double")
    out = {(r.g, r.s): (r.pos, r.x) for r in position_within(df, "g", "s", "pos").collect()}
    assert out[(1, 1)] == (1, None) and out[(2, 1)] == (1, 1.5)
    assert out[(1, 2)][0] == 2 and out[(1, 2)][1] != out[(1, 2)][1]
