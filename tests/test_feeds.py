"""Decoders on hand-written provider bodies, including broken ones (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketframe.operators import candles as C
from marketframe.operators import feeds as D

SCHEMA = "request_id bigint, endpoint string, symbol string, requested_at timestamp, received_at timestamp, body string"
T0 = dt.datetime(2024, 1, 2, 12, 0, 0)


def frame(spark, endpoint, bodies):
    rows = [(i, endpoint, "AAA", T0, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r.request_id: r for r in df.collect()}


def test_quotes(spark):
    bodies = [
        '{"c":150,"d":1,"dp":0.67,"h":151,"l":148,"o":149,"pc":149}',
        '{"c":150}',
        '{"c":"150","d":1,"dp":0.67,"h":151,"l":148,"o":149,"pc":149}',
        '{"c":null,"d":1,"dp":0.67,"h":151,"l":148,"o":149,"pc":149}',
        '{"c":0,"d":0,"dp":0,"h":0,"l":0,"o":0,"pc":0,"t":5}',
        "<html>502</html>",
        '{"c": 1',
        None,
    ]
    out = by_id(D.decode_quotes(frame(spark, "quote", bodies)))
    assert out[0].c == 150.0 and out[0].error is None
    assert [out[i].error for i in range(1, 4)] == ["malformed"] * 3
    assert out[4].c == 0.0 and out[4].error is None
    assert out[5].error == "malformed" and out[6].error == "malformed"
    assert out[7].error == "request_failed" and out[7].c is None


def test_candles_and_explode(spark):
    bodies = [
        '{"s":"ok","t":[1704153600,1704240000],"c":[10],"h":[11],"l":[9],"o":[9.5],"v":[100]}',
        '{"s":"no_data","t":[],"c":[],"h":[],"l":[],"o":[],"v":[]}',
        '{"error":"You don\'t have access to this resource."}',
        '{"s":"ok","t":[1,2],"c":[1,null],"h":[1,1],"l":[1,1],"o":[1,1],"v":[1,1]}',
        '{"s":"ok","t":[1.5],"c":[1],"h":[1],"l":[1],"o":[1],"v":[1]}',
    ]
    decoded = D.decode_candles(frame(spark, "candles", bodies))
    out = by_id(decoded)
    assert out[0].error is None and out[0].t == [1704153600, 1704240000] and out[0].c == [10.0]
    assert out[1].error == "no_data" and out[1].c is None
    assert out[2].error == "malformed" and out[3].error == "malformed" and out[4].error == "malformed"
    exploded = D.explode_candles(decoded).collect()
    assert len(exploded) == 1
    assert exploded[0].close == 10.0 and exploded[0].pos == 1
    text = C.format_epochs(D.explode_candles(decoded), "UTC").collect()[0].time_text
    assert text == "2024-01-02 00:00:00"
    ny = C.format_epochs(D.explode_candles(decoded), "America/New_York").collect()[0].time_text
    assert ny == "2024-01-01 19:00:00"


def test_intraday(spark):
    series = (
        '{"Time Series (1min)":{"2024-01-02 15:59:00":{"open":"1","high":"2","low":"1","close":"1.5","volume":"9"},'
        '"2024-01-02 16:00:00":{"open":"2","high":"3","low":"2","close":"2.5","volume":"7"}}}'
    )
    unsorted = (
        '{"Time Series (1min)":{"2024-01-02 16:00:00":{"open":"2","high":"3","low":"2","close":"N/A","volume":"7"},'
        '"2024-01-02 15:59:00":{"open":"1","high":"2","low":"1","close":"1.5","volume":"9"}}}'
    )
    numeric = '{"Time Series (1min)":{"2024-01-02 16:00:00":{"open":2,"high":"3","low":"2","close":"2","volume":"7"}}}'
    bodies = [series, '{"Information":"limit reached"}', "{}", '{"Note":"busy"}', unsorted, numeric,
              '{"Time Series (1min)":{}}', None, "Too Many Requests"]
    decoded = D.decode_intraday(frame(spark, "intraday", bodies))
    out = by_id(decoded)
    assert out[0].error is None and len(out[0].series) == 2
    assert out[1].error == "provider_message" and out[1].message == "limit reached"
    assert out[2].error == "no_data" and out[3].error == "no_data"
    assert out[5].error == "malformed" and out[6].error == "no_data"
    assert out[7].error == "request_failed" and out[8].error == "malformed"
    latest = by_id(D.latest_intraday_close(decoded))
    assert latest[0].price == 2.5 and latest[0].latest_time == "2024-01-02 16:00:00"
    assert latest[4].price is None and latest[4].error == "malformed"
    entries = D.intraday_entries(decoded).where("request_id = 4").collect()
    assert sorted((e.minute, e.close) for e in entries) == [("2024-01-02 15:59:00", 1.5), ("2024-01-02 16:00:00", None)]


def test_quote_lists(spark):
    bodies = [
        '{"quoteResponse":{"result":[{"symbol":"AAA","regularMarketPrice":150}],"error":null}}',
        '{"quoteResponse":{"result":[]}}',
        '{"quoteResponse":{"result":[{"symbol":"BBB","regularMarketPrice":2},{"symbol":"AAA","regularMarketPrice":3}]}}',
        '{"quoteResponse":{"result":[{"symbol":"AAA"}]}}',
        '{"finance":{"result":null}}',
    ]
    decoded = D.decode_quote_lists(frame(spark, "quote_list", bodies))
    first = by_id(D.first_quote_price(decoded))
    assert first[0].price == 150.0 and first[0].error is None
    assert first[1].error == "no_data" and first[1].price is None
    assert first[2].quoted_symbol == "BBB" and first[2].price == 2.0
    assert first[3].error == "malformed" and first[4].error == "malformed"


def test_feed_payloads_decode_once_per_request(spark):
    rows = [
        (1, "quote", "AAA", T0, T0, '{"c":1,"d":1,"dp":1,"h":1,"l":1,"o":1,"pc":1}'),
        (1, "quote", "AAA", T0, T0, '{"c":1,"d":1,"dp":1,"h":1,"l":1,"o":1,"pc":1}'),
        (2, "candles", "AAA", T0, T0, '{"s":"ok","t":[3,1],"c":[30,10],"h":[1,1],"l":[1,1],"o":[1,1],"v":[1,1]}'),
        (3, "intraday", "AAA", T0, T0, '{"Information":"x"}'),
        (4, "quote_list", "AAA", T0, T0, '{"quoteResponse":{"result":[]}}'),
        (5, "weird", "AAA", T0, T0, "{}"),
        (6, "quote", "AAA", T0, T0, None),
    ]
    out = by_id(D.decode_feed_payloads(spark.createDataFrame(rows, SCHEMA)))
    assert len(out) == 6
    assert out[1].price == 1.0 and out[2].price == 30.0
    assert out[3].error == "provider_message" and out[4].error == "no_data"
    assert out[5].error == "malformed" and out[6].error == "request_failed"


def test_each_body_is_checked_once(spark):
    rows = D.decode_feed_rows(spark.createDataFrame([], SCHEMA))
    plan = rows._jdf.queryExecution().analyzed().toString()
    # Two looks at the type of a value and one at its items; another check would repeat them.
    assert 0 < plan.count("$.pc") <= 2
    assert 0 < plan.count("$.v,") <= 3


def test_lists_with_nulls_or_other_fields_decode_as_strictly(spark):
    # Bodies made up for the test.
    candles = '{"s":"ok","t":[1,2],"o":[1,2],"h":[1,2],"l":[1,2],"c":[3,4.5],"v":[%s]%s}'
    quote = '{"c":%s,"d":1,"dp":1,"h":1.5,"l":1,"o":1,"pc":1%s}'
    bodies = [("candles", candles % ("1,2", "")), ("candles", candles % ("1,null", "")), ("candles", candles % ("1,2", ',"x":null')), ("candles", candles % ('1,"2"', "")),
              ("quote", quote % (7, ',"t":5')), ("quote", quote % (7, ',"x":"y"')), ("quote", quote % ("null", ',"t":5'))]
    rows = [(n, endpoint, "A", None, None, body) for n, (endpoint, body) in enumerate(bodies)]
    found = D.decode_feed_rows(spark.createDataFrame(rows, SCHEMA)).orderBy("request_id").collect()
    assert [r.price for r in found] == [4.5, None, 4.5, None, 7.0, 7.0, None]
    assert [r.error for r in found] == [None, "malformed", None, "malformed", None, None, "malformed"]
