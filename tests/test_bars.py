"""Bars: the small series of the fixture, cleaning rules, CSV round trip and upserts."""

from __future__ import annotations

import math
import tempfile

import pytest

from marketframe.operators import bars as B
from marketframe.operators import bars_store as S
from marketframe.operators import features as FT
from marketframe.sources.tables import RAW_BARS_SCHEMA

SERIES = [
    ("2024-01-02", "AAA", 10.0, 10.0, 11.0, 9.0, 9.5, 100),
    ("2024-01-03", "AAA", 12.0, 12.0, 13.0, 10.0, 10.0, 150),
    ("2024-01-04", "AAA", 11.0, 11.0, 12.0, 10.0, 12.0, 120),
    ("2024-01-05", "AAA", 15.0, 15.0, 16.0, 11.0, 11.0, 300),
    ("2024-01-08", "AAA", 14.0, 14.0, 16.0, 13.0, 15.0, 200),
    ("2024-01-02", "BBB", None, None, None, None, None, None),
]


def test_rolling_features(spark):
    raw = spark.createDataFrame(SERIES, RAW_BARS_SCHEMA)
    rows = {(r.symbol, str(r.date)): r for r in FT.bar_features(B.clean_bars(raw)).collect()}
    aaa = [rows[("AAA", d)] for d in ["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08"]]
    assert [r.next_close for r in aaa] == [12.0, 11.0, 15.0, 14.0, None]
    assert [round(r.rolling_mean, 6) for r in aaa] == [10.0, 11.0, 11.0, 12.666667, 13.333333]
    assert [round(r.rolling_volatility, 6) for r in aaa] == [0.0, 1.414214, 1.0, 2.081666, 2.081666]
    assert rows[("BBB", "2024-01-02")].close == 0.0


def test_cleaning_rules(spark):
    nan = float("nan")
    raw = spark.createDataFrame(
        SERIES + [
            SERIES[0],                                                  # exact repeat
            ("2024-01-03", "AAA", 12.5, 12.5, 13.0, 10.0, 10.0, 150),  # correction: conflict
            ("2024/01/05", "CCC", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
            ("2024-01-05 ", "CCC", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
            ("2024-02-30", "CCC", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
            ("2024-01-05", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
            ("2024-01-05", "", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
            ("2024-01-05", " CCC", nan, nan, 1.0, 1.0, 1.0, None),
            ("2024-01-05", " CCC", nan, nan, 1.0, 1.0, 1.0, None),
        ],
        RAW_BARS_SCHEMA,
    )
    clean = {(r.symbol, str(r.date)) for r in B.clean_bars(raw).collect()}
    assert ("AAA", "2024-01-03") not in clean and ("AAA", "2024-01-02") in clean
    assert (" CCC", "2024-01-05") in clean and not any(s == "CCC" for s, _ in clean)
    reasons = {(r.date, r.symbol, r.reason) for r in B.quarantined_bars(B.counted_rows(raw)).collect()}
    assert ("2024-01-03", "AAA", "conflict") in reasons
    assert ("2024/01/05", "CCC", "bad_date") in reasons and ("2024-02-30", "CCC", "bad_date") in reasons
    assert ("2024-01-05", None, "null_symbol") in reasons and ("2024-01-05", "", "null_symbol") in reasons


def test_upsert_is_idempotent(spark):
    raw = spark.createDataFrame(SERIES, RAW_BARS_SCHEMA)
    clean = B.clean_bars(raw)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bars"
    S.write_bars_table(clean.where("date <= '2024-01-04'"), path)
    batch = clean.where("date >= '2024-01-04'").withColumn("close", clean.close * 2)
    once = {(r.symbol, str(r.date)): r.close for r in S.upsert_bars(spark, path, batch).collect()}
    twice = {(r.symbol, str(r.date)): r.close for r in S.upsert_bars(spark, path, batch).collect()}
    assert once == twice
    assert once[("AAA", "2024-01-04")] == 22.0 and once[("AAA", "2024-01-03")] == 12.0 and len(once) == 6


def test_quality_report(spark):
    raw = spark.createDataFrame(SERIES + [SERIES[0], ("x", "AAA", 1.0, 1.0, 1.0, 2.0, 1.0, 1)], RAW_BARS_SCHEMA)
    r = {x.symbol: x for x in B.bars_quality_report(raw).collect()}["AAA"]
    assert (r.rows, r.repeats, r.conflicts, r.bad_dates, r.high_below_low) == (7, 1, 0, 1, 1)


@pytest.mark.parametrize("symbols,expected", [(["aaa"], 5), (["AAA", "bbb"], 6), (["zzz"], 0)])
def test_filter_symbols(spark, symbols, expected):
    raw = spark.createDataFrame(SERIES, RAW_BARS_SCHEMA)
    assert B.filter_symbols(raw, symbols).count() == expected


def test_upsert_handles_empty_store_and_empty_batch(spark):
    raw = spark.createDataFrame(SERIES, RAW_BARS_SCHEMA)
    clean = B.clean_bars(raw)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bars"
    S.write_bars_table(clean.where("date > '2030-01-01'"), path)
    assert S.read_bars_table(spark, path).count() == 0
    assert S.upsert_bars(spark, path, clean).count() == clean.count()
    assert S.upsert_bars(spark, path, clean.where("date > '2030-01-01'")).count() == clean.count()
