"""News indicators on hand-made rows, and return forecasts and portfolios against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketframe.operators import news as N
from marketframe.plans import forecast_jobs, news_jobs

NEWS = "article_id bigint, revision bigint, published_at timestamp, source string, headline string, symbols array<string>, sentiment double"


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_news_counts_for_the_next_bar(spark):
    # Made-up articles: a revised one, a repeated delivery, weekend news, odd spellings and unusable scores.
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    news = spark.createDataFrame(
        [
            (1, 1, at("2024-03-01T23:59:59"), "x", "a", ["AAA"], 0.9), (1, 2, at("2024-03-01T23:59:59"), "x", "a", ["AAA", "BBB"], -0.5),
            (2, 1, at("2024-03-02T10:00:00"), "x", "b", [" aaa", "AAA", None, ""], 0.2), (2, 1, at("2024-03-02T10:00:00"), "x", "b", [" aaa", "AAA", None, ""], 0.2),
            (3, 1, at("2024-03-04T10:00:00"), "x", None, ["AAA"], None), (4, 1, at("2024-02-01T10:00:00"), "x", "early", ["AAA"], 1.0),
            (5, 1, at("2024-03-09T10:00:00"), "x", "late", ["AAA"], 1.0), (6, 1, at("2024-03-04T10:00:00"), "x", "c", None, 1.0),
            (7, 1, at("2024-03-01T10:00:00"), "x", "d", ["BBB"], float("nan")),
        ],
        NEWS,
    )
    bars = spark.createDataFrame([("AAA", _day("2024-03-01")), ("AAA", _day("2024-03-04")), ("AAA", _day("2024-03-05")), ("CCC", _day("2024-03-01"))], "symbol string, date date")
    got = {(r.symbol, str(r.date)): (r.news_count, r.avg_sentiment) for r in N.with_news_indicators(bars, news).collect()}
    assert got == {
        ("AAA", "2024-03-01"): (1, -0.5), ("AAA", "2024-03-04"): (2, 0.2), ("AAA", "2024-03-05"): (0, 0.0), ("CCC", "2024-03-01"): (0, 0.0)
    }


@pytest.fixture(scope="module")
def returns(spark, sf001):
    return N.return_rows(news_jobs.news_indicators(spark, sf001)).toPandas().sort_values(["symbol", "date"])


def _fit(rows, features):
    x = np.c_[np.ones(len(rows)), rows[features].to_numpy(float)]
    return np.linalg.lstsq(x, rows.label.to_numpy(float), rcond=None)[0]


def test_compared_forecasts_match_numpy(spark, sf001, returns):
    rows = returns.dropna().copy()
    size = rows.groupby("symbol").symbol.transform("size")
    rows["is_test"] = rows.groupby("symbol").cumcount() >= size - size // 5
    train, test = rows[~rows.is_test], rows[rows.is_test]
    got = news_jobs.compare_forecasts(spark, sf001).toPandas().set_index(["symbol", "technique"])
    assert len(got) == 3 * test.symbol.nunique()
    for name, features in (("no_change", []), ("returns", N.RETURN_FEATURES), ("returns_news", N.RETURN_FEATURES + N.NEWS_FEATURES)):
        weights = _fit(train, features) if features else np.zeros(1)
        error = test.label - np.c_[np.ones(len(test)), test[features].to_numpy(float)] @ weights
        for symbol, e in error.groupby(test.symbol):
            row = got.loc[symbol, name]
            assert row.n_test == len(e)
            assert np.allclose([row.mae, row.rmse], [e.abs().mean(), np.sqrt((e**2).mean())], rtol=1e-6)


def test_portfolio_weights_match_numpy(spark, sf001, returns):
    features = N.RETURN_FEATURES + N.NEWS_FEATURES
    weights = _fit(returns.dropna(), features)
    last_day = max(r.date for r in forecast_jobs.clean(spark, sf001).select("date").distinct().collect())
    today = returns[(returns.date == last_day) & returns.ret_2.notna()].set_index("symbol")
    expected = np.c_[np.ones(len(today)), today[features].to_numpy(float)] @ weights
    spread = returns.groupby("symbol").ret.std()
    got = news_jobs.diversified_portfolio(spark, sf001).toPandas().set_index("symbol")
    chosen = {s: 1 / spread[s] ** 2 for s, e in zip(today.index, expected) if e > 0 and spread[s] > 0}
    assert set(got.index) == set(chosen) and len(chosen) > 0
    for symbol, share in chosen.items():
        assert np.isclose(got.weight[symbol], share / sum(chosen.values()))


def test_named_symbols_get_the_rows_of_the_full_forecast(spark, sf001):
    everything = forecast_jobs.forecast_symbols(spark, sf001, horizon=3).toPandas()
    chosen = forecast_jobs.forecast_symbols(spark, sf001, symbols=["qzv", "QZV", "nowhere"], horizon=3).toPandas()
    same = everything[everything.symbol == "QZV"].sort_values("step")
    chosen = chosen.sort_values("step")
    assert list(chosen.step) == [1, 2, 3] and list(chosen.last_date) == list(same.last_date)
    assert np.allclose(chosen[["prediction", "next_close", "backtest_mae"]], same[["prediction", "next_close", "backtest_mae"]])
    assert forecast_jobs.forecast_symbols(spark, sf001, symbols=[]).isEmpty()
