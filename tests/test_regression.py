"""Grouped least squares against numpy, degenerate fits, and the forecast recurrence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import forecasting as FC
from marketframe.operators import regression as R
from marketframe.plans import forecast_jobs

F4 = ["open", "high", "low", "volume"]


def test_grouped_fit_matches_numpy(spark, sf001):
    bars = forecast_jobs.clean_filled(spark, sf001)
    models = R.fit_linear_by_symbol(bars, F4, "close").toPandas()
    data = bars.toPandas()
    assert len(models) == data.symbol.nunique()
    for _, m in models.iterrows():
        g = data[data.symbol == m.symbol]
        x = np.column_stack([np.ones(len(g)), g[F4].to_numpy(float)])
        b, *_ = np.linalg.lstsq(x, g.close.to_numpy(float), rcond=None)
        fitted = np.array([m.intercept, *m.coefficients])
        assert m.n_train == len(g)
        assert m.status == "ok"
        np.testing.assert_allclose(x @ fitted, x @ b, rtol=1e-7, atol=1e-6)


def test_degenerate_fits(spark):
    rows = [("A", float(i), float(i), 1.0, 5.0, 3.0) for i in range(6)]          # constant low and volume
    rows += [("B", float(i), 2.0 * i, float(i * i), 1.0, 7.0) for i in range(5)]  # constant label
    rows += [("C", 1.0, 2.0, 3.0, 4.0, 9.0)]                                     # one row
    df = spark.createDataFrame(rows, "symbol string, open double, high double, low double, volume double, close double")
    m = {r.symbol: r for r in R.fit_linear_by_symbol(df, F4, "close").collect()}
    assert m["A"].status == "rank_deficient"
    a_pred = [m["A"].intercept + np.dot(m["A"].coefficients, [float(i), float(i), 1.0, 5.0]) for i in range(6)]
    np.testing.assert_allclose(a_pred, [3.0] * 6, atol=1e-9)
    assert m["B"].coefficients == pytest.approx([0.0] * 4, abs=1e-12)
    assert m["B"].intercept == pytest.approx(7.0)
    assert m["C"].intercept == pytest.approx(9.0) and m["C"].status == "rank_deficient"


def test_global_fit_is_one_row(spark, sf001):
    out = R.fit_linear(forecast_jobs.clean_filled(spark, sf001), F4, "close").collect()
    assert len(out) == 1 and out[0].n_train > 0


def test_multi_day_forecast_matches_a_loop(spark, sf001):
    bars = forecast_jobs.clean_filled(spark, sf001)
    got = FC.multi_day_forecast(FC.next_day_rows(bars), 7).toPandas()
    rows = bars.select(
        "symbol", "date", "open", "high", "low", "volume", "close",
        FC.rolling_mean(3).alias("rolling_mean"), FC.rolling_volatility(3).alias("rolling_volatility"),
    )
    models = R.fit_linear_by_symbol(rows, FC.NEXT_DAY_FEATURES, "close").toPandas().set_index("symbol")
    last = rows.toPandas().sort_values("date").groupby("symbol").tail(1).set_index("symbol")
    for sym, m in models.iterrows():
        b = np.array(m.coefficients)
        r = last.loc[sym]
        a = m.intercept + b[:4] @ r[F4].to_numpy(float)
        p = a + b[4] * r.rolling_mean + b[5] * r.rolling_volatility
        want = [p]
        for _ in range(6):
            p = a + b[4] * p
            want.append(p)
        mine = got[got.symbol == sym].sort_values("step").prediction.to_numpy()
        np.testing.assert_allclose(mine, want, rtol=1e-9)


def test_next_day_backtest_counts(spark, sf001):
    out = forecast_jobs.next_day_backtest(spark, sf001).toPandas()
    clean = forecast_jobs.clean(spark, sf001).groupBy("symbol").count().toPandas().set_index("symbol")
    for _, r in out.iterrows():
        assert r.n_test == 1 and r.n_train == clean.loc[r.symbol, "count"] - 2
        assert pd.isna(r.r2)
        assert r.mae == pytest.approx(r.rmse)


def test_walk_forward_matches_refits(spark, sf001):
    bars = forecast_jobs.clean_filled(spark, sf001)
    got = FC.walk_forward_backtest(bars, k=3).toPandas()
    rows = FC.next_day_rows(bars).where(F.col("_rn") < F.col("_n")).toPandas()
    for _, r in got.iterrows():
        hist = rows[(rows.symbol == r.symbol) & (rows.date < r.date)]
        assert r.n_train == len(hist)
        x = np.column_stack([np.ones(len(hist)), hist[FC.NEXT_DAY_FEATURES].to_numpy(float)])
        b, *_ = np.linalg.lstsq(x, hist.label.to_numpy(float), rcond=None)
        me = rows[(rows.symbol == r.symbol) & (rows.date == r.date)][FC.NEXT_DAY_FEATURES].to_numpy(float)[0]
        assert r.prediction == pytest.approx(b[0] + b[1:] @ me, rel=1e-5)


def test_same_day_fit_is_repeatable(spark, sf001):
    a = forecast_jobs.same_day_all_symbols(spark, sf001).orderBy("symbol", "date").collect()
    b = forecast_jobs.same_day_all_symbols(spark, sf001).repartition(3).orderBy("symbol", "date").collect()
    assert [r.is_test for r in a] == [r.is_test for r in b]
    share = sum(r.is_test for r in a) / len(a)
    assert 0.1 < share < 0.3


def test_global_fit_matches_mllib(spark, sf001):
    from pyspark.ml.regression import LinearRegression

    bars = forecast_jobs.clean_filled(spark, sf001)
    mine = R.fit_linear(bars, F4, "close").collect()[0]
    assembled = R.assemble_features(bars, F4)
    lr = LinearRegression(featuresCol="features", labelCol="close", regParam=0.0, solver="normal").fit(assembled)
    np.testing.assert_allclose(mine.coefficients, lr.coefficients.toArray(), rtol=1e-6, atol=1e-9)
    assert mine.intercept == pytest.approx(lr.intercept, rel=1e-6)


def test_metric_functions_agree(spark):
    df = spark.createDataFrame([("A", 1.0, 1.5), ("A", 2.0, 2.0), ("A", 4.0, 3.0), ("B", 1.0, 1.0)],
                               "symbol string, label double, prediction double")
    assert R.rmse(df).where("symbol = 'A'").first().rmse == pytest.approx(np.sqrt((0.25 + 0 + 1) / 3))
    assert R.mae(df).where("symbol = 'A'").first().mae == pytest.approx(0.5)
    assert R.r2(df).where("symbol = 'B'").first().r2 is None


def test_job_count_does_not_grow_with_symbols(spark, sf0001, sf001):
    tracker = spark.sparkContext.statusTracker()

    def jobs_for(path, group):
        spark.sparkContext.setJobGroup(group, group)
        R.fit_linear_by_symbol(forecast_jobs.clean_filled(spark, path), F4, "close").write.format("noop").mode(
            "overwrite").save()
        spark.sparkContext.setJobGroup("other", "other")
        return len(tracker.getJobIdsForGroup(group))

    small = jobs_for(sf0001, "fit-small")
    large = jobs_for(sf001, "fit-large")
    assert large == small
