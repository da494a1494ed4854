"""Same-day fits, next-day backtests, walk-forward backtests and multi-day forecasts.

Every function starts from clean, zero-filled bars (``bars.clean_filled``) and
handles all symbols in one plan.  Per-symbol work is a window over one
symbol's series (bounded by the calendar) or a grouped aggregation with
map-side combine; no step loops over symbols or forecast steps on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.linalg import _cov, _cov_label, _mean, dot, solve_moments
from marketframe.operators.features import (
    NEXT_DAY_FEATURES,
    SAME_DAY_FEATURES,
    series,
    whole_series,
    rolling_mean,
    rolling_volatility,
    split_is_test,
)
from marketframe.operators.regression import drop_unlabelled, error_metrics, fit_linear_by_symbol, predict, training_frame


def same_day_rows(bars: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Features and the close as ``label``, with ``is_test`` for about ``1 - train`` of the rows, repeatably."""
    split = bars.withColumn("is_test", split_is_test(train, seed))
    return training_frame(split, SAME_DAY_FEATURES, "close", ["symbol", "date", "is_test"])


def same_day_models(rows: DataFrame) -> DataFrame:
    """Per-symbol fits of close on open, high, low and volume over the training rows of ``same_day_rows``."""
    return fit_linear_by_symbol(rows.where(~F.col("is_test")), SAME_DAY_FEATURES, "label")


def same_day_scores(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every row with ``is_test``, ``label``, ``prediction`` and the symbol's test ``rmse``."""
    scored = predict(rows, models, SAME_DAY_FEATURES)
    e = F.col("label") - F.col("prediction")
    rmse = scored.where(F.col("is_test")).groupBy("symbol").agg(F.sqrt(F.avg(e * e)).alias("rmse"))
    out = scored.join(rmse, "symbol", "left")
    return out.select("symbol", "date", "is_test", "label", "prediction", "rmse")


def next_day_rows(bars: DataFrame) -> DataFrame:
    """Six features and the next close as ``label``; ``_rn``/``_n`` give the row's place."""
    return bars.select(
        "symbol", "date", "open", "high", "low", "volume", "close",
        rolling_mean(3).alias("rolling_mean"),
        rolling_volatility(3).alias("rolling_volatility"),
        F.lead("close", 1).over(series()).alias("label"),
        F.row_number().over(series()).alias("_rn"),
        F.count(F.lit(1)).over(whole_series()).alias("_n"),
    )


def next_day_backtest(rows: DataFrame, holdout: int = 1) -> DataFrame:
    """Train on all labelled bars but the last ``holdout``, score those, per symbol.

    ``rows`` comes from ``next_day_rows``, best written first, as it is read once to fit and once to score.  The last bar of a series has no next close and is dropped.  Metrics are
    null for a symbol without training rows; R² is null when the test labels
    do not vary (always so for one test row).
    """
    rows = drop_unlabelled(rows)
    rows = rows.withColumn("is_test", F.col("_rn") > F.col("_n") - 1 - F.lit(holdout))
    counts = rows.groupBy("symbol").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    models = fit_linear_by_symbol(rows.where(~F.col("is_test")), NEXT_DAY_FEATURES, "label")
    scored = predict(rows.where(F.col("is_test")), models, NEXT_DAY_FEATURES)
    metrics = error_metrics(scored).drop("n")
    return counts.join(metrics, "symbol", "left").select(
        "symbol", "n_train", "n_test", "mae", "rmse", "r2"
    )


def walk_forward_backtest(bars: DataFrame, k: int = 20) -> DataFrame:
    """For each of a symbol's last ``k`` labelled bars, fit on all earlier labelled bars and predict it.

    Instead of ``k`` separate fits, running sums over the series give every
    bar the moments of all bars before it in one window pass.  Values are
    centred on the symbol's mean first so the running sums keep their precision.
    """
    names = NEXT_DAY_FEATURES + ["label"]
    rows = next_day_rows(bars).where(F.col("_rn") < F.col("_n"))
    whole = Window.partitionBy("symbol")
    centred = rows.withColumns({f"_mu_{c}": F.avg(c).over(whole) for c in names})
    centred = centred.withColumns({f"_z_{c}": F.col(c) - F.col(f"_mu_{c}") for c in names})
    before = series().rowsBetween(Window.unboundedPreceding, -1)
    k_feat = len(NEXT_DAY_FEATURES)
    sums = {"n_train": F.count(F.lit(1)).over(before)}
    for c in names:
        sums[f"_s_{c}"] = F.sum(f"_z_{c}").over(before)
    for i in range(k_feat):
        a = NEXT_DAY_FEATURES[i]
        for j in range(i, k_feat):
            b = NEXT_DAY_FEATURES[j]
            sums[f"_s_{a}_{b}"] = F.sum(F.col(f"_z_{a}") * F.col(f"_z_{b}")).over(before)
        sums[f"_s_{a}_label"] = F.sum(F.col(f"_z_{a}") * F.col("_z_label")).over(before)
    last = centred.withColumns(sums).where(F.col("_rn") > F.col("_n") - 1 - F.lit(k))

    n = F.col("n_train").cast("double")

    def m(c: str):
        return F.col(f"_s_{c}") / n

    moments = {"_my": m("label") + F.col("_mu_label")}
    for i, a in enumerate(NEXT_DAY_FEATURES):
        moments[_mean(i)] = m(a) + F.col(f"_mu_{a}")
        for j in range(i, k_feat):
            b = NEXT_DAY_FEATURES[j]
            moments[_cov(i, j)] = F.col(f"_s_{a}_{b}") / n - m(a) * m(b)
        moments[_cov_label(i)] = F.col(f"_s_{a}_label") / n - m(a) * m("label")
    prepared = last.where(F.col("n_train") > 0).withColumns(moments)
    solved = solve_moments(prepared, NEXT_DAY_FEATURES)
    fitted = solved.select(
        "symbol", "date", "n_train", "label",
        (F.col("intercept") + dot(F.col("coefficients"), NEXT_DAY_FEATURES)).alias("prediction"),
    )
    unfitted = last.where(F.col("n_train") == 0).select(
        "symbol", "date", "n_train", "label", F.lit(None).cast("double").alias("prediction")
    )
    return fitted.unionByName(unfitted)


def multi_day_forecast(rows: DataFrame, horizon: int = 7) -> DataFrame:
    """Fit the six-feature same-day model per symbol and roll it ``horizon`` steps from the last bar.

    Step 1 is the fitted value of the last bar; each later step feeds the
    previous prediction in as the rolling mean, with volatility 0 and the last
    bar's open, high, low and volume unchanged:
    ``p[k] = A + b_mean * p[k-1]``.  The steps are one array expression per
    symbol, not one job per step.  ``rows`` comes from ``next_day_rows``.
    """
    models = fit_linear_by_symbol(rows, NEXT_DAY_FEATURES, "close")
    last = rows.groupBy("symbol").agg(*[F.max_by(c, "date").alias(c) for c in NEXT_DAY_FEATURES])
    b = F.col("coefficients")
    joined = last.join(models, "symbol")
    base = F.col("intercept") + dot(b, SAME_DAY_FEATURES)
    first = base + b[4] * F.col("rolling_mean") + b[5] * F.col("rolling_volatility")
    path = F.aggregate(
        F.sequence(F.lit(2), F.lit(max(horizon, 2))),
        F.array(first),
        lambda acc, i: F.when(i <= F.lit(horizon), F.concat(acc, F.array(F.col("_a") + b[4] * F.element_at(acc, -1))))
        .otherwise(acc),
    )
    stepped = joined.withColumn("_a", base).select("symbol", F.posexplode(path).alias("_pos", "prediction"))
    return stepped.select("symbol", (F.col("_pos") + 1).cast("int").alias("step"), "prediction").where(F.col("step") <= horizon)


def forecast_symbols(rows: DataFrame, horizon: int = 7) -> DataFrame:
    """The next close, the path of the ``horizon`` steps and the last known error of each symbol.

    ``next_close`` comes from the next-day model fitted on every labelled bar and applied to the last bar, which has no
    label yet; ``backtest_mae`` is that of ``next_day_backtest`` for one held-out bar.  ``rows`` comes from ``next_day_rows``.
    """
    models = fit_linear_by_symbol(drop_unlabelled(rows), NEXT_DAY_FEATURES, "label")
    last = rows.where(F.col("_rn") == F.col("_n")).withColumnRenamed("date", "last_date")
    ahead = predict(last, models, NEXT_DAY_FEATURES, output="next_close").select("symbol", "last_date", "next_close")
    error = next_day_backtest(rows, 1).select("symbol", F.col("mae").alias("backtest_mae"))
    path = multi_day_forecast(rows, horizon)
    return path.join(ahead.join(error, "symbol", "left"), "symbol").select(
        "symbol", "step", "last_date", "prediction", "next_close", "backtest_mae"
    )
