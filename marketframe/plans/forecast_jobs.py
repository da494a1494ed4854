"""Jobs over the daily bars table: cleaning, features, fits, backtests and forecasts.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables
as ``<name>.parquet``, and returns the result as a DataFrame.  Jobs that keep
a table (models, forecasts, clean bars) write it under the session's shared
folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import features as FT
from marketframe.operators import forecasting as FC
from marketframe.operators import regression as R
from marketframe.operators import robust as RB
from marketframe.operators import similarity
from marketframe.operators import trading_days as TD
from marketframe.operators import volatility as V
from marketframe.session import output_path
from marketframe.sources.tables import read_table, write_job_table, write_table


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_bars(raw_bars(spark, data_dir))


def clean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_filled(raw_bars(spark, data_dir))


def clean_filled_once(spark: SparkSession, data_dir: str, job: str, symbols: list[str] | None = None) -> DataFrame:
    """Clean, zero-filled bars, of the chosen symbols if any are named, written once for one run of ``job`` and read back.

    For jobs that use the bars in several branches (fit, scoring, metrics):
    the raw table is scanned, cleaned and shuffled once instead of once per
    branch, and the lineage is cut.  Each run has a folder of its own, so the
    result of an earlier run can still be read.
    """
    bars = clean_filled(spark, data_dir)
    if symbols is not None:
        bars = B.filter_symbols(bars, symbols)
    return write_table(bars, output_path(spark, job, "clean_filled_bars"))


def next_day_rows_once(spark: SparkSession, data_dir: str, job: str, symbols: list[str] | None = None) -> DataFrame:
    """Next-day features and labels of all symbols, or of the chosen ones, written once for one run of ``job``."""
    bars = clean_filled(spark, data_dir)
    if symbols is not None:
        bars = B.filter_symbols(bars, symbols)
    return write_table(FC.next_day_rows(bars), output_path(spark, job, "next_day_rows"))


def fill_missing(spark: SparkSession, data_dir: str, value: float = 0.0) -> DataFrame:
    """Raw bars with null/NaN prices and null volume replaced by ``value``."""
    return B.fill_missing(raw_bars(spark, data_dir), value)


def filter_symbols(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Raw bars of the chosen symbols; arguments are upper-cased, the column is compared as written."""
    raw = raw_bars(spark, data_dir)
    if symbols is None:
        symbols = ["qzv", "xjq"]
    return B.filter_symbols(raw, symbols)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar rows per symbol as written."""
    return B.count_rows(raw_bars(spark, data_dir))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw symbol values."""
    return B.distinct_symbols(raw_bars(spark, data_dir))


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent clean bar."""
    return B.latest_bar(clean(spark, data_dir)).select(*B.CLEAN_COLUMNS)


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next close and three-row rolling mean and volatility per clean bar."""
    return FT.bar_features(clean(spark, data_dir))


def bars_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol counts of the raw-row defects that cleaning removes or fills."""
    return B.bars_quality_report(raw_bars(spark, data_dir))


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw bars, write the clean table and the quarantine, return the clean table."""
    counted = write_table(B.counted_rows(raw_bars(spark, data_dir)), output_path(spark, "ingest_daily_bars", "counted_rows"))
    write_job_table(B.quarantined_bars(counted), "ingest_daily_bars", "quarantine")
    return write_job_table(B.clean_bars(counted), "ingest_daily_bars", "clean_bars")


def holdout_last(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Each symbol's last ``n`` clean bars marked as test rows."""
    return FT.holdout_last(clean(spark, data_dir), n).select("symbol", "date", "is_test")


def random_split(spark: SparkSession, data_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """A repeatable ~80/20 split of the clean bars."""
    return FT.random_split(clean(spark, data_dir), train, seed).select("symbol", "date", "is_test")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """One same-day model over every symbol's clean, zero-filled bars."""
    return R.fit_linear(clean_filled(spark, data_dir), FT.SAME_DAY_FEATURES, "close")


def fit_linear_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol same-day models, written as the models table."""
    models = R.fit_linear_by_symbol(clean_filled(spark, data_dir), FT.SAME_DAY_FEATURES, "close")
    return write_job_table(models, "fit_linear_by_symbol", "models")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol intercept and coefficients, one row per term."""
    models = R.fit_linear_by_symbol(clean_filled(spark, data_dir), FT.SAME_DAY_FEATURES, "close")
    return R.model_coefficients(models, FT.SAME_DAY_FEATURES)


SCORING_CUTOFF = "2024-01-01"


def predict(spark: SparkSession, data_dir: str, cutoff: str = SCORING_CUTOFF) -> DataFrame:
    """Score bars from ``cutoff`` on with per-symbol models fitted on the bars before it."""
    bars = clean_filled(spark, data_dir)
    day = F.lit(cutoff).cast("date")
    models = R.fit_linear_by_symbol(bars.where(F.col("date") < day), FT.SAME_DAY_FEATURES, "close")
    scored = R.predict(bars.where(F.col("date") >= day), models, FT.SAME_DAY_FEATURES)
    return scored.select("symbol", "date", F.col("close").alias("label"), "prediction")


def residuals(spark: SparkSession, data_dir: str, cutoff: str = SCORING_CUTOFF) -> DataFrame:
    """Scored bars with label minus prediction."""
    return R.residuals(predict(spark, data_dir, cutoff))


def error_metrics(spark: SparkSession, data_dir: str, cutoff: str = SCORING_CUTOFF) -> DataFrame:
    """RMSE, MAE and R² per symbol of the scored bars."""
    return R.error_metrics(predict(spark, data_dir, cutoff))


def same_day_all_symbols(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per-symbol same-day fit on an 80/20 split; writes the models, returns scored bars."""
    rows = FC.same_day_rows(clean_filled_once(spark, data_dir, "same_day_all_symbols"), 0.8, seed)
    return FC.same_day_scores(rows, write_job_table(FC.same_day_models(rows), "same_day_all_symbols", "models"))


def same_day_one_symbol(spark: SparkSession, data_dir: str, symbol: str = "qzv", seed: int = 42) -> DataFrame:
    """The same-day fit for one symbol (upper-cased before matching)."""
    rows = FC.same_day_rows(clean_filled_once(spark, data_dir, "same_day_one_symbol", [symbol]), 0.8, seed)
    return FC.same_day_scores(rows, FC.same_day_models(rows))


def next_day_backtest(spark: SparkSession, data_dir: str, holdout: int = 1, symbols: list[str] | None = None) -> DataFrame:
    """Next-day backtest over the last ``holdout`` labelled bars of every symbol, or of the chosen ones."""
    return FC.next_day_backtest(next_day_rows_once(spark, data_dir, "next_day_backtest", symbols), holdout)


def walk_forward_backtest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Next-day predictions for each symbol's last ``k`` labelled bars, each refitted on earlier bars."""
    return FC.walk_forward_backtest(clean_filled(spark, data_dir), k)


def multi_day_forecast(spark: SparkSession, data_dir: str, horizon: int = 7, symbols: list[str] | None = None) -> DataFrame:
    """``horizon``-step forecasts of every symbol, or of the chosen ones, written as the forecasts table."""
    forecasts = FC.multi_day_forecast(next_day_rows_once(spark, data_dir, "multi_day_forecast", symbols), horizon)
    return write_job_table(forecasts, "multi_day_forecast", "forecasts")


def forecast_symbols(spark: SparkSession, data_dir: str, symbols: list[str] | None = None, horizon: int = 7) -> DataFrame:
    """Next close, ``horizon``-step path and last known error of every symbol, or of the chosen ones; written."""
    forecasts = FC.forecast_symbols(next_day_rows_once(spark, data_dir, "forecast_symbols", symbols), horizon)
    return write_job_table(forecasts, "forecast_symbols", "forecasts")


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading days on which a symbol should have a bar but has none."""
    bars = write_table(clean(spark, data_dir).select("symbol", "date"), output_path(spark, "missing_trading_days", "bars"))
    return TD.missing_trading_days(bars)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates between which each symbol's volatility stayed alike, and how high it was."""
    return V.volatility_regimes(TD.usable_returns(clean(spark, data_dir)))


def robust_fit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol same-day models that outliers don't pull away, written as the models table."""
    rows = clean_filled_once(spark, data_dir, "robust_fit_by_symbol")
    return write_job_table(RB.robust_fit_by_symbol(rows, FT.SAME_DAY_FEATURES, "close"), "robust_fit_by_symbol", "models")


def similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, the five others whose daily returns move most like its own."""
    returns = TD.usable_returns(clean(spark, data_dir)).select("symbol", "date", "ret")
    return similarity.similar_stocks(write_table(returns, output_path(spark, "similar_stocks", "returns")))
