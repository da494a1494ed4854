"""Per-symbol time-series features, splits and labels.

All window functions share one specification, ``series()`` (per symbol, by
date), so Catalyst plans them as a single shuffle and sort.  A window
partition is one symbol's clean daily series: at most one row per calendar
day, so its size is bounded by the calendar however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series() -> Window:
    """One symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def whole_series() -> Window:
    """The same window with a frame covering the whole series."""
    return series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


SAME_DAY_FEATURES = ["open", "high", "low", "volume"]
ROLLING_FEATURES = ["rolling_mean", "rolling_volatility"]
NEXT_DAY_FEATURES = SAME_DAY_FEATURES + ROLLING_FEATURES


def next_close(offset: int = 1) -> Column:
    """The close ``offset`` rows later in the symbol's series; null past the end."""
    return F.lead("close", offset).over(series())


def rolling_mean(n: int = 3) -> Column:
    """Mean close of this row and the ``n - 1`` rows before it (fewer at the start)."""
    return F.avg("close").over(series().rowsBetween(1 - n, 0))


def rolling_volatility(n: int = 3) -> Column:
    """Sample standard deviation of the same closes; 0.0 for a single row."""
    return F.coalesce(F.stddev_samp("close").over(series().rowsBetween(1 - n, 0)), F.lit(0.0))


def with_rolling_features(bars: DataFrame, n: int = 3) -> DataFrame:
    return bars.withColumns({"rolling_mean": rolling_mean(n), "rolling_volatility": rolling_volatility(n)})


def bar_features(bars: DataFrame, n: int = 3) -> DataFrame:
    """Next close and rolling mean/volatility of the close, after zero-filling the close."""
    filled = bars.withColumn(
        "close", F.when(F.col("close").isNull() | F.isnan("close"), F.lit(0.0)).otherwise(F.col("close"))
    )
    return filled.select(
        "symbol", "date", "close",
        next_close().alias("next_close"),
        rolling_mean(n).alias("rolling_mean"),
        rolling_volatility(n).alias("rolling_volatility"),
    )


def holdout_last(bars: DataFrame, n: int = 1) -> DataFrame:
    """Mark each symbol's ``n`` latest bars as test rows (``is_test``)."""
    rank = F.row_number().over(series())
    size = F.count(F.lit(1)).over(whole_series())
    return bars.withColumn("is_test", rank > size - F.lit(n))


def split_is_test(train: float = 0.8, seed: int = 42, key: list[str] | None = None) -> Column:
    """A repeatable split: a row is for training when its key's hash falls below ``train``.

    The first 32 bits of ``md5(seed|symbol|date)`` are read as an unsigned
    integer; the row trains when that is below ``train * 2^32``.  The result
    depends only on the key and the seed, never on partitioning or the run.
    """
    key = key or ["symbol", "date"]
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return ~(bucket < F.lit(int(train * 2**32)))


def random_split(bars: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``is_test`` for an about ``1 - train`` share of rows, repeatably."""
    return bars.withColumn("is_test", split_is_test(train, seed))
