"""Candle series from provider responses: time rendering, look-backs and daily bars.

Overlapping responses are resolved with grouped ``max_by`` on
``(received_at, request_id)``: the aggregation combines map-side, so a symbol
that dominates the feed never lands in a single task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.feeds import in_calendar


def format_epochs(exploded: DataFrame, tz: str = "UTC", column: str = "epoch") -> DataFrame:
    """Add ``time_text``: the epoch seconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock time in ``tz``.

    The instant is built as a zone-less UTC timestamp and converted to ``tz``,
    so the text does not depend on the session or machine time zone.  It is null
    for seconds outside the years 1 to 9999.
    """
    seconds = F.when(in_calendar(column), F.col(column))
    utc = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return exploded.withColumn("time_text", F.date_format(local, "yyyy-MM-dd HH:mm:ss"))


def utc_date(epoch_col: str = "epoch"):
    """The UTC calendar date of epoch seconds, independent of the session zone."""
    return F.when(in_calendar(epoch_col), F.date_from_unix_date(F.floor(F.col(epoch_col) / F.lit(86400)).cast("int")))


def utc_instant(text: str):
    """The instant whose UTC wall-clock time is ``text``, whatever the session time zone."""
    return F.timestamp_seconds(F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()))


def in_lookback(as_of: str, days: int = 10):
    """``candle_time`` within ``[as_of - days, as_of]``, both ends inclusive (``as_of`` in UTC)."""
    end = utc_instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(int(days) * 86_400_000_000))
    return F.col("candle_time").between(start, end)


def price_history(exploded: DataFrame, symbols: list[str], as_of: str, days: int = 10) -> DataFrame:
    """Closes of the chosen symbols within the look-back, one row per (symbol, candle_time).

    When several responses deliver the same candle, the latest received wins
    (ties: the greater request id).  Times are kept as delivered.
    """
    rows = exploded.where(F.col("symbol").isin(list(symbols)) & in_lookback(as_of, days))
    best = rows.groupBy("symbol", "candle_time").agg(
        F.max_by(F.col("close"), F.struct("received_at", "request_id")).alias("close")
    )
    return best


def candles_to_daily_bars(exploded: DataFrame) -> DataFrame:
    """Daily bars per (symbol, UTC date) from all candles with a valid time; the latest received response wins."""
    rows = exploded.withColumn("date", utc_date("epoch")).where("date is not null")
    order = F.struct("received_at", "request_id", "candle_time")
    values = F.struct("open", "high", "low", "close", "volume", F.col("request_id").alias("source_request_id"))
    best = rows.groupBy("symbol", "date").agg(F.max_by(values, order).alias("_b"))
    return best.select(
        "symbol", "date",
        *[F.col(f"_b.{c}").alias(c) for c in ["open", "high", "low", "close", "volume", "source_request_id"]],
    )


def latest_quote_before(decoded_quotes: DataFrame, symbols: list[str], as_of: str) -> DataFrame:
    """Per chosen symbol, ``c`` of the valid quote received last at or before ``as_of``."""
    end = utc_instant(as_of)
    valid = decoded_quotes.where(
        F.col("error").isNull() & F.col("symbol").isin(list(symbols)) & (F.col("received_at") <= end)
    )
    return valid.groupBy("symbol").agg(
        F.max_by(F.col("c"), F.struct("received_at", "request_id")).alias("quote_price")
    )


def quote_and_history(exploded: DataFrame, decoded_quotes: DataFrame, symbols: list[str], as_of: str,
                      days: int = 10) -> DataFrame:
    """Closes of the look-back per (symbol, candle_time) with the symbol's latest quote price."""
    history = price_history(exploded, symbols, as_of, days)
    quotes = latest_quote_before(decoded_quotes, symbols, as_of)
    return history.join(quotes, "symbol", "left").select("symbol", "candle_time", "close", "quote_price")
