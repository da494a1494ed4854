"""Jobs over stored quote-provider responses (the ``feed_payloads`` table).

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Look-back jobs
take the symbols, the ``as_of`` time (UTC) and the number of days as
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import candles as C
from marketframe.operators import feed_stats as S
from marketframe.operators import feeds as D
from marketframe.operators import market_events as M
from marketframe.operators import volatility as V
from marketframe.session import output_path
from marketframe.sources.tables import read_table, write_job_table, write_table

DEFAULT_SYMBOLS = ["QZV", "XJQ"]
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def _endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return payloads(spark, data_dir).where(F.col("endpoint") == endpoint)


def dedupe_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request once, redelivered copies dropped."""
    return D.dedupe_payloads(payloads(spark, data_dir))


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat quote responses decoded into seven fields and an error reason."""
    d = D.decode_quotes(_endpoint(spark, data_dir, "quote"))
    return D.dedupe_payloads(d).select("request_id", "symbol", "received_at", *D.QUOTE_FIELDS, "error")


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle responses decoded into their arrays and an error reason."""
    d = D.decode_candles(_endpoint(spark, data_dir, "candles"))
    return D.dedupe_payloads(d).select("request_id", "symbol", "received_at", *D.CANDLE_ARRAYS, "error")


def decode_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday responses decoded into a time-keyed series, a provider message and an error reason."""
    d = D.decode_intraday(_endpoint(spark, data_dir, "intraday"))
    return D.dedupe_payloads(d).select("request_id", "symbol", "received_at", "series", "message", "error")


def decode_quote_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-list responses decoded into (symbol, price) pairs and an error reason."""
    d = D.decode_quote_lists(_endpoint(spark, data_dir, "quote_list"))
    return D.dedupe_payloads(d).select("request_id", "symbol", "received_at", "results", "error")


def latest_intraday_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest minute and its close per intraday response."""
    d = D.latest_intraday_close(D.decode_intraday(_endpoint(spark, data_dir, "intraday")))
    return D.dedupe_payloads(d).select("request_id", "symbol", "latest_time", "price", "error")


def first_quote_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed symbol and price per quote-list response."""
    d = D.first_quote_price(D.decode_quote_lists(_endpoint(spark, data_dir, "quote_list")))
    return D.dedupe_payloads(d).select("request_id", "symbol", "quoted_symbol", "price", "error")


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = D.dedupe_payloads(D.decode_candles(_endpoint(spark, data_dir, "candles")))
    return D.explode_candles(decoded)


def _candle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles with redelivered copies kept, for results where the latest response wins."""
    return D.explode_candles(D.decode_candles(_endpoint(spark, data_dir, "candles")))


def explode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candle of every valid candle response."""
    return _exploded(spark, data_dir).select(
        "request_id", "symbol", "pos", "candle_time", "open", "high", "low", "close", "volume"
    )


def format_epochs(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Candle epochs rendered as wall-clock text in ``tz``."""
    return C.format_epochs(_exploded(spark, data_dir), tz).select("request_id", "pos", "epoch", "time_text")


def price_history(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                  as_of: str = DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Closes of chosen symbols over ``days`` before ``as_of``, latest response winning."""
    return C.price_history(_candle_rows(spark, data_dir), DEFAULT_SYMBOLS if symbols is None else symbols, as_of, days)


def candles_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per symbol and UTC date from all candles, latest response winning."""
    return C.candles_to_daily_bars(_candle_rows(spark, data_dir))


def backfill_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars with missing days and values completed from candle responses; written."""
    bars = B.clean_bars(read_table(spark, data_dir, "daily_bars"))
    return write_job_table(B.backfill_bars(bars, candles_to_daily_bars(spark, data_dir)), "backfill_daily_bars", "completed_bars")


def intraday_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per minute entry of every decoded intraday series."""
    d = D.dedupe_payloads(D.decode_intraday(_endpoint(spark, data_dir, "intraday")))
    return D.intraday_entries(d).select("request_id", "symbol", "minute", "open", "high", "low", "close", "volume")


def quote_and_history(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                      as_of: str = DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Look-back closes of chosen symbols with each symbol's latest valid quote at ``as_of``."""
    symbols = DEFAULT_SYMBOLS if symbols is None else symbols
    quotes = D.decode_quotes(_endpoint(spark, data_dir, "quote"))
    return C.quote_and_history(_candle_rows(spark, data_dir), quotes, symbols, as_of, days)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_feed_payloads(payloads(spark, data_dir))


def decode_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request decoded into one price record, failures kept with their reason; written."""
    out = decoded(spark, data_dir).select("request_id", "endpoint", "symbol", "received_at", "price", "error")
    return write_job_table(out, "decode_feed_payloads", "decoded_payloads")


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decoded price per symbol (0.0 without one)."""
    return S.average_price(decoded(spark, data_dir))


def decoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with redelivered copies kept, for results that copies cannot change."""
    return D.decode_feed_rows(payloads(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest decoded price per symbol (0.0 without one)."""
    return S.price_range(decoded_rows(spark, data_dir))


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recently received valid price per symbol."""
    return S.latest_price_per_symbol(decoded_rows(spark, data_dir))


def feed_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and share per endpoint and outcome."""
    return S.feed_error_summary(decoded(spark, data_dir))


def approx_distinct_symbols_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols requested per day."""
    return S.approx_distinct_symbols_by_day(payloads(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request without the body, so de-duplication shuffles only small rows."""
    p = payloads(spark, data_dir).select("request_id", "endpoint", "symbol", "requested_at", "received_at")
    return D.dedupe_payloads(p)


def approx_feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 delivery latency per endpoint."""
    return S.approx_feed_latency_quantiles(_requests(spark, data_dir))


def approx_top_requested_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested symbols with their request counts."""
    return S.top_requested_symbols(_requests(spark, data_dir), k)


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentile daily close per symbol."""
    return S.approx_close_quantiles(B.clean_bars(read_table(spark, data_dir, "daily_bars")))


def feed_outages(spark: SparkSession, data_dir: str, gap_seconds: float = 3600.0) -> DataFrame:
    """When responses came in per endpoint, and how long the feed was silent before."""
    requests = decoded(spark, data_dir).select("endpoint", "received_at", (F.col("error") == "request_failed").alias("failed"))
    return M.feed_outages(requests, gap_seconds)


def weighted_volatility(spark: SparkSession, data_dir: str, decay: float = 0.94) -> DataFrame:
    """Each symbol's current volatility minute by minute, recent price moves counting most."""
    entries = D.intraday_entries(D.decode_intraday(_endpoint(spark, data_dir, "intraday")))
    returns = write_table(V.minute_returns(entries), output_path(spark, "weighted_volatility", "returns"))
    return V.weighted_volatility(returns, decay)
