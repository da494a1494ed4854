"""Aggregates over decoded feed records: prices per symbol, outcomes, sketches.

All of these are grouped aggregations with map-side partial aggregation
(including the approximate ones: HyperLogLog++ and quantile sketches merge),
so a symbol with a tenth of the traffic adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_price(decoded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean non-null price per group; 0.0 for a group without one."""
    by = ["symbol"] if by is None else by
    return decoded.groupBy(*by).agg(F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_price"))


def price_range(decoded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Lowest and highest non-null price per group; both 0.0 for a group without one."""
    by = ["symbol"] if by is None else by
    return decoded.groupBy(*by).agg(
        F.coalesce(F.min("price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.max("price"), F.lit(0.0)).alias("max_price"),
    )


def latest_responses(decoded: DataFrame) -> DataFrame:
    """The most recently received response with a price, for each symbol that has one (ties: greater request id).

    Rows without a price get a null ordering key, which ``max_by`` skips, so
    no filter on the decoded price runs before the aggregation (a filter
    there would be pushed into the decoding and evaluate it twice).  Copies
    of a response cannot change the result, so the input need not be
    de-duplicated; symbols without any price are dropped after aggregating.
    """
    order = F.when(F.col("price").isNotNull(), F.struct("received_at", "request_id"))
    best = decoded.groupBy("symbol").agg(F.max_by(F.struct("price", "received_at", "request_id", "endpoint"), order).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select("symbol", "_b.*")


def latest_price_per_symbol(decoded: DataFrame) -> DataFrame:
    """The most recently received valid price of each symbol."""
    return latest_responses(decoded).select("symbol", "price", F.col("received_at").alias("as_of"), "endpoint")


def outcome():
    return F.coalesce(F.col("error"), F.lit("ok"))


def feed_error_summary(decoded: DataFrame) -> DataFrame:
    """Requests per (endpoint, outcome) and their share of the endpoint's requests.

    Decoded records are already one per request, so a plain count (partial,
    map-side) counts distinct requests without a distinct aggregation.
    """
    counts = decoded.groupBy("endpoint", outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("endpoint"))
    return counts.withColumn("share", F.col("requests") / total)


def approx_distinct_symbols_by_day(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols requested per UTC day (HyperLogLog++)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / F.lit(86400)).cast("int"))
    return payloads.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")
    )


def approx_close_quantiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile close per symbol."""
    rows = bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
    q = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("close", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("symbol", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def latency_ms():
    return (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1000.0)


def approx_feed_latency_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery latency per endpoint, in milliseconds."""
    q = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(latency_ms(), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("endpoint", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def top_requested_symbols(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested symbols with their request counts.

    Counting is a grouped aggregation (partial counts per task, then one row
    per symbol); only the final top-``k`` is ordered, as a bounded top-k.
    """
    counts = requests.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_requests"))
    ranked = counts.orderBy(F.col("est_requests").desc(), F.col("symbol")).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("est_requests").desc(), F.col("symbol"))).cast("int").alias("rank"),
        "symbol", "est_requests",
    )
