"""What the market was doing around an event: quotes known when an order was placed, and silences of a feed.

Both walk along time.  So that a symbol or endpoint with most of the rows isn't one task's work, rows meet
only within a stretch of time, and the few values that a stretch passes on are carried over in a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICED = ["price", "quoted_at", "request_id"]


def prices_when_placed(adds: DataFrame, quotes: DataFrame) -> DataFrame:
    """``adds(portfolio_id, seq, symbol, logged_at)`` with the latest of ``quotes(symbol, price, quoted_at, request_id)`` by then.

    A quote counts from its own moment on and however old it is; of several at one moment the one with the greatest
    ``request_id`` counts.  The three quote columns are null for an order before its symbol's first quote.
    """
    quote = F.struct("quoted_at", "request_id", "price")
    events = adds.select("symbol", F.col("logged_at").alias("at"), F.struct("portfolio_id", "seq").alias("placed")).unionByName(
        quotes.select("symbol", F.col("quoted_at").alias("at"), quote.alias("quote")), allowMissingColumns=True
    )
    events = events.withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    hours = events.groupBy("symbol", "hour").agg(F.max("quote").alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("symbol", "hour", F.last("last", True).over(earlier).alias("carried"))
    # Nulls sort first, so an order comes behind the quotes of its own moment only if it is marked.
    in_order = Window.partitionBy("symbol", "hour").orderBy("at", F.col("placed").isNotNull(), "quote.request_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("quote", F.last("quote", True).over(so_far)).where("placed is not null").join(carried, ["symbol", "hour"])
    return known.withColumn("quote", F.coalesce("quote", "carried")).select(
        "placed.portfolio_id", "placed.seq", "symbol", F.col("at").alias("logged_at"), *[F.col("quote")[c].alias(c) for c in PRICED]
    )


def feed_outages(requests: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Bursts of ``requests(endpoint, received_at, failed)`` parted by silences longer than ``gap_seconds``.

    Requests in one stretch of ``gap_seconds`` never lie in two bursts, so each stretch is counted first and only the
    stretches of an endpoint are put in order.
    """
    gap = int(gap_seconds * 1_000_000)
    at = F.unix_micros("received_at")
    stretches = requests.groupBy("endpoint", F.floor(at / gap).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("requests"), F.count_if("failed").alias("failed")
    )
    ordered = Window.partitionBy("endpoint").orderBy("stretch")
    silence = F.col("first") - F.lag("last").over(ordered)
    parted = stretches.withColumn("silence", F.when(silence > gap, silence)).withColumn("burst", F.count("silence").over(ordered))
    bursts = parted.groupBy("endpoint", "burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"), F.max("silence").alias("silence"),
    )
    return bursts.select(
        "endpoint", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
        "requests", "failed", (F.col("silence") / 1e6).alias("silence_seconds"),
    )
