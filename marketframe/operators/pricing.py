"""Pricing assets and symbols through joins with price tables.

Price lists, caches and feeds are tables keyed by price key or symbol.  They
are joined, never collected: adaptive execution broadcasts one only when its
measured size is under the broadcast threshold and otherwise uses a
sort-merge join, with skew splitting for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.orders import price_key


def price_assets(orders: DataFrame, price_book: DataFrame) -> DataFrame:
    """Add ``price_key`` and ``price``: the listed price of each order's asset, null if unlisted."""
    keyed = orders.withColumn("price_key", price_key())
    return keyed.join(price_book.select("price_key", "price"), "price_key", "left")


def lookup_prices(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per distinct (batch, symbol) that the feed prices; failures are left out."""
    wanted = requests.select("batch_id", "symbol").where(F.col("symbol").isNotNull()).distinct()
    found = feed.where(F.col("price").isNotNull()).select("symbol", "price")
    return wanted.join(found, "symbol", "inner").select("batch_id", "symbol", "price")


def lookup_prices_or_null(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per distinct (batch, symbol) with the feed price or a null price and a reason.

    Reasons: ``no_symbol`` (null symbol), ``unknown_symbol`` (not in the
    feed), ``source_failed`` (the feed has the symbol but no price).
    """
    wanted = requests.select("batch_id", "symbol").distinct()
    answers = feed.select("symbol", F.col("price").alias("_price"), F.lit(True).alias("_listed"))
    joined = wanted.join(answers, "symbol", "left")
    error = (
        F.when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("_listed").isNull(), F.lit("unknown_symbol"))
        .when(F.col("_price").isNull(), F.lit("source_failed"))
    )
    return joined.select(
        "batch_id", "symbol",
        F.when(error.isNull(), F.col("_price")).alias("price"),
        error.alias("error"),
    )


def resolve_prices(requests: DataFrame, known: DataFrame, feed: DataFrame) -> DataFrame:
    """The next known-price table: known prices unchanged, plus feed prices for requested misses.

    A known price is never refreshed and a failed lookup is never stored, so
    running again with the result as ``known`` adds nothing.
    """
    wanted = requests.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    misses = wanted.join(known.select("symbol"), "symbol", "left_anti")
    filled = misses.join(feed.where(F.col("price").isNotNull()).select("symbol", "price"), "symbol", "inner")
    return known.select("symbol", "price", F.lit("known").alias("source")).unionByName(
        filled.select("symbol", "price", F.lit("feed").alias("source"))
    )
