"""Price alerts: which pending orders a set of quotes triggers, and by which quote first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.orders import validate_orders_strict

ALERT_KEY = ["portfolio_id", "seq"]
QUOTE = ["received_at", "request_id", "price"]


def watched_orders(orders: DataFrame) -> DataFrame:
    """Valid pending stock orders with a price trigger."""
    pending = validate_orders_strict(orders).where("asset_kind = 'Stock' and status = 'Pending' and trigger_kind is not null and error is null")
    return pending.select(*ALERT_KEY, "symbol", "trigger_kind", "trigger_price")


def _records(quotes: DataFrame, *within: str) -> DataFrame:
    """Quotes above or below all earlier ones of their group."""
    earlier = Window.partitionBy(*within).orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = quotes.withColumns({"_high": F.max("price").over(earlier), "_low": F.min("price").over(earlier)})
    return compared.where("_high is null or price > _high or price < _low").drop("_high", "_low")


def triggered(watched: DataFrame, quotes: DataFrame) -> DataFrame:
    """The earliest of ``quotes(symbol, received_at, request_id, price)`` that meets each watched order's trigger.

    The first price beyond a trigger is also beyond all earlier prices, so only such record quotes are joined
    with the orders.  They are found per symbol and hour first, which splits a symbol with very many quotes.
    """
    hourly = _records(quotes.withColumn("_hour", F.date_trunc("hour", "received_at")), "symbol", "_hour").drop("_hour")
    met = watched.join(_records(hourly, "symbol"), "symbol").where(
        "trigger_kind = 'PriceAbove' and price > trigger_price or trigger_kind = 'PriceBelow' and price < trigger_price"
    )
    return earliest(met)


def earliest(alerts: DataFrame) -> DataFrame:
    """One alert per order: the one with the earliest quote."""
    first = F.min(F.struct(*QUOTE)).alias("first")
    order = [F.first(c).alias(c) for c in ("symbol", "trigger_kind", "trigger_price")]
    return alerts.groupBy(*ALERT_KEY).agg(*order, first).select(
        *ALERT_KEY, "symbol", "trigger_kind", "trigger_price", "first.price", "first.received_at", "first.request_id"
    )
