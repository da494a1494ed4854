"""Jobs over orders, portfolios and price tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that keep
a table write it under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.ranking import position_within
from marketframe.operators import orders as O
from marketframe.operators import portfolio as P
from marketframe.operators import pricing as PR
from marketframe.operators.bars import clean_bars
from marketframe.operators.feeds import decode_quotes
from marketframe.operators.market_events import prices_when_placed
from marketframe.session import output_path
from marketframe.sources.tables import ORDER_COLUMNS, read_table, write_job_table, write_table


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_book")


def with_order_attributes(spark: SparkSession, data_dir: str, order_type: str = "Limit",
                          price: float | None = 100.0, tif: str = "GTC") -> DataFrame:
    """Every order with the given order type, price and time in force."""
    out = O.with_order_attributes(order_book(spark, data_dir), order_type, price, tif)
    return out.select("portfolio_id", "seq", "order_type", "order_price", "time_in_force")


def with_order_conditions(spark: SparkSession, data_dir: str, tif: str = "FOK",
                          trigger_kind: str | None = "PriceBelow", trigger_price: float | None = 57.25) -> DataFrame:
    """Every order with the given time in force and price trigger."""
    out = O.with_order_conditions(order_book(spark, data_dir), tif, trigger_kind, trigger_price)
    return out.select("portfolio_id", "seq", "time_in_force", "trigger_kind", "trigger_price")


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first broken rule of every order, null when valid."""
    return O.validate_orders(order_book(spark, data_dir)).select("portfolio_id", "seq", "error")


def validate_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first broken strict rule of every order, null when valid."""
    return O.validate_orders_strict(order_book(spark, data_dir)).select("portfolio_id", "seq", "error")


def quarantine_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders and the quarantine (with reasons); return the quarantine."""
    valid, quarantine = O.split_valid(order_book(spark, data_dir), strict=True)
    write_job_table(valid.select(*ORDER_COLUMNS), "quarantine_invalid_orders", "valid_orders")
    return write_job_table(quarantine.select(*ORDER_COLUMNS, "error"), "quarantine_invalid_orders", "quarantine")


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line detail text of every order."""
    return O.describe_orders(order_book(spark, data_dir)).select("portfolio_id", "seq", "line")


def summarize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full record text of every order."""
    return O.summarize_orders(order_book(spark, data_dir)).select("portfolio_id", "seq", "line")


def list_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its position in the portfolio."""
    return P.list_orders(order_book(spark, data_dir)).select(
        "portfolio_id", "seq", "position", "symbol", "action", "quantity"
    )


def asset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-list key of every order's asset."""
    return O.asset_keys(order_book(spark, data_dir)).select("portfolio_id", "seq", "price_key")


def replayed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.replay_order_log(read_table(spark, data_dir, "order_log"))


def replay_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios left by the order log; written as the resulting orders table."""
    return write_job_table(replayed_orders(spark, data_dir).select(*ORDER_COLUMNS), "replay_order_log", "orders")


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed portfolios with position, validation error and detail line per surviving order."""
    survivors = replayed_orders(spark, data_dir)
    checked = O.describe_orders(O.validate_orders(survivors))
    return position_within(checked, "portfolio_id", "seq", "position").select(
        "portfolio_id", "seq", "position", "error", "line"
    )


def price_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed price of every order's asset."""
    priced = PR.price_assets(order_book(spark, data_dir), read_table(spark, data_dir, "price_book"))
    return priced.select("portfolio_id", "seq", "price_key", "price")


def portfolio_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio counts and signed notional of valid priced orders."""
    return P.portfolio_notional(order_book(spark, data_dir), read_table(spark, data_dir, "price_book"))


def portfolio_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio concentration of priced exposure (HHI, effective holdings, largest weight)."""
    return P.portfolio_diversification(order_book(spark, data_dir), read_table(spark, data_dir, "price_book"))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, the daily movement of its stock holdings' value and how much diversification takes off it."""
    return P.portfolio_risk(order_book(spark, data_dir), clean_bars(read_table(spark, data_dir, "daily_bars")))


def lookup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed prices of requested symbols, failures left out."""
    return PR.lookup_prices(read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "price_feed"))


def lookup_prices_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed prices of requested symbols with a reason for each failure."""
    return PR.lookup_prices_or_null(
        read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "price_feed")
    )


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next known-price table after answering all requests; written."""
    out = PR.resolve_prices(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "price_cache"),
        read_table(spark, data_dir, "price_feed"),
    )
    return write_job_table(out, "resolve_prices", "known_prices")


def price_orders_when_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged order with the market price known at the moment it was placed."""
    adds = read_table(spark, data_dir, "order_log").where("op = 'add'").select("portfolio_id", "seq", "symbol", "logged_at").distinct()
    quotes = decode_quotes(read_table(spark, data_dir, "feed_payloads").where("endpoint = 'quote'")).where("error is null")
    return prices_when_placed(adds, quotes.select("symbol", F.col("c").alias("price"), F.col("received_at").alias("quoted_at"), "request_id"))


def portfolio_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and value of every portfolio at the end of each trading day; written as the daily values table."""
    bars = clean_bars(read_table(spark, data_dir, "daily_bars")).select("symbol", "date", "close")
    bars = write_table(bars, output_path(spark, "portfolio_value_by_day", "bars"))
    return write_job_table(P.portfolio_value_by_day(read_table(spark, data_dir, "order_log"), bars), "portfolio_value_by_day", "daily_values")


def rebalance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that diversify the risk of what each portfolio already holds; written as the orders table."""
    orders = P.rebalancing_orders(order_book(spark, data_dir), clean_bars(read_table(spark, data_dir, "daily_bars")))
    return write_job_table(orders, "rebalance_portfolios", "orders")
