"""Trading orders as rows: building, attributes, validation and text rendering.

An order row has the key ``(portfolio_id, seq)`` and thirteen value columns
(``action`` through ``status``).  Enum values keep their canonical spelling
(``Buy``, ``StockOption``, ``Call``, ``Limit``, ``GTC``).  Every rule here is a
column expression, so validating or rendering a billion orders is one
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.text import ISO_DATE_SHAPE, jvm_double_text, text_or_null
from marketframe.sources.tables import ORDER_COLUMNS

ACTIONS = ["Buy", "Sell"]
ASSET_KINDS = ["Stock", "StockOption"]
OPTION_TYPES = ["Call", "Put"]
ORDER_TYPES = ["Market", "Limit", "Stop"]
TIMES_IN_FORCE = ["GTC", "IOC"]
TIMES_IN_FORCE_STRICT = ["GTC", "IOC", "FOK"]
TRIGGER_KINDS = ["PriceAbove", "PriceBelow"]

# Defaults of an order built without these attributes.
ORDER_DEFAULTS = {
    "order_type": "Market",
    "time_in_force": "GTC",
    "status": "Pending",
    "trigger_kind": None,
    "trigger_price": None,
    "option_type": None,
    "strike": None,
    "expiry": None,
    "order_price": None,
}
ORDER_TYPES_SQL = {
    "portfolio_id": "bigint", "seq": "bigint", "action": "string", "quantity": "int", "asset_kind": "string",
    "symbol": "string", "option_type": "string", "strike": "double", "expiry": "string", "order_type": "string",
    "order_price": "double", "time_in_force": "string", "trigger_kind": "string", "trigger_price": "double",
    "status": "string",
}


def build_orders(requests: DataFrame) -> DataFrame:
    """Canonical orders from requests that may omit attribute columns.

    Only absent columns take defaults (``Market``, ``GTC``, ``Pending``, no
    trigger); a present null ``order_type`` stays null, meaning no specific
    order type.  Nothing is validated.
    """
    present = set(requests.columns)
    cols = []
    for c in ORDER_COLUMNS:
        if c in present:
            cols.append(F.col(c).cast(ORDER_TYPES_SQL[c]).alias(c))
        else:
            cols.append(F.lit(ORDER_DEFAULTS.get(c)).cast(ORDER_TYPES_SQL[c]).alias(c))
    return requests.select(*cols)


def with_order_attributes(orders: DataFrame, order_type: str, price: float | None = None,
                          tif: str = "GTC") -> DataFrame:
    """Set order type, its price (Limit and Stop only) and time in force on every order."""
    price_value = price if order_type in ("Limit", "Stop") else None
    return orders.withColumns({
        "order_type": F.lit(order_type).cast("string"),
        "order_price": F.lit(price_value).cast("double"),
        "time_in_force": F.lit(tif).cast("string"),
    })


def with_order_conditions(orders: DataFrame, tif: str, trigger_kind: str | None = None,
                          trigger_price: float | None = None) -> DataFrame:
    """Attach a time in force (e.g. fill-or-kill) and a price trigger; neither is evaluated."""
    return orders.withColumns({
        "time_in_force": F.lit(tif).cast("string"),
        "trigger_kind": F.lit(trigger_kind).cast("string"),
        "trigger_price": F.lit(trigger_price if trigger_kind is not None else None).cast("double"),
    })


def _not_positive(c: str) -> Column:
    """Null, NaN or not greater than zero (Spark orders NaN above every number)."""
    col = F.col(c)
    return F.coalesce(~(col > 0) | F.isnan(col), F.lit(True))


def _not_in(c: str, allowed: list[str]) -> Column:
    return F.coalesce(~F.col(c).isin(allowed), F.lit(True))


def _is(c: str, value: str) -> Column:
    return F.coalesce(F.col(c) == value, F.lit(False))


def order_error(strict: bool = False) -> Column:
    """The first rule an order breaks, in builder order; null when it breaks none."""
    option = _is("asset_kind", "StockOption")
    priced = F.col("order_type").isin("Limit", "Stop")
    checks: list[tuple[Column, Column]] = [(_not_positive("quantity"), F.lit("Quantity must be positive"))]
    if strict:
        checks.append((_is("asset_kind", "Stock") & _is("symbol", ""), F.lit("Stock symbol must not be empty")))
    checks.append((
        option & F.col("strike").isNotNull() & _not_positive("strike"), F.lit("Strike price must be positive")
    ))
    if strict:
        checks.append((
            option & F.col("expiry").isNotNull() & ~F.col("expiry").rlike(ISO_DATE_SHAPE),
            F.lit("Expiry date must be in format YYYY-MM-DD"),
        ))
        checks.append((
            F.col("trigger_kind").isin(TRIGGER_KINDS) & _not_positive("trigger_price"),
            F.concat(F.lit("Trigger price ("), F.col("trigger_kind"), F.lit(") must be positive")),
        ))
    checks.append((F.coalesce(priced, F.lit(False)) & _not_positive("order_price"), F.lit("Price must be positive")))
    checks.append((_not_in("action", ACTIONS), F.lit("Unknown action")))
    checks.append((_not_in("asset_kind", ASSET_KINDS), F.lit("Unknown asset_kind")))
    checks.append((option & _not_in("option_type", OPTION_TYPES), F.lit("Unknown option_type")))
    checks.append((
        F.col("order_type").isNotNull() & _not_in("order_type", ORDER_TYPES), F.lit("Unknown order_type")
    ))
    checks.append((
        _not_in("time_in_force", TIMES_IN_FORCE_STRICT if strict else TIMES_IN_FORCE), F.lit("Unknown time_in_force")
    ))
    if strict:
        checks.append((
            F.col("trigger_kind").isNotNull() & _not_in("trigger_kind", TRIGGER_KINDS), F.lit("Unknown trigger_kind")
        ))
    expr = None
    for cond, message in checks:
        expr = F.when(cond, message) if expr is None else expr.when(cond, message)
    return expr


def validate_orders(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``error``: the first broken rule, or null.  Invalid orders are flagged, never dropped."""
    return orders.withColumn("error", order_error(strict))


def validate_orders_strict(orders: DataFrame) -> DataFrame:
    """``validate_orders`` plus the empty-symbol, expiry-shape and trigger rules and ``FOK``."""
    return validate_orders(orders, strict=True)


def split_valid(orders: DataFrame, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: orders without an error, and the others with their reason."""
    checked = validate_orders(orders, strict)
    valid = checked.where(F.col("error").isNull()).drop("error")
    quarantine = checked.where(F.col("error").isNotNull())
    return valid, quarantine


def asset_text() -> Column:
    """``Stock(SYM)`` or ``StockOption(SYM,TYPE,Some(strike)|None,Some(expiry)|None)``."""
    strike = F.when(F.col("strike").isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("Some("), jvm_double_text(F.col("strike")), F.lit(")"))
    )
    expiry = F.when(F.col("expiry").isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("Some("), F.col("expiry"), F.lit(")"))
    )
    option = F.concat(
        F.lit("StockOption("), text_or_null(F.col("symbol")), F.lit(","), text_or_null(F.col("option_type")),
        F.lit(","), strike, F.lit(","), expiry, F.lit(")"),
    )
    stock = F.concat(F.lit("Stock("), text_or_null(F.col("symbol")), F.lit(")"))
    return F.when(_is("asset_kind", "Stock"), stock).otherwise(option)


def order_type_text() -> Column:
    """``Market``, ``Limit(<price>)``, ``Stop(<price>)``, or another stored value as is."""
    price = F.coalesce(jvm_double_text(F.col("order_price")), F.lit("null"))
    return (
        F.when(F.col("order_type").isin("Limit", "Stop"), F.concat(F.col("order_type"), F.lit("("), price, F.lit(")")))
        .otherwise(F.col("order_type"))
    )


def describe_line() -> Column:
    head = F.concat(
        text_or_null(F.col("action")), F.lit(" "), text_or_null(F.col("quantity")), F.lit(" of "), asset_text()
    )
    return F.when(F.col("order_type").isNull(), F.concat(head, F.lit(" with no specific order type"))).otherwise(
        F.concat(head, F.lit(" as "), order_type_text(), F.lit(" with "), text_or_null(F.col("time_in_force")))
    )


def describe_orders(orders: DataFrame) -> DataFrame:
    """Add ``line``: the order's one-line detail text."""
    return orders.withColumn("line", describe_line())


def summary_line() -> Column:
    ot = F.when(F.col("order_type").isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("Some("), order_type_text(), F.lit(")"))
    )
    return F.concat(
        F.lit("Order("), text_or_null(F.col("action")), F.lit(",Quantity("), text_or_null(F.col("quantity")),
        F.lit("),"), asset_text(), F.lit(","), ot, F.lit(","), text_or_null(F.col("time_in_force")), F.lit(","),
        text_or_null(F.col("status")), F.lit(")"),
    )


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Add ``line``: the order's full record text (one line per order; nothing is aggregated)."""
    return orders.withColumn("line", summary_line())


def price_key() -> Column:
    """The price-list key of an order's asset.

    A stock is keyed by its symbol as stored; an option by
    ``SYMBOL_TYPE_strike`` with the type upper-cased and the strike printed as
    the JVM prints a double (``250.0``, ``1.0E7``), null without a type or
    strike.  Expiry plays no part.  Other asset kinds have no key.
    """
    option = F.concat(
        F.col("symbol"), F.lit("_"), F.upper(F.col("option_type")), F.lit("_"), jvm_double_text(F.col("strike"))
    )
    return F.when(_is("asset_kind", "Stock"), F.col("symbol")).when(_is("asset_kind", "StockOption"), option)


def asset_keys(orders: DataFrame) -> DataFrame:
    """Add ``price_key`` to every order."""
    return orders.withColumn("price_key", price_key())
