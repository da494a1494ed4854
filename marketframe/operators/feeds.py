"""Decoding stored quote-provider responses.

Input rows are ``request_id, endpoint, symbol, requested_at, received_at,
body`` (body null when the request failed).  Each decoder returns one row per
input row with an ``error`` column instead of failing: null when the body
decodes, else ``request_failed`` (no body), ``malformed``, ``no_data`` or
``provider_message``.  No bad payload can fail a job.

Bodies are parsed once per row into a VARIANT and dropped before any shuffle;
redelivered copies are removed after decoding, so the large ``body`` text is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from marketframe.functions import json_checks as J
from marketframe.functions.text import parse_decimal, parse_whole

QUOTE_FIELDS = ["c", "d", "dp", "h", "l", "o", "pc"]
CANDLE_ARRAYS = ["t", "o", "h", "l", "c", "v"]
INTRADAY_FIELDS = ["open", "high", "low", "close", "volume"]
TIME_SERIES = "Time Series (1min)"
INTRADAY_SCHEMA = "map<string,struct<open:string,high:string,low:string,close:string,volume:string>>"
# How schema_of_variant writes an entry whose five fields are all strings.
ENTRY_SCHEMA = "OBJECT<close: STRING, high: STRING, low: STRING, open: STRING, volume: STRING>"
PASS_THROUGH = ["request_id", "endpoint", "symbol", "requested_at", "received_at"]


def dedupe_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``request_id``; redelivered copies are identical, so any copy serves.

    Copies are equal in every column (and so are their decoded rows), so a
    batch uses ``distinct()``: an aggregation with grouping keys only, which
    stays hash-based and combines map-side.  A stream keeps only the request
    id in its de-duplication state, and rows holding a map (decoded
    intraday series), which cannot be compared, are kept by request id.
    """
    has_map = any(isinstance(f.dataType, MapType) for f in payloads.schema.fields)
    if payloads.isStreaming or has_map:
        return payloads.dropDuplicates(["request_id"])
    return payloads.distinct()


def _parsed(payloads: DataFrame) -> DataFrame:
    """The payload rows with ``_no_body``, the body parsed once into ``_v``, and whether it may hold JSON nulls (``_nulls``).

    ``_v`` comes out of a one-row generator (``inline`` of a one-element
    array) rather than a plain projection.  A later filter on a decoded
    column (``error IS NULL``, ``price IS NOT NULL``) can then not be pushed
    below it, where the optimizer would inline the parse into the condition
    once per reference; filters on the plain columns (endpoint, symbol) still
    reach the Parquet scan.
    """
    keep = [c for c in payloads.columns if c != "body"]
    parsed = F.struct(
        F.col("body").isNull().alias("_no_body"),
        F.when(J.is_object_text(F.col("body")), J.parse(F.col("body"))).alias("_v"),
        F.col("body").contains("null").alias("_nulls"),
    )
    return payloads.select(*keep, F.inline(F.array(parsed)))


def _error(no_body: Column, valid: Column, otherwise: Column | None = None) -> Column:
    e = F.when(no_body, F.lit("request_failed")).when(~F.coalesce(valid, F.lit(False)), F.lit("malformed"))
    return e.otherwise(otherwise) if otherwise is not None else e


def _all_numbers(v: Column, fields: list[str]) -> Column:
    ok = F.lit(True)
    for f in fields:
        ok = ok & J.is_number(J.field(v, f"$.{f}"))
    # Providers add the time of the quote, ``t``.
    return J.has_just(v, dict.fromkeys([*fields, "t"], J.NUMBER_SCHEMA)) | ok


def _candles_decode(v: Column) -> Column:
    """``s`` is a string and all six arrays are numeric."""
    decoded = v.isNotNull() & J.is_string(J.field(v, "$.s"))
    for a in CANDLE_ARRAYS:
        decoded = decoded & J.is_number_array(J.field(v, f"$.{a}"), integers=(a == "t"))
    lists = {a: J.WHOLE_LIST_SCHEMA if a == "t" else J.NUMBER_LIST_SCHEMA for a in CANDLE_ARRAYS}
    return (~F.col("_nulls") & J.has_just(v, lists | {"s": J.STRING_SCHEMA})) | F.coalesce(decoded, F.lit(False))


def _candles_valid(decoded: Column, v: Column) -> Column:
    """The body decodes and its status is ``ok``."""
    return F.when(decoded, F.variant_get(v, "$.s", "string") == "ok").otherwise(F.lit(False))


def _time_series(v: Column) -> Column:
    return J.field(v, f'$["{TIME_SERIES}"]')


def _intraday_parts(v: Column, ts: Column) -> dict[str, Column]:
    """Intermediate intraday columns of a body and its series; kept as columns so each is computed once per row."""
    entries = F.try_variant_get(ts, "$", "map<string,variant>")
    exact = J.all_values_have_schema(ts, ENTRY_SCHEMA)
    entry_ok = exact | F.forall(
        F.map_values(entries),
        lambda x: F.coalesce(
            J.is_string(J.field(x, "$.open")) & J.is_string(J.field(x, "$.high"))
            & J.is_string(J.field(x, "$.low")) & J.is_string(J.field(x, "$.close"))
            & J.is_string(J.field(x, "$.volume")),
            F.lit(False),
        ),
    )
    return {
        "_obj": v.isNotNull(),
        "_has_ts": ts.isNotNull(),
        "_ts_ok": F.coalesce(entry_ok, F.lit(False)),
        "_series": F.try_variant_get(ts, "$", INTRADAY_SCHEMA),
        "_info": F.when(J.is_string(J.field(v, "$.Information")), F.variant_get(v, "$.Information", "string")),
    }


def _intraday_error(no_body: Column) -> Column:
    return (
        F.when(no_body, F.lit("request_failed"))
        .when(~F.col("_obj"), F.lit("malformed"))
        .when(F.col("_has_ts") & ~F.col("_ts_ok"), F.lit("malformed"))
        .when(F.col("_has_ts") & (F.size("_series") == 0), F.lit("no_data"))
        .when(F.col("_has_ts"), F.lit(None))
        .when(F.col("_info").isNotNull(), F.lit("provider_message"))
        .otherwise(F.lit("no_data"))
    )


def _quote_list_parts(v: Column) -> tuple[Column, Column]:
    items = F.try_variant_get(v, "$.quoteResponse.result", "array<variant>")
    items_ok = F.forall(
        items,
        lambda x: J.is_string(J.field(x, "$.symbol")) & J.is_number(J.field(x, "$.regularMarketPrice")),
    )
    results = F.transform(
        items,
        lambda x: F.struct(
            F.variant_get(x, "$.symbol", "string").alias("symbol"),
            F.variant_get(x, "$.regularMarketPrice", "double").alias("price"),
        ),
    )
    return F.coalesce(items_ok, F.lit(False)), results


def decode_quotes(payloads: DataFrame) -> DataFrame:
    """Flat quotes: all seven fields must be JSON numbers; the price is ``c``."""
    p = _parsed(payloads)
    v = F.col("_v")
    p = p.withColumn("_ok", F.coalesce(v.isNotNull() & _all_numbers(v, QUOTE_FIELDS), F.lit(False)))
    values = [F.when(F.col("_ok"), F.variant_get(v, f"$.{f}", "double")).alias(f) for f in QUOTE_FIELDS]
    keep = [c for c in payloads.columns if c != "body"]
    return p.select(*keep, *values, _error(F.col("_no_body"), F.col("_ok")).alias("error"))


def decode_candles(payloads: DataFrame) -> DataFrame:
    """Candle arrays ``t o h l c v`` and status ``s``; only ``s == "ok"`` is valid.

    A body decodes when ``s`` is a string and every array holds only JSON
    numbers (``t`` whole numbers); arrays may differ in length.
    """
    p = _parsed(payloads)
    v = F.col("_v")
    p = p.withColumn("_dec", _candles_decode(v)).withColumn("_ok", _candles_valid(F.col("_dec"), v))
    arrays = [
        F.when(F.col("_ok"), F.variant_get(v, f"$.{a}", "array<bigint>" if a == "t" else "array<double>")).alias(a)
        for a in CANDLE_ARRAYS
    ]
    error = _error(F.col("_no_body"), F.col("_dec"), F.when(~F.col("_ok"), F.lit("no_data")))
    keep = [c for c in payloads.columns if c != "body"]
    return p.select(*keep, *arrays, error.alias("error"))


def decode_intraday(payloads: DataFrame) -> DataFrame:
    """The one-minute series as a map from time text to five strings.

    A present series must be an object of objects whose five fields are JSON
    strings, else the body is malformed; an empty series is ``no_data``.
    Without a series, a string ``Information`` is a ``provider_message`` kept in
    ``message``, and anything else is ``no_data``.
    """
    p = _parsed(payloads).withColumn("_ts", _time_series(F.col("_v")))
    parts = _intraday_parts(F.col("_v"), F.col("_ts"))
    p = p.select(*[c for c in p.columns if c not in ("_v", "_ts")], *[col.alias(name) for name, col in parts.items()])
    p = p.withColumn("error", _intraday_error(F.col("_no_body")))
    keep = [c for c in payloads.columns if c != "body"]
    return p.select(
        *keep,
        F.when(F.col("error").isNull(), F.col("_series")).alias("series"),
        F.when(F.col("error") == "provider_message", F.col("_info")).alias("message"),
        "error",
    )


def decode_quote_lists(payloads: DataFrame) -> DataFrame:
    """``quoteResponse.result[]`` as (symbol, price) pairs in order; the payload's error text is ignored."""
    p = _parsed(payloads)
    ok, results = _quote_list_parts(F.col("_v"))
    p = p.withColumn("_ok", ok)
    p = p.withColumn("results", F.when(F.col("_ok"), results))
    error = _error(F.col("_no_body"), F.col("_ok"), F.when(F.size("results") == 0, F.lit("no_data")))
    keep = [c for c in payloads.columns if c != "body"]
    return p.select(*keep, "results", error.alias("error"))


def first_quote_price(decoded_lists: DataFrame) -> DataFrame:
    """Symbol and price of the first listed result, whatever its symbol."""
    first = F.get(F.col("results"), 0)
    return decoded_lists.select(
        *[c for c in decoded_lists.columns if c not in ("results", "error")],
        first["symbol"].alias("quoted_symbol"),
        first["price"].alias("price"),
        "error",
    )


def latest_intraday_close(decoded_intraday: DataFrame) -> DataFrame:
    """The greatest time key of each series (string order) and its close as a number.

    A close that is not a decimal number makes the row ``malformed``.
    """
    latest = F.array_max(F.map_keys("series"))
    d = decoded_intraday.withColumn("latest_time", latest)
    close_text = F.element_at(F.col("series"), F.col("latest_time"))["close"]
    d = d.withColumn("price", F.when(F.col("error").isNull(), parse_decimal(close_text)))
    error = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("price").isNull(), F.lit("malformed"))
    return d.select(
        *[c for c in decoded_intraday.columns if c not in ("series", "message", "error")],
        "latest_time", "price", error.alias("error"),
    )


def intraday_entries(decoded_intraday: DataFrame) -> DataFrame:
    """One row per minute entry of every decoded series, prices read as numbers."""
    # Failed decodes carry a null series.  It explodes to one row without a minute, dropped afterwards: a filter before
    # the explosion, which a plain explode implies, would run the whole decoding a second time.
    keep = [c for c in decoded_intraday.columns if c not in ("series", "message", "error")]
    rows = decoded_intraday.select(*keep, F.explode_outer("series").alias("minute", "_e")).where("minute is not null")
    return rows.select(
        *keep, "minute",
        *[parse_decimal(F.col(f"_e.{f}")).alias(f) for f in ["open", "high", "low", "close"]],
        parse_whole(F.col("_e.volume")).alias("volume"),
    )


def in_calendar(epoch_col: str) -> Column:
    """Whether epoch seconds lie in the years 1 to 9999, the range of timestamps."""
    return F.col(epoch_col).between(-62_135_596_800, 253_402_300_799)


def explode_candles(decoded_candles: DataFrame) -> DataFrame:
    """One row per candle of every valid response, pairing ``t`` and ``c`` by position.

    Pairing stops at the shorter of ``t`` and ``c``; open, high, low and
    volume are null where their array is shorter.  A time beyond the year 9999,
    such as one in microseconds, keeps its row with a null ``candle_time``.
    """
    # Failed or no-data responses carry null arrays, which explode to no rows.
    keep = [c for c in decoded_candles.columns if c not in CANDLE_ARRAYS + ["error"]]
    n = F.least(F.size("t"), F.size("c"))
    zipped = F.slice(F.arrays_zip("t", "o", "h", "l", "c", "v"), 1, n)
    rows = decoded_candles.select(*keep, F.posexplode(zipped).alias("_p", "_z"))
    return rows.select(
        *keep,
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("_z.t").alias("epoch"),
        F.when(in_calendar("_z.t"), F.timestamp_seconds(F.col("_z.t"))).alias("candle_time"),
        F.col("_z.o").alias("open"),
        F.col("_z.h").alias("high"),
        F.col("_z.l").alias("low"),
        F.col("_z.c").alias("close"),
        F.col("_z.v").alias("volume"),
    )


def decode_feed_payloads(payloads: DataFrame) -> DataFrame:
    """One price record per request: ``request_id, endpoint, symbol, requested_at, received_at, price, error``.

    ``decode_feed_rows`` followed by the removal of redelivered copies.
    """
    return dedupe_payloads(decode_feed_rows(payloads))


def decode_feed_rows(payloads: DataFrame) -> DataFrame:
    """One price record per stored row (copies included), as ``decode_feed_payloads`` defines it.

    Each endpoint uses its own decoder (quote ``c``; the close of the latest
    candle; the latest intraday close; the first quote-list price); an
    unknown endpoint is ``malformed``.  The table is scanned once: every row
    is parsed once and only its own endpoint's checks run.  Redelivered copies
    are removed after decoding, on the small decoded rows, so bodies are never
    shuffled.  Checks come in a step of their own before the values: a check
    repeated inside several conditions would run once for each of them.
    """
    p = _parsed(payloads.select(*PASS_THROUGH, "body"))
    v, ep = F.col("_v"), F.col("endpoint")
    nb = F.col("_no_body")

    l_ok, l_results = _quote_list_parts(v)
    p = p.withColumn("_ts", F.when(ep == "intraday", _time_series(v)))
    checked = p.select(
        *PASS_THROUGH, "_no_body", "_v",
        F.when(ep == "quote", F.coalesce(v.isNotNull() & _all_numbers(v, QUOTE_FIELDS), F.lit(False))).alias("_q_ok"),
        F.when(ep == "candles", _candles_decode(v)).alias("_c_dec"),
        *[F.when(ep == "intraday", col).alias(name) for name, col in _intraday_parts(v, F.col("_ts")).items()],
        F.when(ep == "quote_list", l_ok).alias("_l_ok"),
    )
    c_ok = _candles_valid(F.col("_c_dec"), v)
    parts = checked.select(
        *[c for c in checked.columns if c != "_v"],
        F.when(F.col("_q_ok"), F.variant_get(v, "$.c", "double")).alias("_q_price"),
        F.when(c_ok, F.variant_get(v, "$.t", "array<bigint>")).alias("t"),
        F.when(c_ok, F.variant_get(v, "$.c", "array<double>")).alias("c"),
        F.when(F.col("_l_ok"), l_results).alias("results"),
    )
    n = F.least(F.size("t"), F.size("c"))
    candle_price = F.when(n > 0, F.array_max(F.slice(F.arrays_zip("t", "c"), 1, n))["c"])
    intraday_error = _intraday_error(nb)
    intraday_price = F.when(
        intraday_error.isNull(),
        parse_decimal(F.element_at(F.col("_series"), F.array_max(F.map_keys("_series")))["close"]),
    )
    first = F.get(F.col("results"), 0)
    price = (
        F.when(ep == "quote", F.col("_q_price"))
        .when(ep == "candles", candle_price)
        .when(ep == "intraday", intraday_price)
        .when(ep == "quote_list", first["price"])
    )
    decoded = parts.select(*PASS_THROUGH, "_no_body", price.alias("price"), intraday_error.alias("_i_err"),
                           F.size("results").alias("_l_n"), F.col("_c_dec"), F.col("_q_ok"), F.col("_l_ok"))
    known = ep.isin("quote", "candles", "intraday", "quote_list")
    error = (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("malformed"))
        .when(F.col("price").isNotNull(), F.lit(None))
        .when(nb, F.lit("request_failed"))
        .when(ep == "quote", F.lit("malformed"))
        .when(ep == "candles", F.when(F.col("_c_dec"), F.lit("no_data")).otherwise(F.lit("malformed")))
        .when(ep == "intraday", F.coalesce(F.col("_i_err"), F.lit("malformed")))
        .otherwise(F.when(F.col("_l_ok"), F.lit("no_data")).otherwise(F.lit("malformed")))
    )
    return decoded.select(*PASS_THROUGH, F.when(known, F.col("price")).alias("price"), error.alias("error"))
