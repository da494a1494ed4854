"""Raw daily bars: projections, counts, cleaning, quality report and upserts.

Raw bars arrive as CSV-shaped rows (``date`` as text, every column nullable,
repeats, corrections and bad cells).  ``clean_bars`` turns them into the
canonical table keyed by ``(symbol, date)``; everything downstream (features,
fits, forecasts) starts from it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.text import parse_iso_date
from marketframe.sources.tables import DAILY_BARS_COLUMNS

KEY = ["symbol", "date"]
PRICE_COLUMNS = ["adj_close", "close", "high", "low", "open"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
CLEAN_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def _missing(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if c != "volume" else col.isNull()


def fill_missing(bars: DataFrame, value: float = 0.0, columns: list[str] | None = None) -> DataFrame:
    """Replace null and NaN in the price columns, and null volume, with ``value``.

    Volume keeps its whole-number type; text columns are left alone.
    """
    columns = columns if columns is not None else [c for c in VALUE_COLUMNS if c in bars.columns]
    replaced = {}
    for c in columns:
        if c == "volume" and dict(bars.dtypes)[c] in ("bigint", "int"):
            replaced[c] = F.coalesce(F.col(c), F.lit(value).cast(dict(bars.dtypes)[c]))
        else:
            replaced[c] = F.when(_missing(c), F.lit(float(value))).otherwise(F.col(c))
    return bars.withColumns(replaced)


def cast_volume(bars: DataFrame) -> DataFrame:
    """Widen volume to double, as the regression features need."""
    return bars.withColumn("volume", F.col("volume").cast("double"))


def filter_symbols(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Rows whose symbol equals one of the upper-cased arguments exactly."""
    wanted = sorted({s.upper() for s in symbols})
    return bars.where(F.col("symbol").isin(wanted))


def count_rows(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per group (``symbol`` by default); an empty ``by`` gives one global row."""
    by = ["symbol"] if by is None else by
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """The distinct symbol values, exactly as written."""
    return bars.select("symbol").distinct()


def classify_raw_bars(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw rows, with the columns to ``keep``, plus the parsed ``_date`` and a ``reason`` for rows that cannot be keyed."""
    parsed = parse_iso_date(F.col("date"))
    reason = (
        F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("null_symbol"))
        .when(parsed.isNull(), F.lit("bad_date"))
    )
    return raw.select(*DAILY_BARS_COLUMNS, *keep, parsed.alias("_date"), reason.alias("reason"))


def _resolved_keys(valid: DataFrame) -> DataFrame:
    """One row per (symbol, date): ``_same`` when all its rows carry the same values, and those values.

    Rows agree when, column by column, the smallest and greatest value are
    equal (NaN equals NaN in Spark) and the column is null in all rows or in
    none.  These are plain min/max/count aggregates, so the step stays on the
    hash-aggregation path and combines map-side: a key repeated a million
    times costs one partial row per task.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in VALUE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    keyed = valid.groupBy("symbol", "_date").agg(*aggs)
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) & (
            (F.col(f"_n_{c}") == 0) | (F.col(f"_n_{c}") == F.col("_rows"))
        )
    return keyed.select("symbol", "_date", same.alias("_same"), *[F.col(f"_min_{c}").alias(c) for c in VALUE_COLUMNS])


def clean_bars(raw: DataFrame) -> DataFrame:
    """The canonical bars: one row per (symbol, date) that is keyed and free of conflicts.

    Symbols are kept exactly as written; numeric values are copied unchanged,
    null and NaN included.
    """
    valid = classify_raw_bars(raw).where(F.col("reason").isNull())
    resolved = _resolved_keys(valid).where(F.col("_same"))
    return resolved.select(
        "symbol",
        F.col("_date").alias("date"),
        *["open", "high", "low", "close", "adj_close", "volume"],
    )


def counted_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once, with its number of ``copies``."""
    return raw.groupBy(*DAILY_BARS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quarantined_bars(counted: DataFrame) -> DataFrame:
    """Rows of ``counted_rows`` that cleaning rejects, with their reason and copy count.

    Reasons, first applicable: ``null_symbol``, ``bad_date``, ``conflict``.
    """
    classified = classify_raw_bars(counted, "copies")
    invalid = classified.where(F.col("reason").isNotNull())
    valid = classified.where(F.col("reason").isNull())
    conflict_keys = _resolved_keys(valid).where(~F.col("_same")).select("symbol", "_date")
    conflicts = valid.join(conflict_keys, ["symbol", "_date"], "left_semi").withColumn("reason", F.lit("conflict"))
    return invalid.unionByName(conflicts).select(*DAILY_BARS_COLUMNS, "reason", "copies")


def clean_filled(raw: DataFrame) -> DataFrame:
    """Clean bars with null/NaN prices and null volume set to 0.0 and volume as double."""
    return cast_volume(fill_missing(clean_bars(raw), 0.0, ["open", "high", "low", "close", "volume"]))


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest date, all columns kept (nulls too).

    One ``max_by(column, date)`` per column: dates are unique per symbol, so
    all values come from the same bar, and each buffer is fixed-width, so the
    aggregation stays hash-based and combines map-side without a sort.
    """
    others = [c for c in bars.columns if c != "symbol"]
    return bars.groupBy("symbol").agg(*[F.max_by(c, "date").alias(c) for c in others])


def bars_quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol as written: rows, repeats, conflicting dates, bad dates, missing cells, high < low.

    Three aggregations, each on the output of the previous one, so repeated
    rows collapse map-side before any shuffle.
    """
    per_row = raw.groupBy(*DAILY_BARS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    missing = sum((F.when(_missing(c), 1).otherwise(0) for c in VALUE_COLUMNS), F.lit(0))
    both = F.col("high").isNotNull() & F.col("low").isNotNull() & ~F.isnan("high") & ~F.isnan("low")
    per_row = per_row.select(
        "symbol",
        "date",
        "_copies",
        (F.when(parse_iso_date(F.col("date")).isNull(), 1).otherwise(0) * F.col("_copies")).alias("_bad"),
        (missing * F.col("_copies")).alias("_missing"),
        (F.when(both & (F.col("high") < F.col("low")), 1).otherwise(0) * F.col("_copies")).alias("_hbl"),
    )
    per_date = per_row.groupBy("symbol", "date").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_bad").alias("_bad"),
        F.sum("_missing").alias("_missing"),
        F.sum("_hbl").alias("_hbl"),
    )
    return per_date.groupBy("symbol").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeats"),
        F.count_if(F.col("_distinct") >= 2).cast("bigint").alias("conflicts"),
        F.sum("_bad").cast("bigint").alias("bad_dates"),
        F.sum("_missing").cast("bigint").alias("missing_values"),
        F.sum("_hbl").cast("bigint").alias("high_below_low"),
    )


def backfill_bars(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Clean bars completed from candle bars: whole days that are missing, and single null or NaN values.

    A stored number is never replaced, 0 included.  ``source`` says where a row comes from: ``bars`` unchanged,
    ``filled`` in part from candles, or ``candles`` alone.
    """
    shared = ["open", "high", "low", "close", "volume"]
    stored = bars.select(*KEY, F.lit(True).alias("stored"), *[_number(c).alias(c) for c in [*shared, "adj_close"]])
    other = candles.select(*KEY, *[F.col(c).cast("double").alias(f"candle_{c}") for c in shared])
    filled = reduce(or_, [F.col(c).isNull() & F.col(f"candle_{c}").isNotNull() for c in shared])
    source = F.when(F.col("stored").isNull(), "candles").when(filled, "filled").otherwise("bars")
    values = {c: F.coalesce(c, f"candle_{c}") for c in shared[:4]} | {"adj_close": F.col("adj_close"), "volume": F.coalesce("volume", "candle_volume")}
    return stored.join(other, KEY, "full").select(*KEY, *[v.alias(c) for c, v in values.items()], source.alias("source"))


def _number(c: str) -> Column:
    """A column as double, with null for NaN."""
    value = F.col(c).cast("double")
    return F.when(~F.isnan(value), value)
