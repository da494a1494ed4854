"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads new files of a landing folder as a stream, keeps its
progress in ``checkpoint_dir`` and can be stopped and restarted at any point:

* append-only results (decoded records, emitted prices) go to a Parquet file
  sink, which commits each micro-batch exactly once;
* maintained tables (latest prices, hourly counts, portfolios, clean bars,
  alerts) are kept as the changes of each micro-batch
  (``marketframe.streaming.changes``); the functions at the end derive the
  current table from them.

By default a job processes everything available and stops
(``availableNow``); pass ``trigger={"processingTime": "1 minute"}`` to keep it
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators import alerts as A
from marketframe.operators import bars as B
from marketframe.operators import feed_stats as S
from marketframe.operators import feeds as D
from marketframe.operators import portfolio as P
from marketframe.sources.tables import (
    ORDER_SCHEMA,
    PAYLOAD_SCHEMA,
    RAW_BARS_SCHEMA,
)
from marketframe.streaming.changes import read_changes, start_changes

AVAILABLE_NOW = {"availableNow": True}
ORDER_LOG_SCHEMA = (
    "portfolio_id bigint, seq bigint, op string, " + ORDER_SCHEMA.split(", ", 2)[2] + ", logged_at timestamp"
)
PRICED_RESPONSE_SCHEMA = "symbol string, price double, received_at timestamp, request_id bigint, endpoint string"
ALERT_SCHEMA = (
    "portfolio_id bigint, seq bigint, symbol string, trigger_kind string, trigger_price double, "
    "price double, received_at timestamp, request_id bigint"
)
ERROR_COUNT_SCHEMA = "hour timestamp, endpoint string, outcome string, request_id bigint"


def read_landing(spark: SparkSession, landing_dir: str, schema: str, max_files: int | None = None,
                 file_format: str = "parquet") -> DataFrame:
    """New files of ``landing_dir`` as a stream with a fixed schema (Parquet, or CSV with a header line)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_format == "csv":
        return (
            reader.option("header", True).option("enforceSchema", True).option("mode", "PERMISSIVE")
            .option("nanValue", "NaN").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(landing_dir)
        )
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_decode_payloads(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                           trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode responses as they land; each request is written once, copies in later batches included.

    Copies are dropped by streaming de-duplication on ``request_id``, whose state lives in the checkpointed state
    store and keeps every request id, so copies are found however late they arrive.
    """
    rows = D.decode_feed_payloads(read_landing(spark, landing_dir, PAYLOAD_SCHEMA, max_files))
    decoded = rows.select("request_id", "endpoint", "symbol", "received_at", "price", "error")
    writer = decoded.writeStream.format("parquet").outputMode("append").option("path", output_dir)
    return _start(writer, checkpoint_dir, trigger)


def stream_prices(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, symbols: list[str],
                  trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Emit ``request_id, symbol, received_at, price`` for every valid quote of the chosen symbols.

    Stateless: every arriving row is judged alone (arguments upper-cased,
    the column compared exactly), so a redelivered copy is emitted again.
    """
    stream = read_landing(spark, landing_dir, PAYLOAD_SCHEMA, max_files)
    wanted = sorted({s.upper() for s in symbols})
    quotes = stream.where((F.col("endpoint") == "quote") & F.col("symbol").isin(wanted))
    prices = D.decode_quotes(quotes).where(F.col("error").isNull()).select(
        "request_id", "symbol", "received_at", F.col("c").alias("price")
    )
    writer = prices.writeStream.format("parquet").outputMode("append").option("path", output_dir)
    return _start(writer, checkpoint_dir, trigger)


def stream_latest_price(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep the latest valid price per symbol (``latest_prices``); each batch writes its own latest ones."""
    rows = D.decode_feed_rows(read_landing(spark, landing_dir, PAYLOAD_SCHEMA, max_files))
    return start_changes(rows, table_root, checkpoint_dir, trigger or AVAILABLE_NOW, S.latest_responses)


def stream_quotes_after_orders(spark: SparkSession, orders_dir: str, payloads_dir: str, output_dir: str, checkpoint_dir: str,
                               within_seconds: int = 3600, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Emit every valid quote of an ordered stock that is received up to ``within_seconds`` after the order was logged.

    Either side may arrive first and however late, so the join keeps both sides' narrow rows in its state.  Rows meet within
    stretches of time, so a symbol with many quotes is spread over tasks.  Copies on either side add nothing.
    """
    log = read_landing(spark, orders_dir, ORDER_LOG_SCHEMA, max_files).where("op = 'add' and asset_kind = 'Stock'")
    placed = log.select("portfolio_id", "seq", "symbol", "logged_at").dropDuplicates(["portfolio_id", "seq"])
    stretch = lambda moment: F.floor(F.unix_seconds(moment) / within_seconds)
    placed = placed.withColumn("stretch", F.explode(F.array(stretch("logged_at"), stretch("logged_at") + 1)))
    stream = read_landing(spark, payloads_dir, PAYLOAD_SCHEMA, max_files).where("endpoint = 'quote'")
    quotes = D.decode_quotes(stream).where("error is null").select("request_id", "symbol", "received_at", F.col("c").alias("price"))
    quotes = quotes.dropDuplicates(["request_id"]).withColumn("stretch", stretch("received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("logged_at")
    matches = placed.join(quotes, ["symbol", "stretch"]).withColumn("delay", delay).where((F.col("delay") > 0) & (F.col("delay") <= within_seconds * 1_000_000))
    found = matches.select("portfolio_id", "seq", "request_id", "symbol", "logged_at", "received_at", "price", (F.col("delay") / 1e6).alias("delay_seconds"))
    return _start(found.writeStream.format("parquet").outputMode("append").option("path", output_dir), checkpoint_dir, trigger)


def latest_prices(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest price of every symbol; a late response never replaces a newer one."""
    return S.latest_price_per_symbol(read_changes(spark, table_root, PRICED_RESPONSE_SCHEMA))


def stream_trigger_alerts(spark: SparkSession, landing_dir: str, orders: DataFrame, table_root: str, checkpoint_dir: str,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep one alert per pending stock order whose price trigger a quote has met (``triggered_alerts``)."""
    stream = read_landing(spark, landing_dir, PAYLOAD_SCHEMA, max_files).where("endpoint = 'quote'")
    quotes = D.decode_quotes(stream).where("error is null").select("symbol", "received_at", "request_id", F.col("c").alias("price"))
    watched = A.watched_orders(orders)
    return start_changes(quotes, table_root, checkpoint_dir, trigger or AVAILABLE_NOW, lambda batch: A.triggered(watched, batch))


def triggered_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """One alert per order with the earliest quote that meets its trigger, however late that quote arrived."""
    return A.earliest(read_changes(spark, table_root, ALERT_SCHEMA))


def stream_feed_error_counts(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                             trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Count requests per UTC hour of request, endpoint and outcome (``hourly_outcomes``).

    Every hour stays open, so a response counts however late it arrives.  Each batch keeps the hour and outcome of its
    requests on disk, where copies in any batch are told apart: no list of all requests has to stay in memory.
    """
    rows = D.decode_feed_rows(read_landing(spark, landing_dir, PAYLOAD_SCHEMA, max_files))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    requests = rows.select(hour.alias("hour"), "endpoint", S.outcome().alias("outcome"), "request_id")
    return start_changes(requests, table_root, checkpoint_dir, trigger or AVAILABLE_NOW)


def hourly_outcomes(spark: SparkSession, table_root: str) -> DataFrame:
    """Requests per hour, endpoint and outcome over all batches, each request counted once."""
    requests = read_changes(spark, table_root, ERROR_COUNT_SCHEMA).dropDuplicates(["request_id"])
    return requests.groupBy("hour", "endpoint", "outcome").agg(F.count("*").alias("requests"))


def stream_order_log(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                     trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Keep portfolios current from the order log (``current_orders``); entries may arrive late and twice."""
    log = read_landing(spark, landing_dir, ORDER_LOG_SCHEMA, max_files)
    return start_changes(log, table_root, checkpoint_dir, trigger or AVAILABLE_NOW, DataFrame.distinct)


def current_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The orders left by all log entries so far, applied by ``seq`` and not by arrival."""
    return P.replay_order_log(read_changes(spark, table_root, ORDER_LOG_SCHEMA))


def stream_ingest_bars(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                       trigger: dict | None = None, max_files: int | None = None,
                       file_format: str = "parquet") -> StreamingQuery:
    """Collect raw bar files as they land, for ``ingested_bars`` and ``quarantined_rows``.

    Files may be Parquet or bar CSV files (``file_format="csv"``: header line, columns bound by position).
    """
    raw = read_landing(spark, landing_dir, RAW_BARS_SCHEMA, max_files, file_format)
    return start_changes(raw, table_root, checkpoint_dir, trigger or AVAILABLE_NOW, DataFrame.distinct)


def ingested_bars(spark: SparkSession, table_root: str) -> DataFrame:
    """The clean bars of all files so far; a key with a conflicting row is absent, whichever of them came first."""
    return B.clean_bars(read_changes(spark, table_root, RAW_BARS_SCHEMA))


def quarantined_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The raw rows that ``ingested_bars`` leaves out, with the reason."""
    return B.quarantined_bars(B.counted_rows(read_changes(spark, table_root, RAW_BARS_SCHEMA).distinct()))
