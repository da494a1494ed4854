"""Reading the input tables and writing job outputs.

Tables live as Parquet under one folder, one ``<name>.parquet`` each.  Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
Writes always replace the target, so rerunning a job never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import table_location

# Column orders of the raw tables, as delivered.
DAILY_BARS_COLUMNS = ["date", "symbol", "adj_close", "close", "high", "low", "open", "volume"]
ORDER_KEY = ["portfolio_id", "seq"]
ORDER_VALUE_COLUMNS = [
    "action", "quantity", "asset_kind", "symbol", "option_type", "strike", "expiry",
    "order_type", "order_price", "time_in_force", "trigger_kind", "trigger_price", "status",
]
ORDER_COLUMNS = ORDER_KEY + ORDER_VALUE_COLUMNS

ORDER_SCHEMA = (
    "portfolio_id bigint, seq bigint, action string, quantity int, asset_kind string, symbol string, "
    "option_type string, strike double, expiry string, order_type string, order_price double, "
    "time_in_force string, trigger_kind string, trigger_price double, status string"
)
PAYLOAD_SCHEMA = (
    "request_id bigint, endpoint string, symbol string, requested_at timestamp, "
    "received_at timestamp, body string"
)
RAW_BARS_SCHEMA = (
    "date string, symbol string, adj_close double, close double, high double, low double, "
    "open double, volume bigint"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Returning the re-read table cuts the lineage: later stages start from the
    files, not from a recomputation of the whole plan, and a lost executor
    only costs the tasks reading the files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_job_table(df: DataFrame, job: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one output table of a job to its stable location (replacing the last run's) and return it."""
    return write_table(df, table_location(df.sparkSession, job, table), partition_by)
