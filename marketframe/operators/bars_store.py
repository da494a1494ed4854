"""A stored clean-bars table that accepts corrected batches by upsert.

The table is Parquet partitioned by month.  An upsert rewrites only the
months a batch touches: their stored rows lose every key the batch carries,
the batch rows are added, and those partitions are replaced with dynamic
partition overwrite.  Applying the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.bars import CLEAN_COLUMNS, KEY
from marketframe.session import output_path
from marketframe.sources.tables import write_table

# Stored layout: the clean bar columns plus the month partition column.
STORE_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, adj_close double, "
    "volume bigint, month string"
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def write_bars_table(bars: DataFrame, path: str) -> DataFrame:
    """Write clean bars as the stored table (replacing it) and return it."""
    _with_month(bars.select(*CLEAN_COLUMNS)).write.mode("overwrite").partitionBy("month").parquet(path)
    return read_bars_table(bars.sparkSession, path)


def read_bars_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars; an empty table (no data files yet) reads as empty, not as an error."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def upsert_bars(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored table at ``path``: batch rows replace stored rows of the same key.

    The batch is written once for its several uses.  The months touched are found with a semi join on the partition column,
    so only those partitions are read; the merged months go to a staging
    folder first (a table cannot be overwritten while it is read) and then
    replace exactly those partitions.
    """
    batch = write_table(_with_month(batch.select(*CLEAN_COLUMNS)), output_path(spark, "upsert_bars", "batch"))
    stored = spark.read.schema(STORE_SCHEMA).parquet(path)
    touched = batch.select("month").distinct()
    affected = stored.join(touched, "month", "left_semi")
    kept = affected.join(batch.select(*KEY), KEY, "left_anti")
    merged = kept.select(*CLEAN_COLUMNS, "month").unionByName(batch.select(*CLEAN_COLUMNS, "month"))
    staging = output_path(spark, "upsert_bars", "staging")
    merged.write.mode("overwrite").partitionBy("month").parquet(staging)
    (
        spark.read.schema(STORE_SCHEMA).parquet(staging).select(*CLEAN_COLUMNS, "month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(path)
    )
    return read_bars_table(spark, path)
