"""Tables that grow by one Parquet partition of changes per micro-batch.

A batch writes only its own rows, whatever the table's history, and a batch that is replayed after a failure replaces
its partition: no change is lost or counted twice.  Readers derive the current table from all changes by a grouped query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_changes(changes: DataFrame, table_root: str, checkpoint_dir: str, trigger: dict, prepare=None) -> StreamingQuery:
    """Write every micro-batch of the stream ``changes``, or what ``prepare`` makes of it, below ``table_root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (prepare(batch) if prepare else batch).write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    return changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def read_changes(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The changes of all batches so far."""
    return spark.read.schema(schema).parquet(table_root).drop("batch")
