"""Helpers shared by the text operators: written intermediate tables and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.chunks import portions
from marketframe.session import output_path
from marketframe.sources.tables import write_table


def settle(df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and Spark knows the table's size
    when it plans a join.
    """
    return write_table(df, output_path(df.sparkSession, job, table))


def bounded(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices with about ``size`` bytes of the text ``column`` each, and one row at least.

    A batch is bounded by rows, so what a task makes of it would grow with the length of its texts.
    """
    for batch in batches:
        first = 0
        for part in portions(batch[column], size):
            yield batch.slice(first, len(part))
            first += len(part)


def map_rows(df: DataFrame, columns: list, make: Callable[[pa.RecordBatch], dict], schema: str, sized_by: str | None = None) -> DataFrame:
    """Apply ``make`` to Arrow batches of the given columns, ``bounded`` by the text column ``sized_by``; it returns the new columns by name."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, sized_by) if sized_by else batches:
            made = make(batch)
            yield pa.RecordBatch.from_arrays([pa.array(made[n]) if not isinstance(made[n], pa.Array) else made[n] for n in names], names=names)

    return df.select(*columns).mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small_or_shuffled(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a table of a few narrow columns, marked for broadcast if it has at most ``rows`` rows; else it joins by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
