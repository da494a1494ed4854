"""Position of each row within its group, without sending a group to one task.

``row_number()`` over ``partitionBy(group)`` moves every row of a group to a
single task; a portfolio holding a third of all orders would then be ranked
by one core.  Instead each group is cut into ranges of the order column.  Rows
are numbered within their range, and the counts of the earlier ranges, a small
table, are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 10_000


def position_within(df: DataFrame, group: str, order: str, output: str = "position", span: int = SPAN) -> DataFrame:
    """Add ``output``: the 1-based rank of ``order`` within ``group``.

    ``order`` holds whole numbers, unique per group, so a range of ``span`` numbers has at most that many rows.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / span))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_count"))
    offsets = counts.select(group, "_range", F.sum("_count").over(earlier).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order))
    numbered = ranged.withColumn("_place", place).join(offsets, [group, "_range"], "left")
    return numbered.select(*df.columns, (F.col("_place") + F.coalesce("_offset", F.lit(0))).alias(output))
