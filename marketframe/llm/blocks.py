"""Compare the members of hash buckets with each other in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.work import settle


def bucket_blocks(rows: DataFrame, keys: list[str], id_col: str, members: DataFrame, job: str, size: int) -> DataFrame:
    """Blocks ``(keys, left_chunk, right_chunk, members)`` that together hold every pair within a bucket once.

    ``rows(keys, id)`` has one row per bucket and member; ``members`` has one row per id with the columns that a
    comparison needs, and only members that share a bucket are joined with it.  A bucket of more than ``size`` members
    is dealt into chunks by a hash of the id, and each pair of chunks is a block
    of its own, so no task gathers a whole bucket however large it is.  Buckets
    with one member are left out.
    """
    sizes = settle(rows.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1"), job, "bucket_sizes")
    chunks = F.ceil(F.col("members") / size).cast("int")
    shared = (
        rows.select(*keys, id_col).join(sizes, keys)
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(id_col), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(*keys, id_col, "chunk", F.least("chunk", "other").alias("left_chunk"), F.greatest("chunk", "other").alias("right_chunk"))
    )
    if members.columns != [id_col]:
        shared = shared.join(members, id_col)
    return shared.groupBy(*keys, "left_chunk", "right_chunk").agg(F.collect_list(F.struct("chunk", *members.columns)).alias("members"))
