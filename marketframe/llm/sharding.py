"""Deal documents into equally long shards by label propagation, keeping linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.work import settle

WINDOW_ROWS = 50_000


def _running(rows: DataFrame, within: list[str], bucket: Column, order: list, amount: Column, job: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same ``within`` group.

    Rows are summed by ``bucket`` first, so that a window only ever spans one bucket
    and a group may hold any number of rows.  ``rows`` must be a written table.
    """
    dealt = rows.withColumn("bucket", bucket).withColumn("amount", amount)
    earlier = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = settle(dealt.groupBy(*within, "bucket").agg(F.sum("amount").alias("total")), job, "bucket_sums")
    starts = sums.select(*within, "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
        .join(starts, [*within, "bucket"]).withColumn("before", F.col("start") + F.col("inside")).drop("bucket", "amount", "start", "inside")
    )


def _free_spans(room: list[int]) -> Column:
    """The free places of all shards in one line, the emptiest shard first, as ``(end, shard)``."""
    order = sorted(range(len(room)), key=lambda s: (-room[s], s))
    ends = accumulate(room[s] for s in order)
    return F.array(*[F.struct(F.lit(end).cast("long").alias("end"), F.lit(s).alias("shard")) for end, s in zip(ends, order)])


def _settle_labels(groups: DataFrame, quotas: list[int], buckets: int, job: str) -> tuple[DataFrame, list[int]]:
    """``(link, part, shard)`` of all ``groups(link, part, copies)`` that find room in a shard, and the room left.

    A group starts with the shard that the hash of its link names.  Groups beyond a shard's quota, the smaller ones first,
    move on together to shards with room, until each has a shard or is larger than any room left.
    """
    spread = max(1, buckets // 32)
    # Larger groups come first, by their power of two.
    bucket = (64 - F.floor(F.log2("copies"))) * spread + F.pmod(F.xxhash64("link", "part"), F.lit(spread))
    order, copies = [F.desc("copies"), "link", "part"], F.col("copies")
    start = settle(groups.withColumn("shard", F.pmod(F.xxhash64("link"), F.lit(len(quotas))).cast("int")), job, "start")
    quota = F.array(*[F.lit(q).cast("long") for q in quotas])[F.col("shard")]
    tried = settle(_running(start, ["shard"], bucket, order, copies, job).withColumn("fits", F.col("before") + copies <= quota), job, "tried")
    placed, room = [], list(quotas)
    while True:
        found = tried.where("fits").select("link", "part", "shard", "copies")
        placed.append(found.drop("copies"))
        for r in found.groupBy("shard").agg(F.sum("copies").alias("rows")).collect():
            room[r["shard"]] -= r["rows"]
        moving = tried.where(~F.col("fits") & (copies <= max(room))).select("link", "part", "copies")
        if moving.isEmpty():
            break
        # The first group in line always fits the emptiest shard, so every round settles some.
        line = _running(settle(moving, job, "moving"), [], bucket, order, copies, job)
        first = F.filter(_free_spans(room), lambda s: s["end"] > F.col("before"))[0]
        line = line.withColumn("span", first).withColumn("fits", F.coalesce(F.col("before") + copies <= F.col("span.end"), F.lit(False)))
        tried = settle(line.withColumn("shard", F.col("span.shard")).drop("span"), job, "tried")
    labels = placed[0]
    for more in placed[1:]:
        labels = labels.unionByName(more)
    return settle(labels, job, "labels"), room


def balanced_shards(rows: DataFrame, link_col: str, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``: linked rows together where possible, row counts at most one apart.

    Rows with the same ``link_col`` are linked.  They start in one shard and move together while shards are
    over their quota; as the rows of one link are interchangeable, a round joins and moves counts, not rows.  Links
    with more rows than a shard are dealt into parts of a quarter of a shard.  Unlinked rows, and groups larger than
    any room left, then fill the free places, so the counts come out exact.

    A null link links with nothing.  Repeated rows and null ids each take a slot of their own; an empty
    table gives an empty result.  ``slot`` counts from 0 without gaps in every shard.  ``rows`` must be
    deterministic; its other columns are kept, whatever their names, but for ``shard`` and ``slot``, which are replaced.
    """
    job = "balanced_shards"
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    narrow = rows.select(F.col(link_col).alias("link"), F.col(id_col).alias("id"), F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(kept)]).alias("kept"))
    narrow = settle(narrow, job, "rows")
    total = narrow.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = max(64, total // WINDOW_ROWS)

    sizes = narrow.where("link is not null").groupBy("link").agg(F.count("*").alias("copies")).where("copies > 1")
    parts = F.when(F.col("copies") > quotas[-1], F.ceil(F.col("copies") / max(1, quotas[-1] // 4))).otherwise(1).cast("int")
    sizes = settle(sizes.select("link", parts.alias("parts")), job, "links")
    linked = narrow.join(sizes, "link", "left").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    linked = settle(linked, job, "linked")
    groups = linked.where("part is not null").groupBy("link", "part").agg(F.count("*").alias("copies"))
    labels, room = _settle_labels(groups, quotas, buckets, job)

    labelled = settle(linked.join(labels, ["link", "part"], "left"), job, "labelled")
    free = labelled.where("shard is null").drop("shard")
    # What is left of a link stands together, so that it is cut as seldom as possible.
    near = F.when(F.col("part").isNotNull(), F.xxhash64("link", "part")).otherwise(F.xxhash64("id"))
    free = settle(free.withColumn("near", near), job, "free")
    line = _running(free, [], F.pmod("near", F.lit(buckets)), ["near", "link", "id"], F.lit(1).cast("long"), job)
    filled = line.withColumn("shard", F.filter(_free_spans(room), lambda s: s["end"] > F.col("before"))[0]["shard"])
    columns = ["id", "kept", "shard"]
    dealt = settle(labelled.where("shard is not null").select(*columns).unionByName(filled.select(*columns)), job, "dealt")
    slots = _running(dealt, ["shard"], F.pmod(F.xxhash64("id"), F.lit(buckets)), ["id"], F.lit(1).cast("long"), job)
    return slots.select(*[F.col("kept")[f"c{k}"].alias(c) for k, c in enumerate(kept)], "shard", F.col("before").alias("slot"))
