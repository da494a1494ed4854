"""Near-copies of embedding vectors by p-stable hashing and exact cosine checks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.blocks import bucket_blocks
from marketframe.llm.components import connected_components, local_labels
from marketframe.llm.work import settle

TABLES = 24
PROJECTIONS = 12
WIDTH = 1.6
SEED = 7


def unit_vector(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, zero or not wholly finite."""
    if vector is None or not len(vector):
        return None
    x = np.asarray(vector, np.float64)
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    x = x / largest
    return x / np.sqrt(x @ x)


def bucket_codes(units: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One 64-bit bucket code per vector and table: quantised Gaussian projections, hashed together."""
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((units.shape[1], tables * projections))
    shifts = rng.uniform(0, width, tables * projections)
    mixers = rng.integers(1, 2**62, projections) * 2 + 1
    cells = np.floor((units @ directions + shifts) / width).astype(np.int64).reshape(len(units), tables, projections)
    return (cells * mixers).sum(axis=2)


def _hashed(id_col: str, tables: int, projections: int, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit_vector(None if v is None else np.array(v, np.float64)) for v in batch["vector"].to_pylist()]
            units = [u if label is not None else None for u, label in zip(units, batch["group"].to_pylist())]
            codes: list = [None] * len(units)
            for size in {len(u) for u in units if u is not None}:
                rows = [k for k, u in enumerate(units) if u is not None and len(u) == size]
                for k, code in zip(rows, bucket_codes(np.array([units[k] for k in rows]), tables, projections, width)):
                    codes[k] = code
            digests = [None if u is None else hashlib.blake2b((u + 0.0).tobytes(), digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], batch["group"], pa.array(digests, pa.binary()), pa.array(codes, pa.list_(pa.int64())), pa.array(units, pa.list_(pa.float64()))],
                names=[id_col, "group", "digest", "codes", "unit"],
            )

    return run


def _close_pairs(cosine: float):
    """Count each pair in the first table where it meets, and return a spanning forest of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]]
            for table, left, right, members in zip(*(batch[c] for c in ("table_no", "left_chunk", "right_chunk", "members"))):
                rows = members.values
                ids, copies, chunk = (rows.field(f).to_numpy() for f in ("class_id", "copies", "chunk"))
                codes, units = (rows.field(f).flatten().to_numpy().reshape(len(ids), -1) for f in ("codes", "unit"))
                i, j = np.flatnonzero(chunk == left.as_py()), np.flatnonzero(chunk == right.as_py())
                close = units[i] @ units[j].T >= cosine
                if left == right:
                    np.fill_diagonal(close, False)
                a, b = np.nonzero(close)
                for earlier in range(table.as_py()):
                    apart = codes[i[a], earlier] != codes[j[b], earlier]
                    a, b = a[apart], b[apart]
                a, b = i[a], j[b]
                links = np.bincount(a, copies[b], len(ids))
                if left != right:
                    links += np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(links)
                for into, x in zip(out, (ids[linked], links[linked].astype(np.int64), ids[local_labels(a, b, len(ids))[linked]])):
                    into.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["class_id", "links", "root"])

    return run


def embedding_near_copies(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, block: int = 512,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector, linked to those of its label with a cosine of ``cosine`` or more.

    Vectors at length 1 are projected on Gaussian directions whose quantised values form one
    bucket per table; vectors that meet in any table are compared exactly in double precision.
    With the defaults two vectors at cosine 0.98 meet with a chance of over 0.999, closer ones
    more surely, and unrelated ones in about one of 2,000 cases.  Equal vectors are one class
    with a count.  Buckets are compared in blocks that return counts and a spanning forest, so
    a cluster never comes out as all its pairs.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows without a
    label, link with nothing.  Ids must be whole numbers; a repeated row, or one with a null id, counts as another
    vector, and only a component without any id has none.  An empty table gives an empty result; other columns are ignored.
    """
    job = "embedding_near_copies"
    id_type, label_type = (vectors.select(c).dtypes[0][1] for c in (id_col, label_col))
    source = vectors.select(id_col, F.col(label_col).alias("group"), F.col(vector_col).alias("vector"))
    schema = f"{id_col} {id_type}, group {label_type}, digest binary, codes array<bigint>, unit array<double>"
    hashed = source.mapInArrow(_hashed(id_col, tables, projections, width), schema)
    # The written number tells rows apart, whatever their ids.
    hashed = settle(hashed.withColumn("row", F.monotonically_increasing_id()), job, "hashed")
    usable = hashed.where("digest is not null")
    classes = settle(
        usable.groupBy("group", "digest").agg(F.min("row").alias("class_id"), F.min(id_col).cast("long").alias("first_id"), F.count("*").alias("copies")), job, "classes"
    )
    firsts = usable.withColumnRenamed("row", "class_id").join(classes, ["class_id", "group", "digest"])
    firsts = settle(firsts.select("class_id", "group", "copies", "codes", "unit"), job, "firsts")
    buckets = firsts.select("class_id", "group", F.posexplode("codes").alias("table_no", "code"))
    blocks = bucket_blocks(buckets, ["table_no", "group", "code"], "class_id", firsts.drop("group"), job, block)
    found = settle(blocks.mapInArrow(_close_pairs(cosine), "class_id bigint, links bigint, root bigint"), job, "found")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")).distinct(), job)
    counted = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    resolved = (
        classes.join(counted, "class_id", "left").join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("group", "digest", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component"))
    )
    lowest = resolved.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = settle(resolved.join(lowest, "component").select("group", "digest", "n_links", "component_id"), job, "components")
    return (
        hashed.select(id_col, "group", "digest").join(resolved, ["group", "digest"], "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", F.col(id_col).cast("long")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
    )
