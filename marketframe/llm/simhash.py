"""Near-copies of texts by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.blocks import bucket_blocks
from marketframe.llm.components import connected_components, local_labels
from marketframe.llm.work import map_rows, settle, text_bytes

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes have it.

    Shingles are runs of ``shingle_words`` words, repeats included; A-Z count as a-z and
    ASCII white space parts words.  A shorter text is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def covering_masks(distance: int) -> list[int]:
    """Masks such that any two fingerprints within ``distance`` bits agree under at least one.

    Position i gets a non-zero vector f(i) of distance + 1 bits, and mask v keeps the
    positions where f(i) and v have odd overlap.  ``distance`` positions put as many
    linear conditions on v, one fewer than it has bits, so some non-zero v drops them all.
    """
    vectors = (1 << (distance + 1)) - 1
    masks = [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _close_pairs(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for left, right, members in zip(*(batch[c] for c in ("left_chunk", "right_chunk", "members"))):
                chunk, prints = (members.values.field(f).to_numpy() for f in ("chunk", "fingerprint"))
                rows, cols = np.flatnonzero(chunk == left.as_py()), np.flatnonzero(chunk == right.as_py())
                apart = (prints[rows, None] ^ prints[None, cols]).view(np.uint64)
                i, j = np.nonzero(np.bitwise_count(apart) <= distance)
                label = local_labels(rows[i], cols[j], len(prints))
                moved = np.flatnonzero(label != np.arange(len(prints)))
                a.append(prints[moved])
                b.append(prints[label[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [np.empty(0, np.int64)])) for x in (a, b)], names=["a", "b"])

    return run


def simhash_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3, block: int = 2048
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document: near-copies share the smallest id.

    Documents link when their fingerprints differ in at most ``distance`` bits, and links chain.
    Equal fingerprints are one class, so exact copies cost one row in the search.  Classes meet
    under covering masks, which miss no pair within the distance, and buckets are compared in
    blocks that return a spanning forest, never all pairs.

    Null and empty texts have fingerprint 0 and link with each other; repeated rows come back
    repeated; an empty table gives an empty result; other columns are ignored.
    """
    job = "simhash_near_copies"

    def make(batch: pa.RecordBatch) -> dict:
        return {id_col: batch[id_col], "fingerprint": np.array([fingerprint(t, shingle_words) for t in text_bytes(batch[text_col])], np.int64)}

    id_type = docs.select(id_col).dtypes[0][1]
    prints = settle(map_rows(docs, [id_col, text_col], make, f"{id_col} {id_type}, fingerprint bigint"), job, "fingerprints")
    classes = settle(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), job, "classes")
    masked = classes.select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in covering_masks(distance)])).alias("mask_no", "mask")
    ).select("fingerprint", "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"))
    links = bucket_blocks(masked, ["mask_no", "masked"], "fingerprint", classes.select("fingerprint"), job, block).mapInArrow(_close_pairs(distance), "a bigint, b bigint")
    groups = connected_components(links.distinct(), job).withColumnsRenamed({"id": "fingerprint", "component": "root"})
    members = classes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    resolved = settle(members.join(lowest, "root").select("fingerprint", "component_id"), job, "components")
    return prints.join(resolved, "fingerprint").select(id_col, "fingerprint", "component_id")
