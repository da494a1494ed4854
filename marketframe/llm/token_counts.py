"""Token counts that follow edits: a segment tree per document, re-encoded only where the text changed."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 1_000
#: How the vocabulary's tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank between two ASCII letters always begins a pre-token, whatever stands further away.
SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
EDITS = "array<struct<start:bigint,end:bigint,text:string>>"


@lru_cache(maxsize=2)
def byte_encoder(ranks_path: str):
    """The tokenizer of a rank file, one per Python worker."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_leaves(text: str) -> list[int]:
    """Lengths of consecutive segments of about ``LEAF_CHARS``, each ending where a pre-token does."""
    lengths, start = [], 0
    while start < len(text):
        cut = SAFE_CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        lengths.append(end - start)
        start = end
    return lengths or [0]


def summed(leaves: list[int]) -> list[int]:
    """A binary tree of sums in one list: the total first, the children of node i at 2i + 1 and 2i + 2, the leaves last."""
    size = 1 << (len(leaves) - 1).bit_length()
    nodes = [0] * (size - 1) + leaves + [0] * (size - len(leaves))
    for node in range(size - 2, -1, -1):
        nodes[node] = nodes[2 * node + 1] + nodes[2 * node + 2]
    return nodes


def edited_tree(encoder, text: str, lengths: list[int], nodes: list[int], edits: list[tuple[int, int, str]]) -> tuple[str, list[int], list[int], int]:
    """``(text, lengths, nodes, characters encoded)`` after replacing ``text[start:end]`` for each edit.

    An edit touches its leaves and, within two characters of their edge, the neighbour whose cut it may undo.
    Touched neighbours are encoded as one piece, which the first of them keeps; the others become empty.  Edits
    that overlap an earlier one are cut short.
    """
    starts, at = [], 0
    for n in lengths:
        starts.append(at)
        at += n
    groups: list[list] = []
    leaf, done = 0, 0
    for start, end, new in sorted(edits, key=lambda edit: edit[:2]):
        start, end = max(start, done), max(end, start, done)
        done = end
        while leaf + 1 < len(lengths) and starts[leaf] + lengths[leaf] + 2 <= start:
            leaf += 1
        last = leaf
        while last + 1 < len(lengths) and starts[last + 1] - 2 < end:
            last += 1
        if groups and leaf <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][2].append((start, end, new))
        else:
            groups.append([leaf, last, [(start, end, new)]])
    lengths, nodes, pieces, at, encoded = list(lengths), list(nodes), [], 0, 0
    first_leaf = len(nodes) // 2
    for first, last, changes in groups:
        piece, here = [], starts[first]
        for start, end, new in changes:
            piece += [text[here:start], new]
            here = end
        stop = starts[last] + lengths[last]
        changed = "".join([*piece, text[here:stop]])
        pieces += [text[at : starts[first]], changed]
        at, encoded = stop, encoded + len(changed)
        for k in range(first, last + 1):
            lengths[k] = len(changed) if k == first else 0
            value = len(encoder.encode_ordinary(changed)) if k == first else 0
            node, change = first_leaf + k, value - nodes[first_leaf + k]
            while change:
                nodes[node] += change
                if not node:
                    break
                node = (node - 1) // 2
    return "".join([*pieces, text[at:]]), lengths, nodes, encoded


def text_digest(text_col: str) -> Column:
    """A checksum of a text; a null text is empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def token_trees(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, lengths, nodes, digest)``: each document's token count, the lengths of its segments and their tree of sums.

    The counts equal those of the whole text encoded at once.  Null and empty texts have 0 tokens and one
    empty segment; repeated rows come back repeated; an empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            lengths, nodes = [], []
            for text in batch["text"].to_pylist():
                text, at, counts = text or "", 0, []
                cuts = cut_leaves(text)
                for n in cuts:
                    counts.append(len(encoder.encode_ordinary(text[at : at + n])))
                    at += n
                lengths.append(cuts)
                nodes.append(summed(counts))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array([n[0] for n in nodes], pa.int64()), pa.array(lengths, ints), pa.array(nodes, ints), batch["digest"]],
                names=[id_col, "tokens", "lengths", "nodes", "digest"],
            )

    id_type = docs.select(id_col).dtypes[0][1]
    numbered = docs.select(id_col, F.col(text_col).alias("text"), text_digest(text_col).alias("digest"))
    return numbered.mapInArrow(run, f"{id_col} {id_type}, tokens bigint, lengths array<int>, nodes array<int>, digest bigint")


def recounted(edited: DataFrame, trees: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, tokens, lengths, nodes, encoded_chars, before, digest)`` of edited documents, encoding only what their edits touch.

    ``edited`` holds the old texts and ``edits``, an array of ``(start, end, text)`` that replaces code points
    ``start`` to ``end``; ``trees`` comes from ``token_trees`` or from an earlier call.  Null texts are empty and null or no
    edits change nothing.  A tree belongs to the document with its id and text, of which ``digest`` is a checksum and
    ``before`` that of the old text; so repeated rows come back repeated, and null ids are matched like others.  Documents
    without a tree are left out; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            rows = [
                edited_tree(encoder, row["text"] or "", row["lengths"], row["nodes"], [(e["start"], e["end"], e["text"] or "") for e in row["edits"] or []])
                for row in batch.to_pylist()
            ]
            texts, lengths, nodes, encoded = zip(*rows) if rows else ((), (), (), ())
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array(texts, pa.string()), pa.array([n[0] for n in nodes], pa.int64()), pa.array(lengths, ints), pa.array(nodes, ints), pa.array(encoded, pa.int64()), batch["before"]],
                names=[id_col, "text", "tokens", "lengths", "nodes", "encoded_chars", "before"],
            )

    id_type = edited.select(id_col).dtypes[0][1]
    known = trees.dropDuplicates([id_col, "digest"]).select(F.col(id_col).alias("tree_id"), "digest", "lengths", "nodes")
    joined = edited.select(id_col, F.col(text_col).alias("text"), F.col("edits").cast(EDITS).alias("edits"), text_digest(text_col).alias("before"))
    joined = joined.join(known, F.col(id_col).eqNullSafe(F.col("tree_id")) & (F.col("before") == F.col("digest"))).drop("tree_id", "digest")
    schema = f"{id_col} {id_type}, text string, tokens bigint, lengths array<int>, nodes array<int>, encoded_chars bigint, before bigint"
    return joined.mapInArrow(run, schema).withColumn("digest", text_digest("text"))
