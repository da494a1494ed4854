"""Align the tokens of a byte-level and a SentencePiece tokenizer on the same texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.byte_level import byte_alphabet, token_bytes
from marketframe.llm.chunks import blank_led_chunks, portions, runs
from marketframe.llm.work import settle

BLANK = "▁"
# How byte-level tokenizers take a text apart before they merge bytes.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP_MARKS = ",|;"


def coalesced_groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of every interval, numbered from left to right; a group ends where a start reaches all ends before it."""
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[order][1:] >= reached[:-1])
    return group


class TokenizerPair:
    """Both tokenizers, and what each of their ids stands for in a text."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        tokenizer, self.b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        alphabet, vocabulary = byte_alphabet(), tokenizer.get_vocab(with_added_tokens=False)
        ranks = {token_bytes(token, alphabet): k for token, k in vocabulary.items() if token not in special}
        # Ids follow the order of merges, so they are merge ranks as well.
        self.a = Encoding("bytes", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes_a[k] = token
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(BLANK, " ").encode() for k, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))
        if any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("the SentencePiece vocabulary must not join a line break, or a visible character and a blank behind it")
        self.lead = len(self.b.encode("\n"))
        self.names = [f"{k}{mark}" for mark in GROUP_MARKS for k in range(max(len(self.bytes_a), len(pieces)))]

    def _encode_a(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, joined, and the number of ids of each."""
        # Behind a visible character every chunk starts a new token, so most chunks are encoded as one text.
        joined = [not c[-1].isspace() for c in chunks]
        ids = self.a.encode_to_numpy("".join(compress(chunks, joined))).astype(np.int64)
        counts, joined = np.zeros(len(chunks), np.int64), np.array(joined, bool)
        ends = np.cumsum([len(c.encode()) for c in compress(chunks, joined)], dtype=np.int64)
        counts[joined] = np.diff(np.searchsorted(np.cumsum(self.length_a[ids]), ends, "right"), prepend=0)
        if joined.all():
            return ids, counts
        alone = {k: self.a.encode_ordinary(chunks[k]) for k in np.flatnonzero(~joined).tolist()}
        counts[list(alone)] = list(map(len, alone.values()))
        made = np.empty(counts.sum(), np.int64)
        made[np.repeat(joined, counts)] = ids
        made[np.repeat(~joined, counts)] = list(chain.from_iterable(alone.values()))
        return made, counts

    def _encode_b(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same on the other side."""
        # The library puts a blank before every text; the line break keeps it apart from the chunk.
        made = [ids[self.lead :] for ids in self.b.encode(["\n" + c for c in chunks], num_threads=1)]
        return np.fromiter(chain.from_iterable(made), np.int64), np.fromiter(map(len, made), np.int64, len(made))

    def _spelled(self, chunks: list[str], ids: np.ndarray, counts: np.ndarray, of_id: list[bytes]) -> np.ndarray:
        """Whether the tokens of each chunk are its bytes."""
        spelled = list(map(of_id.__getitem__, ids.tolist()))
        if b"".join(spelled) == "".join(chunks).encode():
            return np.ones(len(chunks), bool)
        ends = np.cumsum(counts).tolist()
        return np.array([b"".join(spelled[end - n : end]) == c.encode() for c, n, end in zip(chunks, counts.tolist(), ends)], bool)

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Token counts, groups and links of every text; each distinct chunk is encoded and aligned once."""
        sizes, used, names = blank_led_chunks(texts)
        sides = [(*self._encode_a(names), self.bytes_a, self.length_a), (*self._encode_b(names), self.bytes_b, self.length_b)]
        good = np.logical_and(*[self._spelled(names, found, n, of_id) for found, n, of_id, _ in sides])
        chunks = np.arange(len(good))

        # All chunks lie side by side, so that one pass over their byte offsets aligns them.
        ids = [found[np.repeat(good, n)] for found, n, _, _ in sides]
        counts = [n * good for _, n, _, _ in sides]
        ends = [np.cumsum(length[found]) for found, (_, _, _, length) in zip(ids, sides)]
        starts = [end - length[found] for end, found, (_, _, _, length) in zip(ends, ids, sides)]
        group = coalesced_groups(np.concatenate(starts), np.concatenate(ends))
        is_b = np.repeat([0, 1], [len(x) for x in ids])
        of_chunk = np.concatenate([np.repeat(chunks, n) for n in counts])

        # Within its group, a token of A overlaps a run of neighbours in B.
        first = np.searchsorted(ends[1], starts[0], "right")
        partners = np.searchsorted(starts[1], ends[0], "left") - first
        pairs, link_pair = np.unique(np.repeat(ids[0], partners) << 32 | ids[1][runs(first, partners)], return_inverse=True)
        n_links = np.bincount(of_chunk[: len(ids[0])], partners, len(chunks)).astype(np.int64)

        order = np.argsort(group * 2 + is_b, kind="stable")
        ends_group = np.diff(group[order], append=-1) != 0
        mark = np.where(ends_group, 2, np.diff(is_b[order], append=0) != 0)
        written = list(map(self.names.__getitem__, (mark * (len(self.names) // 3) + np.concatenate(ids)[order]).tolist()))
        bounds = np.cumsum([0, *counts[0] + counts[1]]).tolist()
        groups = ["".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]
        n_groups = np.bincount(of_chunk[order][ends_group], minlength=len(chunks))

        # Every text gathers what is known of its chunks; a chunk that is spelled otherwise leaves its text without tokens.
        text = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(text, ~good[used], len(texts)) == 0
        used, text, sizes = used[whole[text]], text[whole[text]], sizes * whole
        total = lambda values: pa.array(np.bincount(text, values[used], len(texts)).astype(np.int64))
        link_text = np.repeat(text, n_links[used])
        found, times = np.unique(link_text << 32 | link_pair[runs((np.cumsum(n_links) - n_links)[used], n_links[used])], return_counts=True)
        pair = pairs[found & 0xFFFFFFFF]
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, times)], ["a", "b", "n"])
        groups, bounds = list(map(groups.__getitem__, used.tolist())), np.cumsum([0, *sizes]).tolist()
        offsets = np.cumsum([0, *np.bincount(found >> 32, minlength=len(texts))], dtype=np.int32)
        return {
            "n_a": total(counts[0]), "n_b": total(counts[1]), "n_groups": total(n_groups), "n_links": total(n_links),
            "groups": pa.array(["".join(groups[i:j])[:-1] for i, j in zip(bounds, bounds[1:])], pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(offsets), links),
        }


@lru_cache(maxsize=2)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """One pair per Python worker."""
    return TokenizerPair(byte_path, piece_path)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, links)``: how two tokenizers cut every whole text, with a blank in front.

    A is the byte-level tokenizer at ``byte_path``, B the SentencePiece model at ``piece_path``, which adds that blank itself.
    ``groups`` holds the shortest runs of bytes that both cut alike, as ``a1,a2|b1;a3|b2`` in decimal ids.  ``links`` holds
    each pair of ids ``(a, b)`` whose tokens share a byte, with its number of occurrences ``n``; ``n_links`` is their sum.

    A null or empty text has no tokens, nor has one whose bytes either tokenizer does not give back.  Names of special
    tokens are plain text.  Repeated rows and null ids are aligned like others; an empty table gives an empty result;
    other columns are ignored.  Both files must lie at their paths on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in portions(batch[text_col], 1 << 22):
                made = tokenizer_pair(byte_path, piece_path).align(part)
                yield pa.RecordBatch.from_pydict({id_col: batch[id_col].slice(done, len(part)), **made})
                done += len(part)

    schema = f"{id_col} {docs.select(id_col).dtypes[0][1]}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", links array<struct<a:int,b:int,n:int>>")


def with_link_counts(aligned: DataFrame, job: str = "link_counts", broadcast_pairs: int = 500_000) -> DataFrame:
    """``aligned`` without its ``links``, but with what they say together with those of all other rows.

    A pair's count is how often it is linked in all rows.  ``count_sum`` adds up the counts of a row's links, and
    ``n_best`` is the number of its links whose pair has the highest count of all pairs with the same id in B, ties
    included; both are 0 for a row without links.

    About ``broadcast_pairs`` of the most frequent pairs go to every task; the links of rarer ones are joined by shuffle,
    which therefore meets no frequent key.
    """
    rows = settle(aligned.withColumn("row", F.monotonically_increasing_id()), job, "aligned")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # One id in B has at most as many partners as A has ids.
    pairs = settle(counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("b"))), job, "pairs")
    n_pairs = pairs.count()

    def summed(links: DataFrame, pairs: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0))
        return links.join(pairs, ["a", "b"]).groupBy("row").agg(best.alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    if n_pairs <= broadcast_pairs:
        sums = summed(links, F.broadcast(pairs))
    else:
        least = pairs.agg(F.percentile_approx("count", 1 - broadcast_pairs / n_pairs, 10_000)).first()[0]
        frequent = F.broadcast(pairs.where(F.col("count") > least))
        rarer = summed(links.join(frequent, ["a", "b"], "left_anti"), pairs.where(F.col("count") <= least))
        sums = summed(links, frequent).unionByName(rarer).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    kept = [c for c in rows.columns if c not in ("row", "links", "n_best", "count_sum")]
    return rows.drop("links").join(sums, "row", "left").select(*kept, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
