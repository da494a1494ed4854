"""Find benchmark passages in documents by the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.1
BLOCK_CHARS = 4_000_000
SLICE_CHARS = 1_000_000
HASH_BASE = 0x100000001B3
SPREAD = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def folded(text: str | None) -> np.ndarray:
    """Code points with A-Z as a-z and ASCII white space as a blank."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the eight code points from each position on, by doubling the window three times."""
    hashes = codes.astype(np.uint64) * SPREAD
    for width in (1, 2, 4):
        base = np.uint64(pow(HASH_BASE, width, 1 << 64))
        hashes = hashes[:-width] * base + hashes[width:] if len(hashes) > width else hashes[:0]
    return hashes * SPREAD


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: a tenth of it, but never so many that no q-gram need survive."""
    return min(int(EDIT_SHARE * length), max(0, (length - Q) // Q))


def banded_alignment(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """``(edits, start, end)`` of the best match of the whole passage within the region, or None over the budget.

    Only the diagonals that the region leaves open are filled, one passage character at a time.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4, exact // 4 + len(passage)
    width = len(region) - len(passage) + budget + 1
    if width < 1:
        return None
    steps = np.arange(width)
    far = len(passage) + len(region)
    padded = np.concatenate([region, np.zeros(len(passage) + width, np.uint32)])
    cost, start = np.zeros(width, np.int64), steps.copy()
    for row, char in enumerate(passage):
        over = cost + (padded[row : row + width] != char)
        dropped = np.append(cost[1:] + 1, far)
        choice = dropped < over
        cost, start = np.where(choice, dropped, over), np.where(choice, np.append(start[1:], 0), start)
        packed = np.minimum.accumulate((cost - steps) * (2 * far) + start)
        cost, start = packed // (2 * far) + steps, packed % (2 * far)
    cost = np.where(steps + len(passage) <= len(region), cost, far)
    best = int(cost.argmin())
    return (int(cost[best]), int(start[best]), best + len(passage)) if cost[best] <= budget else None


class PassageIndex:
    """The q-grams of a block of passages with their places, and a bit table that rules out most others."""

    def __init__(self, passages: list[np.ndarray]) -> None:
        self.passages = passages
        self.budgets = [edit_budget(len(p)) for p in passages]
        self.needed = np.array([len(p) - Q + 1 - k * Q for p, k in zip(passages, self.budgets)])
        # A match's diagonals span at most its edits, so they lie in two neighbouring halves of a band.
        self.half = np.array(self.budgets, np.int64) + 1
        self.overlap = max(map(len, passages), default=0) + 2 * int(self.half.max(initial=0)) + Q
        grams = [gram_hashes(p) for p in passages]
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(passages)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.possible = np.zeros(1 << FILTER_BITS, bool)
        self.possible[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        # Passages too short for a q-gram are looked up as whole words.
        short: dict[str, list[int]] = {}
        for number, passage in enumerate(passages):
            if len(passage) < Q and (word := as_text(passage).strip()):
                short.setdefault(word, []).append(number)
        self.words = Automaton()
        for word, numbers in short.items():
            self.words.add_word(word, (numbers, len(word)))
        self.words.make_automaton()

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(item, first diagonal)`` of every band that shares enough q-grams with a passage."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.possible[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        count = high - low
        known = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        items = self.item[known]
        diagonal = np.repeat(at, count) - self.place[known] + self.overlap
        halves = items * (1 << 40) + diagonal // self.half[items]
        keys, shared = np.unique(halves, return_counts=True)
        next_half = np.append(np.diff(keys) == 1, False)[: len(keys)]
        enough = keys[shared + np.where(next_half, np.append(shared[1:], 0)[: len(keys)], 0) >= self.needed[keys >> 40]]
        near = np.flatnonzero(np.isin(halves, np.concatenate([enough, enough + 1])))
        halves, places = halves[near], self.place[known[near]]
        for key in enough:
            item = int(key >> 40)
            # A text that repeats itself meets one place of the passage again and again; it counts once.
            if len(np.unique(places[(halves == key) | (halves == key + 1)])) >= self.needed[item]:
                yield item, int(key & ((1 << 40) - 1)) * int(self.half[item]) - self.overlap


def whole_words(words: Automaton, codes: np.ndarray) -> Iterator[tuple[list[int], int, int]]:
    """``(items, start, end)`` wherever one of the words stands in a folded text without a letter or digit next to it."""
    text = as_text(codes)
    for last, (items, length) in words.iter(text):
        start, end = last + 1 - length, last + 1
        if not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum():
            yield items, start, end


def _search(index: PassageIndex, item_ids: pa.Array, id_col: str):
    def slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
        """Joined texts of bounded length with ``(row, place in the slice, place in the text)``; long texts overlap."""
        # A gap in front as well lets a passage lack the characters that would stand before the first text.
        gap = np.zeros(index.overlap, np.uint32)
        parts, places, size = [gap], [], len(gap)
        for row, text in enumerate(texts):
            codes = folded(text)
            for start in range(0, max(1, len(codes)), SLICE_CHARS):
                part = codes[start : start + SLICE_CHARS + index.overlap]
                parts += [part, gap]
                places.append((row, size, start))
                size += len(part) + len(gap)
                if size >= SLICE_CHARS:
                    yield np.concatenate(parts), places
                    parts, places, size = [gap], [], len(gap)
        if places:
            yield np.concatenate(parts), places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for codes, places in slices(batch["text"].to_pylist()):
                starts = np.array([p[1] for p in places])
                for item, first in index.candidates(codes):
                    budget, passage = index.budgets[item], index.passages[item]
                    low = max(0, first - budget)
                    match = banded_alignment(passage, codes[low : first + 2 * (budget + 1) + len(passage) + budget], budget)
                    if match:
                        row, place, start = places[int(np.searchsorted(starts, low + match[2] - 1, "right")) - 1]
                        shift = low - place + start
                        best = (match[0], match[1] + shift, match[2] + shift)
                        found[row, item] = min(found.get((row, item), best), best)
            for row, text in enumerate(batch["text"].to_pylist() if len(index.words) else []):
                for items, start, end in whole_words(index.words, folded(text)):
                    for item in items:
                        found.setdefault((row, item), (0, start, end))
            rows, items = (pa.array([key[k] for key in found], pa.int64()) for k in (0, 1))
            numbers = [pa.array([match[k] for match in found.values()], pa.int64()) for k in (1, 2, 0)]
            yield pa.RecordBatch.from_arrays([batch[id_col].take(rows), item_ids.take(items), *numbers], names=[id_col, "item_id", "start", "end", "edits"])

    return run


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``(id, item_id, start, end, edits)``: the best match of each benchmark item in each document that holds it.

    An item counts as present if it occurs with at most one edit per ten characters, letter case and kind
    of white space aside.  k edits destroy at most 8k of a passage's 8-grams, so enough of them must remain within a
    band of neighbouring diagonals; such regions are aligned exactly.  Items shorter than 16 characters must occur unchanged,
    those shorter than 8 also as whole words, so that an answer like "no" is not found within "nothing".

    The benchmark is searched in blocks of about ``block_chars`` characters, so what goes to each task is bounded.
    Null, empty and blank items match nothing, nor do null texts; a repeated document or item is reported again;
    empty tables give an empty result; other columns are ignored.
    """
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item")).where(F.col("item").rlike(r"\S"))
    blocks = -(-(items.agg(F.sum(F.length("item"))).first()[0] or 0) // block_chars)
    id_type, item_type = texts.dtypes[0][1], items.dtypes[0][1]
    schema = f"{id_col} {id_type}, item_id {item_type}, start bigint, end bigint, edits bigint"
    found = []
    for block in range(max(1, blocks)):
        chosen = items.where(F.pmod(F.xxhash64("item"), F.lit(max(1, blocks))) == block).toArrow()
        index = PassageIndex([folded(x) for x in chosen["item"].to_pylist()])
        found.append(texts.mapInArrow(_search(index, chosen["item_id"].combine_chunks(), id_col), schema))
    return reduce(DataFrame.unionByName, found)
