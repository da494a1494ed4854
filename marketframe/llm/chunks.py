"""Cut texts at the blanks where tokenizers always start a new token, so that every distinct chunk is encoded once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk starts at a blank behind a visible character and takes in all other white space.
CHUNKS = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]+)*| +").findall
# Texts in which some blank does not stand alone between two visible characters, and empty ones.
UNEVEN = r"^ | $| \s|[\s\pZ\x0b\x1c-\x1f\x{85}] |^$"


def blank_led_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chunks of every text with a blank in front: their number per text, their joined positions in a list, and that list.

    A null or empty text has no chunks.  No chunk stands twice in the list, but for texts with unevenly set blanks.
    """
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
    words = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
    coded = words.flatten().dictionary_encode()
    names, codes = [" " + w for w in coded.dictionary.to_pylist()], coded.indices.to_numpy().astype(np.int64)
    counts = np.zeros(len(texts), np.int64)
    counts[~uneven] = words.value_lengths().to_numpy()
    if not uneven.any():
        return counts, codes, names
    cut = [CHUNKS(" " + t) if t else [] for t in texts.filter(pa.array(uneven)).to_pylist()]
    numbers = {c: k for k, c in enumerate(dict.fromkeys(chain.from_iterable(cut)), len(names))}
    counts[uneven] = list(map(len, cut))
    joined, of_uneven = np.empty(counts.sum(), np.int64), np.repeat(uneven, counts)
    joined[~of_uneven], joined[of_uneven] = codes, [numbers[c] for c in chain.from_iterable(cut)]
    return counts, joined, names + list(numbers)


def runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1`` and so on for every run of ``count`` positions, joined."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(count.sum())


def portions(column: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Slices of a text or list column, of about ``size`` bytes or items each and one row at least."""
    first, held = 0, 0
    lengths = (column.value_lengths() if pa.types.is_list(column.type) else pc.binary_length(column)).to_pylist()
    for k, length in enumerate(lengths):
        if held and held + (length or 0) > size:
            yield column.slice(first, k - first)
            first, held = k, 0
        held += length or 0
    if len(column) > first:
        yield column.slice(first)
