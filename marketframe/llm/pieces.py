"""Encode and decode texts with a SentencePiece vocabulary of the merge type (byte-pair encoding)."""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketframe.llm.chunks import blank_led_chunks, portions, runs
from marketframe.llm.work import map_rows

BLANK = "▁"
# Words of up to this many characters are merged together.
SHORT = 64
# The place in the score order of a pair that is no piece.
NEVER = 1 << 30


class PieceModel:
    """A vocabulary with its merge scores, beside the library's own processor, which checks what is made here."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(k) for k in range(size)]
        as_byte = [self.library.is_byte(k) for k in range(size)]
        plain = [k for k in range(size) if not (as_byte[k] or self.library.is_control(k) or self.library.is_unknown(k))]
        self.ids = {names[k]: k for k in plain}
        scores = {k: self.library.get_score(k) for k in plain}
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.place = {names[k]: order[scores[k]] for k in plain}
        self.byte_ids = {int(names[k][3:5], 16): k for k in range(size) if as_byte[k]}
        self.control = {k for k in range(size) if self.library.is_control(k)}
        self.led_by_blank = {k for k in plain if names[k].startswith(BLANK)}
        # What each id stands for in a text; control symbols stand for nothing.
        self.bytes = [b""] * size
        for k in plain:
            self.bytes[k] = names[k].replace(BLANK, " ").encode()
        for byte, k in self.byte_ids.items():
            self.bytes[k] = bytes([byte])
        self.bytes[self.library.unk_id()] = " ⁇ ".encode()
        # Texts are cut at blanks, which only works if no piece goes on from a visible character into a blank.
        if any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids):
            raise ValueError("the vocabulary must not join a line break, or a visible character and a blank behind it")
        self.lead = len(self.library.encode("\n"))
        self.symbol_of = np.full(0x110000, -1, np.int64)
        self.symbol_of[:128] = [self.byte_ids.get(b, -1) for b in range(128)]
        for name in filter(lambda name: len(name) == 1, self.ids):
            self.symbol_of[ord(name)] = self.ids[name]
        self.place_of = np.full(size + 1, NEVER, np.int64)
        self.place_of[[self.ids[name] for name in self.place]] = list(self.place.values())
        joins = {
            self.ids[name[:k]] * size + self.ids[name[k:]]: self.ids[name]
            for name in self.ids for k in range(1, len(name)) if name[:k] in self.ids and name[k:] in self.ids
        }
        self.pair_keys = np.array(sorted(joins), np.int64)
        self.pair_ids = np.array([joins[key] for key in sorted(joins)], np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = left * len(self.bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ids[at], -1)

    def merge_all(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many short words at once: in each step every word joins the first pair of its own agenda.

        ``word`` holds the ascending word number of every symbol.  Symbols are piece ids.
        """
        done = []
        pair = np.append(self._joined(symbols[:-1], symbols[1:]), -1)
        pair[:-1][word[1:] != word[:-1]] = -1
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.minimum.reduceat(self.place_of[pair] << 32 | np.arange(len(pair)), starts)
            more = first >> 32 < NEVER
            going = np.repeat(more, np.diff(starts, append=len(symbols)))
            done.append((word[~going], symbols[~going]))
            left = first[more] & 0xFFFFFFFF
            symbols[left] = pair[left]
            going[left + 1] = False
            left = np.cumsum(going)[left] - 1
            symbols, word, pair = symbols[going], word[going], pair[going]
            for at in (left, left[left > 0] - 1):
                at = at[at + 1 < len(symbols)]
                pair[at] = np.where(word[at] == word[at + 1], self._joined(symbols[at], symbols[at + 1]), -1)
            if len(pair):
                pair[-1] = -1
        words, symbols = (np.concatenate(x) if done else np.empty(0, np.int64) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def merge(self, word: str) -> list[str]:
        """Join adjacent symbols, the best-scored pair first and the leftmost of equals, until no pair is a piece."""
        place, symbols, end = self.place, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry holds the pair's place in the score order and its left symbol's position.
        agenda = [place[pair] * end + k for k, pair in enumerate(map(add, symbols, symbols[1:])) if pair in place]
        heapify(agenda)
        while agenda:
            first, left = divmod(heappop(agenda), end)
            right = after[left]
            if right == end or not symbols[left]:
                continue
            joined = symbols[left] + symbols[right]
            # An entry is void once one of its symbols was joined with another.
            if place.get(joined) != first:
                continue
            symbols[left], symbols[right] = joined, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < end:
                before[following] = left
                found = place.get(joined + symbols[following])
                if found is not None:
                    heappush(agenda, found * end + left)
            if previous >= 0:
                found = place.get(symbols[previous] + joined)
                if found is not None:
                    heappush(agenda, found * end + previous)
        return list(filter(None, symbols))

    def _ids(self, symbols: list[str]) -> list[int]:
        """Ids of merged symbols; one that is no piece is spelled in bytes."""
        ids = list(map(self.ids.get, symbols))
        if None not in ids:
            return ids
        spelled = ([k] if k is not None else [self.byte_ids.get(b, self.library.unk_id()) for b in s.encode()] for k, s in zip(ids, symbols))
        return list(chain.from_iterable(spelled))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and the number of ids of each."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols, word = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)], np.repeat(np.arange(len(words)), length)
        # Long words, and those with characters outside the vocabulary, have an agenda of their own.
        alone = (np.bincount(word, symbols < 0, len(words)) > 0) | (length > SHORT)
        ids, of_word = self.merge_all(symbols[~alone[word]], word[~alone[word]])
        if alone.any():
            made = {k: self._ids(self.merge(words[k])) for k in np.flatnonzero(alone).tolist()}
            of_word = np.concatenate([of_word, np.repeat(list(made), list(map(len, made.values())))])
            order = np.argsort(of_word, kind="stable")
            ids, of_word = np.concatenate([ids, list(chain.from_iterable(made.values()))])[order], of_word[order]
        return ids.astype(np.int32), np.bincount(of_word, minlength=len(words))

    def _as_library(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether the library gives every word the same ids."""
        # It puts a blank before every text; the line break keeps that apart from the word.
        checked = [x[self.lead :] for x in self.library.encode(["\n" + w for w in words], num_threads=1)]
        if counts.tolist() == list(map(len, checked)) and np.array_equal(ids, np.fromiter(chain.from_iterable(checked), np.int32)):
            return np.ones(len(words), bool)
        return np.array([x.tolist() == y for x, y in zip(np.split(ids, np.cumsum(counts)[:-1]), checked)], bool)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of every text, and whether the library agrees on all of its words; each distinct word is encoded once."""
        sizes, used, words = blank_led_chunks(pc.replace_substring(texts, BLANK, " "))
        words = [w.replace(" ", BLANK) for w in words]
        ids, counts = self._encode_words(words)
        text = np.repeat(np.arange(len(texts)), sizes)
        agreed = np.bincount(text, ~self._as_library(words, ids, counts)[used], len(texts)) == 0
        offsets = np.cumsum([0, *np.bincount(text, counts[used], len(texts))], dtype=np.int32)
        found = ids[runs((np.cumsum(counts) - counts)[used], counts[used])]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found)), agreed

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the blank that encoding puts in front; each broken byte becomes U+FFFD."""
        if not self.control.isdisjoint(ids):
            # A control symbol stands for nothing, but ends a run of bytes.
            runs = [list(run) for is_control, run in groupby(ids, self.control.__contains__) if not is_control]
            return "".join(self._text(run, k == 0) for k, run in enumerate(runs))
        return self._text(ids, True)

    def _text(self, ids: list[int], is_first: bool) -> str:
        data = b"".join(map(self.bytes.__getitem__, ids))
        if is_first and ids and ids[0] in self.led_by_blank:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return "".join("\ufffd" * len(c.encode("utf-8", "surrogateescape")) if "\udc80" <= c <= "\udcff" else c for c in data.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, encoded_as_library)``: the piece ids of every whole text, without begin or end ids.

    Symbols are merged from an agenda ordered by score.  Every distinct word of an Arrow batch is also encoded by the
    sentencepiece library; ``encoded_as_library`` is false for a text with a word on which the two differ.

    A null or empty text has no ids; repeated rows and null ids are encoded like others; an empty table gives an empty
    result; other columns are ignored.  The model must neither normalise texts nor squeeze blanks, and lie at ``model_path``
    on every executor.
    """

    def make(batch: pa.RecordBatch) -> dict:
        made = [piece_model(model_path).encode(part) for part in portions(batch[text_col], 1 << 23)]
        ids = pa.concat_arrays([ids for ids, _ in made]) if made else pa.array([], pa.list_(pa.int32()))
        return {id_col: batch[id_col], "ids": ids, "encoded_as_library": pa.array([x for _, agreed in made for x in agreed.tolist()], pa.bool_())}

    return map_rows(docs, [id_col, text_col], make, f"{id_col} {docs.select(id_col).dtypes[0][1]}, ids array<int>, encoded_as_library boolean")


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """All columns of ``encoded`` with ``decoded``, the text of its ids, and ``decoded_as_library``.

    Null or no ids give an empty text.  Ids must belong to the model.  Columns named like the two new ones are replaced.
    """

    kept = [c for c in encoded.columns if c not in ("decoded", "decoded_as_library")]

    def make(batch: pa.RecordBatch) -> dict:
        model, texts, agreed = piece_model(model_path), [], []
        for part in portions(batch[ids_col]):
            lists = [ids or [] for ids in part.to_pylist()]
            made = list(map(model.decode, lists))
            texts += made
            agreed += [ours == theirs for ours, theirs in zip(made, model.library.decode(lists, num_threads=1))]
        return {**{c: batch[c] for c in kept}, "decoded": pa.array(texts, pa.string()), "decoded_as_library": pa.array(agreed, pa.bool_())}

    types = dict(encoded.dtypes)
    return map_rows(encoded, kept, make, ", ".join(f"{c} {types[c]}" for c in kept) + ", decoded string, decoded_as_library boolean")
