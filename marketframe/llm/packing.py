"""Pack tokenized documents into sequences by power-of-two decomposition."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.byte_level import byte_alphabet, token_bytes
from marketframe.llm.work import map_rows

WORD_END = "</w>"
# Words of these characters are encoded by merge ranks; normalising changes none of them.
PLAIN = r"^[!-@\[-~ß-öø-ÿ]+$"
# How the tokenizer takes a plain word apart before it merges letters.
PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|\pL+|\pN|[^\s\pL\pN]+)"


class WordEncoder:
    """Token ids of texts for a byte-pair tokenizer that drops white space and marks word ends.

    Each distinct word of a batch is encoded once and the texts' ids are gathered from the words' ids.
    Plain words go through tiktoken in one call, with a blank standing for the end of a word; special
    tokens and all other characters, white space outside ASCII included, are left to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer, alphabet = Tokenizer.from_file(path), byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {
            token_bytes(token.removesuffix(WORD_END), alphabet) + b" " * token.endswith(WORD_END): k
            for token, k in vocabulary.items() if token not in special
        }
        self.ranked = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in ranks.items() if token.endswith(b" ")]] = True

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, joined, and the number of ids of each."""
        parted = pc.replace_substring_regex(words, PARTS, r"\1 ")
        ids = self.ranked.encode_to_numpy("".join(parted.to_pylist()))
        last_part = np.cumsum(pc.count_substring(parted, " ").to_numpy())
        part_ends = np.flatnonzero(self.ends_word[ids]) + 1
        return ids, np.diff(part_ends[last_part - 1], prepend=0)

    def _other(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of any characters."""
        made = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(made), np.uint32), np.fromiter(map(len, made), np.int64, len(made))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and the number of ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        # Letter case does not matter to the tokenizer, except in the names of its special tokens.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        plain = pc.and_not(pc.match_substring_regex(coded.dictionary, PLAIN), pc.match_substring(coded.dictionary, "<|"))
        is_plain = plain.to_numpy(zero_copy_only=False)
        # An Arrow text column has less than 2 GB, so positions fit in 32 bits, which halves the memory of a batch.
        ids, start, count = [], np.zeros(len(is_plain), np.int32), np.zeros(len(is_plain), np.int32)
        first = 0
        for chosen, encode in ((is_plain, self._plain), (~is_plain, self._other)):
            if chosen.any():
                found, lengths = encode(coded.dictionary.filter(pa.array(chosen)))
                ids.append(found)
                count[chosen], start[chosen] = lengths, first + np.cumsum(lengths) - lengths
                first += len(found)
        at = coded.indices.to_numpy()
        length = count[at]
        ends = np.cumsum(length, dtype=np.int32)
        per_text = np.diff(np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()])
        if not len(at):
            return np.empty(0, np.uint32), per_text
        place = np.repeat(start[at] - ends + length, length)
        place += np.arange(len(place), dtype=np.int32)
        return np.concatenate(ids)[place], per_text


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document: as many of ``longest`` as fit, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``(id, start, length, ids, doc_tokens, bucket, sequence_id, offset)``.

    A document's ids, with ``end_id`` last, are cut into pieces whose lengths are powers of
    two up to ``longest`` (itself a power of two).  Each piece is a sequence of its own, so no
    sequence crosses documents and none needs padding; a trainer batches the pieces of one
    ``bucket`` (the length's exponent).  ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text is one piece with ``end_id`` alone; a repeated row is packed again;
    an empty table gives no pieces; other columns are ignored.  The tokenizer file must hold a
    byte-pair vocabulary that drops white space and marks word ends, and lie at ``tokenizer_path`` on every executor.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    end = np.array([end_id], "<u4").tobytes()

    def make(batch: pa.RecordBatch) -> dict:
        row, start, length, total, ids = [], [], [], [], []
        joined, counts = word_encoder(tokenizer_path).encode(batch[text_col])
        for k, found in enumerate(np.split(joined.astype("<u4", copy=False), np.cumsum(counts)[:-1])):
            data, at = found.tobytes() + end, 0
            tokens = len(data) // 4
            for n in binary_lengths(tokens, longest):
                row.append(k)
                start.append(at)
                length.append(n)
                total.append(tokens)
                ids.append(data[4 * at : 4 * (at + n)])
                at += n
        as_long = lambda x: pa.array(x, pa.int64())
        return {
            id_col: batch[id_col].take(as_long(row)), "start": as_long(start), "length": as_long(length),
            "ids": pa.array(ids, pa.binary()), "doc_tokens": as_long(total),
        }

    id_type = docs.select(id_col).dtypes[0][1]
    schema = f"{id_col} {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint"
    pieces = map_rows(docs, [id_col, text_col], make, schema, sized_by=text_col)
    return pieces.select(
        "*", F.round(F.log2("length")).cast("int").alias("bucket"), F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
