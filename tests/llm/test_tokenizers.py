"""Tokenizer operators against the tokenizer libraries. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketframe.llm.alignment import TokenizerPair, align_tokenizers, with_link_counts
from marketframe.llm.packing import WordEncoder
from marketframe.llm.pieces import PieceModel, decode_pieces, encode_pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="TOKENIZER_DIR names no folder")
PIECES, BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = [
    "a", "B", "é", "É", " ", "  ", "▁", "\n", "\t", "\v", "\0", "\x1c", "\x85", "中", "文", "😀", "<s>", "<unk>", "<|endoftext|>", "<0x41>",
    "the", " th", "ing", "\xa0", "　", "﻿", "'s", "'ll", "12", "²", ".", ",", "...", "\r\n", "́", "İ", "Σ", "<|ENDOFTEXT|>",
]


def texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(count)]


def test_merged_pieces_equal_the_library():
    model, made = PieceModel(PIECES), texts(20_000, 1)
    made += ["x" * 70, "ab " * 40 + "é" * 100, "the" * 30, ""]
    ids, agreed = model.encode(pa.array(made))
    expected = model.library.encode(made)
    assert ids.to_pylist() == expected and agreed.all()
    assert list(map(model.decode, expected)) == model.library.decode(expected)


def test_any_ids_decode_as_in_the_library():
    rng, model = random.Random(2), PieceModel(PIECES)
    ids = [[rng.choice([rng.randrange(32_000), rng.randrange(3, 259), 0, 1, 2, 35]) for _ in range(rng.randint(0, 8))] for _ in range(20_000)]
    assert list(map(model.decode, ids)) == model.library.decode(ids)


def test_encoded_rows_decode_to_their_texts(spark):
    made = [None, "", " ", "one", "one", "x" * 50_000, "two words " * 3000, "\n ▁"]
    table = spark.createDataFrame([(k or None, t, "other") for k, t in enumerate(made)], "doc_id bigint, text string, decoded string")
    rows = decode_pieces(encode_pieces(table, PIECES), PIECES).collect()
    assert sorted(r.decoded for r in rows) == sorted((t or "").replace("▁", " ") for t in made)
    assert all(r.encoded_as_library and r.decoded_as_library for r in rows)
    assert decode_pieces(encode_pieces(table.limit(0), PIECES), PIECES).isEmpty()


def test_words_are_encoded_as_by_the_tokenizer():
    encoder, made = WordEncoder(WORDS), [None, *texts(20_000, 3)]
    ids, counts = encoder.encode(pa.array(made, pa.string()))
    expected = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in made], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def intervals(ids: list[int], of_id: list[bytes]) -> list[tuple[int, int, int]]:
    found, end = [], 0
    for k in ids:
        found.append((end, end + len(of_id[k]), k))
        end += len(of_id[k])
    return found


def brute_force(pair: TokenizerPair, tokenizer, text: str | None) -> tuple[str, int, Counter]:
    """Groups, their number and links of one text, from all pairs of its tokens."""
    if not text:
        return "", 0, Counter()
    sides = [(tokenizer.encode(" " + text, add_special_tokens=False).ids, pair.bytes_a), (pair.b.encode(text), pair.bytes_b)]
    if any(b"".join(of_id[k] for k in ids) != (" " + text).encode() for ids, of_id in sides):
        return "", 0, Counter()
    a, b = (intervals(*side) for side in sides)
    cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    inside = lambda side, lo, hi: ",".join(str(k) for start, _, k in side if lo <= start < hi)
    groups = [f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)]
    return ";".join(groups), len(groups), Counter((i, j) for s, e, i in a for t, f, j in b if s < f and t < e)


def plain_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_aligned_tokens_equal_brute_force():
    pair, made, tokenizer = TokenizerPair(BYTES, PIECES), [None, *texts(5_000, 4)], plain_tokenizer()
    found = pa.table(pair.align(pa.array(made, pa.string()))).to_pylist()
    for text, row in zip(made, found):
        groups, n_groups, links = brute_force(pair, tokenizer, text)
        assert (row["groups"], row["n_groups"], row["n_links"]) == (groups, n_groups, links.total())
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == links


@pytest.mark.parametrize("broadcast_pairs", [500_000, 40])
def test_link_counts_cover_all_rows(spark, broadcast_pairs):
    pair, made, tokenizer = TokenizerPair(BYTES, PIECES), [None, "", "▁", *["again and again"] * 3, *texts(300, 5)], plain_tokenizer()
    table = spark.createDataFrame([(k or None, t, 7) for k, t in enumerate(made)], "doc_id bigint, text string, links int")
    rows = with_link_counts(align_tokenizers(table, BYTES, PIECES), broadcast_pairs=broadcast_pairs).collect()
    links = [brute_force(pair, tokenizer, t)[2] for t in made]
    total = sum(links, Counter())
    best = {}
    for (_, b), n in total.items():
        best[b] = max(n, best.get(b, 0))
    expected = [(k or None, sum(n * total[x] for x, n in row.items()), sum(n for x, n in row.items() if total[x] == best[x[1]])) for k, row in enumerate(links)]
    assert sorted((r.doc_id or 0, r.count_sum, r.n_best) for r in rows) == [(k or 0, *rest) for k, *rest in expected]
    assert with_link_counts(align_tokenizers(table.limit(0), BYTES, PIECES)).isEmpty()
