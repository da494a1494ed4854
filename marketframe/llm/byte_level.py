"""The alphabet in which byte-level vocabularies spell their tokens."""

from __future__ import annotations


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes, in order, are written from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    """The bytes of a token as the vocabulary file writes it."""
    return bytes(map(alphabet.__getitem__, token))
