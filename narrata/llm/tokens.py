"""Byte-level BPE token ids in bulk."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: The split of text before byte-pair merging that byte-level BPE vocabularies share.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers before it starts anew.
MEMORY = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``tokenizers`` file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    special = {t["content"] for t in vocabulary.get("added_tokens", ())}
    # Printable bytes stand for themselves there, others for characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}


def read_added_tokens(path: str) -> dict[str, int]:
    """Texts and ids of the tokens that a ``tokenizers`` file adds to its model."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", ())}


class Encoder:
    """Text to token ids, as the bytes of little-endian unsigned 32-bit numbers.

    Merges never cross from a character to the white space after it, so a text
    whose white space stands alone is encoded word by word, and words already
    met cost one look-up. Each of the ``added`` tokens is one id wherever its
    text stands; without them, that text is encoded like any other.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int] | None = None):
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in (added or {}).items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.pairs = re.compile(r"\s\s")

    def _encode(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        text = text or ""
        if any(t in text for t in self.added):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.parts.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self.pairs.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        known = self.known
        try:
            rest = b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > MEMORY:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._encode(" " + w)
            rest = b"".join(map(known.__getitem__, words))
        return self._encode(first) + rest
