"""Token ids of texts by a public byte-level BPE vocabulary.

The vocabulary file is the one the ``tokenizers`` library reads.  Encoding
runs on ``tiktoken`` with the same ranks, which gives the same ids several
times faster, and remembers the ids of words: text is split at single
spaces, where the vocabulary's own split pattern always starts a new piece.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED_WORDS = 300_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others as the characters from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes whole texts to arrays of token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._words: dict[str, bytes | None] = {}

    def _encode(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all", disallowed_special=())
        return np.array(ids, "<u4").tobytes()

    def _remember(self, word: str) -> bytes | None:
        """The ids of " word"; None if white space at its ends could join up
        with what stands beside it."""
        if len(self._words) >= REMEMBERED_WORDS:
            self._words.clear()
        ids = None if not word or word[0].isspace() or word[-1].isspace() else self._encode(" " + word)
        self._words[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        """Little-endian unsigned 32-bit ids, without special tokens added."""
        first, *rest = text.split(" ")
        if rest and first and not first[-1].isspace():
            known = self._words.get
            parts = [known(word) or self._remember(word) for word in rest]
            if None not in parts:
                return np.frombuffer(self._encode(first) + b"".join(parts), "<u4")
        return np.frombuffer(self._encode(text), "<u4")

    def text_ids(self, text: str) -> bytes:
        """The ids of a text as bytes, without remembering its words."""
        encode = self._encoding.encode_ordinary if "<|" not in text else self._encode_special
        ids = encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_special(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all", disallowed_special=())

    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for, special tokens included."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once for each Python worker."""
    return TextEncoder(path)
