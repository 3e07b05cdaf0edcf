"""Exact byte-level BPE encoding of whole texts with a word cache.

A byte-level BPE file splits a text into words before it merges bytes, so equal
words always get equal ids.  Each Python worker keeps the ids of the words it
has met and asks the tokenizer's model for new ones only; natural text repeats
most of its words, which makes this several times faster than encoding every
text in full, with the same ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE files: contractions, words, numbers, symbols and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for the standard library, which is faster; it tells apart all but `UNSURE` characters.
FAST_SPLIT = re.compile(
    r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
#: Numbers that `FAST_SPLIT` takes for letters (such as ² or Ⅷ), and controls that it takes for white space.
UNSURE = regex.compile(r"[\p{Nl}\p{No}\x1c-\x1f]")
CACHED_PIECES = 300_000
#: Longer pieces (a line of base64, text without spaces) are encoded but not kept.
CACHED_LENGTH = 64


def _byte_letters() -> str:
    """The letter that stands for each byte value in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class UnsureSplit(LookupError):
    """A piece holds characters that `FAST_SPLIT` may have split wrongly."""


class _Pieces(dict):
    """Ids (little-endian unsigned 32-bit) by piece of the split pattern."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if UNSURE.search(piece):  # never kept, so it is met here each time
            raise UnsureSplit(piece)
        ids = self.encode(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        kind = settings["pre_tokenizer"]
        if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space"):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without a prefix space")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.pieces = _Pieces(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of the split pattern."""
        spelled = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for null or ''."""
        if not text:
            return b""
        if any(token in text for token in self.special):  # their ids are not made of pieces
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        try:
            return b"".join(map(self.pieces.__getitem__, FAST_SPLIT.findall(text)))
        except UnsureSplit:
            return b"".join(map(self.encode_piece, SPLIT.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The text of ids that `encode` made."""
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The encoder of a file, kept for the life of a Python worker."""
    return ByteBpe(path)


def default_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
