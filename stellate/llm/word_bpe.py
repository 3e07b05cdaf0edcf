"""Exact encoding with a BPE file whose tokens never cross white space.

White space only separates words in such a file, so a text's ids are those of its
words one after another.  Each Python worker keeps the ids of the words it has met
and asks the tokenizer for new ones only.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 400_000
#: Longer words (a line of base64, text without spaces) are encoded but not kept.
CACHED_WORD_LENGTH = 64


class WordBpe(dict):
    """Ids (little-endian unsigned 32-bit) by word."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            if json.load(file)["model"].get("end_of_word_suffix") is None:
                raise ValueError(f"{path} is not a BPE tokenizer with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {mark: self.encode_plain(mark) for mark in ",."}

    def encode_plain(self, text: str) -> bytes:
        """Ids as the tokenizer gives them for the whole text."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # nothing to normalise but the case, nothing to split
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(word.lower())]).tobytes()
        elif word[-1:] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.encode_plain(word)
        if len(word) <= CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null or ''."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    """The encoder of a file, kept for the life of a Python worker."""
    return WordBpe(path)


def default_path() -> str:
    """The word BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
