"""Token ids of whole texts, with each distinct word encoded once per worker.

The vocabulary drops white space and never joins tokens across it, so the ids
of a text are the ids of its words in a row. Words repeat a lot; a worker keeps
the ids of those it has met.

Most new words are Latin letters, perhaps with punctuation after them. The vocabulary
keeps the letters in one piece and the punctuation in another, so such words go straight
to its model, in the spelling that its normaliser and pre-tokeniser give each letter. That
takes a third of the time of the whole tokenizer, which all other words go through. Among
those are the vocabulary's own special tokens, which get their ids wherever a text holds them.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words after which a worker forgets those it hasn't met lately; this bounds its memory.
CACHED_WORDS = 250_000
LATIN = [c for c in map(chr, range(0x250)) if c.isalpha()]


def letter_spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """How the model gets each Latin letter that stays in one piece."""
    found = {}
    for letter in LATIN:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letter))
        if len(pieces) == 1:
            found[letter] = pieces[0][0]
    return found


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenize = self.tokenizer.model.tokenize
        letters = letter_spellings(self.tokenizer)
        self.spelling = str.maketrans(letters)
        self.plain = re.compile(f"([{''.join(letters)}]+)([{re.escape(string.punctuation)}]*)").fullmatch

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            super().clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]

    def __missing__(self, word: str) -> bytes:
        # A word that is met again stays when the others are forgotten.
        found = self.older.get(word)
        if found is None:
            if plain := self.plain(word):
                letters, marks = plain.groups()
                found = array("I", [t.id for t in self.tokenize(letters.translate(self.spelling))]).tobytes()
                if marks:
                    found += self[marks]
            else:
                found = self._whole(word)
        self[word] = found
        return found

    def _whole(self, word: str) -> bytes:
        """The ids that the whole tokenizer gives."""
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def clear(self) -> None:
        """Forget all words."""
        self.older = {}
        super().clear()


def planes(ids: bytes) -> bytes:
    """The first bytes of all ids, then the second ones, and so on.

    The high bytes are mostly zero. In a row they take next to no room once compressed,
    which halves what stored ids need on disk.
    """
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(coded: bytes) -> bytes:
    """The ids that :func:`planes` has taken apart."""
    return np.frombuffer(coded, np.uint8).reshape(4, -1).T.tobytes()


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The worker's encoder for the vocabulary file at this path."""
    return WordIds(vocabulary)
