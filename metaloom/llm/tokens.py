"""Token ids of whole texts, by way of their distinct words.

For a tokenizer that drops white space, a text's ids are the ids of its words in
order. Words repeat far more than texts do, so each worker keeps the ids of the
words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import re
import string
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer

# At most some 100 MB a worker, which outlives the task.
CACHED_WORDS = 400_000

TOKEN_ID = attrgetter("id")

# Signs that may follow a word without changing how its letters are split.
ENDINGS = re.escape(string.punctuation.replace("'", ""))

# Latin letters. Left out is the one whose lower case has two characters.
LATIN = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c != "\u0130")


class WordEncoder(dict):
    """Encodes UTF-8 texts to little-endian ids of ``dtype``; holds the ids of words it has met.

    ``definition`` is the tokenizer's JSON text. Special strings inside a text
    become their special ids, as the library's own ``encode`` does by default.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.endings: dict[str, bytes | None] = {"": b""}
        # What becomes of each Latin letter, if words of them stay whole.
        self.latin = {ord(c): "".join(self._split(c)) for c in LATIN}
        if self._split(LATIN) != [LATIN.translate(self.latin)]:
            self.latin = {}
        self.whole = re.compile(f"([{LATIN}]+)([{ENDINGS}]*)" if self.latin else "(?!)").fullmatch
        # Words of A to Z only are the most common ones, and need the least work.
        self.lowered = all(self.latin.get(ord(c)) == c.lower() for c in string.ascii_letters)

    def _split(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _piece(self, piece: str) -> bytes:
        return array(self.dtype.char, list(map(TOKEN_ID, self.tokenize(piece)))).tobytes()

    def _ending(self, signs: str) -> bytes | None:
        """The ids of signs after a letter, or None if they are not split from it."""
        if signs not in self.endings:
            first, *rest = self._split("a" + signs)
            self.endings[signs] = b"".join(map(self._piece, rest)) if first == "a" else None
        return self.endings[signs]

    def _word(self, word: bytes) -> bytes:
        if self.lowered and word.isalpha():  # bytes are letters only from A to Z
            return self._piece(word.lower().decode())
        text = word.decode()
        if found := self.whole(text):
            ending = self._ending(found[2])
            if ending is not None:
                return self._piece(found[1].translate(self.latin)) + ending
        if any(a in text for a in self.added):
            return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._piece, self._split(text)))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._word(word)
        return ids

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer; it outlives single tasks."""
    return WordEncoder(definition)
