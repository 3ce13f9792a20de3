"""Token ids of whole texts for a BPE vocabulary that drops white space.

Such a vocabulary encodes every word by itself, so the ids of a text are those of its words in
order. Each worker remembers the ids of words it has met and encodes only new ones. Words of plain
letters and signs go straight to the merge model, all others through the tokenizer as well.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 800_000

_LETTERS = "a-zßà-öø-ÿ"
_SIGNS = r"!-&(-/:;=-@\[-`{-~"
_PLAIN = re.compile(f"[{_LETTERS}{_SIGNS}]+")
_RUNS = re.compile(f"[{_LETTERS}]+|[{_SIGNS}]+")


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to those of the tokenizer."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS) -> None:
        self._definition = definition
        # Texts are normalised before they are cut into words; doing it twice would change some.
        self._tokenizer = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None}))
        self._limit = cached_words
        self._ids: dict[str, bytes] = {}
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = "ß" + "".join(map(chr, [*range(0xE0, 0xF7), *range(0xF8, 0x100)]))
        self._letters = str.maketrans({x: split(x)[0][0] for x in letters})

    @cached_property
    def _complete(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            model = self._tokenizer.model
            ids = [t.id for run in _RUNS.findall(word)
                   for t in model.tokenize(run.translate(self._letters))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may hold a special token, which is matched before folding case
            ids = self._complete.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # One letter has a lower-case form that depends on its neighbours; tokenizers ignore them.
        lower = text.replace("Σ", "σ").lower()
        words = lower.replace("\n", " ").split(" ")
        known = self._ids
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > self._limit:
                known.clear()
            for word in set(words).difference(known):
                known[word] = self._encode_word(word)
            return b"".join(map(known.__getitem__, words))
