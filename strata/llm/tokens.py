"""Whole texts to token ids with a public tokenizer file, at corpus speed.

Most of a corpus is words seen before.  Neither supported kind of tokenizer
(byte-level BPE, BPE with word ends) merges across a space before a word, so a
text is cut at such spaces, and the ids of frequent words are remembered.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation

import numpy as np

#: Words remembered per Python worker, about 80 MB.
WORDS_KEPT = 400_000
#: Only words up to this length are also remembered with the marks behind them.
SHORT = 6


class Marks(dict):
    """Ids of the punctuation behind a word, encoded on first use."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, marks: str) -> bytes:
        ids = self.encode(marks)
        if len(marks) <= SHORT and len(self) < WORDS_KEPT // 100:
            self[marks] = ids
        return ids


class RunOfSpace(ValueError):
    """White space beside a space: the text can't be cut there."""


class Letters(dict):
    """How the tokenizer writes a letter before looking up a word's parts."""

    def __init__(self, tokenizer):
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, text: str) -> str:
        plain = self.normalizer.normalize_str(text) if self.normalizer else text
        pieces = self.pre_tokenizer.pre_tokenize_str(plain)
        self[text] = pieces[0][0] if len(pieces) == 1 else ""
        return self[text]


class WordIds(dict):
    """Ids of a word after a space or a line break, as little-endian 32-bit
    integers, encoded on first use."""

    def __init__(self, tokenizer, lead: str = " "):
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.letters = Letters(tokenizer)
        self.names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.marks = Marks(self.encode)
        self.lowers = self.letters["A"] == "a"
        self.raw = [number.to_bytes(4, "little") for number in range(tokenizer.get_vocab_size())]
        # A space joins the word behind it, a line break stays a piece of its own.
        self.mark = self.letters[" a"][:-1] if lead == " " else ""
        self.before = b"" if lead == " " else self.encode(lead)
        self.lines = WordIds(tokenizer, "\n") if lead == " " else self

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def plain(self, word: str) -> bytes:
        """Ids of a word as the tokenizer writes it."""
        return self.before + b"".join([self.raw[part.id] for part in self.model.tokenize(self.mark + word)])

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self.plain(word.lower() if self.lowers else word)
        elif (stem := word.rstrip(punctuation)) != word and stem[-1:].lower().isalpha():
            # Letters and the marks behind them are always pieces of their own.
            ids = self[stem] + self.marks[word[len(stem):]]
            if len(word) > SHORT:
                return ids
        elif not word or word[0].isspace() or word[-1].isspace():
            raise RunOfSpace
        elif "\n" in word:
            head, _, tail = word.partition("\n")
            return self[head] + self.lines[tail]
        elif word.isalpha() and max(word) < "\u0250" and all(parts := [self.letters[c] for c in word]):
            ids = self.plain("".join(parts))
        else:
            ids = self.encode(self.lead + word)
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids


@lru_cache(maxsize=4)
def _words(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def encode(text: str | None, path: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers; NULL is empty.

    Equal to encoding the whole text at once with ``add_special_tokens=False``, so
    the name of a special token in a text gives that token's id.
    """
    if not text:
        return b""
    words = _words(path)
    if any(name in text for name in words.names):
        return words.encode(text)
    first, *rest = text.split(" ")
    if first[-1:].isspace():
        return words.encode(text)
    try:
        return words.encode(first) + b"".join(map(words.__getitem__, rest))
    except RunOfSpace:
        return words.encode(text)
