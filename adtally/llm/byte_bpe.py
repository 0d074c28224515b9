"""Byte-level BPE in tasks: texts in, token ids out, with a bounded cache of words.

No token of this kind of vocabulary holds a space after another character, and its split
pattern always starts a new part at a space that follows a visible character. So a text can be
cut there, and each part has the same ids alone as in the text. Most parts repeat, and the
tokenizer only sees new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Parts kept by each Python worker, about 25 MB.
CACHED_PARTS = 100_000
CACHED_LENGTH = 48
#: The split pattern that this kind of vocabulary was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S)(?= )")
_BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace()]


def parts_of(text: str) -> list[str]:
    """``text`` cut before every space that follows a visible character."""
    if text[:1] == " " or any(c + " " in text for c in _BLANKS):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]] if first else []


def _ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by raw bytes. Its letters stand for bytes: printable ones for themselves,
    the rest, in order, for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}


class ByteBpe:
    """The tokenizer of a ``tokenizers`` JSON file whose ids are in the order of its merges.

    New parts go through ``tiktoken``, which merges the same vocabulary at a third of the time;
    those with a special token's string go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = {t: i for t, i in self.tokenizer.get_vocab().items() if t not in self.special}
        self.fast = tiktoken.Encoding("parts", pat_str=SPLIT, mergeable_ranks=_ranks(vocabulary), special_tokens={})
        self.parts: dict[str, bytes] = {}  # ids as 32-bit integers, quick to join

    def _ids(self, part: str) -> list[int]:
        if any(s in part for s in self.special):
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        return self.fast.encode_ordinary(part)

    def learn(self, split: list[list[str]]) -> list[str]:
        """Put the ids of every part into the cache; returns new long parts, to be forgotten."""
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        new = set(chain.from_iterable(split)).difference(self.parts)
        self.parts.update((p, array("I", self._ids(p)).tobytes()) for p in new)
        return [p for p in new if len(p) > CACHED_LENGTH]

    def forget(self, parts: list[str]) -> None:
        """Drop long parts, which rarely come again."""
        for part in parts:
            del self.parts[part]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = list(map(parts_of, texts))
        long = self.learn(split)
        ids = [np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), np.uint32) for parts in split]
        self.forget(long)
        return ids

    def counts(self, split: list[list[str]]) -> list[list[int]]:
        """The number of tokens of each part."""
        long = self.learn(split)
        out = [[len(self.parts[p]) // 4 for p in parts] for parts in split]
        self.forget(long)
        return out


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One tokenizer for each Python worker, with its cache."""
    return ByteBpe(path)
