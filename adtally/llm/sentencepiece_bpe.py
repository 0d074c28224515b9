"""SentencePiece encoding and decoding for merge-type vocabularies.

A text becomes a chain of symbols, one for each character. An agenda holds every pair of
neighbours whose union is in the vocabulary, best score first and leftmost among equals.
Taking a pair merges it and offers the merged symbol's new neighbours. Characters outside the
vocabulary become byte pieces.

No piece has a space mark after another character, so merges never cross into the next word:
words are encoded on their own, and those already seen come from a bounded cache. The new
words of an Arrow batch share one agenda held in arrays, from which each step takes the best
pair of every word. Very long words have a heap each.
"""

from __future__ import annotations

import heapq
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.llm.batches import slices

SPACE = "▁"
#: Words kept by each Python worker, about 100 MB.
CACHED_WORDS = 400_000
CACHED_LENGTH = 48
LONG_WORD = 64
#: The arrays of an agenda take about 100 bytes for each character of new words.
MERGED_CHARS = 1_000_000
_WORD = re.compile(" +[^ ]*")


class PieceModel:
    """The vocabulary of a ``.model`` file, with encoding by agenda."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.library.vocab_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in ids]
        byte = [self.library.is_byte(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not byte[i]}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if byte[i]}
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path}: needs byte pieces, and pieces that don't span words")
        self.size = len(pieces)
        self.words: dict[str, bytes] = {}  # ids as 32-bit integers, quick to join
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Every pair of symbols whose union is a piece, as arrays sorted by the pair."""
        self.symbols = dict(self.ids)  # single characters without an id of their own follow the ids
        for char in sorted({c for p in self.ids for c in p} - set(self.ids)):
            self.symbols[char] = self.size + len(self.symbols) - len(self.ids)
        self.base = self.size + len(self.symbols) + 1
        self.of_char = np.full(0x110000, self.base - 1, dtype=np.int64)
        self.of_char[:128] = [self.bytes[i] for i in range(128)]
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        by_score = {s: i for i, s in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((self.symbols[p[:i]] * self.base + self.symbols[p[i:]], by_score[self.scores[p]], self.ids[p])
                       for p in self.ids for i in range(1, len(p)) if p[:i] in self.symbols and p[i:] in self.symbols)
        self.pair_keys, self.pair_order, self.pair_union = np.array([*pairs, (1 << 62, 0, 0)], dtype=np.int64).T.copy()

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """Ids of many short chains of symbols, by one agenda in arrays.

        ``place`` is each pair's place in the agenda: its score's order, then its position.
        """
        never = np.int64(1 << 62)
        symbol = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        place, union = np.full(len(symbol), never), np.zeros(len(symbol), np.int64)
        changed = np.arange(max(0, len(symbol) - 1))
        ended = []
        while len(symbol):
            key = symbol[changed] * self.base + symbol[changed + 1]
            found = np.searchsorted(self.pair_keys, key)
            good = (self.pair_keys[found] == key) & (word[changed] == word[changed + 1])
            place[changed] = np.where(good, (self.pair_order[found] << 32) + changed, never)
            union[changed] = self.pair_union[found]

            first = np.ones(len(symbol), bool)
            np.not_equal(word[1:], word[:-1], out=first[1:])
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(place, starts)
            done = best == never
            keep = np.repeat(~done, np.diff(starts, append=len(symbol)))
            ended.append((word[~keep], symbol[~keep]))
            left = best[~done] & 0xFFFFFFFF
            symbol[left] = union[left]
            place[left] = never
            keep[left + 1] = False
            touched = np.zeros(len(symbol), bool)
            touched[left] = True
            touched[left[left > 0] - 1] = True
            symbol, word, union, place, touched = (x[keep] for x in (symbol, word, union, place, touched))
            held = np.flatnonzero(place != never)
            place[held] = (place[held] >> 32 << 32) + held
            changed = np.flatnonzero(touched[:-1])
        if not ended:
            return [[] for _ in words]
        word, symbol = map(np.concatenate, zip(*ended))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids = symbol[order].tolist()
        out = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for i in set(word[symbol >= self.size].tolist()):
            out[i] = self.merge(words[i])  # it has characters that become byte pieces
        return out

    def merge(self, symbols: str) -> list[int]:
        """Ids of one chain of symbols, by the agenda."""
        part: list[str | None] = list(symbols)
        last = len(part) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        agenda: list[tuple[float, int, int, str]] = []
        scores = self.scores

        def offer(left: int, right: int) -> None:
            union = part[left] + part[right]
            if (score := scores.get(union)) is not None:
                heapq.heappush(agenda, (-score, left, right, union))

        for i in range(last):
            offer(i, i + 1)
        while agenda:
            _, left, right, union = heapq.heappop(agenda)
            if part[left] is None or part[right] is None or part[left] + part[right] != union:
                continue  # one of the two has merged otherwise since
            part[left], part[right] = union, None
            after[left] = nxt = after[right]
            if nxt <= last:
                before[nxt] = left
                offer(left, nxt)
            if before[left] >= 0:
                offer(before[left], left)
        out: list[int] = []
        for piece in part:
            if piece is not None:
                known = self.ids.get(piece)
                out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        """Encode new words, each with its leading spaces, and hold them against the library."""
        new = list(words)
        short = [w for w in new if len(w) <= LONG_WORD]
        merged = dict(zip(short, self.merge_words([w.replace(" ", SPACE) for w in short])))
        found = [merged[w] if w in merged else self.merge(w.replace(" ", SPACE)) for w in new]
        # The library puts one space before a text by itself.
        for word, ids, expected in zip(new, found, self.library.encode([w[1:] for w in new], num_threads=1)):
            if ids != expected and word != " ":
                raise ValueError(f"encoding of {word!r} differs from the library's: {ids}, {expected}")
        return dict(zip(new, found))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, exactly as the library gives them without begin and end ids."""
        out: list[np.ndarray] = []
        for some in slices(texts, MERGED_CHARS):
            split = [_WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in some]
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            known = self.words
            found = self.learn(set(chain.from_iterable(split)).difference(known))
            known.update((w, array("i", ids).tobytes()) for w, ids in found.items())
            out += [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
            for w in [w for w in found if len(w) > CACHED_LENGTH]:
                del known[w]
        return out

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ``ids``, as the library gives it."""
        return "" if ids is None else self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model for each Python worker, with its cache of words."""
    return PieceModel(path)


def encode(text: Column, model_path: str) -> Column:
    """Token ids (array of int) of each whole text; NULL and empty texts have none."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(piece_model(model_path).encode(texts.tolist()), dtype=object)

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of each array of token ids; NULL gives an empty text."""

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return pd.Series(list(map(piece_model(model_path).decode, arrays)), dtype=object)

    return text(ids)
