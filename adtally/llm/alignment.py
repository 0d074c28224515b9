"""Aligning two tokenizers' tokens of the same texts.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text can be
cut for both, and the two tokens are linked. All texts of a batch are walked in lockstep: one
vector holds each text's place in both token lists, and every step moves the side that lies
behind, or links and moves both. Texts that have ended leave the vector. A long text takes
several places, from one known cut to another, so the batch doesn't wait for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import slices
from adtally.llm.byte_bpe import ByteBpe
from adtally.llm.sentencepiece_bpe import SPACE, PieceModel
from adtally.llm.storage import discard, stored, writing

ALIGNED = "a array<int>, b array<int>, a_ends array<int>, b_ends array<int>"
DIGEST = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
#: Every so many tokens of a text, a cut is looked up, from which its next part is walked at the same time.
STRIDE = 64


class Spelling:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        shifts = self.starts[numbers] - np.cumsum(lengths) + lengths
        return self.flat[np.arange(lengths.sum()) + np.repeat(shifts, lengths)]


class LibraryPieces(PieceModel):
    """Leaves new words to the sentencepiece library."""

    def _index_pairs(self) -> None:
        pass

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        new = list(words)  # the library puts one space before a text by itself, but not before an empty one
        found = dict(zip(new, self.library.encode([w[1:] for w in new], num_threads=1)))
        return found | ({" ": [self.ids[SPACE]]} if " " in found else {})


class Aligner:
    """A byte-level tokenizer (A) and a SentencePiece model (B), with each token's bytes."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteBpe(a_path).fast, LibraryPieces(b_path)
        self.a_bytes = Spelling([self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)])
        values = {i: bytes([value]) for value, i in self.b.bytes.items()}
        pieces = map(self.b.library.id_to_piece, range(self.b.size))
        self.b_bytes = Spelling([values.get(i, piece.replace(SPACE, " ").encode()) for i, piece in enumerate(pieces)])

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text the ids of both tokenizers, and after how many of its A and B tokens the cuts lie.

        All four are empty for texts that are NULL, empty or don't come back from both tokenizers' ids.
        """
        none = np.empty(0, np.int32)
        for some in slices(texts):
            pairs = [(self.a.encode_to_numpy(" " + t, disallowed_special=()), ids) if t else (none, none)
                     for t, ids in zip(some, self.b.encode(some))]
            same = [bool(t) and self._spell(*ids, (" " + t).encode()) for t, ids in zip(some, pairs)]
            cuts = iter(self._cuts([ids for ids, ok in zip(pairs, same) if ok]))
            for (a, b), ok in zip(pairs, same):
                yield (a.astype(np.int32), b, *next(cuts)) if ok else (none,) * 4

    def _spell(self, a: np.ndarray, b: np.ndarray, text: bytes) -> bool:
        return self.a_bytes.join(a).tobytes() == text == self.b_bytes.join(b).tobytes()

    def _cuts(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not pairs:
            return
        a_stops, b_stops = (np.cumsum([len(ids[side]) for ids in pairs]) for side in (0, 1))
        a_ends = np.cumsum(self.a_bytes.lengths[np.concatenate([a for a, _ in pairs])])
        b_ends = np.cumsum(self.b_bytes.lengths[np.concatenate([b for _, b in pairs])])
        a_at, b_at = common_ends(a_ends, b_ends, a_stops - 1)
        first = np.searchsorted(a_at, a_stops)
        for i, (low, high) in enumerate(zip([0, *first[:-1]], first)):
            yield (a_at[low:high] + 1 - (a_stops[i - 1] if i else 0)).astype(np.int32), \
                  (b_at[low:high] + 1 - (b_stops[i - 1] if i else 0)).astype(np.int32)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where rising ``a_ends`` and ``b_ends`` agree, as places in each, in order.

    ``last`` are places in ``a_ends`` whose ends are known to agree, the very last among them.
    """
    probes = np.union1d(last, np.arange(STRIDE - 1, len(a_ends), STRIDE))
    found = np.searchsorted(b_ends, a_ends[probes])
    known = b_ends[found] == a_ends[probes]
    stop = probes[known] + 1
    a_at, b_at = np.concatenate([[0], stop[:-1]]), np.concatenate([[0], found[known][:-1] + 1])
    linked = []
    while len(a_at):
        a, b = a_ends[a_at], b_ends[b_at]
        same = a == b
        linked.append((a_at[same], b_at[same]))
        a_at, b_at = a_at + (a <= b), b_at + (b <= a)
        going = a_at < stop
        if not going.all():
            a_at, b_at, stop = a_at[going], b_at[going], stop[going]
    a_at, b_at = map(np.concatenate, zip(*linked))
    order = np.argsort(a_at)
    return a_at[order], b_at[order]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for each Python worker, with its caches."""
    return Aligner(a_path, b_path)


def align_tokens(text: Column, a_path: str, b_path: str) -> Column:
    """Struct of token ids ``a`` and ``b`` of a space and each whole text, and of ``a_ends`` and ``b_ends``:
    after how many tokens of each the common cuts lie.

    So group i has the tokens from ``a_ends[i - 1]`` (0 for the first) up to ``a_ends[i]``, likewise
    for B, and its last two are linked. NULL and empty texts have no tokens, nor have texts that
    either tokenizer doesn't keep as they are.
    """

    @F.pandas_udf(ALIGNED)
    def aligned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(aligner(a_path, b_path).align(texts.tolist())), columns=["a", "b", "a_ends", "b_ends"])

    return aligned(text)


@lru_cache(maxsize=1)
def _numerals(ids: int) -> Spelling:
    """Every id in decimal with each sign that can follow it."""
    return Spelling([b"%d%b" % (i, sign) for i in range(ids) for sign in (b",", b"|", b";")])


def groups_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> bytes:
    """An alignment as text: ``a1,a2|b1;a3|b2,b3`` for two groups."""
    if not len(a_ends):
        return b""
    signs = np.zeros(len(a) + len(b), np.int64)
    signs[a_ends - 1], signs[len(a) + b_ends - 1] = 1, 2
    # A group's A tokens follow the B tokens of all groups before, its B tokens all A tokens up to its own.
    a_place = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_ends[:-1]]), np.diff(a_ends, prepend=0))
    b_place = np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
    merged = np.empty(len(signs), np.int64)
    merged[np.concatenate([a_place, b_place])] = 3 * np.concatenate([a, b]) + signs
    numerals = _numerals(1 << int(max(a.max(), b.max(), (1 << 16) - 1)).bit_length())
    return numerals.join(merged).tobytes()[:-1]


def alignment_digest(aligned: Column) -> Column:
    """Sizes of an alignment, the SHA-256 of its groups as text (empty without tokens), and its links,
    each as the A id times 2^32 plus the B id."""

    @F.pandas_udf(DIGEST)
    def digest(found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for a, b, a_ends, b_ends in found.itertuples(index=False):
            text = groups_text(a, b, a_ends, b_ends)
            links = (a[a_ends - 1].astype(np.int64) << 32) + b[b_ends - 1] if text else np.empty(0, np.int64)
            rows.append((len(a), len(b), len(a_ends), hashlib.sha256(text).hexdigest() if text else "", links.tobytes()))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return digest(aligned)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``link`` and ``n``, from one column of packed links.

    The bytes of one of two linked tokens end those of the other. So there are no more pairs than
    the tokens of both vocabularies have bytes, however many texts there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.iloc[:, 0]), np.int64)
            new, times = np.unique(new, return_counts=True)
            keys, counts = _sum_by_key(np.concatenate([keys, new]), np.concatenate([counts, times]))
        yield pd.DataFrame({"link": keys, "n": counts})

    return links.mapInPandas(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def link_strength(links: Column, counted: pd.DataFrame) -> Column:
    """Of each text's links: ``n_best``, those whose count is the highest of their B id, and ``count_sum``."""
    counted = counted.sort_values("link")
    keys, n = counted["link"].to_numpy(), counted["n"].to_numpy()
    best = n == counted.groupby(counted["link"] & 0xFFFFFFFF)["n"].transform("max").to_numpy()

    @F.pandas_udf("n_best long, count_sum long")
    def strength(packed: pd.Series) -> pd.DataFrame:
        places = [np.searchsorted(keys, np.frombuffer(x, np.int64)) for x in packed]
        return pd.DataFrame([(int(best[p].sum()), int(n[p].sum())) for p in places], columns=["n_best", "count_sum"])

    return strength(links)


def alignment_report(docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: tokens, groups and links of both tokenizers, and how usual the links are.

    Rows with the same id or text are reported each for itself. A table without rows gives none.
    """
    found = alignment_digest(align_tokens(F.col(text_column), a_path, b_path))
    aligned = stored(docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*"), "aligned-tokens")
    with writing(docs.sparkSession):
        counted = link_counts(aligned.select("links")).toPandas()  # bounded by the vocabularies
    report = stored(aligned.withColumn("strength", link_strength(F.col("links"), counted))
                    .select(id_column, "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "strength.*", "groups_sha256"),
                    "alignment-report")
    discard(aligned)
    return report
