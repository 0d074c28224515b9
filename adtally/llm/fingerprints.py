"""Document fingerprints by winnowing, with DataFrame functions only.

Every run of a few words has a hash. Of each window of neighbouring hashes the smallest is kept,
the rightmost of equal ones, with its place. So two texts that share a run of ``gram + window - 1``
words share a fingerprint from it, and no shared run shorter than ``gram`` words counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 6
#: Words are cut at blanks. Letters of scripts without blanks are words, and very long words are cut.
WORD = r"[฀-๿぀-ヿ㐀-鿿]|[^\s฀-๿぀-ヿ㐀-鿿]{1,24}+"
_LAST = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of each whole text as array<struct<position int, hash int>>, by position.

    Positions count words from 0. Case doesn't matter. A text with fewer words than ``gram`` has
    one hash of them all; NULL, empty and blank texts have none.
    """
    following = lambda xs, i, n: [F.get(xs, i + step) for step in range(1, n)]  # NULL after the end, which both users skip
    runs = lambda xs, n: F.greatest(F.lit(1), F.size(xs) - (n - 1))
    # A hash of 31 bits, then the place counted backwards: the smallest is the rightmost of equal hashes.
    key = lambda words: F.slice(F.transform(words, lambda w, i: F.shiftleft(
        F.shiftrightunsigned(F.hash(w, *following(words, i, gram)), 1).cast("long"), 32) + (F.lit(_LAST) - i)), F.lit(1), runs(words, gram))
    least = lambda keys: F.slice(F.transform(keys, lambda k, i: F.least(k, k, *following(keys, i, window))), F.lit(1), runs(keys, window))
    words = F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    kept = F.array_distinct(_let(_let(words, key), least))
    return F.transform(kept, lambda k: F.struct(
        (F.lit(_LAST) - k.bitwiseAND(F.lit((1 << 32) - 1))).cast("int").alias("position"), F.shiftright(k, 32).cast("int").alias("hash")))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: twice the hashes that two fingerprints share, over those of both. 1 if both have none."""
    x, y = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    both = F.size(x) + F.size(y)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(x, y)) / F.greatest(both, F.lit(1)))


def fingerprint_text(found: Column) -> Column:
    """The hashes of a fingerprint in hexadecimal, by position."""
    return F.array_join(F.transform(found["hash"], lambda x: F.lower(F.hex(x))), ",")
