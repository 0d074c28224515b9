"""Quality rules: word and line counts, and compression bands.

Text that repeats itself compresses far better than prose, and random characters far worse.
How well prose compresses depends on its length, so each length class has its own band of
allowed ratios (compressed bytes to bytes). Whole documents are tested first, then fixed
chunks (the last one is what remains), which find long texts that are good on average but
repetitive in parts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 5

REPORT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            ratio double, n_chunks long, n_odd_chunks long, base_failed boolean, kept boolean"""


@dataclass(frozen=True)
class Bands:
    """Allowed compression ratios.

    ``by_length`` holds (bytes from which the band applies, lowest, highest ratio), by
    ascending length. Shorter texts than the first entry are not judged: the frame of the
    compressed format outweighs them. A text also fails when more than ``odd_share`` of its
    chunks of ``chunk_bytes`` leave the band of a text of the chunk's length.
    """

    by_length: tuple[tuple[int, float, float], ...] = (
        (128, 0.40, 1.00),
        (256, 0.48, 0.85),
        (512, 0.45, 0.78),
        (1024, 0.43, 0.70),
        (2048, 0.42, 0.66),
        (4096, 0.40, 0.64),
        (8192, 0.38, 0.62),
        (16384, 0.36, 0.62),
        (32768, 0.33, 0.62),
    )
    chunk_bytes: int = 2048
    odd_share: float = 0.2
    level: int = 3

    def allows(self, size: int, ratio: float) -> bool:
        band = None
        for least, low, high in self.by_length:
            if size >= least:
                band = (low, high)
        return band is None or band[0] <= ratio <= band[1]


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return covered


def _compression(data: bytes, bands: Bands, compressor) -> tuple[float | None, int, int, bool]:
    """Ratio of the whole text, its chunks, those outside their band, and the verdict."""
    if not data:
        return None, 0, 0, True
    ratio = len(compressor.compress(data)) / len(data)
    size, chunks, odd = bands.chunk_bytes, -(-len(data) // bands.chunk_bytes), 0
    if chunks > 1:
        view = memoryview(data)
        parts = [view[start:start + size] for start in range(0, len(data), size)]
        odd = sum(not bands.allows(len(x), len(compressor.compress(x)) / len(x)) for x in parts)
    return ratio, chunks, odd, bands.allows(len(data), ratio) and odd <= bands.odd_share * chunks


def _report(text: str | None, bands: Bands, compressor) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at exactly the six ASCII blanks
    repeated = _repeated_words(words)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    ratio, chunks, odd, fits = _compression(data, bands, compressor)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, ratio, chunks, odd, failed, fits and not failed)


def quality_report(text: Column, bands: Bands = Bands()) -> Column:
    """A struct of counts and the verdict ``kept`` for each text.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated windows.
    ``kept``: neither that nor outside the compression bands. NULL and empty texts have no
    words and are not kept.
    """

    @F.pandas_udf(REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        names = [field.split()[0] for field in REPORT.split(",")]
        return pd.DataFrame([_report(x, bands, compressor) for x in texts], columns=names)

    return report(text)
