"""Cutting batches of texts by size."""

from __future__ import annotations

from collections.abc import Iterator


def slices(texts: list[str | None], chars: int = 250_000) -> Iterator[list[str | None]]:
    """Runs of consecutive texts that end with the text that reaches ``chars`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= chars:
            yield run
            run, size = [], 0
    yield run
