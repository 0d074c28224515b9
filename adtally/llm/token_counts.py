"""Edit-aware token counts: a segment tree over each document's pre-tokens.

A leaf covers a run of parts whose ids don't depend on their surroundings (see ``byte_bpe``),
and every inner node holds the characters and tokens below it. An edit walks down to the leaves
it touches, re-encodes only those (with a neighbour where the edit reaches a leaf's edge) and
corrects the sums above them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.llm.batches import slices
from adtally.llm.byte_bpe import ByteBpe, byte_bpe, parts_of

LEAF_PARTS = 16
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITED = f"text string, tree {TREE}, n_tokens long, n_encoded_chars long"
EDITED_COLUMNS = ["text", "tree", "n_tokens", "n_encoded_chars"]


@dataclass
class CountTree:
    """Sums in heap order: node 1 is the root, node i has children 2i and 2i + 1."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, lengths: list[int], counts: list[int]) -> CountTree:
        leaves = 1
        while leaves * LEAF_PARTS < len(lengths):
            leaves *= 2
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        tree.fill(range(leaves), lengths, counts)
        return tree

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def fill(self, leaves: range, lengths: list[int], counts: list[int]) -> None:
        """Deal parts evenly to ``leaves`` and correct the sums above."""
        cuts = np.linspace(0, len(lengths), len(leaves) + 1).astype(int)
        for sums, values in ((self.chars, lengths), (self.tokens, counts)):
            total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            sums[leaves.start + self.leaves:leaves.stop + self.leaves] = np.diff(total[cuts])
            low, high = leaves.start + self.leaves, leaves.stop - 1 + self.leaves
            while low > 1:
                low, high = low // 2, high // 2
                sums[low:high + 1] = sums[2 * low:2 * high + 2].reshape(-1, 2).sum(axis=1)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, new: str, encoder: ByteBpe) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded."""
        # A cut depends on the characters on both its sides, so the edit's neighbours count as touched.
        first, low = self.leaf_at(max(0, start - 2))
        last, at = self.leaf_at(min(len(text), end + 1))
        high = at + int(self.chars[last + self.leaves])
        region = text[low:start] + new + text[end:high]
        parts = parts_of(region)
        self.fill(range(first, last + 1), list(map(len, parts)), encoder.counts([parts])[0])
        return text[:start] + new + text[end:], len(region)


def _trees(texts: list[str], encoder: ByteBpe) -> list[CountTree]:
    out = []
    for some in slices(texts):
        split = list(map(parts_of, some))
        out += [CountTree.build(list(map(len, parts)), n) for parts, n in zip(split, encoder.counts(split))]
    return out


def _edit(text: str, sums: CountTree, changes: list | None, encoder: ByteBpe) -> tuple:
    """A row of ``EDITED``; corrects ``sums``."""
    encoded = 0
    for change in changes if changes is not None else ():
        start = min(max(0, int(change["start"] or 0)), len(text))
        end = min(max(start, int(change["end"] or 0)), len(text))
        text, n = sums.edit(text, start, end, change["replacement"] or "", encoder)
        encoded += n
    return text, {"chars": sums.chars, "tokens": sums.tokens}, int(sums.tokens[1]), encoded


def count_tree(text: Column, tokenizer_path: str) -> Column:
    """Each text's tree of counts; its token count is ``tokens[1]``. NULL counts as empty."""

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        out = _trees([t or "" for t in texts], byte_bpe(tokenizer_path))
        return pd.DataFrame({"chars": [t.chars for t in out], "tokens": [t.tokens for t in out]})

    return trees(text)


def apply_edits(text: Column, tree: Column, edits: Column, tokenizer_path: str) -> Column:
    """Apply ``edits`` (array of struct<start, end, replacement>, each to the text its
    predecessors left, in code points) and return the new text, tree and token count.

    Bounds outside the text are moved to its ends; NULL bounds or texts count as 0 or empty.
    """

    @F.pandas_udf(EDITED)
    def edited(texts: pd.Series, trees: pd.DataFrame, lists: pd.Series) -> pd.DataFrame:
        rows = [_edit(text or "", CountTree(np.array(chars, np.int32), np.array(tokens, np.int32)), changes, byte_bpe(tokenizer_path))
                for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], lists)]
        return pd.DataFrame(rows, columns=EDITED_COLUMNS)

    return edited(text, tree, edits)


def count_and_edit(text: Column, edits: Column, tokenizer_path: str) -> Column:
    """``apply_edits`` on texts that have no tree yet, which is built on the way; with the count before (``n_tokens_before``)."""

    @F.pandas_udf(f"{EDITED}, n_tokens_before long")
    def edited(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        encoder, rows = byte_bpe(tokenizer_path), []
        texts = [t or "" for t in texts]
        for text, sums, changes in zip(texts, _trees(texts, encoder), lists):
            before = int(sums.tokens[1])
            rows.append((*_edit(text, sums, changes, encoder), before))
        return pd.DataFrame(rows, columns=[*EDITED_COLUMNS, "n_tokens_before"])

    return edited(text, edits)
