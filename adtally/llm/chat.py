"""Chat formatting: conversations as text segments with loss flags, by a declared template.

A finite-state machine over roles checks the order of turns. Each turn gives three segments:
an opening, its text and a closing. Only texts of the template's loss roles count for the
loss. Control strings inside texts are escaped, so the output can be read back exactly.
Conversations stream through sorted partitions, turn by turn, so a long one needs no more
memory than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = "start"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, roles that count for the loss, and the turns each state allows.

    A state is named for the role that led to it. ``final`` states may end a conversation.
    """

    opening: str = "<|im_start|>"
    header_end: str = "\n"
    closing: str = "<|im_end|>"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    allowed: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user", "tool"), "tool": ("assistant", "tool")})
    final: frozenset[str] = frozenset({"assistant"})


def escape(text: str) -> str:
    """A text without ``<|``: each gets a backslash inside, and one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def chat_segments(turns: DataFrame, template: Template = Template(), id_column: str = "conv_id") -> DataFrame:
    """Segments of every conversation, in order within partitions that hold it whole.

    ``turns`` has ``turn``, ``role`` and ``text``. Turns with equal numbers follow by role and
    text; NULL roles and texts count as empty, and a NULL number comes first. Columns: the
    conversation's id, ``segment`` (from 0), ``text``, ``loss``, and ``valid``: false from the
    first turn that the template doesn't allow there.
    """
    names = [id_column, "segment", "text", "loss", "valid"]

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, number, state, valid = object(), 0, START, True
        for batch in batches:
            rows = []
            for conversation, role, text in batch.itertuples(index=False):
                if conversation != current:
                    current, number, state, valid = conversation, 0, START, True
                valid = valid and role in template.allowed.get(state, ())
                state = role
                for part, loss in ((template.opening + _escape_role(role) + template.header_end, False),
                                   (escape(text), role in template.loss_roles), (template.closing, False)):
                    rows.append((conversation, number, part, loss, valid))
                    number += 1
            yield pd.DataFrame(rows, columns=names)

    ordered = (turns.select(F.col(id_column).cast("string").alias("id"), "turn",
                            *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))
    found = ordered.select("id", "role", "text").mapInPandas(
        segments, f"`{id_column}` string, segment long, text string, loss boolean, valid boolean")
    return found.withColumn(id_column, F.col(id_column).cast(turns.schema[id_column].dataType))


class _Reader:
    """Reads one conversation back from its formatted text, keeping no more than a turn."""

    def __init__(self, template: Template):
        self.template, self.rest = template, ""
        self.turns = self.loss_chars = self.chars = 0
        self.valid, self.role = True, ""
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, valid: bool) -> None:
        self.chars += len(text)
        self.valid = self.valid and valid
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.rest += text
        if text == self.template.closing:
            turn = self.rest.removeprefix(self.template.opening).removesuffix(self.template.closing)
            role, _, said = turn.partition(self.template.header_end)
            self.role = _unescape_role(role)
            self.all.update(f"{self.role}\n{unescape(said)}\n".encode())
            self.turns += 1
            self.rest = ""


def read_back(segments: DataFrame, template: Template = Template(), id_column: str = "conv_id") -> DataFrame:
    """One row for each conversation, from the output of ``chat_segments`` alone.

    ``turns_sha256`` is over role, newline, text, newline of every turn; ``loss_sha256`` over all
    text that counts for the loss. ``valid``: the template allows every turn and the end.
    """
    kind = segments.schema[id_column].dataType
    schema = T.StructType.fromDDL(f"`{id_column}` string, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long, valid boolean")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reader = None, None

        def row() -> tuple:
            return (current, reader.turns, reader.all.hexdigest(), reader.loss_chars, reader.loss.hexdigest(),
                    reader.chars, reader.valid and reader.role in template.final)

        for batch in batches:
            rows = []
            for conversation, number, text, loss, valid in batch.itertuples(index=False):
                if number == 0:
                    rows += [row()] if reader else []
                    current, reader = conversation, _Reader(template)
                reader.add(text, loss, valid)
            yield pd.DataFrame(rows, columns=schema.names)
        if reader:
            yield pd.DataFrame([row()], columns=schema.names)

    return (segments.withColumn(id_column, F.col(id_column).cast("string")).mapInPandas(digest, schema)
            .withColumn(id_column, F.col(id_column).cast(kind)))
