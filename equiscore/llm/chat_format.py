"""Format conversations for training by a template, with a loss mask, and read them back.

A template is a small declaration: the marks around a turn, which role may follow which, and which
roles are learned. A finite-state machine walks over the roles of a conversation. Its state is the role
of the last turn; a turn that the template doesn't allow in that state is marked as out of order,
and the machine goes on from it. Every turn gives three segments of text: its head, its body and its end.
Only the bodies of learned roles count for the loss.

A text that holds the template's marks can't end a turn or open another. Every mark begins with "<|",
and in texts and roles a backslash is put between these two characters. One more goes where backslashes
stand there already, so taking one away gives the text back.

Turns are sorted within a partition by conversation and pass through the machine one by one. No
conversation is held in memory as a whole, however long it is.

Defined results for odd input: a null role or text counts as an empty one; turns with a null number come
first; turns with equal numbers follow each other by role and text; repeated turns are formatted each
time; rows with a null key form one conversation with a null key; extra columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.llm.routing import NO_KEY

HEAD, BODY, END = "head", "body", "end"
START = "start"
# An opening of a mark, and the same with backslashes inside.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
# Segments leave Python in batches of about so many characters; a turn counts as some more than its text.
CHARACTERS_AT_ONCE, ROW_SIZE = 2_000_000, 300
SEGMENT_COLUMNS = ["id", "place", "kind", "segment", "loss", "in_order"]


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that may follow each role, and the roles whose texts are learned."""

    head: str = "<|im_start|>"
    end: str = "<|im_end|>"
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", "tool"}), "tool": frozenset({"assistant", "tool"}),
    })
    learned: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        if not (self.head.startswith("<|") and self.end.startswith("<|")):
            raise ValueError('marks must begin with "<|", which is what texts are escaped for')

    def segments(self, role: str, text: str) -> list[tuple[str, str, bool]]:
        """(kind, text, whether it counts for the loss) of one turn."""
        name = escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(HEAD, f"{self.head}{name}\n", False), (BODY, escaped(text), role in self.learned), (END, f"{self.end}\n", False)]

    def turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        name, text = formatted.removeprefix(self.head).removesuffix(f"{self.end}\n").split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(name))
        return role, unescaped(text)


def escaped(text: str) -> str:
    return OPENING.sub(r"<\1\\|", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def format_conversations(turns: DataFrame, template: Template = Template(), key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The segments of every conversation, in order within each partition.

    Columns: the key, place (number of the turn, from 0), kind ('head', 'body' or 'end'), segment (its
    text), loss (whether it is learned) and in_order (whether the template allows the turn there).
    """
    rows = turns.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(turn).alias("number"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "body"))))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, place, state, out, size = None, -1, START, [], 0
        for batch in batches:
            for id_, role_, text_ in zip(batch["id"], batch["role"], batch["body"]):
                if id_ != current:
                    current, place, state = id_, -1, START
                place += 1
                in_order = role_ in template.follows.get(state, ())
                state = role_
                out += [(id_, place, *segment, in_order) for segment in template.segments(role_, text_)]
                size += ROW_SIZE + len(text_)
                if size >= CHARACTERS_AT_ONCE:
                    yield pd.DataFrame(out, columns=SEGMENT_COLUMNS)
                    out, size = [], 0
        if out:
            yield pd.DataFrame(out, columns=SEGMENT_COLUMNS)

    ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("number"), "role", "body")
    return named(ordered.drop("number").mapInPandas(
        formatted, "id bigint, place bigint, kind string, segment string, loss boolean, in_order boolean"), key)


def named(found: DataFrame, key: str) -> DataFrame:
    """The result under the name of its key, which is null again where it was."""
    return found.select(F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), *found.columns[1:])


class Reader:
    """Reads the segments of one conversation back, one after another."""

    def __init__(self, key: int, template: Template):
        self.key, self.template, self.open = key, template, []
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.turns_digest, self.loss_digest, self.in_order = sha256(), sha256(), True

    def add(self, kind: str, segment: str, loss: bool, in_order: bool) -> None:
        self.open.append(segment)
        self.formatted_chars += len(segment)
        self.in_order &= in_order
        if loss:
            learned = unescaped(segment)
            self.loss_chars += len(learned)
            self.loss_digest.update(learned.encode())
        if kind == END:
            role, text = self.template.turn("".join(self.open))
            self.turns_digest.update(f"{role}\n{text}\n".encode())
            self.turns += 1
            self.open = []

    def row(self) -> tuple:
        return (self.key, self.turns, self.turns_digest.hexdigest(), self.loss_chars, self.loss_digest.hexdigest(),
                self.formatted_chars, self.in_order)


def read_back(segments: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """Per conversation what its formatted text holds: turns, learned characters, their digests, and in_order.

    ``segments`` comes from ``format_conversations``, whose order within partitions is used.
    """
    schema = ("id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
              "in_order boolean")

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, reader = [c.split(" ")[0] for c in schema.split(", ")], None
        for batch in batches:
            rows = []
            for id_, place, *segment in zip(*(batch[c] for c in SEGMENT_COLUMNS)):
                if place == 0 and segment[0] == HEAD:
                    rows += [reader.row()] if reader else []
                    reader = Reader(id_, template)
                reader.add(*segment)
            yield pd.DataFrame(rows, columns=names)
        if reader:
            yield pd.DataFrame([reader.row()], columns=names)

    rows = segments.select(F.coalesce(F.col(key), F.lit(NO_KEY)).alias("id"), *SEGMENT_COLUMNS[1:])
    return named(rows.mapInPandas(summed, schema), key)
