"""Chats rebuilt from their event logs and rendered as training text.

A chat service logs events: a message begins, its text arrives in pieces, it is
edited, or an answer is generated anew. Folding a message's events in sequence
gives its final text; the final messages in order make the conversation.

Events are folded per conversation and message, and every turn is rendered on a
row of its own, so neither step holds a conversation in one task. Only digests
of whole conversations need one ordered pass over each; it keeps a hash, not the
text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events. ``start`` begins a message, ``delta`` adds to its text,
#: ``edit`` puts another text in its place, ``regenerate`` begins an answer anew.
START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"

HEAD, END = "### ", "\n</turn>\n"
#: Control strings of the template; one backslash goes before each in a text.
_CONTROL = r"(?<!\\)(\\*+(?:###|</turn>))"
_ESCAPED = re.compile(r"(?<!\\)\\(\\*+(?:###|</turn>))")
LEARNED_ROLE = "assistant"

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) after all ``events`` (conv_id, message,
    seq, kind, role, text).

    ``message`` numbers a conversation's messages and ``seq`` orders its events.
    A message's text is what came with and after its last event other than
    ``delta``; null texts add nothing. Its role is the last one given. Events
    delivered more than once count once, and of different events with the same
    ``seq`` those with the smaller kind and text come first.
    """
    log = F.array_distinct(F.array_sort(F.collect_list(F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), "text"))))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
    folded = events.groupBy("conv_id", "message").agg(role.alias("role"), log.alias("log"))
    place = F.transform("log", lambda e, n: F.when(e.kind != DELTA, n).otherwise(-1))
    first = F.greatest(F.array_max(place), F.lit(0))
    folded = folded.select("conv_id", "message", "role", F.slice("log", first + 1, F.size("log")).alias("log"))
    return folded.select("conv_id", "message", "role", F.array_join(F.col("log.text"), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, message, formatted, loss_start, loss_chars), a row per message.

    A conversation's text is its rows' ``formatted``, one after the other in the
    order of ``message``. ``loss_start`` and ``loss_chars`` mark the code points
    of ``formatted`` to learn from: an assistant's text; both are 0 in other
    turns. Control strings inside texts are escaped; ``read_turns`` undoes that.
    A null role or text is rendered as an empty one.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(HEAD), role, F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), _escaped(F.coalesce("text", F.lit(""))).alias("body"))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    return turns.select(
        "conv_id", "message", F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.when(learned, F.length("head")).otherwise(0).cast("long").alias("loss_start"),
        F.when(learned, F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn in a rendered conversation or part of one."""
    for turn in formatted.split(END)[:-1]:
        head, _, body = turn.partition("\n")
        yield re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], head.removeprefix(HEAD)), unescape(body)


def read_back(rendered: DataFrame) -> DataFrame:
    """One row per conversation, read from the rows of ``render``: n_turns,
    turns_sha256 (of role, line feed, text, line feed for every turn),
    loss_chars and loss_sha256 of all text to learn from, without escapes, and
    formatted_chars. Digests are hex SHA-256.

    A digest runs over a conversation from its beginning, so each is read by one
    task, in order; that task holds one batch of turns at a time.
    """
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(_conversation_digests, DIGESTS)


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None

    def ended(found: list[_Conversation]) -> pa.RecordBatch:
        columns = list(zip(*(c.row() for c in found))) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in DIGESTS.split(", ")])

    for batch in batches:
        done = []
        for conv, formatted, start, size in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv != now.conv:
                done += [now] if now else []
                now = _Conversation(conv)
            now.add(formatted, formatted[start : start + size])
        yield ended(done)
    if now:
        yield ended([now])


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self, conv: int):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learned: str) -> None:
        for role, text in read_turns(formatted):
            self.all.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        learned = unescape(learned)
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars
