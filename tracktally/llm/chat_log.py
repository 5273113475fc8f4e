"""Chat logs as training text: rebuilds final messages from their events and renders them.

A chat service logs events: pieces of a streamed answer, edits, and requests
to answer again. Events are grouped by conversation and message, sorted by
their sequence number and folded into the text that the message ended with.
Each message is then rendered between turn marks, with the place of the text
that a model shall learn. A conversation's training text is that of its
messages, one after another; there is one row for each message, so a very
long conversation is spread over many tasks.

Strings that chat models read as control tokens are escaped inside roles and
texts: a backslash follows their first character. Texts that hold such an
escape already get one more, so every text can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What may follow the first character of a control token of common chat templates, this one's included.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"

#: Kinds of events after which earlier pieces of the message no longer count.
RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """The text without control tokens."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def replay(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text``: every message as its events left it.

    ``events`` has ``conv_id``, ``message`` (of any type that can be sorted;
    it orders the conversation), ``seq``, ``kind``, ``role`` and ``text``. An
    ``edit`` or ``regenerate`` event replaces what the message held by its own
    text; any other event adds its text. Null texts add nothing, the first
    role given is the message's, and a message without one has an empty role.
    An event delivered twice counts once, and events with one number are taken
    by kind and text. Null ids make a conversation or message of their own.
    Other columns are ignored; without events there are no messages.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", F.coalesce("kind", F.lit("")).alias("kind"), text.alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i)))
    live = F.slice("log", F.coalesce(restart, F.lit(0)) + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select(
        "conv_id",
        "message",
        F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id``, ``message``, ``formatted``, ``loss_start`` and ``loss_chars`` of every message.

    ``formatted`` is the message's part of the training text. Its
    ``loss_chars`` code points from ``loss_start`` (from 0) on are under the
    loss mask: the whole text of messages with the role ``learn``, nothing of
    the others. Null roles and texts count as empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    learnt = F.coalesce(F.col("role") == learn, F.lit(False))
    parts = messages.select("conv_id", "message", head.alias("head"), text.alias("body"), learnt.alias("learnt"))
    return parts.select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.length("head").cast("long").alias("loss_start"),
        F.when(F.col("learnt"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role``, ``text`` and ``learnt`` (the text under the loss mask), read from rendered messages."""
    head = F.substring_index("formatted", TEXT, 1)
    body = F.substring_index(F.substring_index("formatted", TEXT, -1), END, 1)
    masked = F.substring(F.col("formatted"), (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    return formatted.select(
        "conv_id",
        "message",
        unescape(F.substring_index(head, TURN, -1)).alias("role"),
        unescape(body).alias("text"),
        unescape(masked).alias("learnt"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, to compare written training text with its source.

    ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of
    each message), ``loss_chars`` and ``loss_sha256`` (of all text under the
    loss mask) are taken from what :func:`read_back` finds;
    ``formatted_chars`` is the length of the training text. The messages of a
    conversation pass one task in order, row by row, as a digest demands.
    """
    length = formatted.select("conv_id", "message", "formatted", "loss_start", "loss_chars")
    # The window sorts each conversation into one task, and spills instead of holding it.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("message"))
    placed = length.withColumn("message", F.struct(place.alias("place"), F.length("formatted").alias("chars")))
    turns = read_back(placed).select("conv_id", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"), "learnt", "message.*")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state = None
        for batch in batches:
            done = []
            for conv, turn, learnt, place, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    done += [state] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(turn.encode())
                state[3] += len(learnt)
                state[4].update(learnt.encode())
                state[5] += chars
            yield _rows(done, names, batch.schema.field("conv_id").type)
        if state:
            yield _rows([state], names, batch.schema.field("conv_id").type)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(add_up, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _rows(done: list[list], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    types = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in (row[i] for row in done)] for i in range(len(names))]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
