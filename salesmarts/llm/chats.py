"""Training text of conversations, rebuilt from the event log of a chat service.

The log has one row per event of a message, numbered in ``seq`` within its
conversation:

* ``message`` starts a message with some text,
* ``delta`` streams more text to it,
* ``edit`` replaces its text,
* ``regenerate`` starts its text anew.

The last two also take back all later messages, which answered the old text.

In the formatted text a message is ``<turn>role``, a line feed, its text and
``</turn>``, a line feed. A text that itself contains a marker gets a backslash
after the ``<``, one more than it has already, which reading takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESTARTS = ("edit", "regenerate")
#: Characters after which a formatted conversation goes on in another row.
PART_CHARS = 1 << 20

CHATS = "conv_id long, part long, text string, loss array<struct<start: long, end: long>>"
REPORT = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ESCAPED = re.compile(r"<\\(\\*/?turn>)")
_TURN = re.compile(r"<turn>(.*)\n((?s:.*?))</turn>\n")


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every marker in it, escaped or not."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that ``events`` (conv_id, seq, kind, message, role, text) lead to: (conv_id, message, role, text).

    ``message`` numbers the messages of a conversation. An event counts unless a
    later one restarts its message or an earlier message. NULL texts are empty.
    Events are dealt out by conversation and sorted by ``seq``; equal numbers are
    taken by message and text, and rows without a ``conv_id`` make up one
    conversation. Long conversations are sorted on disk; only the text of one
    message is held at a time.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("message"), F.desc("text")).rowsBetween(Window.unboundedPreceding, -1)
    restarted = F.min(F.when(F.col("kind").isin(*RESTARTS), F.col("message"))).over(later)
    columns = [F.col("conv_id").cast("long"), "seq", "kind", "message", "role", F.coalesce("text", F.lit("")).alias("text")]
    current = events.select(*columns).repartition("conv_id").withColumn("restarted", restarted).where("restarted is null or message < restarted")
    pieces = F.array_sort(F.collect_list(F.struct("seq", "text")))
    return current.groupBy("conv_id", "message").agg(
        F.max_by("role", "seq").alias("role"), F.array_join(F.transform(pieces, lambda p: p.text), "").alias("text")
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Fold ``events`` into conversations and return them as training text: (conv_id, part, text, loss).

    ``loss`` lists the stretches of ``text``, in characters, that a model is
    trained to write: the texts of the assistant. A conversation is one row, or
    several of whole messages if it has more than a million characters. The
    parts of a conversation follow each other in one partition. A line feed in a
    role is written as a blank, a NULL role as an empty one.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    turns = fold_events(events).select("conv_id", "message", role.alias("role"), escape(F.col("text")).alias("text"))
    ordered = turns.sortWithinPartitions("conv_id", "message").select("conv_id", "role", "text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def row(number: int, texts: list[str], loss: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conversation]), pa.array([number]), pa.array(["".join(texts)]), pa.array([loss], spans)], ["conv_id", "part", "text", "loss"])

        for conversation, group in groupby(_rows(batches), lambda r: r[0]):
            part, texts, loss, size = 0, [], [], 0
            for _, role, text in group:
                start = size + len(f"<turn>{role}\n")
                texts.append(f"<turn>{role}\n{text}</turn>\n")
                size += len(texts[-1])
                if role == "assistant":
                    loss.append({"start": start, "end": start + len(text)})
                if size >= PART_CHARS:
                    yield row(part, texts, loss)
                    part, texts, loss, size = part + 1, [], [], 0
            if texts:
                yield row(part, texts, loss)

    return ordered.mapInArrow(render, CHATS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every message in a formatted text."""
    return [(role, unescape(said)) for role, said in _TURN.findall(text)]


def chat_report(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back, as ``format_chats`` returns them, and digest what they hold.

    ``turns_sha256`` covers role and text of every message, each followed by a
    line feed, and ``loss_sha256`` what the model is trained to write.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, parts in groupby(_rows(batches), lambda r: r[0]):
            n_turns, loss_chars, chars, turns, trained = 0, 0, 0, sha256(), sha256()
            for _, _, text, loss in parts:
                chars += len(text)
                for role, said in read_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(said)
                    trained.update(said.encode())
            out.append((conversation, n_turns, turns.hexdigest(), loss_chars, trained.hexdigest(), chars))
        if out:
            names = [field.split()[0] for field in REPORT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(*out)], names)

    return chats.mapInArrow(report, REPORT)
