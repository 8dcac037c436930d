"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system message and then user and assistant
messages in turn, ending with the assistant: ``(s?(ua)+)?`` in role initials.
Every message is kept, given the role that is due, or deleted, and messages
with empty text may be inserted anywhere. Of the cheapest edits those are taken
whose initials (Delete, Insert, Keep, Rerole), read in order, come first in the
alphabet.

The edits are found by depth-first branch and bound. A node is a number of
messages dealt with and the place reached in the pattern. A prefix of edits is
given up when its cost and the least that the remaining messages can cost exceed
the best solution so far, or when the node was reached before by a better
prefix. Conversations are read as a stream, some messages at a time: edits on
which all remaining prefixes agree are final, so that memory does not grow with
the length of a conversation.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"
#: Place in the pattern after a message, by the place before it and the role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM} | {(at, "u"): USER for at in (START, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
#: What it takes at most to go on from the first place as one could from the second: inserted and deleted messages.
DETOUR_COST = {
    (START, SYSTEM): 0,
    (START, USER): INSERT_COST,
    (START, ASSISTANT): 0,
    (SYSTEM, START): 2 * INSERT_COST + DELETE_COST,
    (SYSTEM, USER): INSERT_COST,
    (SYSTEM, ASSISTANT): 2 * INSERT_COST,
    (USER, START): INSERT_COST + DELETE_COST,
    (USER, SYSTEM): INSERT_COST,
    (USER, ASSISTANT): INSERT_COST,
    (ASSISTANT, START): DELETE_COST,
    (ASSISTANT, SYSTEM): 0,
    (ASSISTANT, USER): INSERT_COST,
}
#: Messages searched at a time.
STRETCH = 16

EDITS = "conv_id long, step long, edit string, fault string, turn long, role string, text string, new_role string, cost long"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def fault_of(text: str, seen_before: bool) -> str | None:
    """The first fault of a message: without text, said before in the same role, or cut off before its sentence ended."""
    said = text.rstrip(WHITE_SPACE)
    if not said:
        return BLANK
    if seen_before:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


def due(place: int) -> str:
    """Role of the message that an edit may put at ``place``."""
    return "assistant" if place == USER else "user"


def search(messages: list[tuple[str, str | None]], prefixes: dict, last: bool) -> dict:
    """Carry ``prefixes`` over ``messages``: the best (cost, edits) for each place reached after them.

    ``messages`` are (role initial, fault) pairs. Places that cannot be part of
    the best solution are left out. ``last`` tells that nothing follows, so that
    only the best complete solution is wanted.
    """
    count = len(messages)
    at_least = [0] * (count + 1)
    for i in reversed(range(count)):
        at_least[i] = at_least[i + 1] + (DELETE_COST if messages[i][1] else 0)
    slack = 0 if last else max(DETOUR_COST.values())
    reached: list[dict] = [{} for _ in range(count + 1)]
    incumbent = None
    stack = [(0, place, prefix) for place, prefix in sorted(prefixes.items(), key=lambda p: p[1], reverse=True)]
    while stack:
        i, place, prefix = stack.pop()
        cost, edits = prefix
        if incumbent is not None and cost + at_least[i] > incumbent + slack:
            continue
        if any(prefix >= known if at == place else cost > known[0] + DETOUR_COST[at, place] for at, known in reached[i].items()):
            continue
        reached[i][place] = prefix
        if i == count and (not last or place in COMPLETE):
            incumbent = cost if incumbent is None else min(incumbent, cost)
        role = due(place)[0]
        choices = [(INSERT_COST, "I", i, NEXT[place, role])]
        if i < count:
            initial, fault = messages[i]
            choices.append((DELETE_COST, "D", i + 1, place))
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault else 0
                choices.append((REROLE_COST + extra, "R", i + 1, NEXT[place, role]))
                if (place, initial) in NEXT:
                    choices.append((extra, "K", i + 1, NEXT[place, initial]))
        # the cheapest edit is tried first
        stack += [(then, to, (cost + price, edits + edit)) for price, edit, then, to in sorted(choices, reverse=True)]
    ends = reached[count]
    if last:
        place = min((p for p in COMPLETE if p in ends), key=lambda p: ends[p])
        return {place: ends[place]}
    return {p: end for p, end in ends.items() if all(end[0] <= ends[at][0] + DETOUR_COST[at, p] for at in ends if at != p)}


def repair(messages: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one conversation, given as (turn, role, text, seen before) in order.

    Yields (edit, fault, turn, role, text, new role, cost); an inserted message has no turn, role and text.
    """
    place, prefixes, waiting = START, {START: (0, "")}, deque()
    messages, last = iter(messages), False
    while not last:
        stretch = []
        for turn, role, text, seen in messages:
            stretch.append((role[:1], fault_of(text, seen)))
            waiting.append((stretch[-1][1], turn, role, text))
            if len(stretch) == STRETCH:
                break
        last = len(stretch) < STRETCH
        prefixes = search(stretch, prefixes, last)
        final = commonprefix([edits for _, edits in prefixes.values()])
        for edit in final:
            fault, turn, role, text = (None,) * 4 if edit == "I" else waiting.popleft()
            cost = {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
            new_role = None if edit == "D" else role if edit == "K" else due(place)
            if new_role:
                place = NEXT[place, new_role[0]]
                cost += TRUNCATED_COST if fault else 0
            yield edit, fault, turn, role, text, new_role, cost
        prefixes = {p: (cost, edits[len(final) :]) for p, (cost, edits) in prefixes.items()}


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Edits that make every conversation of ``messages`` (conv_id, turn, role, text) sound, one row each.

    ``step`` numbers the edits of a conversation; ``role`` and ``text`` are the
    message as it was, ``new_role`` its role in the repaired conversation (NULL:
    deleted), ``fault`` its first fault. NULL roles and texts count as empty.
    Messages are taken by turn, NULL turns first, equal turns by role and text.
    Repeated rows are duplicates of the first one. Rows without a ``conv_id``
    make up one conversation. Other columns are not read, and an empty table
    gives no rows.

    The messages are shuffled once, by conversation. A very long conversation
    is sorted on disk and passes through its task as a stream. The edits of a
    conversation leave that task one after another, in order.
    """
    empty = F.lit("")
    wanted = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = wanted.repartition("conv_id").withColumn("seen", F.row_number().over(said) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    names = [field.split()[0] for field in EDITS.split(", ")]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64() if name in ("conv_id", "step", "turn", "cost") else pa.string()) for name in names])
        out = []
        for conversation, group in groupby(_rows(batches), lambda row: row[0]):
            for step, found in enumerate(repair(row[1:] for row in group)):
                out.append((conversation, step, *found))
                if len(out) == 1024:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return ordered.mapInArrow(edit, EDITS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_report(messages: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``messages`` and what its repair took, one row each.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbours whose roles do not follow each other; ``audit``
    has the initials of all edits. ``repaired_sha256`` is the digest of the
    repaired messages as ``role:text`` lines.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conversation, group in groupby(_rows(batches), lambda row: row[0]):
            counts, turns, illegal, cost, audit, before = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [None, None, 0], 0, 0, [], None
            digest, separator = sha256(), b""
            for _, _, edit, fault, turn, role, text, new_role, price in group:
                audit.append(edit)
                cost += price
                if fault:
                    counts[fault] += 1
                if edit != "I":
                    if turn is not None and turn != turns[1]:
                        turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                if new_role is not None:
                    digest.update(separator + f"{new_role}:{text or ''}".encode())
                    separator = b"\n"
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
            out.append((conversation, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if out:
            names = [field.split()[0] for field in REPORT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(*out)], names)

    return repair_conversations(messages).mapInArrow(report, REPORT)
