"""Stretches of words that repeat with a fixed period, as generators caught in a loop write them.

A run of period ``q`` is a stretch of words in which words ``q`` apart are the
same, ``q`` being the smallest such number, and which no neighbouring word
extends. Runs that repeat their period at least four times are reported.

They are found with a suffix automaton of the words. Its suffix links form a
tree in which the path from a prefix of the text to the root holds all endings
of that prefix. Following the text, each word recolours this path with its own
position, by the access operation of a link-cut tree. Every segment of one old
colour on the path says where its endings stood last: at distance ``q``, no
longer than the ending itself, the ending is a square of period ``q`` and the
squares that start at one word make up a run. The recoloured segments number
O(n log n) in all, however repetitive a text is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept_text binary"


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: link and longest length of every state, and the state of every prefix."""
    step, link, longest, ends = [{}], [-1], [0], []
    last = 0
    for word in words:
        new, at = len(step), last
        step.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            old = step[at][word]
            if longest[old] > longest[at] + 1:
                split = len(step)
                step.append(step[old].copy())
                link.append(link[old])
                longest.append(longest[at] + 1)
                link[old] = split
                while at >= 0 and step[at].get(word) == old:
                    step[at][word] = split
                    at = link[at]
                old = split
            link[new] = old
        ends.append(new)
        last = new
    return link, longest, ends


class LinkCutTree:
    """A fixed tree whose paths to the root are recoloured whole, each in O(log n) segments on average.

    Nodes of one colour that lie on one path are kept in a splay tree ordered by
    depth; its top node holds the colour. Colour -1 means none yet.
    """

    def __init__(self, parent: list[int]):
        self.parent = parent[:]
        self.shallow = [-1] * len(parent)
        self.deep = [-1] * len(parent)
        self.colour = [-1] * len(parent)

    def _is_top(self, node: int) -> bool:
        above = self.parent[node]
        return above < 0 or (self.shallow[above] != node and self.deep[above] != node)

    def _rotate(self, node: int) -> None:
        parent, shallow, deep = self.parent, self.shallow, self.deep
        above = parent[node]
        top = parent[above]
        if top >= 0:
            if shallow[top] == above:
                shallow[top] = node
            elif deep[top] == above:
                deep[top] = node
        near, far = (shallow, deep) if shallow[above] == node else (deep, shallow)
        moved = far[node]
        near[above] = moved
        if moved >= 0:
            parent[moved] = above
        far[node] = above
        parent[above], parent[node] = node, top

    def _splay(self, node: int) -> None:
        """Bring ``node`` to the top of its segment, colour included."""
        while not self._is_top(node):
            above = self.parent[node]
            if self._is_top(above):
                self.colour[node] = self.colour[above]
            else:
                top = self.parent[above]
                if self._is_top(top):
                    self.colour[node] = self.colour[top]
                same_side = (self.shallow[above] == node) == (self.shallow[top] == above)
                self._rotate(above if same_side else node)
            self._rotate(node)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root; yield the deepest node and old colour of each segment on it."""
        below, at = -1, node
        while at >= 0:
            self._splay(at)
            yield at, self.colour[at]
            cut = self.deep[at]
            if cut >= 0:
                self.colour[cut] = self.colour[at]  # what lies deeper keeps its colour
            self.deep[at] = below
            below, at = at, self.parent[at]
        self._splay(node)
        self.colour[node] = colour


def loops(words: list, first: int = 0) -> list[tuple[int, int, int]]:
    """Runs of ``words`` as (start, length, period), the first word having number ``first``."""
    link, longest, ends = suffix_links(words)
    tree, found = LinkCutTree(link), {}
    for at, node in enumerate(ends):
        for deepest, before in tree.recolour(node, at):
            period, size = at - before, longest[deepest]
            if before >= 0 and size >= (MIN_REPEATS - 1) * period and size + period >= MIN_WORDS:
                found[at + 1 - size - period, period] = at + 1
    return [(first + start, end - start, period) for (start, period), end in found.items()]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), by start and period.

    Every word of a run stands in it at least four times. Words that are rarer
    than that therefore part the text into pieces, and again each piece, until
    only pieces remain that can hold runs. Ordinary prose leaves none.
    """
    found, pieces = [], [(0, words)]
    while pieces:
        start, piece = pieces.pop()
        counts = Counter(piece)
        if len(piece) >= MIN_WORDS and min(counts.values()) >= MIN_REPEATS:
            found += loops(piece, start)
            continue
        at = start
        for frequent, part in groupby(piece, lambda word: counts[word] >= MIN_REPEATS):
            part = list(part)
            if frequent and len(part) >= MIN_WORDS:
                pieces.append((at, part))
            at += len(part)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with each run shortened to its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return (doc_id, runs, kept_text) for every row of ``docs``.

    ``runs`` lists each run's first word (from 0), length and period in words,
    by start and period. ``kept_text`` is the text as UTF-8 bytes with every run
    cut down to its first period and one blank between words. Words are parted
    by ASCII white space. A NULL or empty text has no runs and an empty
    ``kept_text``; rows with equal or NULL ids are judged each by itself.
    Texts of any length are read whole; memory grows with the longest single
    text, to about 1 KB for each word of its repetitive part. There is no
    shuffle, and other columns are not read.
    """

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                runs, kept = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    found = find_runs(words)
                    runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                    kept.append(b" ".join(without_repeats(words, found)))
                columns = [part.column("doc_id"), pa.array(runs, run_type), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "kept_text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of the text without them.

    Of runs of equal length the first counts, then the one of smallest period.
    Without a run ``start``, ``length``, ``period`` and ``exponent_milli`` (length
    over period, in thousandths) are NULL.
    """
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
