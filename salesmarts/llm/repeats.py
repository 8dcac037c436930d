"""Removing long byte strings that occur more than once in the corpus.

Positions are ranked by the text that follows them, in growing lengths: those
whose rank is unique at one length are settled, and only the rest is ranked at
the next. Ranks are 64-bit fingerprints, so positions of different documents
compare without a sorted copy of all suffixes. To start with few positions,
every window of ``LENGTH`` bytes is represented by the smallest fingerprint of
the ``SEED`` bytes long strings in it: equal windows have the same one at the
same place, and neighbouring windows share theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmarts.sources.catalog import cut_lineage

LENGTH = 200
SEED = 50
_PLACE_BITS = 28  # longest text: 256 MB
_STEP_BITS = 16  # longest window: 64 KB
_RUN_BITS = 27  # runs that one task may number
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_KEY = ["doc_id", "version"]  # the version tells apart different texts under one id
_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    steps = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
    return steps(_BASE), steps(pow(_BASE, -1, 1 << 64))


class Fingerprints:
    """Fingerprints of any strings inside one text."""

    def __init__(self, text: bytes) -> None:
        size = 1 << max(16, len(text).bit_length())
        powers, self._inverse = _powers(size)
        values = _VALUES[np.frombuffer(text, np.uint8)] * powers[: len(text)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def at(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._inverse[start if isinstance(start, np.ndarray) else slice(0, len(self._sums[start]))]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def _whole(prints: Fingerprints, at: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of whole runs: their text, the place of the seed in it and the number of windows."""
    first, offset, number = _unpacked(at)
    text = prints.at(first, first + number + length - 1)
    return (text + (offset * (1 << _STEP_BITS) + number).astype(np.uint64) * np.uint64(_BASE)).view(np.int64)


def _unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, distance from it to the seed, and number of windows of packed runs."""
    step = (1 << _STEP_BITS) - 1
    return at >> (2 * _STEP_BITS), (at >> _STEP_BITS) & step, at & step


def runs(text: bytes | None, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with the same representative: where they are (packed), seed and whole fingerprint."""
    if len(text or b"") >> _PLACE_BITS:
        raise ValueError(f"a text of {len(text)} bytes is longer than {1 << _PLACE_BITS}")
    windows = len(text or b"") - length + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 3
    prints = Fingerprints(text)
    seeds = prints.at(slice(0, len(text) - seed + 1), slice(seed, len(text) + 1))
    place = np.uint64((1 << _PLACE_BITS) - 1)
    smallest = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64)
    width, span = 1, length - seed + 1
    while width < span:  # minimum over ever wider windows
        shift = min(width, span - width)
        smallest = np.minimum(smallest[:-shift], smallest[shift:])
        width += shift
    chosen = (smallest & place).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    number = np.diff(np.r_[first, windows])
    at = ((first << _STEP_BITS | chosen[first] - first) << _STEP_BITS) | number
    return at, seeds[chosen[first]].view(np.int64), _whole(prints, at, length)


def _all_runs(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(text.as_py(), length, seed) for text in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate([f[i] for f in found])) for i in range(3)] if found else [pa.array([], pa.int64())] * 3
            keys = [batch.column(key).take(pa.array(rows)) for key in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, *columns], [*_KEY, "at", "seed", "whole"])

    return docs.mapInArrow(read, "doc_id long, version long, at long, seed long, whole long")


def _kinds_of_runs(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """Different runs of every batch of texts: how many there are of each, and where one of them is.

    A large group of copies thus sends one row per batch, and dealing the rows by
    seed alone serves both the count of equal runs and that of runs with the same seed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(text.as_py(), length, seed) for text in batch.column("text")]
            at, seeds, whole = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in range(3))
            whole, one, number = np.unique(whole, return_index=True, return_counts=True)
            text = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])[one], pa.int64())
            keys = [batch.column(key).take(text) for key in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, (at[one], seeds[one], whole, number))], [*_KEY, "at", "seed", "whole", "n"])

    return docs.mapInArrow(read, "doc_id long, version long, at long, seed long, whole long, n long").repartition("seed")


def _cut_and_free(df: DataFrame) -> DataFrame:
    """``df`` without its lineage, and without the shuffle files behind it, which would else stay until the driver collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return cut_lineage(df.select("*"))  # planned anew, under this setting
    finally:
        conf.set(_FREE_SHUFFLES, before)


def _run_number() -> Column:
    """A number for every row, below 2 ** 46: the task's and that within the task."""
    number = F.monotonically_increasing_id()
    task, row = F.shiftright(number, 33), number.bitwiseAND(F.lit((1 << 33) - 1))
    fits = (task < 1 << (46 - _RUN_BITS)) & (row < 1 << _RUN_BITS)
    return F.when(fits, F.shiftleft(task, _RUN_BITS) + row).otherwise(F.raise_error(F.lit("too many runs in one task: raise spark.sql.shuffle.partitions")).cast("long"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Return (doc_id, version, spans) for texts (doc_id long, version long, text binary) with strings of ``length`` bytes that also start elsewhere.

    ``spans`` lists stretches in bytes, possibly overlapping, as start times
    2 ** 32 plus end. Runs that are equal as a whole are handled once with
    their number, so a large group of copies costs as much as a single text.
    """
    found = _all_runs(docs, length, seed)
    kinds = _kinds_of_runs(docs, length, seed).groupBy("seed", "whole").agg(F.sum("n").alias("n"), F.min(F.struct(*_KEY, "at")).alias("sample"))
    same_seed = Window.partitionBy("seed")
    counted = kinds.withColumns({"total": F.sum("n").over(same_seed), "kinds": F.count("*").over(same_seed)})
    tied = _cut_and_free(counted.where("total > 1").select("whole", "n", "sample", "kinds", _run_number().alias("run")))

    # Runs that share a seed but not all of their text: rank each of their windows at full length.
    marked = F.shiftleft("sample.at", 1) + (F.col("n") > 1).cast("long")
    run = F.struct(marked.alias("at"), "run")
    samples = tied.where("kinds > 1").groupBy("sample.doc_id", "sample.version").agg(F.collect_list(run).alias("runs"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, listed in zip(batch.column("text"), batch.column("runs")):
                prints, (listed, run) = Fingerprints(text.as_py()), (column.to_numpy() for column in listed.values.flatten())
                first, _, number = _unpacked(listed >> 1)
                offset = np.arange(number.sum()) - np.repeat(number.cumsum() - number, number)
                start = np.repeat(first, number) + offset
                # The run, the window's place in it and, as last bit, whether there are more runs like it: one number takes less disk than three.
                place = np.repeat(run << (_STEP_BITS + 1) | listed & 1, number) | offset << 1
                yield pa.RecordBatch.from_arrays([pa.array(prints.at(start, start + length).view(np.int64)), pa.array(place)], ["rank", "place"])

    ranked = docs.repartition(*_KEY).join(samples, _KEY).select("text", "runs").mapInArrow(windows, "rank long, place long")
    number_of_runs = F.sum(1 + F.col("place") % 2).over(Window.partitionBy("rank"))
    offset = F.shiftright("place", 1).bitwiseAND(F.lit((1 << _STEP_BITS) - 1)).cast("int")
    same = ranked.withColumn("total", number_of_runs).where("total > 1").select(F.shiftright("place", _STEP_BITS + 1).alias("run"), offset.alias("offset"))
    # A run has fewer windows than a window has bytes, so from its first repeated window to its last no byte is left out.
    partly = same.groupBy("run").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).join(tied.select("run", "whole"), "run").drop("run")
    number = F.col("sample.at").bitwiseAND(F.lit((1 << _STEP_BITS) - 1)).cast("int")
    repeated = partly.select("whole", "low", "high").unionByName(tied.where("kinds = 1").select("whole", F.lit(0).alias("low"), (number - 1).alias("high")))
    first = F.shiftright("at", 2 * _STEP_BITS)
    span = F.shiftleft(first + F.col("low"), 32) + first + F.col("high") + length
    spans = found.select(*_KEY, "at", "whole").join(repeated, "whole").select(*_KEY, span.alias("span"))
    return spans.groupBy(_KEY).agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept_text) for every row of ``docs`` with a ``doc_id``.

    Each byte covered by a string of ``length`` bytes that also starts
    anywhere else, in any document or the same one, is removed; ``n_spans``
    counts the removed stretches. Strings never reach across documents and
    are judged on the input, so every copy goes. A NULL text counts as empty;
    one of 256 MB or more raises an error.
    Rows that repeat a ``doc_id`` are texts of their own.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.crc32(text).alias("version"), text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = np.frombuffer(text.as_py(), np.uint8)
                depth = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    found = spans.values.to_numpy()
                    np.add.at(depth, found >> 32, 1)
                    np.add.at(depth, found & 0xFFFFFFFF, -1)
                gone = depth.cumsum()[:-1] > 0
                begun = np.count_nonzero(gone & ~np.r_[False, gone[:-1]])
                rows.append((len(text), int(gone.sum()), begun, text[~gone].tobytes()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    # Both joins deal the texts by the same key, so that Spark shuffles them once.
    joined = texts.repartition(*_KEY).join(repeated_spans(texts, length), _KEY, "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
