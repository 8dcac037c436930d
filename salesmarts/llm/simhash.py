"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints within ``distance`` bits are linked.
To find the links without comparing all pairs, the bits are cut into a ring of
equal segments. If two fingerprints differ in at most ``distance`` bits, then
from some segment on every run of ``l`` consecutive segments holds at most
``l * distance / segments`` of them. So they agree on whole segments of that
chain, in one of few patterns, and meet under the bits of that pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmarts.llm.components import connected_components
from salesmarts.sources.catalog import cut_lineage

SHINGLE_WORDS = 4
DISTANCE = 4
SEGMENTS = 8
_WIDTH = 64 // SEGMENTS  # whole bytes
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 512  # fingerprints compared with each other at a time


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for NULL and for a text without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles
    count each time, and a text with fewer words is one shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds memory for very long texts
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, fingerprint as a signed long) for every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        compute, f"doc_id {kind}, fingerprint long"
    )


def chain_masks(distance: int) -> np.ndarray:
    """Bit masks of the segments on which fingerprints within ``distance`` bits can agree along a chain.

    Of a chain of ``SEGMENTS - 1`` segments at most the budget's whole number
    differ, and no shorter run from its start holds more than its own budget.
    """
    length = SEGMENTS - 1
    budget = [run * distance // SEGMENTS for run in range(length + 1)]
    masks = set()
    for differing in combinations(range(length), budget[length]):
        if all(sum(d < run for d in differing) <= budget[run] for run in range(1, length + 1)):
            for start in range(SEGMENTS):
                agreeing = ((start + i) % SEGMENTS for i in range(length) if i not in differing)
                masks.add(sum(((1 << _WIDTH) - 1) << (_WIDTH * s) for s in agreeing))
    return np.array(sorted(masks), np.uint64)


def passes_chain(differing: np.ndarray, distance: int) -> np.ndarray:
    """Whether from some segment on every run of consecutive segments keeps its share of ``distance``."""
    counts = np.bitwise_count(differing[:, None].view(np.uint8))  # one byte per segment
    budget = np.arange(1, SEGMENTS + 1) * distance // SEGMENTS
    passed = np.zeros(len(differing), bool)
    for start in range(SEGMENTS):
        passed |= (np.roll(counts, -start, axis=1).cumsum(1, dtype=np.uint8) <= budget).all(1)
    return passed


def _links(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as all pairs within ``distance`` bits do, at most one per member."""
    root = np.arange(len(members))
    for i in range(0, len(members), _BLOCK):
        for j in range(i, len(members), _BLOCK):
            differing = members[i : i + _BLOCK, None] ^ members[None, j : j + _BLOCK]
            chained = np.nonzero(passes_chain(differing.ravel(), distance))[0]
            near = chained[np.bitwise_count(differing.ravel()[chained]) <= distance]
            a, b = near // differing.shape[1] + i, near % differing.shape[1] + j
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                while (root[root] != root).any():
                    root = root[root]
    moved = np.nonzero(root != np.arange(len(members)))[0]
    return members[moved], members[root[moved]]


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between the different ``fingerprint`` values of ``distinct``.

    Fingerprints that agree on the segments of a pattern arrive sorted next to
    each other. Instead of all pairs a set of them yields the links of a
    spanning forest, so a large set of near copies gives no more links than
    it has members, while the components stay those of all pairs.
    """
    masks = chain_masks(distance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.uint64)
        for batch in chain(batches, [None]):  # None: the end
            if batch is not None:
                new = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)])
                held = np.concatenate([held, new], axis=1)
            if not held.shape[1]:
                continue
            key = held[1] & held[0]
            starts = np.nonzero(np.r_[True, (key[1:] != key[:-1]) | (held[0, 1:] != held[0, :-1])])[0]
            ends = np.r_[starts[1:], len(key)]
            if batch is not None:  # the last set may go on in the next batch
                starts, ends, rest = starts[:-1], ends[:-1], starts[-1]
            else:
                rest = len(key)
            found = [_links(held[1, s:e], distance) for s, e in zip(starts, ends) if e - s > 1]
            held = held[:, rest:]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    mask = F.explode(F.array(*(F.lit(m) for m in masks.view(np.int64).tolist()))).alias("mask")
    agreeing = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return (
        distinct.select(mask, "fingerprint")
        .repartition("mask", agreeing)
        .sortWithinPartitions("mask", agreeing)
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included. NULL and empty texts share fingerprint 0 and
    are linked like any other. Equal fingerprints are compared only once.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    links = near_links(marked.select("fingerprint").distinct(), distance)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = marked.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(first, "root").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Rows of ``docs``, unchanged, without those that have a near duplicate of smaller ``doc_id``."""
    later = near_duplicates(docs, shingle_words, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
