"""Finding benchmark passages in documents, also where they were reworded.

Passages become TF-IDF vectors over hashed words, and a randomised singular
value decomposition turns those into short latent vectors. Every passage of
every document is compared with all benchmark passages by the cosine of their
latent vectors. Candidates count as leaks if they share a long enough common
subsequence of words with the benchmark passage and hold its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmarts.sources.catalog import cut_lineage

TERMS = 1 << 14
RANK = 96
BLOCK = 32  # words; a passage is two blocks, and passages overlap by one
TOGETHER = 16  # passages of a text that are added up in one step
POWER_STEPS = 2
SLICES = 16
MIN_COSINE = 0.5
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def _words(text: bytes | None) -> list[bytes]:
    """Words of a text without regard to letter case in any script; bytes that are no UTF-8 stay as they are."""
    text = text or b""
    if not text.isascii():
        text = text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")
    return text.translate(_PLAIN).split()


def _terms(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % TERMS


def common_words(a: list[bytes], b: list[bytes], least: float = 0.0) -> int:
    """Length of the longest common subsequence of two lists of words; 0 if it is surely below the share ``least`` of ``a``."""
    shared = set(a).intersection(b)
    if sum(map(shared.__contains__, a)) < least * len(a) - 1e-6:  # no subsequence has more words than this
        return 0
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = (1 << len(a)) - 1
    for word in filter(shared.__contains__, b):
        met = row & places[word]
        row = (row + met | row - met) & (1 << len(a)) - 1
    return len(a) - row.bit_count()


def _rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The rows of ``terms``, which are all in range; clipping spares numpy a slower check."""
    return matrix.take(terms, axis=0, mode="clip")


def _latent(terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Latent vector of every passage of a document, of length one."""
    rows = _rows(basis, terms)
    whole = len(terms) // BLOCK * BLOCK
    blocks = np.einsum("bwr->br", rows[:whole].reshape(-1, BLOCK, basis.shape[1]))
    if whole < len(terms):
        blocks = np.concatenate([blocks, rows[whole:].sum(0, keepdims=True)])
    passages = blocks[:-1] + blocks[1:] if len(blocks) > 1 else blocks
    return passages / np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Latent vectors and words of the benchmark's passages, and the weighted basis that made them."""

    basis: np.ndarray
    vectors: np.ndarray
    items: list[tuple[int, list[bytes], list[bytes]]]

    def leaks(self, text: bytes | None) -> list[tuple[int, float, float]]:
        """(item_id, cosine, common share) of each benchmark item that the text gives away."""
        words = _words(text)
        if not words or not self.items:
            return []
        found: dict[int, tuple[float, float]] = {}
        cosines = _latent(_terms(words), self.basis) @ self.vectors.T
        for at, item in zip(*np.nonzero(cosines >= MIN_COSINE)):
            key, wanted, answer = self.items[item]
            near = words[max(0, (at - 1) * BLOCK) : (at + 3) * BLOCK]
            common = common_words(wanted, near, MIN_COMMON) / len(wanted)
            if common >= MIN_COMMON and common > found.get(key, (0, 0))[1] and common_words(answer, near) >= MIN_ANSWER * len(answer):
                found[key] = float(cosines[at, item]), common
        return [(key, *measures) for key, measures in sorted(found.items())]


def _pieces(text: str | None) -> list[tuple[list[bytes], list[bytes]]]:
    """A benchmark text in passages of up to two blocks, each with the answer: the words of the last sentence."""
    words = _words((text or "").encode())
    sentences = [s for s in (_words(s.encode()) for s in (text or "").replace("?", ".").split(".")) if s]
    count = -(-len(words) // (2 * BLOCK))
    size = -(-len(words) // max(1, count))
    parts = [words[i : i + size] for i in range(0, len(words), max(1, size))]
    return [(part, sentences[-1] if i == len(parts) - 1 else part[-8:]) for i, part in enumerate(parts)]


def _passages(texts: list[np.ndarray], weighted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Up to ``TOGETHER`` passages of a text at a time: their different terms, how often each passage has each, and their summed rows of ``weighted``."""
    place, met = np.empty(TERMS, np.int64), np.zeros(TERMS, bool)
    passage = np.repeat(np.arange(TOGETHER), 2 * BLOCK)
    for text in texts:
        for at in range(0, len(text), len(passage)):
            terms = text[at : at + len(passage)].astype(np.int64)
            met[terms] = True
            own = np.flatnonzero(met)
            met[own] = False
            place[own] = np.arange(len(own))
            count = -(-len(terms) // (2 * BLOCK))
            cells = passage[: len(terms)] * len(own) + place[terms]
            times = np.bincount(cells, minlength=count * len(own)).reshape(count, -1).astype(np.float32)
            yield own, times, times @ _rows(weighted, own)


def _power(texts: list[np.ndarray], weighted: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total`` the term matrix of the texts' passages, transposed, times itself and ``weighted``."""
    for own, times, latent in _passages(texts, weighted):
        total[own] = _rows(total, own) + times.T @ (latent / times.sum(1, keepdims=True))


def _moments(texts: list[np.ndarray], weighted: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total`` the second moments of the passages' latent vectors, by number of words."""
    for _, times, latent in _passages(texts, weighted):
        total += latent.T @ (latent / times.sum(1, keepdims=True))


def _sum_over(terms: DataFrame, add: Callable[[list[np.ndarray], np.ndarray, np.ndarray], None], weighted: np.ndarray, rows: int) -> np.ndarray:
    """The matrix of ``rows`` rows that ``add`` sums up over all texts, given by their ``terms``.

    Every task adds up its own texts. The tasks' matrices are cut into ``SLICES``, each summed in one place.
    There are two tasks for each core, so what they send depends on the cluster and not on the corpus or its files.
    """
    shape = rows, weighted.shape[1]
    tasks = 2 * terms.sparkSession.sparkContext.defaultParallelism

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                add([np.frombuffer(text.as_buffer(), np.uint16) for text in batch.column("terms").slice(at, 64)], weighted, total)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "part": [piece.tobytes() for piece in np.array_split(total, SLICES)]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, piece in zip(batch.column("slice").to_pylist(), batch.column("part")):
                totals[at] = totals.get(at, 0) + np.frombuffer(piece.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"slice": list(totals), "part": [t.tobytes() for t in totals.values()]}, pa.schema([("slice", pa.int32()), ("part", pa.binary())]))

    schema = "slice int, part binary"
    found = terms.coalesce(tasks).mapInArrow(part, schema).repartition(SLICES, "slice").mapInArrow(add_up, schema).collect()
    flat = b"".join(row.part for row in sorted(found))
    return np.frombuffer(flat, np.float32).reshape(shape) if flat else np.zeros(shape, np.float32)  # nothing without documents


def build_index(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> BenchmarkIndex:
    """Index ``benchmark`` (item_id, text) in the latent space of its own and the corpus' passages.

    Document frequencies and the decomposition take in every passage of every
    document. The texts are read once; the terms of their words, two bytes
    each, are kept for the passes that follow. NULL and empty benchmark texts
    are left out.
    """
    items = [(row.item_id, *piece) for row in benchmark.select("item_id", "text").toLocalIterator() for piece in _pieces(row.text)]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [_terms(_words(text.as_py())).astype(np.uint16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"terms": pa.array(terms, pa.binary())})

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch.column("terms"):
                total[np.unique(np.frombuffer(text.as_buffer(), np.uint16))] += 1
                total[-1] += 1
        yield pa.RecordBatch.from_pydict({"term": np.arange(TERMS + 1), "n": total})

    terms = cut_lineage(docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(hashed, "terms binary"))
    counted = terms.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(TERMS + 1)
    found[counted["term"]] = counted["n"]
    weight = np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32)[:, None] + np.float32(1e-3)
    own = [_terms(words) for _, words, _ in items]

    basis = np.random.default_rng(0).standard_normal((TERMS, rank), np.float32)
    for _ in range(POWER_STEPS):
        corpus = weight * _sum_over(terms, _power, weight * basis, TERMS)
        wanted = np.zeros_like(basis)
        _power(own, weight * basis, wanted)
        wanted *= weight
        scale = np.linalg.norm(corpus) / max(1e-9, np.linalg.norm(wanted))  # the benchmark counts as much as the corpus
        basis = np.linalg.qr(corpus + max(1.0, scale) * wanted)[0].astype(np.float32)
    spread = _sum_over(terms, _moments, weight * basis, rank)
    # Directions that all passages of a language share would hide what tells passages apart, so each gets equal weight.
    moments, directions = np.linalg.eigh((spread + spread.T) / 2)
    even = directions / np.sqrt(np.maximum(moments, 1e-4 * max(1e-9, moments[-1])))
    basis = (weight * (basis @ even)).astype(np.float32)
    vectors = np.array([basis[t].sum(0) for t in own], np.float32).reshape(len(own), rank)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return BenchmarkIndex(basis, vectors, items)


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return (doc_id, item_id, cosine, common) for every benchmark item that a document gives away.

    Every passage of every whole text is compared. NULL and empty texts give
    no row; a document that repeats an item gives its best match once.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *leak) for i, text in enumerate(batch.column("text")) for leak in index.leaks(text.as_py())]
            rows, items, cosines, common = zip(*found) if found else ([], [], [], [])
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            columns = [ids, pa.array(items, pa.int64()), pa.array(cosines, pa.float64()), pa.array(common, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "common"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    binary = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(search, f"doc_id {kind}, item_id long, cosine double, common double")


def drop_leaking(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Rows of ``docs``, unchanged, that give away no benchmark item."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not index.leaks(text.as_py().encode() if text.is_valid else None) for text in batch.column("text")]
            yield pc.filter(batch, pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
