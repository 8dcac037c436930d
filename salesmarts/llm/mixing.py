"""Mixing a corpus towards target shares of domains that documents belong to by degrees.

A classifier learned from a labelled table gives each document a probability
for every domain. Projected gradient steps then fit one non-negative rate per
document, such that the expected tokens of each domain, summed over all
documents at their rates, meet the targets.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmarts.llm.token_files import count_tokens
from salesmarts.sources.catalog import cut_lineage

FEATURES = 1 << 13
#: Labelled documents that one task learns from.
LABELLED_PER_TASK = 4000
TOLERANCE = 1e-3
MAX_STEPS = 40
_LOG = logging.getLogger(__name__)


def _hashed(texts: pa.Array) -> pa.Array:
    """The hashed words of every text, ascending, two bytes each."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    words = split.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    # White space at either end of a text leaves an empty word there, which is none.
    hashes = np.array([crc32(word) % FEATURES if word else -1 for word in words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)], np.int64)
    hashes = hashes[words.indices.to_numpy()]
    keys = np.sort((text * FEATURES + hashes)[hashes >= 0])
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES) * 2
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer((keys % FEATURES).astype(np.uint16))]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and damped frequency of every different hashed word of each text; a text's frequencies have length one."""
    sizes = np.array([len(words) // 2 for words in texts], np.int64)
    keys = np.repeat(np.arange(len(texts)), sizes) * FEATURES + np.frombuffer(b"".join(texts), np.uint16)
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    text, word = np.divmod(keys[at], FEATURES)
    return text, word, np.sqrt(np.diff(at, append=len(keys)) / sizes[text]).astype(np.float32)


@dataclass(frozen=True)
class DomainModel:
    """Softmax weights per hashed word (rows) and domain (columns); the last row is the bias."""

    domains: list[str]
    weights: np.ndarray

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """A row of probabilities for each text, given by its hashed words."""
        text, word, value = _frequencies(texts)
        logits = np.stack([np.bincount(text, value * w[word], len(texts)) + w[-1] for w in self.weights.T], axis=1)
        raised = np.exp(logits - logits.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)

    def posterior(self, text: bytes | None) -> np.ndarray:
        return self.posteriors(_hashed(pa.array([text], pa.binary())).to_pylist())[0]


def hash_words(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return (doc_id, n_tokens, words) for every row: all that the domains and rates need of a text, a third of its size.

    ``n_tokens`` is the length of the whole text in a token file, its end token
    included, or NULL without a tokenizer. A NULL text counts as empty.
    """
    definition = None
    if tokenizer_file:
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}  # goes with the task
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                tokens = pa.nulls(part.num_rows, pa.int64())
                if definition:
                    texts = [(text or b"").decode(errors="replace") for text in part.column("text").to_pylist()]
                    tokens = pa.array(1 + count_tokens(texts, definition, known))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens, _hashed(part.column("text"))], ["doc_id", "n_tokens", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    binary = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(read, f"doc_id {kind}, n_tokens long, words binary")


def fit_domains(docs: DataFrame, labels: DataFrame, per_task: int = LABELLED_PER_TASK, steps: int = 150) -> DomainModel:
    """Fit a softmax classifier on all texts of ``docs`` whose ``doc_id`` has a ``domain`` in ``labels``."""
    return learn_domains(hash_words(docs), labels, per_task, steps)


def learn_domains(hashed: DataFrame, labels: DataFrame, per_task: int = LABELLED_PER_TASK, steps: int = 150) -> DomainModel:
    """Fit a softmax classifier on all rows of ``hash_words`` whose ``doc_id`` has a ``domain`` in ``labels``.

    The labelled documents are dealt to tasks of about ``per_task`` each. Every
    task fits weights to its own, and their mean, by number of documents, makes
    the model. Rows with NULL are left out; one domain alone gets all weight.
    """
    labels = labels.select("doc_id", "domain").dropna()
    labelled = hashed.select("doc_id").join(labels, "doc_id").groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()
    domains = sorted(row.domain for row in labelled)
    if len(domains) < 2:
        return DomainModel(domains or ["all"], np.zeros((FEATURES + 1, 1), np.float32))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        if rows:
            yield pa.RecordBatch.from_pydict({"n": [len(rows)], "weights": [_softmax_weights(sorted(rows), domains, steps).tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The mean of all tasks' weights, so that the driver gets a single matrix."""
        total, documents = np.zeros((FEATURES + 1) * len(domains)), 0
        for batch in batches:
            for n, weights in zip(batch.column("n").to_pylist(), batch.column("weights")):
                total += n * np.frombuffer(weights.as_buffer(), np.float32)
                documents += n
        yield pa.RecordBatch.from_pydict({"weights": [(total / documents).astype(np.float32).tobytes()]})

    taught = hashed.join(labels.hint("merge"), "doc_id").select("domain", "words")  # the labels grow with the corpus
    tasks = -(-sum(row.n for row in labelled) // per_task)
    fitted = taught.repartition(tasks).mapInArrow(train, "n long, weights binary")
    weights = fitted.repartition(1).mapInArrow(add_up, "weights binary").first().weights
    return DomainModel(domains, np.frombuffer(weights, np.float32).reshape(FEATURES + 1, -1))


def _softmax_weights(rows: list[tuple[str, bytes]], domains: list[str], steps: int) -> np.ndarray:
    """Weights learned from the domain and the hashed words of each document."""
    n = len(rows)
    text, word, value = _frequencies([words for _, words in rows])
    # Each document has the bias, and each word an entry of no value, so that no sum below is over nothing.
    text = np.concatenate([text, np.arange(n), np.zeros(FEATURES + 1, np.int64)])
    word = np.concatenate([word, np.full(n, FEATURES), np.arange(FEATURES + 1)])
    value = np.concatenate([value, np.ones(n, np.float32), np.zeros(FEATURES + 1, np.float32)])

    def summed_by(key: np.ndarray, other: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Sums over all entries of each key: the entry's value times what is given for its other key."""
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        others, values = other[order], value[order]
        return lambda given: np.add.reduceat(given.take(others, mode="clip") * values, starts)

    by_text, by_word = summed_by(text, word), summed_by(word, text)
    wanted = (np.array(domains)[:, None] == np.array([domain for domain, _ in rows])).astype(np.float32)
    weights = np.zeros((len(domains), FEATURES + 1), np.float32)
    momentum = np.zeros_like(weights)
    for _ in range(steps):
        raised = np.exp(np.clip([by_text(w) for w in weights], -30, 30))
        error = (raised / raised.sum(0) - wanted) / np.float32(n)
        momentum = 0.9 * momentum - 2.0 * np.stack([by_word(e) for e in error])
        weights += momentum
    return weights.T


def domain_posteriors(docs: DataFrame, model: DomainModel, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_tokens, posterior) for every row; a NULL text has its end token and the bias' posterior."""
    return judge_domains(hash_words(docs, tokenizer_file), model)


def judge_domains(hashed: DataFrame, model: DomainModel) -> DataFrame:
    """``hashed`` rows of ``hash_words`` with the ``posterior`` of every domain in place of their words."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                posteriors = pa.array(list(model.posteriors(part.column("words").to_pylist())), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_tokens"), posteriors], ["doc_id", "n_tokens", "posterior"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(judge, f"doc_id {kind}, n_tokens long, posterior array<double>")


def fit_rates(posteriors: DataFrame, domains: list[str], targets: dict[str, float]) -> DataFrame:
    """``posteriors`` with a non-negative ``rate`` that brings each domain's expected token share to its target.

    Minimises the squared distance of the domains' shares from their targets,
    weighted by the inverse of how domains overlap, from rates of 1 on. Every
    step reads the documents once and hands the driver one number per domain.
    Stops when all shares are within ``TOLERANCE`` or after ``MAX_STEPS``; then
    the targets cannot be met, and a warning names the shares that were reached.
    """
    domain = range(len(domains))
    p = [F.col("posterior")[d] for d in domain]
    sums = [F.sum(F.col("n_tokens") * p[i] * p[j]) for i in domain for j in domain]
    total, *overlap = posteriors.agg(F.sum("n_tokens"), *sums).first()
    if not total:
        return posteriors.withColumn("rate", F.lit(1.0))
    weighting = np.linalg.pinv(np.array(overlap, float).reshape(len(domains), -1) / total, rcond=1e-6)
    target = np.array([targets.get(d, 0.0) for d in domains])
    rate: Column = F.lit(1.0)
    for _ in range(MAX_STEPS):
        reached = posteriors.select("n_tokens", "posterior", rate.alias("rate")).agg(*(F.sum(F.col("n_tokens") * F.col("rate") * q) for q in p)).first()
        gap = np.array(reached, float) / total - target
        if np.abs(gap).max() < TOLERANCE:
            break
        step = sum((q * float(g) for q, g in zip(p, weighting @ gap)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
    else:
        shares = ", ".join(f"{d} {t + g:.3f} instead of {t:.3f}" for d, t, g in zip(domains, target, gap))
        _LOG.warning("No rates meet the target shares: %s", shares)
    return posteriors.withColumn("rate", rate)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_tokens, posterior, rate, copies) for every row of ``docs``.

    ``labels`` (doc_id, domain) teaches the domains and ``targets`` gives each
    one's share of all tokens, as the tokenizer cuts them. ``copies`` rounds
    the rate up or down by a hash of ``doc_id``, so that the expected number
    of copies is the rate. NULL texts count as empty; a NULL ``doc_id`` is an
    id like any other, and rows with equal ids and texts get equal rates.
    """
    hashed = cut_lineage(hash_words(docs, tokenizer_file))
    model = learn_domains(hashed, labels)
    posteriors = cut_lineage(judge_domains(hashed, model))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    return fit_rates(posteriors, model.domains, targets).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], tokenizer_file: str) -> DataFrame:
    """Rows of ``docs``, unchanged, each as often as its ``copies`` say; rows without ``doc_id`` stay once."""
    copies = mixing_rates(docs, labels, targets, tokenizer_file).select("doc_id", "copies").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # keeps the columns of docs apart from those added here
    times = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return rows.join(copies, "doc_id", "left").where("copies is null or copies > 0").select("row", times.alias("time")).select("row.*")
