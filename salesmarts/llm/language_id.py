"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, words padded with a blank) in order of frequency. A document gets the
language whose profile order its own list departs from least: every n-gram of
the document adds the distance between its two places, or the length of the
profile where the language does not list it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
#: Texts whose n-gram counts a task holds side by side before it adds them up.
COUNTED_AT_ONCE = 256
UNDETERMINED = "und"
_BITS = 21  # a code point fits, so three of them make one 64-bit n-gram code


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of the whole text and how often each occurs; both empty without letters."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _letters()[points]
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # of the signs before a word one stays, as its blank
    keep[-1] = letter.any()
    s, letter = np.where(letter, points, ord(" "))[keep], letter[keep]
    pairs = (s[:-1] << _BITS) | s[1:]
    triples = (pairs[:-1] << _BITS) | s[2:]
    return np.unique(np.concatenate([s[letter], pairs, triples[letter[1:-1]]]), return_counts=True)


def _places(counts: np.ndarray) -> np.ndarray:
    """Place of each of the descending ``counts``; equal counts share the mean of their places."""
    _, first, size = np.unique(-counts, return_index=True, return_counts=True)
    return np.repeat(first + (size - 1) / 2, size)


@dataclass(frozen=True)
class Profiles:
    """Places of the profiles' n-grams: one row per code, one column per language."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score (1: same order as the profile, 0: nothing in common) of one text.

        NULL, a text without letters and an empty set of profiles give ``und``
        and 0. Equal distances go to the language that sorts first.
        """
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        codes, counts = ngram_counts(text)
        if not len(codes):
            return UNDETERMINED, 0.0
        top = np.argsort(-counts, kind="stable")[: self.length]
        at = np.minimum(np.searchsorted(self.codes, codes[top]), len(self.codes) - 1)
        known = self.codes[at] == codes[top]
        apart = np.abs(self.places[at[known]] - _places(counts[top])[known, None]).clip(max=self.length)
        distance = apart.sum(0) + self.length * np.count_nonzero(~known)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (self.length * len(top))


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of all languages in ``labelled`` (text, lang), counted over every whole text.

    Rows without a text or a language are left out. Each task adds up the
    counts of the rows it reads, so the shuffle carries one row per task,
    language and n-gram; the driver receives ``length`` rows per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, dict[int, int]] = {}
        for batch in (whole.slice(at, COUNTED_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, COUNTED_AT_ONCE)):
            groups: dict[str, list] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                groups.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, found in groups.items():
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                total = np.bincount(where, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                counts = seen.setdefault(lang, {})
                for code, n in zip(codes.tolist(), total.tolist()):
                    counts[code] = counts.get(code, 0) + n
        for lang, counts in seen.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(counts), "code": list(counts), "n": list(counts.values())},
                pa.schema([("lang", pa.string()), ("code", pa.int64()), ("n", pa.int64())]),
            )

    counted = (
        labelled.select("text", "lang")
        .dropna()
        .mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length).toPandas()
    languages = sorted(top["lang"].unique())
    codes = np.unique(top["code"].to_numpy(np.int64))
    places = np.full((len(codes), len(languages)), float(length))
    for column, lang in enumerate(languages):
        own = top[top["lang"] == lang].sort_values("place")
        places[np.searchsorted(codes, own["code"]), column] = _places(own["n"].to_numpy())
    return Profiles(languages, codes, places, length)


def detect_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row of ``docs``, from its text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles, min_score: float = 0.0) -> DataFrame:
    """Rows of ``docs``, unchanged, whose text has a language that scores ``min_score`` or more.

    Texts without letters and NULL texts go.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (profiles.predict(text.as_py()) for text in batch.column("text"))
            yield pc.filter(batch, pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
