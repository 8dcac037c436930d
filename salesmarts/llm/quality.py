"""Document quality: plain text statistics and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. One
multinomial over the buckets comes from trusted documents, one from the whole
corpus. A document's score is the mean log-ratio of both over its n-grams, so
long and short texts compare. The least score to keep a document is set on
labelled documents that were kept out of the trusted counts. Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
_FOLDS = 5
_SCORE_STEP = 0.001
_BLANKS = r"[ \t-\r]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words of a text, which end at ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BLANKS), "")


def _ngram_buckets(words: Column) -> Column:
    """Bucket of every word and of every word with its successor."""
    return F.concat(
        F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")),
        F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int")),
    )


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of ``WINDOW_WORDS`` words that occur twice or more in the text."""
    last = F.size(words) - WINDOW_WORDS
    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(found: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(found, i)["h"] == F.get(found, j)["h"], F.lit(False))
        repeats = F.filter(F.transform(found, lambda w, i: F.when(same(i, i - 1) | same(i, i + 1), w["at"])), lambda at: at.isNotNull())
        return bound(
            F.array_sort(repeats),
            lambda at: F.aggregate(
                F.transform(at, lambda a, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW_WORDS)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)  # so in most texts, which then need no sorting
        return F.when(all_differ, 0).otherwise(bound(F.sort_array(placed), covered))

    return F.when(last >= 0, bound(windows, counted)).otherwise(0)


def text_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Counts that plain quality rules use, as columns over a text and its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log-ratio of trusted to corpus frequency for each bucket, as an array.

    ``trusted`` lists ``doc_id`` of the target documents. Both multinomials
    count all n-grams of their whole texts, plus one per bucket. The array has
    ``BUCKETS`` entries however large the corpus is.
    """
    trusted = trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(1))
    marked = docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left")
    counts = (
        marked.select("is_trusted", F.explode(bound(words_of(F.col("text")), _ngram_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0)
    total = filled.agg(
        F.sum("target").alias("t"), F.sum("raw").alias("r"), F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("all")
    )
    ratio = lambda b: F.log((b["target"] + 1) / (F.col("t") + BUCKETS)) - F.log((b["raw"] + 1) / (F.col("r") + BUCKETS))
    return total.select(F.transform("all", ratio).alias("ratios"))


def _mean_ratio(words: Column, ratios: Column) -> Column:
    """Mean log-ratio over the n-grams of a text; 0 for a text without words."""
    return F.aggregate(_ngram_buckets(words), F.lit(0.0), lambda total, b: total + F.get(ratios, b)) / F.greatest(2 * F.size(words), F.lit(1))


def least_score(scored: DataFrame) -> float:
    """The score that best parts trusted documents from every kind of rejected ones.

    ``scored`` has ``score`` and ``kind``, which is NULL for trusted documents.
    The best score has the highest sum of the share of trusted documents at or
    above it and the share below it of the kind that is hardest to tell apart,
    so a rare kind counts as much as a common one. Minus infinity if there are
    no trusted or no rejected documents.
    """
    step = F.floor(F.col("score") / _SCORE_STEP).alias("step")
    counts = scored.groupBy(step, F.coalesce("kind", F.lit("")).alias("kind")).count().toPandas()
    table = counts.pivot_table(index="step", columns="kind", values="count", aggfunc="sum", fill_value=0).sort_index()
    if "" not in table or table.shape[1] < 2:
        return float("-inf")
    below = table.cumsum().shift(fill_value=0) / table.sum()
    return float((below.drop(columns="").min(axis=1) - below[""]).idxmax() * _SCORE_STEP)


def judge_quality(docs: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return (doc_id, statistics, base_failed, score, kept) for every row of ``docs``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated windows. ``kept``:
    not failed and at least the score that parts a fifth of the ``trusted``
    documents (doc_id), which the ratios do not count, from a fifth of the
    ``rejected`` ones (doc_id, kind). Without ``rejected`` all trusted documents
    are counted and no score is too low. A NULL or blank text has no words,
    score 0 and fails. Without trusted documents all scores are near 0.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0
    taught = trusted if rejected is None else trusted.where(~held_out)
    ratios = ",".join(f"{ratio:.4f}" for ratio in log_ratios(docs, taught).first()["ratios"])
    ratios = F.split(F.lit(ratios), ",").cast("array<double>")  # a constant: evaluated once, when the query is planned

    min_score = float("-inf")
    if rejected is not None:
        kinds = trusted.select("doc_id", F.lit(None).cast("string").alias("kind")).union(rejected.select("doc_id", "kind"))
        scores = docs.where(held_out).select("doc_id", bound(words_of(F.col("text")), lambda w: _mean_ratio(w, ratios)).alias("score"))
        min_score = least_score(scores.join(kinds.where(held_out), "doc_id"))

    def measured(words: Column) -> Column:
        return F.struct(*(c.alias(n) for n, c in text_statistics(F.col("text"), words).items()), _mean_ratio(words, ratios).alias("score"))

    found = docs.select("doc_id", bound(words_of(F.col("text")), measured).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))
