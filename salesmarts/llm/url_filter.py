"""URL filtering by host rules and, where none fits, a character language model.

Two variable-order Markov models are counted, one over accepted and one over
rejected URLs. A URL's score is the difference of its log-likelihoods under
both, divided by its length, and the threshold is calibrated on labelled URLs
that were kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5  # longest context in characters; with the next one it fits a 64-bit code
PRIOR = 2.0  # weight of the next shorter context's estimate, in characters seen
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLDS = 5
_SCORE_RANGE, _SCORE_STEPS = 5.0, 1000


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the host or a parent domain, else NULL."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _codes(url: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the contexts of every character and of each context with its character, by context length."""
    signs = np.frombuffer(b"\x02" * ORDER + url.encode() + b"\x03", np.uint8).astype(np.uint64)
    n = len(signs) - ORDER
    context, contexts, grams = np.zeros(n, np.uint64), [], []
    for length in range(ORDER + 1):
        if length:
            context = context | (signs[ORDER - length : ORDER - length + n] << np.uint64(8 * length))
        kind = np.uint64(2 * length << 48)  # above the six characters, so that no two different strings share a code
        contexts.append(context | kind)
        grams.append(context | signs[ORDER:] | kind | np.uint64(1 << 48))
    return np.stack(contexts), np.stack(grams)


@dataclass(frozen=True)
class UrlModel:
    """Counts per context of accepted (0) and rejected (1) URLs, and the lowest accepted score.

    ``codes`` lists the contexts in ascending order; ``counts`` has a column for each and a last one of zeros.
    """

    codes: np.ndarray
    counts: np.ndarray
    threshold: float

    def _seen(self, codes: np.ndarray) -> np.ndarray:
        """How often each context was counted in accepted and in rejected URLs."""
        if not len(self.codes):
            return np.zeros((2, *codes.shape), np.float32)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return self.counts[:, np.where(self.codes[at] == codes, at, len(self.codes))]

    def score(self, url: str | None) -> float:
        """Mean log-likelihood ratio per character; above 0 the URL looks accepted. 0 for NULL."""
        if url is None:
            return 0.0
        contexts, grams = map(self._seen, _codes(url))
        likelihood = np.full((2, grams.shape[2]), 1 / 256)
        for length in range(ORDER + 1):
            likelihood = (grams[:, length] + PRIOR * likelihood) / (contexts[:, length] + PRIOR)
        return float(np.log(likelihood[0] / likelihood[1]).mean())


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit on ``labelled`` (url, accepted boolean): four in five URLs are counted, the fifth sets the threshold.

    The models count every different context by itself, so their size grows
    with the number of different strings of up to six characters in the URLs,
    and they go to every task. The threshold splits the
    kept-out URLs with the highest mean of both classes' hit rates. If a class
    has no URL, the threshold is minus infinity: every URL is accepted.
    """
    fold = F.crc32(F.col("url").cast("binary")) % _FOLDS
    labelled = labelled.select("url", "accepted", fold.alias("fold")).dropna()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {}
            for accepted, urls in frame.groupby("accepted")["url"]:
                codes = np.concatenate([part.ravel() for url in urls for part in _codes(url)])
                found["accepted" if accepted else "rejected"] = pd.Series(*np.unique(codes.view(np.int64), return_counts=True)[::-1])
            both = pd.DataFrame(found, columns=["accepted", "rejected"]).fillna(0).astype(np.int64)
            yield both.rename_axis("code").reset_index()

    counted = labelled.where("fold > 0").mapInPandas(count, "code long, accepted long, rejected long")
    table = counted.groupBy("code").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).toPandas().sort_values("code")
    counts = np.zeros((2, len(table) + 1), np.float32)
    counts[:, :-1] = table[["accepted", "rejected"]].to_numpy().T
    codes = table["code"].to_numpy(np.int64).view(np.uint64)
    model = UrlModel(codes, counts, -np.inf)

    step = 2 * _SCORE_RANGE / _SCORE_STEPS
    binned = F.floor((F.greatest(F.lit(-_SCORE_RANGE), F.least(F.lit(_SCORE_RANGE), "score"))) / step).alias("bin")
    scored = score_urls(labelled.where("fold = 0"), model, "accepted boolean").groupBy(binned)
    bins = scored.agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).orderBy("bin").toPandas()
    if not len(bins) or not bins["yes"].sum() or not bins["no"].sum():
        return model
    below_yes, below_no = bins["yes"].cumsum().shift(fill_value=0), bins["no"].cumsum().shift(fill_value=0)
    gain = below_no / bins["no"].sum() - below_yes / bins["yes"].sum()
    return UrlModel(codes, counts, float(bins["bin"][int(gain.argmax())] * step))


def score_urls(urls: DataFrame, model: UrlModel, others: str) -> DataFrame:
    """Rows of ``urls`` with the columns listed in ``others`` (names and types) and their ``score``."""
    names = [part.split()[0] for part in others.split(",")]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[names].assign(score=[model.score(url) for url in frame["url"]])

    return urls.select("url", *(n for n in names if n != "url")).mapInPandas(score, f"{others}, score double")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. The URLs that rules decide teach the
    models, which decide the rest; a NULL URL scores 0. Ties with the
    threshold are accepted.
    """
    url = F.col("url")
    known = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    known = known.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    model = fit_url_model(known.select("url", (verdict == "allow").alias("accepted")))
    kind = pages.schema["page_id"].dataType.simpleString()
    scored = score_urls(known, model, f"page_id {kind}, host string, path string, rule string")
    decided = F.when(F.col("score") >= F.lit(model.threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdict, decided).alias("verdict"), "score")
