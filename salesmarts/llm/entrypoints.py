"""Each corpus query as a function of ``(spark, data_dir)``, with its production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmarts.llm import decontamination, language_id, licenses, mixing, quality, repeats, simhash, surrogates, token_files, url_filter
from salesmarts.sources.catalog import checkpoint_dir
from salesmarts.sources.tables import read_table


def tokenizer_file() -> str:
    """The tokenizer that token files and token counts use, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Hosts with their subdomains, and the path that a URL must start with.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by URL alone before any page is fetched again."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list where each document lies."""
    docs = read_table(spark, data_dir, "documents")
    folder = token_files.write_token_files(docs, checkpoint_dir(spark), tokenizer_file())
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles of three quarters of the labelled ones; the rest measures accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.detect_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those that people labelled good and harmless."""
    labels = read_table(spark, data_dir, "labels")
    rejected = labels.where("quality = 0 or toxic = 1").select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("poor").alias("kind"))
    return quality.judge_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1 and toxic = 0"), rejected)


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with personal data and secrets replaced, ready to leave the trusted zone."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)  # without a lasting key no later run can repeat the surrogates
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), key)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents state a license, for deciding what may be trained on."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


#: Share of all tokens that each domain is to have. The classifier leaves some doubt about most good texts, so a toxic
#: share of 0.03 cannot be reached, and trying costs two fifths of the good documents; at 0.09 fewer than 1 in 200 go.
DOMAIN_TARGETS = {"good": 0.84, "poor": 0.07, "toxic": 0.09}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain of every document that people labelled: good, poor or toxic."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document in training so that good text makes up its share."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, labelled_domains(spark, data_dir), DOMAIN_TARGETS, tokenizer_file())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents give away which benchmark items, so that they stay out of training."""
    docs = read_table(spark, data_dir, "documents")
    index = decontamination.build_index(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(docs, index)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text that also stands elsewhere, and a digest of what stays."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
