"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps.
``run`` writes every stage's result to the shared checkpoint folder and reads
it back for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmarts.llm import decontamination, entrypoints, language_id, mixing, simhash, token_files
from salesmarts.sources.catalog import checkpoint_dir, run_id
from salesmarts.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.05


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the labelled languages."""
    return language_id.keep_identified(docs, language_id.learn_profiles(docs), MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that give away items of the benchmark."""
    index = decontamination.build_index(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.drop_leaking(docs, index)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each domain has its share of the tokens."""
    return mixing.mix(docs, entrypoints.labelled_domains(spark, data_dir), entrypoints.DOMAIN_TARGETS, entrypoints.tokenizer_file())


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list where each document lies in them."""
    folder = token_files.write_token_files(docs, checkpoint_dir(spark), entrypoints.tokenizer_file())
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
