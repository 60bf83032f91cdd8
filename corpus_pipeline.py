"""Prepare a text corpus for training, one written stage after the other.

Each stage takes the documents that the one before it kept and returns those
that it keeps itself: without toxic documents, without repeated lines, without
near-duplicates, without benchmark passages, and mixed to source weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.contamination import without_benchmark
from sieve.llm.fuzzy_lines import without_repeated_lines
from sieve.llm.mixture import mixed_copies
from sieve.llm.ngram_join import one_per_group
from sieve.llm.staging import Staging
from sieve.llm.toxicity import learn_toxic_words, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    model = learn_toxic_words(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that nearly equal an earlier one."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group that shares most five-word shingles."""
    return one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each."""
    return mixed_copies(docs, F.array("source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next begins."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir))
    return docs
