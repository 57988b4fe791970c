"""From raw documents to token ids, in stages that each write their result.

Poor texts go first, then near duplicates, then documents that hold benchmark
passages; personal data is replaced, and what is left is tokenized. Every stage
reads what the one before it wrote, so a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import byte_bpe, decontamination, jobs, quality_model, set_join, surrogates
from funnelscope.llm.shared import keep


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality_model.drop_poor(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return set_join.drop_near_duplicates(docs)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with surrogates in place of personal data, and their lengths."""
    replaced = surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    return byte_bpe.tokenize(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality_classifier", good_quality),
    ("ngram_jaccard_join", one_of_each),
    ("benchmark_decontamination", not_in_benchmarks),
    ("personal_data", without_personal_data),
    ("byte_level_bpe", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
