"""Jobs over a data folder: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Where a result is
compared between systems, texts, spans and ids are returned as digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import byte_bpe, decontamination, language_id, license_scan, piece_bpe, quality_model, quality_rules, secret_scan, set_join, surrogates, url_filter

#: Which hosts and sections of sites are read.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: The rank file in the tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The model of pieces in the tokenizer folder.
PIECE_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret in ``spark.funnelscope.surrogateKey``; where none is set, a new one for this run."""
    return spark.conf.get("spark.funnelscope.surrogateKey", None) or uuid.uuid4().hex


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by a scorer trained on weak labels."""
    return quality_model.score_quality(documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark item, and whether that is too much."""
    found = decontamination.find_benchmark_text(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return set_join.near_duplicates(documents(spark, data_dir))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_personal_data(documents(spark, data_dir), surrogate_key(spark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = documents(spark, data_dir).withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    model = language_id.train(docs.where("NOT coalesce(held_out, false)"))
    found = language_id.identify(docs.select(F.struct("doc_id", "held_out").alias("id"), "text"), model, "id")
    return found.select("id.doc_id", "id.held_out", "lang_pred", "score")


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of each document, and whether voting quality rules keep it."""
    found = quality_rules.judge_quality(documents(spark, data_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in each document."""
    found = secret_scan.scan_secrets(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.sha2(secret_scan.span_list("findings", tuple(secret_scan.CERTAIN)), 256)
    return found.select("doc_id", *map(count, secret_scan.CERTAIN), certain.alias("base_sha256"), secret_scan.span_list("findings").alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = license_scan.scan_licenses(documents(spark, data_dir))
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document and what they decode to, as digests."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    found = byte_bpe.tokenize(documents(spark, data_dir), ranks)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of each document and what they decode to, as digests."""
    model = piece_bpe.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE))
    found = piece_bpe.tokenize(documents(spark, data_dir), model)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
