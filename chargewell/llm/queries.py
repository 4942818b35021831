"""Jobs over a lake folder that run each operator on its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewell.lake import Lake
from chargewell.llm import (decontaminate, language, merges, near_duplicates, nearest, packing, personal_data,
                            repeated_passages, secrets, token_files, url_rules)
from chargewell.session import checkpoint_root

#: Rules by host and path; the longest that fits a page decides.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 best inner products for every 20th vector, among all others."""
    return nearest.top_by_inner_product(Lake(spark, lake_dir).table("embeddings"), F.col("vec_id") % 20 == 0, 20)


def benchmark_contamination(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages."""
    lake = Lake(spark, lake_dir)
    return decontaminate.contamination(lake.table("documents"), lake.table("benchmark")).drop("item_ids")


def packed_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.packed_sequences(Lake(spark, lake_dir).table("documents"), tokenizer_file("word_bpe_49k.json"))


def judged_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which pages may be used, by URL_RULES."""
    return url_rules.judged_urls(Lake(spark, lake_dir).table("pages"), url_rules.rule_table(spark, URL_RULES))


def token_file_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(Lake(spark, lake_dir).table("documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = Lake(spark, lake_dir).table("documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    model = language.learn_languages(docs.where(~held_out))
    return language.identified(docs.select("text", "doc_id", held_out), model, ["doc_id", "held_out"])


def document_secrets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Places of credentials in all documents."""
    return secrets.secret_spans(Lake(spark, lake_dir).table("documents")).drop("live")


def document_passages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Passages of over 50 words that an earlier document has too."""
    return repeated_passages.repeated_passages(Lake(spark, lake_dir).table("documents"))


def document_personal_data(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Places of personal data in all documents."""
    return personal_data.personal_spans(Lake(spark, lake_dir).table("documents")).drop("marked")


def document_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and which one of each to keep."""
    return near_duplicates.near_duplicate_groups(Lake(spark, lake_dir).table("documents"))


def encoded_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = merges.encoded_documents(Lake(spark, lake_dir).table("documents"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
