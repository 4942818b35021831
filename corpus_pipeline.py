"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewell.lake import Lake
from chargewell.llm import language, near_duplicates, queries, secrets
from chargewell.llm.decontaminate import contamination
from chargewell.llm.packing import packed_sequences
from chargewell.llm.storage import ROW, stored, whole_rows
from chargewell.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drops documents without a letter, whose language can't be told.  Where no
    document has a lang to learn from, all others stay too."""
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    return docs.where(language.language_of(spark, "text", model).lang_pred != language.UNKNOWN)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` that ``dropped`` doesn't name.  Its row numbers are
    stored, so that Spark knows their size before it moves documents."""
    return rows.join(stored(dropped.select(ROW), "dropped"), ROW, "left_anti").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest
    doc_id, NULL last; of rows that repeat it, one."""
    rows = whole_rows(docs)
    texts = rows.select(ROW, "doc.doc_id", "doc.text")
    return _without(rows, near_duplicates.near_duplicate_groups(texts, by_row=True).where("not kept"))


def decontaminated(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Drops documents of which 5 % or more are benchmark passages, each row judged for itself."""
    rows = whole_rows(docs)
    texts = rows.select(ROW, "doc.doc_id", "doc.text")
    return _without(rows, contamination(texts, Lake(spark, lake_dir).table("benchmark"), by_row=True).where("contaminated"))


def without_secrets(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Replaces credentials that look live; every document stays."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences, with their ids."""
    return packed_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the lake's documents, each written before the next."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = Lake(spark, lake_dir).table("documents")
    for name, stage in STAGES:
        stage(spark, docs, lake_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
