"""Corpus preparation in stages, from raw documents to packed token sequences.

``STAGES`` lists the stages in order. Each takes the documents that the one before
kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm import mixing, near_dedup, packing, queries, secret_scan, toxicity
from courierlens.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col(scored.columns[-1]) == 0).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that are equal in id and text one stays. Rows without an id are kept,
    once for each text.
    """
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(
        ["doc_id", "text_hash"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced."""
    found = secret_scan.scan_secrets(docs, secret_scan.train_formats(docs))
    redacted = F.col(found.columns[-1])
    changed = found.withColumn("n_chars", F.when(
        F.col("text") != redacted, F.length(redacted)).otherwise(F.col("n_chars")).cast("long"))
    return changed.withColumn("text", redacted).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Rows without an id are told apart by their texts, and stay without one.
    """
    kind = docs.schema["doc_id"].dataType
    keyed = docs.withColumn("without_id", F.col("doc_id").isNull()).withColumn(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    mixed = mixing.mix_sources(keyed, queries.quality_weights(spark, sf_dir))
    return mixing.take_words(keyed, mixed).withColumn(
        "doc_id", F.when(~F.col("without_id"), F.col("doc_id")).cast(kind)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids, packed into sequences of one length."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
