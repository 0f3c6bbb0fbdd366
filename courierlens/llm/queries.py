"""Corpus jobs: each reads its whole table from a data folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm import (lm_scoring, mixing, near_dedup, packing, phrases, private_data,
                             secret_scan, span_dedup, top_products, toxicity, url_filter,
                             vector_codes, vector_dedup)

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
LOW_QUALITY_WEIGHT = 0.25  # of documents labelled as poor, when sources are mixed


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int):
    """Whether a document's id falls into the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_dedup.near_duplicates(_read(spark, data_dir, "documents"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings with equal labels."""
    return vector_dedup.link_vectors(_read(spark, data_dir, "embeddings"))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower sampling weights of the documents that are labelled as poor."""
    return (_read(spark, data_dir, "labels").where("quality = 0").select("doc_id").distinct()
            .withColumn("weight", F.lit(LOW_QUALITY_WEIGHT)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_read(spark, data_dir, "documents"),
                               quality_weights(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and word-frequency score of every document."""
    documents = _read(spark, data_dir, "documents")
    scores = lm_scoring.score_texts(documents, ~_held_out(10))
    return scores.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(documents, secret_scan.train_formats(documents))

    def number(kind: str):
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long")

    base = F.filter("secrets", lambda x: x.kind != "learned")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.filter_urls(_read(spark, data_dir, "pages"), SITE_RULES)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Classifier fitted on labelled documents outside the held-out fold."""
    return toxicity.train_toxicity(_read(spark, data_dir, "documents"),
                                   _read(spark, data_dir, "labels").where(~_held_out(5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir))
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    pieces = packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one already has."""
    return span_dedup.remove_repeated_spans(_read(spark, data_dir, "documents"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest inner products of every fiftieth embedding with all others.

    Components are scaled by 256 and rounded down to whole numbers.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    vectors = _read(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", whole.alias("vector"))
    return top_products.top_products(vectors.where("vec_id % 50 = 0"), vectors)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return phrases.score_phrases(
        phrases.count_phrases(_read(spark, data_dir, "documents")), most=2000)


def vector_codes_of_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and that of its label."""
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes.encode_vectors(vectors)
    components = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    errors = coded.select("row.vec_id", "row.label", F.array_join(F.transform(
        "code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        F.aggregate("errors", F.lit(0).cast("long"), lambda total, x: total + x).alias("error"))
    labels = errors.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (errors.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(
                hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card and phone numbers found in every document."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = private_data.find_private_data(documents, private_data.train_candidates(documents))
    kinds = F.array(*map(F.lit, [*private_data.KINDS, "learned"]))
    ordered = F.array_sort(F.transform("private_data", lambda x: F.struct(
        F.array_position(kinds, x.kind).alias("order"), x.start.alias("start"),
        x.kind.alias("kind"), x.end.alias("end"))))

    def number(kind: str):
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", ordered.alias("spans")).select(
        "doc_id", *map(number, private_data.KINDS),
        F.sha2(secret_scan.joined_spans(F.filter("spans", lambda x: x.kind != "learned")), 256)
        .alias("base_sha256"), secret_scan.joined_spans(F.col("spans")).alias("spans"))
