"""Review text: tokens, vocabulary and TF-IDF, all as Spark SQL functions.

Tokens are maximal runs of two or more word characters (Unicode letters,
Unicode numbers, underscore) of the lower-cased text. Tokenizing is a per-row
``regexp_extract_all`` in the JVM; counting terms is an ``explode`` plus
aggregations with partial aggregation, so frequent words cost one row per task.
The vocabulary is capped at ``max_terms`` rows, which bounds what is broadcast
back to the token rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Word characters: Unicode letters, Unicode numbers and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_TERMS = 500


def token_array(review: str | Column = "review") -> Column:
    """Array of tokens of a review (null review treated as empty text)."""
    text = F.coalesce(F.col(review) if isinstance(review, str) else review, F.lit(""))
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def review_tokens(reviews: DataFrame, key: str = "feedback_id",
                  review: str = "review") -> DataFrame:
    """One row per token occurrence: (key, pos, token)."""
    return (reviews.select(key, F.posexplode(token_array(review)).alias("pos", "token"))
            .select(key, F.col("pos").cast("long").alias("pos"), "token"))


def term_counts(reviews: DataFrame, key: str = "feedback_id",
                review: str = "review") -> DataFrame:
    """(key, term, count): occurrences of each term in each review."""
    return (reviews.select(key, F.explode(token_array(review)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(reviews: DataFrame, key: str = "feedback_id", review: str = "review",
               max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``max_terms`` most frequent terms, ties by term (code-point order).

    Columns: term, term_index (0.. in term order), corpus_count, doc_count.
    """
    per_doc = term_counts(reviews, key, review)
    terms = per_doc.groupBy("term").agg(F.sum("count").alias("corpus_count"),
                                        F.count(F.lit(1)).alias("doc_count"))
    top = terms.orderBy(F.col("corpus_count").desc(), F.col("term").asc()).limit(max_terms)
    w = Window.orderBy("term")  # at most max_terms rows, after the top-k
    return top.select("term", (F.row_number().over(w) - 1).cast("long").alias("term_index"),
                      F.col("corpus_count").cast("long").alias("corpus_count"),
                      F.col("doc_count").cast("long").alias("doc_count"))


def idf_column(n_docs: Column | int, doc_count: Column) -> Column:
    """Smoothed inverse document frequency: ln((1 + n) / (1 + df)) + 1."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + doc_count)) + F.lit(1.0)


def tfidf(reviews: DataFrame, vocab: DataFrame, n_docs: int,
          key: str = "feedback_id", review: str = "review") -> DataFrame:
    """(key, term, weight): count x idf over the vocabulary, unit length per review.

    The vocabulary has at most ``MAX_TERMS`` rows, a fixed bound, so it is
    broadcast. Counting groups by (key, term); the per-review norm is a window
    over the same key, which reuses that partitioning.
    """
    idf = F.broadcast(vocab.select("term", idf_column(n_docs, F.col("doc_count")).alias("idf")))
    counts = (reviews.select(key, F.explode(token_array(review)).alias("term"))
              .join(idf, "term")
              .groupBy(key, "term", "idf").agg(F.count(F.lit(1)).alias("count")))
    raw = counts.select(key, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))
