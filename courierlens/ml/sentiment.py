"""Review sentiment: TF-IDF over a 500-term vocabulary and logistic regression.

Vocabulary, idf and the regularization strength come from the training reviews
only and are saved inside the model: a SQL tokenizer stage, a vocabulary
counter, an idf scaling, unit-length normalization and the classifier.
The classifier minimizes ``0.5 |w|^2 + sum of log-losses`` (C = 1): Spark's
objective is the mean loss plus ``regParam / 2 |w|^2``, so ``regParam = 1/n``.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.functions.expressions import sentiment_name
from courierlens.ml.common import SEED, TrainResult, class1_probability, right_sized
from courierlens.operators.metrics import binary_metrics
from courierlens.operators.splits import seeded_split
from courierlens.operators.text import MAX_TERMS, TOKEN_PATTERN, vocabulary

LABEL = "sentiment"


def sentiment_split(labels: DataFrame, seed: int = SEED) -> DataFrame:
    """Review labels with ``is_test``, stratified by the sentiment label."""
    return seeded_split(labels, "feedback_id", label=LABEL, seed=seed)


def _tokenizer() -> SQLTransformer:
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    return SQLTransformer(statement=(
        "SELECT *, regexp_extract_all(lower(coalesce(review, '')), "
        f"'{pattern}', 0) AS `_sent_tokens` FROM __THIS__"))


def train(labels: DataFrame, seed: int = SEED, max_terms: int = MAX_TERMS,
          max_iter: int = 1000) -> TrainResult:
    """Fit on the training reviews of the stratified split; evaluate on the rest."""
    split = sentiment_split(labels, seed).persist()
    train_rows = split.where(~F.col("is_test"))
    n_train = train_rows.count()
    vocab = vocabulary(train_rows, max_terms=max_terms).collect()  # at most max_terms rows
    vocab = sorted(vocab, key=lambda r: r["term_index"])
    terms = [r["term"] for r in vocab]
    idf = [math.log((1.0 + n_train) / (1.0 + r["doc_count"])) + 1.0
           for r in vocab]
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="_sent_tokens",
                                                   outputCol="_sent_tf")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_sent_tf",
                               outputCol="_sent_tfidf")
    unit = Normalizer(p=2.0, inputCol="_sent_tfidf", outputCol="_sent_features")
    classifier = LogisticRegression(
        featuresCol="_sent_features", labelCol="_sent_label", predictionCol="_sent_prediction",
        probabilityCol="_sent_probability", rawPredictionCol="_sent_raw",
        maxIter=max_iter, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, family="binomial")
    pipeline = Pipeline(stages=[_tokenizer(), counter, weigh, unit, classifier])
    fit_rows = right_sized(train_rows, n_train)
    model = pipeline.fit(fit_rows.withColumn("_sent_label", F.col(LABEL).cast("double")))
    test = predict(model, split.where(F.col("is_test")))
    m = binary_metrics(test.withColumnRenamed("sentiment", "_truth")
                       .withColumnRenamed("predicted_sentiment", "_pred"), "_truth", "_pred").first()
    n_test = split.where(F.col("is_test")).count()
    split.unpersist()
    metrics = {"n_train": int(n_train), "n_test": int(n_test),
               "vocabulary_size": len(terms), "accuracy": m["accuracy"], "f1": m["f1"]}
    return TrainResult(model, metrics, test, {"terms": terms, "idf": idf})


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` (1 when P(positive) > 0.5), ``confidence``
    (the larger class probability) and ``sentiment_name``."""
    keep = reviews.columns
    scored = model.transform(reviews).withColumn("_p1", class1_probability("_sent_probability"))
    label = (F.col("_p1") > 0.5).cast("long")
    return scored.select(*keep, label.alias("predicted_sentiment"),
                         F.greatest(F.col("_p1"), F.lit(1.0) - F.col("_p1")).alias("confidence"),
                         sentiment_name(label).alias("sentiment_name"))
