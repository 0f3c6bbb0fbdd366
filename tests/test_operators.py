"""Hand-checkable cases for the operators, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courierlens.functions.expressions import fixed_places, rupees, sentiment_label, utc_date
from courierlens.operators import features as feat
from courierlens.operators import metrics, text
from courierlens.operators.dedupe import latest_version
from courierlens.operators.preprocess import (eta_input_checks, fit_scaling, standardize,
                                              traffic_one_hot, validate)
from courierlens.operators.splits import seeded_split, stratified_quotas
from courierlens.sources.schemas import FEEDBACK, ORDERS, RIDERS, USERS

T0 = datetime(2025, 3, 1, 12, 0, 0)
T1 = datetime(2025, 3, 1, 13, 0, 0)


def orders_frame(spark, rows):
    """Order rows (order_id, user_id, rider, distance, traffic, value, minutes, placed, updated)."""
    return spark.createDataFrame(rows, ORDERS)


def feedback_frame(spark, ratings):
    return spark.createDataFrame(
        [(i + 1, r, f"review {i}", T0) for i, r in enumerate(ratings)], FEEDBACK)


def test_latest_version_wins_whatever_the_arrival_order(spark):
    rows = [(1, 1, 1, 1.0, "low", 10.0, 7.0, T0, T1),
            (1, 1, None, 1.0, "low", 10.0, None, T0, T0),
            (1, 1, 1, 1.0, "low", 10.0, 7.0, T0, T1),   # exact repeat
            (2, 2, 3, 2.0, "high", 5.0, None, T0, T0)]
    for order in (rows, rows[::-1]):
        out = {r["order_id"]: r for r in latest_version(orders_frame(spark, order)).collect()}
        assert len(out) == 2 and out[1]["updated_at"] == T1 and out[1]["delivery_time_minutes"] == 7.0


def test_sentiment_label_boundaries(spark):
    df = spark.createDataFrame([(3.99,), (4.0,), (None,), (float("nan"),)], "rating double")
    assert [r[0] for r in df.select(sentiment_label("rating")).collect()] == [0, 1, 0, 0]


def test_display_rounding_and_rupees(spark):
    df = spark.createDataFrame([(0.25, 30.9), (2.675, 1234567.8), (None, -1234.5)],
                               "x double, money double")
    out = df.select(fixed_places("x", 1).alias("one"), fixed_places("x", 2).alias("two"),
                    rupees("money").alias("r")).collect()
    assert out[0]["one"] == "0.2" and out[1]["two"] == "2.67"
    assert [r["r"] for r in out] == ["₹30", "₹1,234,567", "₹-1,234"]
    assert out[2]["one"] == "nan"


def test_user_features_zero_fill(spark):
    users = spark.createDataFrame([(1, 30, "Male", "A", 100.0, 50, None, 0),
                                   (2, None, "Female", "B", None, 60, None, 1),
                                   (2, None, "Female", "B", None, 60, None, 1)], USERS)
    orders = orders_frame(spark, [(10, 1, 1, 1.0, "low", 100.0, 10.0, T0, T0),
                                  (11, 1, 1, 1.0, "low", 300.0, None, T0, T0),
                                  (12, 9, 1, 1.0, "low", 5.0, 5.0, T0, T0)])
    got = {r["user_id"]: r for r in feat.user_features(users, orders).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["order_count"], got[1]["avg_order_value"], got[1]["avg_delivery_time"]) == (2, 200, 10)
    assert (got[2]["order_count"], got[2]["avg_order_value"], got[2]["avg_delivery_time"]) == (0, 0, 0)
    assert got[2]["age"] == 0.0 and got[2]["avg_monthly_spend"] == 0.0


def test_unknown_rider_keeps_order(spark):
    riders = spark.createDataFrame([(7, "r", "bike", 4.5, 20.0, 10)], RIDERS)
    users = spark.createDataFrame([(1, 30, "Male", "A", 100.0, 50, None, 0)], USERS)
    orders = orders_frame(spark, [(10, 1, 99, 1.0, "low", 1.0, 1.0, T0, T0),
                                  (11, None, None, 1.0, "low", 1.0, 1.0, T0, T0)])
    got = {r["order_id"]: r for r in feat.eta_features(orders, riders, users).collect()}
    assert got[10]["avg_speed_kmph"] is None and got[10]["loyalty_score"] == 50
    assert got[11]["loyalty_score"] is None


def test_standardize_population_sd_and_constant_column(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k long, x double, c double")
    out = {r["k"]: r for r in standardize(df, ["x", "c"], ["k"]).collect()}
    assert [round(out[k]["x_z"], 6) for k in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    scaling = fit_scaling(df, ["c"])
    applied = spark.createDataFrame([(7.0,)], "c double").select(*scaling.z_columns()).first()[0]
    assert applied == 2.0


def test_one_hot_is_alphabetical_and_unknown_is_zero(spark):
    df = spark.createDataFrame([(1, "high"), (2, "low"), (3, "jam"), (4, " High"), (5, None)],
                               "order_id long, traffic_level string")
    out = {r[0]: tuple(r[1:]) for r in traffic_one_hot(df).collect()}
    assert out[1] == (1.0, 0.0, 0.0) and out[2] == (0.0, 1.0, 0.0)
    assert out[3] == (0.0, 0.0, 0.0) and out[4] == (1.0, 0.0, 0.0) and out[5] == (0.0, 0.0, 0.0)


def test_tokens_follow_the_word_rule(spark):
    df = spark.createDataFrame([(1, "Fast, a FAST délai x_1 don't 10/10"), (2, None), (3, "👍 !")],
                               "feedback_id long, review string")
    toks = [r["token"] for r in text.review_tokens(df).orderBy("feedback_id", "pos").collect()]
    assert toks == ["fast", "fast", "délai", "x_1", "don", "10", "10"]


def test_tfidf_small_corpus(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa"), (3, "aa")], "feedback_id long, review string")
    vocab = text.vocabulary(df)
    idf = {r["term"]: r["idf"] for r in vocab.select(
        "term", text.idf_column(3, F.col("doc_count")).alias("idf")).collect()}
    assert idf["aa"] == pytest.approx(1.0) and idf["bb"] == pytest.approx(1.693147, abs=1e-6)
    w = {(r[0], r[1]): r[2] for r in text.tfidf(df, vocab, 3).collect()}
    assert w[(1, "aa")] == pytest.approx(0.508542, abs=1e-6)
    assert w[(1, "bb")] == pytest.approx(0.861037, abs=1e-6)
    assert w[(2, "aa")] == pytest.approx(1.0)


def test_vocabulary_cut_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(1, "b a c"), (2, "zz")], "feedback_id long, review string")
    # every token is a single letter except zz: only zz is a token
    assert [r["term"] for r in text.vocabulary(df).collect()] == ["zz"]
    df = spark.createDataFrame([(1, "bb aa cc"), (2, "cc")], "feedback_id long, review string")
    vocab = text.vocabulary(df, max_terms=2).orderBy("term_index").collect()
    assert [(r["term"], r["term_index"], r["corpus_count"]) for r in vocab] == [("aa", 0, 1), ("cc", 1, 2)]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = metrics.regression_metrics(df, "y", "p").first()
    assert r["n"] == 3 and r["mae"] == pytest.approx(2 / 3) and r["r2"] == pytest.approx(-1.0)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert metrics.regression_metrics(const, "y", "p").first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    assert metrics.regression_metrics(off, "y", "p").first()["r2"] == 0.0
    empty = spark.createDataFrame([], "y double, p double")
    r = metrics.regression_metrics(empty, "y", "p").first()
    assert (r["n"], r["mae"], r["r2"]) == (0, None, None)


def test_binary_metrics_and_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)], "y long, p long")
    b = metrics.binary_metrics(df, "y", "p").first()
    assert b["accuracy"] == pytest.approx(0.8) and b["f1"] == pytest.approx(2 / 3)
    rep = {r["label"]: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert rep["weighted avg"]["f1"] == pytest.approx(0.780952, abs=1e-6)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 5
    assert rep["0"]["support"] == 3 and rep["1"]["support"] == 2
    none = spark.createDataFrame([(0, 0), (0, 0)], "y long, p long")
    b = metrics.binary_metrics(none, "y", "p").first()
    assert (b["precision"], b["recall"], b["f1"]) == (0.0, 0.0, 0.0)


def test_split_size_is_exact_and_ignores_partitioning(spark):
    df = spark.range(1, 501).withColumnRenamed("id", "k")
    a = {r["k"]: r["is_test"] for r in seeded_split(df.repartition(1), "k").collect()}
    b = {r["k"]: r["is_test"] for r in seeded_split(df.repartition(7), "k").collect()}
    assert sum(a.values()) == 100 and a == b
    c = {r["k"]: r["is_test"] for r in seeded_split(df, "k", seed=7).collect()}
    assert sum(c.values()) == 100 and c != a


@pytest.mark.parametrize("n", [1, 2, 3, 7, 499, 1001])
def test_split_takes_ceil_of_a_fifth(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    assert seeded_split(df, "k").where("is_test").count() == math.ceil(n / 5)


def test_stratified_split_keeps_shares(spark):
    df = spark.range(500).select(F.col("id").alias("k"),
                                 (F.col("id") % 4 == 0).cast("long").alias("y"))
    out = seeded_split(df, "k", label="y").groupBy("y").agg(F.count_if("is_test").alias("t"))
    assert {r["y"]: r["t"] for r in out.collect()} == {0: 75, 1: 25}
    assert stratified_quotas({0: 3, 1: 1}, __import__("fractions").Fraction(1, 5)) == {0: 1, 1: 0}


def test_eta_checks_name_first_failure(spark):
    rows = [(1, 1.0, "low", 10.0, 50, 1.0), (2, None, "jam", 1.0, 0, -1.0),
            (3, 1.0, " HIGH ", 4.9, 50, 1.0), (4, float("nan"), "low", 10.0, 50, 1.0),
            (5, 0.0, "moderate", 5.0, 101, 0.0), (6, 0.0, "moderate", 5.0, 100, float("nan"))]
    df = spark.createDataFrame(rows, "request_id long, distance_km double, traffic_level string, "
                                     "avg_speed_kmph double, loyalty_score long, order_value double")
    got = {r["request_id"]: r["invalid_reason"] for r in
           validate(df, "request_id", eta_input_checks()).collect()}
    assert got == {1: None, 2: "distance_km", 3: "avg_speed_kmph", 4: "distance_km",
                   5: "loyalty_score", 6: "order_value"}


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        local = df.select(utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == df.select(utc_date("t")).first()[0]
