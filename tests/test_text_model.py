"""The learned text scorer: held-out quality, and what may not change a score."""

import os

import pytest
from pyspark.sql import functions as F

from revsight.operators import text_model
from tests.conftest import data_root

# A plain count of such words is what a learned scorer has to beat.
GOOD = ["amazing", "best", "delicious", "excellent", "friendly", "great", "lovely", "perfect", "good", "nice"]
BAD = ["awful", "bland", "cold", "dirty", "noisy", "rude", "slow", "stale", "terrible", "bad", "worst"]


@pytest.fixture(scope="module")
def reviews(spark):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.1", "review_feed.parquet"))
    copy = F.struct("stars", "text")
    rated = feed.where("review_id is not null and stars between 1 and 5").groupBy("review_id").agg(F.min(copy).alias("copy"))
    return rated.select("review_id", "copy.stars", F.col("copy.text").alias("review_text"))


def area(scores):
    return text_model.held_out_quality(scores).first()["held_out_area"]


def test_scores_tell_good_from_bad_reviews_better_than_a_word_list(reviews):
    scores = text_model.score_texts(reviews)
    found = text_model.words(F.col("review_text"))
    counted = F.size(F.filter(found, lambda w: w.isin(GOOD))) - F.size(F.filter(found, lambda w: w.isin(BAD)))
    listed = area(reviews.where("review_text is not null").withColumn("text_score", counted.cast("double")))
    assert area(scores) >= 0.95
    assert area(scores) > listed


# Made-up reviews: some with the same text, without text or with stars that contradict it.
ROWS = [(f"g{i}", 5.0, f"lovely meal number {i}") for i in range(40)] + [(f"b{i}", 1.0, f"awful meal number {i}") for i in range(40)]
ODD = [("n", 5.0, None), ("s", 1.0, " \t\n"), ("e", 5.0, ""), ("x", 3.0, "!!!"), ("c", 5.0, "awful, awful meal"), ("m", None, "lovely")]


def scored(spark, rows):
    reviews = spark.createDataFrame(rows, "review_id string, stars double, review_text string")
    return {r["review_id"]: r for r in text_model.rating_text_conflicts(text_model.score_texts(reviews)).collect()}


def test_own_stars_case_and_spacing_leave_a_score(spark):
    before = scored(spark, ROWS + ODD)
    assert [before[k]["text_score"] for k in "nse"] == [None] * 3
    assert before["g1"]["text_score"] > 0.5 > before["b1"]["text_score"]
    assert before["c"]["text_score"] < 0.5
    rewritten = [(k, 1.0 if k == "g3" else s, f"  {t.upper()}\n".replace(" ", "  ") if t and k != "x" else t) for k, s, t in ROWS + ODD]
    after = scored(spark, rewritten)
    assert after["g3"]["text_score"] == before["g3"]["text_score"]
    assert scored(spark, ROWS + ODD) == before


def test_without_examples_of_both_kinds_no_text_leans_either_way(spark):
    assert {r["text_score"] for r in scored(spark, ROWS[:5]).values()} == {0.5}
    assert scored(spark, []) == {}


def test_conflicts_need_stars_and_a_clear_text(spark):
    rows = [("a", 4.0, 0.2), ("b", 4.0, 0.21), ("c", 2.0, 0.8), ("d", 3.0, 0.0), ("e", None, 0.0), ("f", 5.0, None)]
    scores = spark.createDataFrame(rows, "review_id string, stars double, text_score double")
    scores = scores.withColumn("sentiment", text_model.sentiment(F.col("text_score")))
    conflicts = text_model.rating_text_conflicts(scores).where("conflict").collect()
    assert {r["review_id"] for r in conflicts} == {"a", "c"}
