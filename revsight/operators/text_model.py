"""Score how positive a text is, learned from the stars that reviewers gave.

Reviews with at least four stars teach what positive texts say, those with at
most two what negative ones say.  Texts are dealt into folds, and each fold is
scored by a model of the others, so no review's own stars, nor those of its
copies, have a part in its score.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions.columns import blank
from revsight.operators.learning import area, held_out_scores
from revsight.sources.store import kept

POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
PARAMETERS = {"folds": 3, "word_buckets": 1 << 18, "regularization": 0.01, "iterations": 50}


def words(text: Column) -> Column:
    """The runs of letters and digits of a text; letter case and spacing make no difference."""
    folded = F.lower(F.upper(text))  # some letters have two lower-case forms but one capital
    return F.array_remove(F.split(folded, r"[^\p{L}\p{N}]+"), "")


def kind(stars: Column) -> Column:
    """1 for reviews that teach positive texts, 0 for negative ones, NULL for the rest."""
    return F.when(stars >= 4, 1.0).when(stars <= 2, 0.0)


def score_texts(reviews: DataFrame, parameters: dict = PARAMETERS) -> DataFrame:
    """One row per review: review_id, stars, text_score from 0 to 1 and the sentiment it stands for.

    The score is NULL where ``review_text`` is NULL or blank.  While a model
    lacks texts of either kind it scores every text 0.5.
    """
    folds = parameters["folds"]
    texts = reviews.select("review_id", "stars", words(F.coalesce("review_text", F.lit(""))).alias("words"),
                           blank("review_text").alias("blank"), kind(F.col("stars")).alias("kind"))
    texts = texts.withColumn("fold", F.pmod(F.xxhash64("words"), F.lit(folds)))
    texts = texts.withColumn("kind", F.when(~F.col("blank"), F.col("kind")))
    hashed = HashingTF(numFeatures=parameters["word_buckets"], binary=True, inputCol="words", outputCol="features")
    hashed = kept(hashed.transform(texts).drop("words"), "text-features")
    scores = held_out_scores(hashed, folds, regParam=parameters["regularization"], maxIter=parameters["iterations"],
                             standardization=False)
    score = F.when(~F.col("blank"), F.col("score"))
    return scores.select("review_id", "stars", score.alias("text_score"), sentiment(score).alias("sentiment"))


def sentiment(score: Column) -> Column:
    return F.when(score >= 0.8, POSITIVE).when(score <= 0.2, NEGATIVE).when(score.isNotNull(), NEUTRAL)


def held_out_quality(scores: DataFrame) -> DataFrame:
    """How often, of a positive and a negative review, the positive one has the higher score (a tie counts half)."""
    taught = scores.withColumn("kind", kind(F.col("stars"))).where("kind is not null and text_score is not null")
    counts = taught.agg(F.count_if(F.col("kind") == 1).alias("positive_reviews"), F.count_if(F.col("kind") == 0).alias("negative_reviews"))
    return counts.withColumn("held_out_area", F.lit(area(taught, "text_score")).cast("double"))


def rating_text_conflicts(scores: DataFrame) -> DataFrame:
    """Mark reviews with four stars or more and a negative text, or two or fewer and a positive one."""
    told = F.col("sentiment")
    conflict = ((F.col("stars") >= 4) & (told == NEGATIVE)) | ((F.col("stars") <= 2) & (told == POSITIVE))
    return scores.withColumn("conflict", F.coalesce(conflict, F.lit(False)))
