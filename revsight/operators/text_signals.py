"""Text signals: a balanced sample, sentiment and topic labels, and mismatches
between a review's stars and the sentiment of its text.

Sentiments come from a model of the whole corpus (``text_model``); topics from
keywords.  A caller may instead pass a batch scorer (a pandas function from a
Series of texts to a DataFrame with ``sentiment`` and ``topic``); it runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revsight.functions.columns import pct
from revsight.operators.text_model import rating_text_conflicts

# Topic keywords, in the order ties are broken; "other" is used when none match.
TOPIC_WORDS = {
    "food": ("food", "dinner", "lunch", "breakfast", "menu", "dessert", "pizza", "burger", "sandwich", "soup",
             "salad", "noodles", "rice", "curry", "tacos", "fries", "bread", "cake", "tea", "coffee", "drinks",
             "sauce", "plate", "portion", "delicious", "tasty", "bland", "stale"),
    "service": ("service", "waiter", "staff", "manager", "owner", "clerk", "friendly", "rude", "helpful", "slow",
                "wait", "booking", "delivery", "order"),
    "price": ("price", "bill", "overpriced", "cheap", "expensive"),
    "ambience": ("ambience", "music", "patio", "room", "table", "window", "cozy", "noisy"),
    "product": ("product", "shelf", "aisle", "checkout", "store", "shop", "counter"),
    "general": ("place", "visit", "experience", "recommend", "again"),
}
TOPICS = tuple(TOPIC_WORDS) + ("other",)
LABEL_SCHEMA = StructType([StructField("sentiment", StringType()), StructField("topic", StringType())])


SAMPLE_COLUMNS = ("review_id", "sample_group", "stars", "review_text", "signal_rules_text", "requires_investigation")


def balanced_sample(mart: DataFrame, n: int = 250, text: str = "review_text") -> DataFrame:
    """n reviews with a signal and n without, chosen by smallest XXH64 of review_id.

    ``text`` may name a column that leads to the text instead.
    """
    h = F.xxhash64("review_id")
    cols = [text if c == "review_text" else c for c in SAMPLE_COLUMNS]

    def stratum(cond: Column, name: str) -> DataFrame:
        return mart.filter(cond).withColumn("sample_group", F.lit(name)).orderBy(h, "review_id").limit(n).select(*cols)

    return stratum(F.col("signal_count") >= 1, "with_signal").unionByName(
        stratum(~(F.col("signal_count") >= 1), "without_signal"))


def _tokens(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"), lambda w: F.length(w) > 0)


def _hits(tokens: Column, words: tuple[str, ...]) -> Column:
    vocab = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tokens, lambda w: F.array_contains(vocab, w)))


def topic(text: str = "review_text") -> Column:
    """The topic whose keywords a text names most often; "other" if it names none."""
    tokens = _tokens(text)
    counts = F.array(*[F.struct((-_hits(tokens, words)).alias("neg_hits"), F.lit(i).alias("idx"),
                                F.lit(name).alias("topic")) for i, (name, words) in enumerate(TOPIC_WORDS.items())])
    best = F.element_at(F.array_sort(counts), 1)
    return F.when(best["neg_hits"] < 0, best["topic"]).otherwise(F.lit("other"))


def label_text(sample: DataFrame, scores: DataFrame, text: str = "review_text") -> DataFrame:
    """Add the score and sentiment of each sampled review's text, its topic and what produced them."""
    told = scores.select("review_id", "text_score", "sentiment")
    return sample.join(told, "review_id", "left").withColumns(
        {"topic": topic(text), "label_source": F.lit("text_model")})


def label_text_with(sample: DataFrame, scorer: Callable[[pd.Series], pd.DataFrame], scorer_name: str,
                    text: str = "review_text") -> DataFrame:
    """Add the sentiment (POSITIVE, NEGATIVE or NEUTRAL) and topic that another scorer gives."""
    @F.pandas_udf(LABEL_SCHEMA)
    def batch(texts: pd.Series) -> pd.DataFrame:
        return scorer(texts)[["sentiment", "topic"]]

    return sample.withColumn("_labels", batch(F.col(text))).select(
        "*", F.col("_labels.sentiment").alias("sentiment"), F.col("_labels.topic").alias("topic"),
        F.lit(scorer_name).alias("label_source")).drop("_labels")


def sentiment_mismatch(labelled: DataFrame) -> DataFrame:
    """True for >= 4 stars with negative text or <= 2 stars with positive text; else false."""
    return rating_text_conflicts(labelled).withColumnRenamed("conflict", "sentiment_mismatch")


def missed_by_rules(flagged: DataFrame) -> DataFrame:
    """Mark the mismatches on reviews that fired no risk rule: candidates the rules miss."""
    return flagged.withColumn("missed_by_rules", F.col("sentiment_mismatch") & (F.col("sample_group") == "without_signal"))


def mismatch_report(flagged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stars x sentiment counts; mismatch rate per sample group; new vs already flagged totals."""
    grid = flagged.groupBy("stars", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    per_group = flagged.groupBy("sample_group").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("sentiment_mismatch").alias("mismatches")
    ).withColumn("mismatch_rate_pct", pct("mismatches", "reviews", 2))
    totals = flagged.filter("sentiment_mismatch").agg(
        F.count(F.lit(1)).alias("mismatches"),
        F.count_if(F.col("sample_group") == "without_signal").alias("new_candidates"),
        F.count_if(F.col("sample_group") == "with_signal").alias("already_flagged"),
    )
    return grid, per_group, totals
