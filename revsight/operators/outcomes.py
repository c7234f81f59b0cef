"""What analysts decided about reviews, set against the rules that flagged them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.columns import pct
from revsight.operators.features import trailing_counts
from revsight.operators.learning import area, held_out_scores
from revsight.sources.store import kept

DECIDED = ("CONFIRMED", "DISMISSED")
PRIORITIES = ("P1", "P2", "P3", "NONE")
DAY = 86_400


def final_outcomes(case_outcomes: DataFrame) -> DataFrame:
    """The last decision on each review: review_id, final_outcome and decided_at.

    Open and inconclusive cases and rows without a review don't count, nor do
    the case and outer spaces of an outcome.
    """
    outcome = F.upper(F.trim("outcome"))
    decided = case_outcomes.where(F.col("review_id").isNotNull() & F.col("decided_at").isNotNull() & outcome.isin(*DECIDED))
    last = F.max(F.struct("decided_at", "decision_id", outcome.alias("final_outcome"))).alias("last")
    return decided.groupBy("review_id").agg(last).select("review_id", "last.final_outcome", "last.decided_at")


def outcome_precision(risk: DataFrame, case_outcomes: DataFrame, rule_versions: list[str]) -> DataFrame:
    """How often each rule, each priority and the queue were right: one row per scope and item, empty ones included."""
    groups = [("RULE", v) for v in rule_versions] + [("PRIORITY", p) for p in PRIORITIES] + [("QUEUE", "ALL")]

    def group(scope: str, item: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), item.alias("item"))

    queued = F.when(F.col("requires_investigation"), F.array(group("QUEUE", F.lit("ALL")))).otherwise(F.array())
    belongs = F.concat(F.transform("signal_rule_versions", lambda v: group("RULE", v)),
                       F.array(group("PRIORITY", F.col("investigation_priority"))), queued)
    counted = risk.select("review_id", belongs.alias("groups")).join(final_outcomes(case_outcomes), "review_id", "left")
    counted = counted.select("final_outcome", F.inline("groups")).groupBy("scope", "item").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("final_outcome") == outcome).alias(outcome.lower()) for outcome in DECIDED])
    every = risk.sparkSession.createDataFrame(groups, "scope string, item string")
    rows = every.join(counted, ["scope", "item"], "left").fillna(0)
    decided = F.col("confirmed") + F.col("dismissed")
    return rows.withColumns({"decided_pct": pct(decided, "reviews", 2), "precision_pct": pct("confirmed", decided, 2)})


def _so_far(reviews: DataFrame, keys: list[str], earlier_only: bool = False) -> DataFrame:
    """Per review: how many reviews share its ``keys`` up to its time, their stars, and how many do so on its day.

    Days are summed up first, so that no window holds more than one key's
    reviews of one day, or its days.
    """
    rows = reviews.dropna(subset=keys).withColumn("day", F.floor(F.col("review_epoch") / DAY))
    within = Window.partitionBy(*keys, "day").orderBy("review_epoch").rangeBetween(
        Window.unboundedPreceding, -1 if earlier_only else 0)
    days = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_of_day"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "day", F.sum("n").over(before).alias("n_before"), F.sum("stars_of_day").over(before).alias("stars_before"))
    today = rows.select("review_id", *keys, "day", F.count(F.lit(1)).over(within).alias("today"), F.sum("stars").over(within).alias("stars_today"))
    zero = F.lit(0)
    return today.join(days, [*keys, "day"]).select(
        "review_id", "today", (F.col("today") + F.coalesce("n_before", zero)).alias("so_far"),
        (F.coalesce("stars_today", zero) + F.coalesce("stars_before", zero)).alias("stars_so_far"))


def outcome_training_set(features: DataFrame, narrow: DataFrame, case_outcomes: DataFrame) -> DataFrame:
    """Decided reviews with what was known when each was posted.

    Counts cover valid reviews up to the review's own second, so reviews that
    came later change no row.  ``narrow`` gives the reviews' ids, times and
    text hashes.
    """
    def counted(keys: list[str], earlier_only: bool = False, **columns: str) -> DataFrame:
        return _so_far(narrow, keys, earlier_only).select("review_id", *[F.col(c).alias(name) for name, c in columns.items()])

    decided = final_outcomes(case_outcomes)
    rows = features.select("review_id", "stars", "account_age_days", "text_length").join(decided, "review_id")
    parts = [
        counted(["user_id"], author_reviews="so_far"),
        trailing_counts(narrow, {"author_reviews_30m": 1800, "_day": DAY}).drop("_day"),
        counted(["user_id", "business_id"], author_business_reviews="so_far"),
        counted(["normalized_text_hash"], text_repeats="so_far"),
        counted(["business_id"], business_reviews_day="today"),
        counted(["business_id"], earlier_only=True, rated="so_far", rating="stars_so_far"),
    ]
    rows = reduce(lambda left, right: left.join(right, "review_id", "left"), parts, rows)
    rating = F.try_divide("rating", "rated")
    return rows.select(
        "review_id", (F.col("final_outcome") == "CONFIRMED").alias("confirmed"), "decided_at",
        "author_reviews", "author_reviews_30m", "author_business_reviews",
        F.coalesce("text_repeats", F.lit(0).cast("long")).alias("text_repeats"), "business_reviews_day",
        rating.alias("business_rating_before"), F.abs(F.col("stars") - rating).alias("rating_deviation_before"),
        "account_age_days", "text_length")


# What the ranking learns from.  Counts and ages are spread over orders of magnitude.
COUNTS = ("user_reviews_30m", "user_reviews_1h", "user_reviews_24h", "user_review_count", "user_business_review_count",
          "text_repeat_count", "business_reviews_day", "text_length", "account_age_days")
RATIOS = ("rating_deviation", "user_business_concentration", "business_spike_ratio", "business_day_zscore", "stars")
RANKING = {"folds": 5, "regularization": 0.01, "iterations": 100}


class OneSidedOutcomesError(ValueError):
    """Raised when cases were only ever confirmed, or only dismissed, so that nothing can be learned."""


def outcome_ranking(risk: DataFrame, features: DataFrame, case_outcomes: DataFrame, rule_ids: list[str],
                    parameters: dict = RANKING) -> DataFrame:
    """How likely analysts are to confirm each review, and the order of the open queue by it.

    Learned from all decided reviews; a review's own outcome has no part in
    its score.
    """
    fired = {f"fired_{rule}": F.array_contains("signal_rules", rule).cast("double") for rule in rule_ids}
    told = {f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in COUNTS}
    told |= {f"own_{c}": F.col(c).cast("double") for c in RATIOS}
    told |= {f"no_{c}": F.col(c).isNull().cast("double") for c in ("account_age_days", "user_review_count", "text_length")}
    told |= fired | {"score_so_far": F.col("weighted_risk_score")}
    rows = risk.select("review_id", "weighted_risk_score", "requires_investigation", "signal_rules").join(
        features.select("review_id", *COUNTS, *RATIOS), "review_id").join(final_outcomes(case_outcomes), "review_id", "left")
    kind = F.when(F.col("final_outcome") == "CONFIRMED", 1.0).when(F.col("final_outcome") == "DISMISSED", 0.0)
    rows = rows.select("review_id", "final_outcome", "weighted_risk_score", "requires_investigation", kind.alias("kind"),
                       F.pmod(F.xxhash64("review_id"), F.lit(parameters["folds"])).alias("fold"),
                       *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in told.items()])
    rows = kept(VectorAssembler(inputCols=list(told), outputCol="features").transform(rows).drop(*told), "outcome-features")
    if rows.where("kind is not null").select("kind").distinct().count() < 2:
        raise OneSidedOutcomesError("decided cases of both kinds are needed")
    scored = kept(held_out_scores(rows, parameters["folds"], regParam=parameters["regularization"],
                                  maxIter=parameters["iterations"]).drop("features"), "outcome-scores")
    waiting = scored.where("requires_investigation and final_outcome is null")
    ranks = ranked(waiting.select("review_id", "score"), [F.desc("score"), F.asc("review_id")]).select("review_id", "rank")
    return scored.join(ranks, "review_id", "left").select(
        "review_id", "final_outcome", "weighted_risk_score", F.col("score").alias("confirm_score"),
        F.col("rank").cast("int").alias("queue_rank"))


def ranking_quality(ranking: DataFrame) -> DataFrame:
    """How often a confirmed review is above a dismissed one by the learned score, and by the risk score."""
    rows = ranking.withColumn("kind", F.when(F.col("final_outcome") == "CONFIRMED", 1.0).when(F.col("final_outcome") == "DISMISSED", 0.0))
    counts = rows.agg(F.count_if(F.col("kind") == 1).alias("confirmed"), F.count_if(F.col("kind") == 0).alias("dismissed"))
    return counts.withColumns({"held_out_area": F.lit(area(rows, "confirm_score")), "risk_score_area": F.lit(area(rows, "weighted_risk_score"))})


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` from 1 in ``order``, sorting over many tasks: each counts on from those before it."""
    place = F.monotonically_increasing_id()
    placed = kept(rows.orderBy(*order).withColumns({"part": F.shiftright(place, 33), "place": place.bitwiseAND((1 << 33) - 1)}), "ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per task
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").withColumn("rank", F.col("before") + F.col("place") + 1).drop("part", "place", "before")
