"""Gold marts: a star schema, the risk mart, the investigation queue and KPIs.

Marts never recompute risk; they join and aggregate the risk table of one
run.  Surrogate keys are SHA-256 of the natural key (NULL stays NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.columns import exact_mean, null_spreading_key, pct, sha256_hex
from revsight.operators.rules import NO_SIGNAL, NOT_EVALUABLE, SIGNAL, evaluate_rules

PENDING = "PENDING_REVIEW"


def dim_business(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        sha256_hex("business_id").alias("business_key"), "business_id", "name", "city", "state", "stars",
        F.col("review_count").alias("source_review_count"), "is_open", "categories",
    )


def dim_member(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Every distinct author of a valid review, with a profile where one exists."""
    authors = reviews.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    profile = members.select("user_id", "name", "member_since", "review_count", "fans", "average_stars")
    return authors.join(profile, "user_id", "left").select(
        sha256_hex("user_id").alias("user_key"), "user_id", "name", "member_since", "review_count", "fans",
        "average_stars", F.col("member_since").isNotNull().alias("profile_available"),
    )


def dim_rule(rules: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per rule version, drafts included."""
    r = rules.select("rule_id", "rule_name", "rule_type", "active_flag")
    return versions.join(r, "rule_id", "inner").select(
        sha256_hex("rule_version_id").alias("rule_key"), "rule_version_id", "rule_id", "rule_name", "rule_type",
        "version", "status", "threshold", "weight", "active_flag", "valid_from",
    )


def dim_run(runs: DataFrame) -> DataFrame:
    return runs.select(
        sha256_hex("evaluation_run_id").alias("run_key"), "evaluation_run_id", "pipeline_version",
        "dataset_version", "started_at", "finished_at", "final_status", "is_published",
    )


def fact_evaluation(evaluations: DataFrame, reviews: DataFrame) -> DataFrame:
    """The run's evaluations with four surrogate keys, rating, date and a count of one."""
    r = reviews.select(F.col("review_id").alias("_r_id"), "business_id", "user_id", "stars",
                       F.to_date("review_ts").alias("review_date"))
    joined = evaluations.join(r, F.col("review_id") == F.col("_r_id"), "left")
    return joined.select(
        "evaluation_id", "review_id", sha256_hex("business_id").alias("business_key"),
        sha256_hex("user_id").alias("user_key"), sha256_hex("rule_version_id").alias("rule_key"),
        sha256_hex("evaluation_run_id").alias("run_key"), "evaluation_result", "risk_score", "stars",
        "review_date", F.lit(1).alias("evaluation_count"),
    )


def fact_from_features(features: DataFrame, resolved: list[dict], ctx) -> DataFrame:
    """The evaluation fact built in the pass that evaluates the rules.

    Each feature row already holds its review's author, business, rating and
    time, so they are carried through the expansion into one row per rule:
    the same rows as ``fact_evaluation`` without joining the review x rule
    grid back to the reviews.
    """
    ev = evaluate_rules(features, resolved, ctx, carry=("business_id", "user_id", "stars", "review_ts"))
    return ev.select(
        "evaluation_id", "review_id", sha256_hex("business_id").alias("business_key"),
        sha256_hex("user_id").alias("user_key"), sha256_hex("rule_version_id").alias("rule_key"),
        sha256_hex("evaluation_run_id").alias("run_key"), "evaluation_result", "risk_score", "stars",
        F.to_date("review_ts").alias("review_date"), F.lit(1).alias("evaluation_count"),
    )


def risk_mart(risk: DataFrame, reviews: DataFrame | None, businesses: DataFrame,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Risk rows with text, business name and place, keys, date and readable rule lists.

    With ``reviews`` None the risk rows must carry ``review_text`` themselves
    (see ``risk_from_features(carry=...)``), which saves joining every text
    back by review id.
    """
    b = businesses.select(F.col("business_id").alias("_b_id"), F.col("name").alias("business_name"), "city",
                          "state")
    joined = risk.withColumn("_b_key", null_spreading_key("business_id", "review_id")).join(
        b, F.col("_b_key") == F.col("_b_id"), "left")
    if reviews is not None:
        t = reviews.select(F.col("review_id").alias("_t_id"), "review_text")
        joined = joined.join(t, F.col("review_id") == F.col("_t_id"), "left")
    return joined.select(
        "review_id", "user_id", "business_id", sha256_hex("business_id").alias("business_key"),
        sha256_hex("user_id").alias("user_key"), "business_name", "city", "state", "review_text", "stars",
        F.to_date("review_ts").alias("review_date"), "weighted_risk_score", "signal_count", "signal_level",
        "investigation_priority", "risk_classification", "requires_investigation", "has_incomplete_evaluation",
        F.array_join("signal_rules", ", ").alias("signal_rules_text"),
        F.array_join("not_evaluable_rules", ", ").alias("not_evaluable_rules_text"),
        *extra,
    )


QUEUE_EVIDENCE = ("user_reviews_30m", "rating_deviation", "text_repeat_count", "account_age_days",
                  "user_business_concentration", "business_spike_ratio")


def investigation_queue(mart: DataFrame, features: DataFrame | None) -> DataFrame:
    """Reviews that require investigation (P1 and P2), with evidence and a pending status.

    With ``features`` None the mart rows must already carry the evidence
    columns (``risk_mart(extra=QUEUE_EVIDENCE)``), so no join is needed.
    """
    q = mart.filter(F.col("requires_investigation"))
    if features is not None:
        evidence = features.select(F.col("review_id").alias("_f_id"), *QUEUE_EVIDENCE)
        q = q.join(evidence, F.col("review_id") == F.col("_f_id"), "left")
    return q.select(
        "review_id", "user_id", "business_id", "business_name", "review_text", "stars", "weighted_risk_score",
        "signal_count", "investigation_priority", "signal_rules_text", "user_reviews_30m", "rating_deviation",
        "text_repeat_count", "account_age_days", "user_business_concentration", "business_spike_ratio",
        F.lit(PENDING).alias("case_status"),
    )


def exact_mean_score(c: str = "weighted_risk_score", places: int = 4) -> Column:
    """Mean of 4-place scores, rounded half-up exactly."""
    return exact_mean(c, places)


def kpi_block(rate_places: int) -> list[Column]:
    prio = F.col("investigation_priority")
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("signal_count") >= 1).alias("reviews_with_signal"),
        F.count_if(F.col("requires_investigation")).alias("reviews_to_investigate"),
        F.count_if(prio == "P1").alias("p1"),
        F.count_if(prio == "P2").alias("p2"),
        F.count_if(prio == "P3").alias("p3"),
        exact_mean_score().alias("mean_risk_score"),
        F.round(F.count_if(F.col("signal_count") >= 1) * 100.0 / F.count(F.lit(1)), rate_places)
        .alias("signal_rate_pct"),
        F.round(F.count_if(F.col("requires_investigation")) * 100.0 / F.count(F.lit(1)), rate_places)
        .alias("investigation_rate_pct"),
    ]


def kpi_overview(mart: DataFrame) -> DataFrame:
    return mart.agg(
        *kpi_block(4),
        F.max("weighted_risk_score").alias("max_risk_score"),
        F.count_if(F.col("has_incomplete_evaluation")).alias("incomplete_reviews"),
    )


def kpi_business(mart: DataFrame) -> DataFrame:
    out = mart.groupBy("business_id").agg(
        F.first("business_name", ignorenulls=True).alias("business_name"),
        *kpi_block(2),
        F.max("weighted_risk_score").alias("max_risk_score"),
    )
    return out


def kpi_daily(mart: DataFrame) -> DataFrame:
    return mart.groupBy("review_date").agg(*kpi_block(2))


def kpi_rule(evaluations: DataFrame, rules_dim: DataFrame) -> DataFrame:
    """Per rule version: outcome counts, rate among evaluable rows, coverage, name and type."""
    res = F.col("evaluation_result")
    counts = evaluations.groupBy("rule_version_id").agg(
        F.first("rule_id").alias("_rule_id"),
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(res == SIGNAL).alias("signals"),
        F.count_if(res == NO_SIGNAL).alias("no_signals"),
        F.count_if(res == NOT_EVALUABLE).alias("not_evaluable"),
    )
    names = F.broadcast(rules_dim.select("rule_version_id", "rule_name", "rule_type"))
    evaluable = F.col("signals") + F.col("no_signals")
    return counts.join(names, "rule_version_id", "left").select(
        "rule_version_id", F.col("_rule_id").alias("rule_id"), "rule_name", "rule_type", "evaluations", "signals",
        "no_signals", "not_evaluable",
        F.round(F.try_divide(F.col("signals") * 100.0, evaluable), 4).alias("signal_pct_evaluable"),
        pct(evaluable, "evaluations", 2).alias("coverage_pct"),
    )


def business_monthly_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per business-month: valid reviews, mean rating and distinct authors."""
    b = businesses.select("business_id", F.col("name").alias("business_name"))
    joined = reviews.join(b, "business_id", "inner")
    return joined.groupBy("business_id", F.trunc(F.to_date("review_ts"), "month").alias("month")).agg(
        F.first("business_name").alias("business_name"),
        F.count(F.lit(1)).alias("reviews"),
        F.round(F.avg("stars"), 2).alias("avg_stars"),
        F.count_distinct("user_id").alias("distinct_authors"),
    ).select("business_id", "business_name", "month", "reviews", "avg_stars", "distinct_authors")


def platform_rating_trend(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("month").agg(
        F.sum("reviews").cast("bigint").alias("total_reviews"),
        F.count(F.lit(1)).alias("businesses"),
        exact_mean("avg_stars", 2).alias("mean_of_business_means"),
    )


def business_rating_history(reviews: DataFrame) -> DataFrame:
    """Each business's displayed rating as dated versions: the mean of its reviews so far, to half a star.

    A period lasts as long as the rating stays, and the last one is open.
    """
    day = F.to_date("review_ts")
    millionths = F.round(F.col("stars") * 1_000_000).cast("long")  # whole numbers, so that halves round up exactly
    days = reviews.groupBy("business_id", day.alias("day")).agg(
        F.sum(millionths).alias("stars"), F.count(F.lit(1)).alias("reviews"))
    by_day = Window.partitionBy("business_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"total": F.sum("stars").over(so_far), "n": F.sum("reviews").over(so_far)})
    days = days.withColumn("displayed_rating", F.expr("(4 * total + 1000000 * n) div (2000000 * n)") / 2)
    begins = ~F.col("displayed_rating").eqNullSafe(F.lag("displayed_rating").over(by_day))
    days = days.withColumn("begins", begins.cast("int"))
    periods = days.withColumn("period", F.sum("begins").over(so_far)).groupBy("business_id", "period").agg(
        F.min("day").alias("valid_from"), F.first("displayed_rating").alias("displayed_rating"), F.sum("reviews").alias("reviews"))
    following = F.lead("valid_from").over(Window.partitionBy("business_id").orderBy("valid_from"))
    return periods.withColumn("valid_to", F.date_sub(following, 1)).select(
        "business_id", "valid_from", "valid_to", "displayed_rating", "reviews", F.col("valid_to").isNull().alias("is_current"))
