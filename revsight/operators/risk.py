"""Per-review risk: consolidate rule outcomes into a score, level and priority.

Scores prioritise reviews for human investigation; they are not
probabilities of fraud.  The score is the plain sum of the weights of the
rules that signalled and is not rescaled when some rules could not be
evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.operators.rules import NO_SIGNAL, NOT_EVALUABLE, SIGNAL

RISK_COLUMNS = (
    "review_id", "user_id", "business_id", "evaluation_run_id", "review_ts", "stars", "rule_count",
    "evaluable_rule_count", "signal_count", "no_signal_count", "not_evaluable_count", "signal_rules",
    "signal_rule_versions", "not_evaluable_rules", "weighted_risk_score", "evaluation_coverage_pct",
    "has_incomplete_evaluation", "signal_level", "requires_investigation", "investigation_priority",
    "risk_classification",
)
EVIDENCE_FEATURES = (
    "rating_deviation", "account_age_days", "user_reviews_30m", "user_reviews_1h", "user_reviews_24h",
    "user_review_count", "user_business_concentration", "text_repeat_count", "business_spike_ratio",
    "text_length", "user_business_review_count", "business_reviews_day", "business_avg_daily_reviews",
)


@dataclass(frozen=True)
class RiskPolicy:
    """Cut-offs applied to the 4-place score and the signal count."""

    high: float = 0.60
    medium: float = 0.35
    low: float = 0.15
    investigate_signals: int = 2
    investigate_score: float = 0.35
    p1_signals: int = 3
    p1_score: float = 0.60


DEFAULT_POLICY = RiskPolicy()


def consolidate_signals(evaluations: DataFrame) -> DataFrame:
    """Per review and run: outcome counts, rounded score and sorted rule lists."""
    res = F.col("evaluation_result")
    return evaluations.groupBy("review_id", "evaluation_run_id").agg(
        F.count(F.lit(1)).alias("rule_count"),
        F.count_if(res == SIGNAL).cast("int").alias("signal_count"),
        F.count_if(res == NO_SIGNAL).cast("int").alias("no_signal_count"),
        F.count_if(res == NOT_EVALUABLE).cast("int").alias("not_evaluable_count"),
        F.sort_array(F.collect_set(F.when(res == SIGNAL, F.col("rule_id")))).alias("signal_rules"),
        F.sort_array(F.collect_set(F.when(res == SIGNAL, F.col("rule_version_id")))).alias("signal_rule_versions"),
        F.sort_array(F.collect_set(F.when(res == NOT_EVALUABLE, F.col("rule_id")))).alias("not_evaluable_rules"),
        F.round(F.sum("risk_score"), 4).alias("weighted_risk_score"),
    )


def consolidate_outcomes(rows: DataFrame, outcomes: str, run_id: str) -> DataFrame:
    """The same consolidation computed in-row from an array of outcome structs.

    Used when evaluations and risk come from one pass over the features: the
    review's outcomes are already together, so no shuffle is needed.
    """
    arr = F.col(outcomes)

    def ids(result: str, field: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter(arr, lambda x: x["evaluation_result"] == result),
                                                         lambda x: x[field])))

    def n(result: str) -> Column:
        return F.size(F.filter(arr, lambda x: x["evaluation_result"] == result))

    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x["risk_score"])
    return rows.withColumns({
        "evaluation_run_id": F.lit(run_id),
        "rule_count": F.size(arr).cast("bigint"),
        "signal_count": n(SIGNAL),
        "no_signal_count": n(NO_SIGNAL),
        "not_evaluable_count": n(NOT_EVALUABLE),
        "signal_rules": ids(SIGNAL, "rule_id"),
        "signal_rule_versions": ids(SIGNAL, "rule_version_id"),
        "not_evaluable_rules": ids(NOT_EVALUABLE, "rule_id"),
        "weighted_risk_score": F.round(total, 4),
    })


def evaluation_coverage(risk: DataFrame) -> DataFrame:
    evaluable = F.col("rule_count") - F.col("not_evaluable_count")
    return risk.withColumns({
        "evaluable_rule_count": evaluable.cast("bigint"),
        "evaluation_coverage_pct": F.round(F.try_divide(evaluable * 100.0, F.col("rule_count")), 2),
        "has_incomplete_evaluation": F.col("not_evaluable_count") > 0,
    })


def classify_risk(risk: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Signal level, investigation flag, priority and class from score and signal count."""
    s, n = F.col("weighted_risk_score"), F.col("signal_count")
    investigate = (n >= policy.investigate_signals) | (s >= policy.investigate_score)
    return risk.withColumns({
        "signal_level": F.when(s >= policy.high, "HIGH").when(s >= policy.medium, "MEDIUM")
        .when(s >= policy.low, "LOW").otherwise("NONE"),
        "requires_investigation": investigate,
        "investigation_priority": F.when((n >= policy.p1_signals) | (s >= policy.p1_score), "P1")
        .when(investigate, "P2").when(n >= 1, "P3").otherwise("NONE"),
        "risk_classification": F.when(investigate, "POTENTIALLY_SUSPICIOUS").when(n >= 1, "SIGNAL_DETECTED")
        .otherwise("NO_RELEVANT_SIGNAL"),
    })


def review_risk(consolidated: DataFrame, features: DataFrame, policy: RiskPolicy = DEFAULT_POLICY,
                with_evidence: bool = False) -> DataFrame:
    """Risk rows with keys, rating and time taken from the features."""
    extra = list(EVIDENCE_FEATURES) if with_evidence else []
    keyed = features.select("review_id", "user_id", "business_id", "review_ts", "stars", *extra)
    risk = classify_risk(evaluation_coverage(consolidated), policy).join(keyed, "review_id", "left")
    return risk.select(*RISK_COLUMNS, *extra)


def risk_from_features(features: DataFrame, outcomes: Column, run_id: str,
                       policy: RiskPolicy = DEFAULT_POLICY, with_evidence: bool = False,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Review risk straight from the feature rows, with no shuffle.

    ``carry`` names further feature columns (such as the review text) to keep.
    """
    extra = (list(EVIDENCE_FEATURES) if with_evidence else []) + list(carry)
    rows = features.select("review_id", "user_id", "business_id", "review_ts", "stars", *extra,
                           outcomes.alias("_outcomes"))
    risk = classify_risk(evaluation_coverage(consolidate_outcomes(rows, "_outcomes", run_id)), policy)
    return risk.select(*RISK_COLUMNS, *extra)


DISTRIBUTION_VALUES = {
    "signal_level": ("HIGH", "MEDIUM", "LOW", "NONE"),
    "investigation_priority": ("P1", "P2", "P3", "NONE"),
    "risk_classification": ("POTENTIALLY_SUSPICIOUS", "SIGNAL_DETECTED", "NO_RELEVANT_SIGNAL"),
    "evaluation_state": ("INCOMPLETE", "COMPLETE"),
}


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Reviews and mean score per value of each dimension, every listed value present."""
    state = F.when(F.col("has_incomplete_evaluation"), "INCOMPLETE").otherwise("COMPLETE")
    dims = risk.select(
        "weighted_risk_score",
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("dimension"), (state if d == "evaluation_state" else F.col(d)).alias("value"))
            for d in DISTRIBUTION_VALUES
        ])),
    )
    counts = dims.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.round(F.avg(F.col("weighted_risk_score").cast("decimal(18,4)")), 4).cast("double").alias("mean_score")
    )
    spark = risk.sparkSession
    spine = spark.createDataFrame(
        [(d, v, i + 1) for d, values in DISTRIBUTION_VALUES.items() for i, v in enumerate(values)],
        "dimension string, value string, sort_order int",
    )
    # Each dimension partitions all reviews, so its counts sum to the total.
    out = spine.join(counts, ["dimension", "value"], "left").withColumn(
        "reviews", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint"))
    total = F.sum("reviews").over(Window.partitionBy("dimension"))
    return out.select(
        "dimension", "value", "sort_order", "reviews", "mean_score",
        F.round(F.try_divide(F.col("reviews") * 100.0, total), 2).alias("pct_reviews"),
    )


def top_cases(risk: DataFrame, n: int = 100) -> DataFrame:
    """Two ranked lists: cases to investigate, and reviews firing the most rules."""
    prio = F.when(F.col("investigation_priority") == "P1", 1).when(F.col("investigation_priority") == "P2", 2).otherwise(3)
    cols = ["review_id", "investigation_priority", "weighted_risk_score", "signal_count", "signal_rules"]
    investigate = risk.filter("requires_investigation").orderBy(
        prio, F.col("weighted_risk_score").desc(), F.col("signal_count").desc(), F.col("review_id")
    ).limit(n).select(*cols)
    multi = risk.filter(F.col("signal_count") >= 2).orderBy(
        F.col("signal_count").desc(), F.col("weighted_risk_score").desc(), F.col("review_id")
    ).limit(n).select(*cols)

    def ranked(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
        # The list holds at most n rows, so numbering it in one partition is bounded.
        return df.select(F.lit(name).alias("list_name"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)

    return ranked(investigate, "investigate",
                  [prio, F.col("weighted_risk_score").desc(), F.col("signal_count").desc(), F.col("review_id")]
                  ).unionByName(
        ranked(multi, "multi_signal",
               [F.col("signal_count").desc(), F.col("weighted_risk_score").desc(), F.col("review_id")]))
