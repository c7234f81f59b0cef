"""Risk rules: catalog resolution and per-review evaluation.

A rule is data (a catalog row and a versioned JSON parameter set) plus a
registered definition here: the features it needs, its main parameter and
its predicate.  All active rules are evaluated in one pass over the feature
table: each review yields one struct per rule, expanded with ``inline``.

Outcomes are three-valued.  A rule whose inputs are missing is
NOT_EVALUABLE, never a silent "no signal".
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from revsight.context import RunContext

SIGNAL, NO_SIGNAL, NOT_EVALUABLE = "SIGNAL", "NO_SIGNAL", "NOT_EVALUABLE"
WEIGHT_TOLERANCE = 0.0001


class RuleCatalogError(ValueError):
    """The risk-rule catalog cannot be evaluated as it stands."""


@dataclass(frozen=True)
class RuleDefinition:
    rule_id: str
    inputs: tuple[str, ...]
    main_parameter: str
    predicate: Callable[[dict], Column]
    evidence: Callable[[dict], Column]


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def _fmt(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


RULES: dict[str, RuleDefinition] = {
    "R001": RuleDefinition(
        "R001", ("user_reviews_30m",), "min_reviews",
        lambda p: _num("user_reviews_30m") >= p["min_reviews"],
        lambda p: F.format_string("user_reviews_30m=%s threshold>=%s", _fmt("user_reviews_30m"),
                                  F.lit(str(p["min_reviews"]))),
    ),
    "R002": RuleDefinition(
        "R002", ("rating_deviation", "business_stars"), "rating_difference",
        lambda p: _num("rating_deviation") >= p["rating_difference"],
        lambda p: F.format_string("rating_deviation=%s threshold>=%s", _fmt("rating_deviation"),
                                  F.lit(str(p["rating_difference"]))),
    ),
    "R003": RuleDefinition(
        "R003", ("text_length", "text_repeat_count"), "min_repetitions",
        lambda p: (_num("text_length") >= p["min_text_length"]) & (_num("text_repeat_count") >= p["min_repetitions"]),
        lambda p: F.format_string("text_length=%s threshold>=%s; text_repeat_count=%s threshold>=%s",
                                  _fmt("text_length"), F.lit(str(p["min_text_length"])),
                                  _fmt("text_repeat_count"), F.lit(str(p["min_repetitions"]))),
    ),
    "R004": RuleDefinition(
        "R004", ("account_age_days", "user_review_count", "member_since"), "min_reviews",
        lambda p: _num("account_age_days").between(0, p["account_age_days"])
        & (_num("user_review_count") >= p["min_reviews"]),
        lambda p: F.format_string("account_age_days=%s range=0..%s; user_review_count=%s threshold>=%s",
                                  _fmt("account_age_days"), F.lit(str(p["account_age_days"])),
                                  _fmt("user_review_count"), F.lit(str(p["min_reviews"]))),
    ),
    "R005": RuleDefinition(
        "R005", ("user_business_review_count", "user_business_concentration"), "concentration",
        lambda p: (_num("user_business_review_count") >= p["min_business_reviews"])
        & (_num("user_business_concentration") >= p["concentration"]),
        lambda p: F.format_string("user_business_review_count=%s threshold>=%s; "
                                  "user_business_concentration=%s threshold>=%s",
                                  _fmt("user_business_review_count"), F.lit(str(p["min_business_reviews"])),
                                  _fmt("user_business_concentration"), F.lit(str(p["concentration"]))),
    ),
    "R006": RuleDefinition(
        "R006", ("business_reviews_day", "business_spike_ratio", "business_avg_daily_reviews"), "spike_ratio",
        lambda p: (_num("business_reviews_day") >= p["min_daily_reviews"])
        & (_num("business_spike_ratio") >= p["spike_ratio"]),
        lambda p: F.format_string("business_reviews_day=%s threshold>=%s; business_spike_ratio=%s threshold>=%s",
                                  _fmt("business_reviews_day"), F.lit(str(p["min_daily_reviews"])),
                                  _fmt("business_spike_ratio"), F.lit(str(p["spike_ratio"]))),
    ),
}

# Parameters each rule reads besides its main one.
REQUIRED_PARAMETERS = {
    "R001": ("window_minutes",),
    "R002": (),
    "R003": ("min_text_length",),
    "R004": ("account_age_days",),
    "R005": ("min_business_reviews",),
    "R006": ("min_daily_reviews",),
}
ACCEPTED_WINDOW_MINUTES = 30

ACTIVE_RULE_SCHEMA = StructType([
    StructField("rule_id", StringType()),
    StructField("rule_version_id", StringType()),
    StructField("rule_name", StringType()),
    StructField("rule_type", StringType()),
    StructField("version", StringType()),
    StructField("weight", DoubleType()),
    StructField("threshold", DoubleType()),
    StructField("parameters", MapType(StringType(), DoubleType())),
])


def _parse_parameters(text: str | None, version_id: str) -> dict[str, float]:
    try:
        raw = json.loads(text) if text is not None else {}
    except json.JSONDecodeError as exc:
        raise RuleCatalogError(f"{version_id}: parameters_json does not parse ({exc})") from exc
    if not isinstance(raw, dict):
        raise RuleCatalogError(f"{version_id}: parameters_json is not an object")
    try:
        return {str(k): float(v) for k, v in raw.items()}
    except (TypeError, ValueError) as exc:
        raise RuleCatalogError(f"{version_id}: non-numeric parameter") from exc


def resolve_active_rules(rules: DataFrame, versions: DataFrame,
                         feature_columns: list[str] | None = None) -> list[dict]:
    """Validate the catalog and return the active rule versions with parsed parameters.

    The catalog is a handful of rows, so it is collected to the driver; the
    parameters then become literals in the evaluation plan.
    """
    rule_rows = {r["rule_id"]: r.asDict() for r in rules.collect()}
    version_rows = [v.asDict() for v in versions.collect()]
    for v in version_rows:
        if v["rule_id"] not in rule_rows:
            raise RuleCatalogError(f"version {v['rule_version_id']} names unknown rule {v['rule_id']}")
    resolved = []
    for rule_id, rule in sorted(rule_rows.items()):
        if not rule["active_flag"]:
            continue
        active = [v for v in version_rows if v["rule_id"] == rule_id and v["status"] == "ACTIVE"]
        if len(active) != 1:
            raise RuleCatalogError(f"{rule_id}: {len(active)} ACTIVE versions, expected exactly one")
        v = active[0]
        if rule_id not in RULES:
            raise RuleCatalogError(f"{rule_id}: no rule definition is registered")
        definition = RULES[rule_id]
        params = _parse_parameters(v["parameters_json"], v["rule_version_id"])
        if definition.main_parameter not in params:
            if v["threshold"] is None:
                raise RuleCatalogError(f"{v['rule_version_id']}: no {definition.main_parameter} and no threshold")
            params[definition.main_parameter] = float(v["threshold"])
        for name in REQUIRED_PARAMETERS[rule_id]:
            if name not in params:
                raise RuleCatalogError(f"{v['rule_version_id']}: parameter {name} missing")
        if rule_id == "R001" and params["window_minutes"] != ACCEPTED_WINDOW_MINUTES:
            raise RuleCatalogError(f"{v['rule_version_id']}: only a {ACCEPTED_WINDOW_MINUTES}-minute window is computed")
        if feature_columns is not None:
            missing = [c for c in definition.inputs if c not in feature_columns]
            if missing:
                raise RuleCatalogError(f"{rule_id}: features {missing} are missing")
        resolved.append({
            "rule_id": rule_id,
            "rule_version_id": v["rule_version_id"],
            "rule_name": rule["rule_name"],
            "rule_type": rule["rule_type"],
            "version": v["version"],
            "weight": float(v["weight"]) if v["weight"] is not None else None,
            "threshold": float(v["threshold"]) if v["threshold"] is not None else None,
            "parameters": params,
        })
    total = sum(r["weight"] or 0.0 for r in resolved)
    if abs(total - 1.0) > WEIGHT_TOLERANCE:
        raise RuleCatalogError(f"active weights sum to {total:.6f}, expected 1")
    return resolved


def with_candidate(resolved: list[dict], versions: DataFrame, candidate: str) -> list[dict]:
    """The resolved rules with one version in place of its rule's active one.

    Its main parameter falls back to its threshold, every other one to the
    active version.  A posting window may have any length here.
    """
    found = [v.asDict() for v in versions.filter(F.col("rule_version_id") == candidate).distinct().collect()]
    if len(found) != 1 or found[0]["rule_id"] not in {r["rule_id"] for r in resolved}:
        raise RuleCatalogError(f"{candidate} is not a version of an enabled rule")
    version = found[0]
    own = _parse_parameters(version["parameters_json"], candidate)
    main = RULES[version["rule_id"]].main_parameter
    if main not in own:
        if version["threshold"] is None:
            raise RuleCatalogError(f"{candidate}: no {main} and no threshold")
        own[main] = float(version["threshold"])
    return [r if r["rule_id"] != version["rule_id"] else
            {**r, "rule_version_id": candidate, "version": version["version"], "threshold": version["threshold"],
             "weight": float(version["weight"] or 0), "parameters": r["parameters"] | own} for r in resolved]


def active_rules(rules: DataFrame, versions: DataFrame) -> DataFrame:
    """The enabled rules joined to their single ACTIVE version, as a DataFrame."""
    resolved = resolve_active_rules(rules, versions)
    spark = rules.sparkSession
    return spark.createDataFrame(
        [tuple(r[f.name] for f in ACTIVE_RULE_SCHEMA.fields) for r in resolved], ACTIVE_RULE_SCHEMA
    )


def outcome_structs(resolved: list[dict]) -> Column:
    """An array with one outcome struct per active rule, evaluated on a feature row."""
    structs = []
    for r in resolved:
        d = RULES[r["rule_id"]]
        p = r["parameters"]
        evaluable = F.lit(True)
        for c in d.inputs:
            evaluable = evaluable & F.col(c).isNotNull()
        signal = F.coalesce(d.predicate(p), F.lit(False))
        result = F.when(~evaluable, F.lit(NOT_EVALUABLE)).when(signal, F.lit(SIGNAL)).otherwise(F.lit(NO_SIGNAL))
        reason = F.when(~evaluable, F.concat(F.lit("missing input: "), F.lit(", ".join(d.inputs)))).otherwise(
            d.evidence(p))
        structs.append(F.struct(
            F.lit(r["rule_id"]).alias("rule_id"),
            F.lit(r["rule_version_id"]).alias("rule_version_id"),
            result.alias("evaluation_result"),
            reason.alias("reason"),
            F.when(result == SIGNAL, F.lit(r["weight"])).otherwise(F.lit(0.0)).alias("risk_score"),
        ))
    return F.array(*structs)


def require_one_feature_execution(features: DataFrame) -> None:
    ids = features.select("feature_execution_id").distinct().limit(2).collect()
    if len(ids) != 1:
        raise RuleCatalogError(f"features must come from exactly one execution, found {len(ids)}")


def evaluate_rules(features: DataFrame, resolved: list[dict], ctx: RunContext,
                   limit: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per review x active rule version with outcome, score and reason.

    ``carry`` names feature columns to keep on every evaluation row, so a
    consumer needing them never joins the grid back to the reviews.
    """
    rows = features
    if limit is not None:
        rows = rows.orderBy("review_id").limit(limit)
    exploded = rows.select("review_id", *carry, F.inline(outcome_structs(resolved)))
    return exploded.select(
        F.sha2(F.concat_ws("||", "review_id", "rule_version_id", F.lit(ctx.evaluation_run_id)), 256)
        .alias("evaluation_id"),
        "review_id",
        "rule_id",
        "rule_version_id",
        F.lit(ctx.evaluation_run_id).alias("evaluation_run_id"),
        "evaluation_result",
        "reason",
        F.col("risk_score").cast("double"),
        F.lit(ctx.evaluated_at).cast("timestamp").alias("evaluated_at"),
        *carry,
    )


def rule_activity(evaluations: DataFrame) -> DataFrame:
    """Outcome counts per rule version; signals as a share of all its evaluations."""
    res = F.col("evaluation_result")
    return evaluations.groupBy("rule_id", "rule_version_id").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(res == SIGNAL).alias("signals"),
        F.count_if(res == NO_SIGNAL).alias("no_signals"),
        F.count_if(res == NOT_EVALUABLE).alias("not_evaluable"),
    ).withColumn("signal_pct_all", F.round(F.col("signals") * 100.0 / F.col("evaluations"), 4))


def run_status(ledger: DataFrame) -> DataFrame:
    """Final status, first start and last finish of each run in an append-only ledger.

    The event with the greatest ``recorded_at`` decides; on a tie a final
    status (SUCCESS, FAILED) beats RUNNING.  Repeated events count once.
    """
    final_rank = F.when(F.col("execution_status") == "RUNNING", 0).otherwise(1)
    return ledger.groupBy("evaluation_run_id").agg(
        F.max_by("pipeline_version", F.struct("recorded_at", final_rank)).alias("pipeline_version"),
        F.max_by("dataset_version", F.struct("recorded_at", final_rank)).alias("dataset_version"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.max_by("execution_status", F.struct("recorded_at", final_rank, "execution_status")).alias("final_status"),
    )


def publishable_run(ledger: DataFrame, run_id: str | None = None) -> DataFrame:
    """Each run's final status, flagging the one run to publish.

    The named run if it succeeded; otherwise the SUCCESS run with the latest
    start (ties by greater id).  Without a SUCCESS run nothing is flagged.
    """
    runs = run_status(ledger)
    named_first = F.col("evaluation_run_id").eqNullSafe(F.lit(run_id)).desc()
    chosen = runs.filter(F.col("final_status") == "SUCCESS").orderBy(
        named_first, F.col("started_at").desc(), F.col("evaluation_run_id").desc()).limit(1).select("evaluation_run_id")
    chosen = chosen.withColumn("is_published", F.lit(True))
    return runs.join(chosen, "evaluation_run_id", "left").select(
        "evaluation_run_id", "pipeline_version", "dataset_version", "started_at", "finished_at", "final_status",
        F.coalesce(F.col("is_published"), F.lit(False)).alias("is_published"),
    )


def require_risk_rows(risk: DataFrame, run_id: str) -> None:
    """Refuse to publish a run that has no risk rows."""
    if not risk.filter(F.col("evaluation_run_id") == run_id).limit(1).collect():
        raise RuleCatalogError(f"run {run_id} has no risk rows to publish")
