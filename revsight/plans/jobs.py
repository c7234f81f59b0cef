"""Jobs: each takes a Spark session and the folder holding the raw Parquet
tables, and returns the job's result as a DataFrame.

Jobs that publish tables (bronze landings, history appends, upserts,
extracts) write under a fresh folder of the shared checkpoint location
(``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.context import DEFAULT_CONTEXT, RunContext
from revsight.functions.columns import record_checksum
from revsight.operators import (
    acceptance,
    anomaly,
    bronze,
    communities,
    conform,
    features,
    governance,
    marts,
    monitoring,
    outcomes,
    quality,
    reports,
    risk,
    rules,
    text_model,
    text_signals,
)
from revsight.plans.lakehouse import GOLD_STAGES, ReviewLakehouse
from revsight.sources import export, sample, store
from revsight.sources.feeds import FEEDS, RECORD_SCHEMAS, source_columns, table_path
from revsight.sources.landing import CORRUPT_COLUMN, EmptyInputError, read_landing, require_lines

EVALUATION_COLUMNS = {
    "evaluation_id": "string", "review_id": "string", "rule_id": "string", "rule_version_id": "string",
    "evaluation_run_id": "string", "evaluation_result": "string", "reason": "string", "risk_score": "double",
    "evaluated_at": "timestamp",
}


def lakehouse(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT,
              stored: bool = True) -> ReviewLakehouse:
    """The run's stages.  With ``stored`` each layer is written once under a
    warehouse folder and reused by later jobs while the inputs are unchanged;
    without it every stage is a lazy plan."""
    if not stored:
        return ReviewLakehouse(spark, data_dir, ctx)
    return ReviewLakehouse.open(spark, data_dir, ctx, store.warehouse_root)


# -- bronze --------------------------------------------------------------------

@dataclass(frozen=True)
class Landing:
    """A stored bronze table with the counts taken while landing it."""

    table: DataFrame
    rows: int
    malformed_lines: int


def land_bronze(spark: SparkSession, data_dir: str, entity: str, ctx: RunContext = DEFAULT_CONTEXT,
                root: str | None = None) -> Landing:
    """Overwrite one bronze table from its feed and reconcile stored rows with rows read.

    An empty feed is an error; malformed lines are kept and counted.
    """
    lh = lakehouse(spark, data_dir, ctx)
    df = lh.bronze(entity)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("bad")).first()
    if stats["rows"] == 0:
        raise EmptyInputError(f"{FEEDS[entity].name} is empty")
    root = root or store.warehouse_root(spark)
    stored = store.write_snapshot(df, f"{root}/bronze/{FEEDS[entity].bronze}")
    return Landing(stored, stats["rows"], stats["bad"])


def bronze_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_bronze(spark, data_dir, "business").table


def bronze_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_bronze(spark, data_dir, "member").table


def bronze_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_bronze(spark, data_dir, "tip").table


def bronze_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_bronze(spark, data_dir, "checkin").table


def land_raw_files(spark: SparkSession, folders: dict[str, str], root: str,
                   file_name: Callable[[Column], Column] | None = None) -> DataFrame:
    """Land the raw JSON-lines files of the feeds as typed tables under ``root``, which other jobs take as their data folder.

    ``folders`` names the folder of each feed's files by entity.  Returns one
    row per feed and file: its lines, those that are malformed, and the
    distinct rows among the others.  A file without lines is an error.
    """
    reports = []
    for entity, folder in folders.items():
        landed = read_landing(spark, folder, RECORD_SCHEMAS[entity], file_name)
        table = store.write_snapshot(landed, table_path(root, FEEDS[entity].name))
        require_lines(spark, folder, table, file_name)
        fields = [c for c in source_columns(table) if c != CORRUPT_COLUMN]
        malformed = F.col(CORRUPT_COLUMN).isNotNull()
        reports.append(table.groupBy(F.lit(entity).alias("feed"), "landing_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(malformed).alias("malformed_lines"),
            F.count_distinct(F.when(~malformed, record_checksum(fields))).alias("distinct_rows"),
        ))
    return reduce(DataFrame.unionByName, reports)


def bronze_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return bronze.ingest_audit({
        FEEDS[e].bronze: (lh.bronze(e), e, FEEDS[e].key) for e in FEEDS
    })


def stored_quality_run(spark: SparkSession, data_dir: str, layer: str, root: str | None,
                       stop_if_blocked: bool, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Score a layer's rules, append the results to the quality history and store the gate's verdict.

    With ``stop_if_blocked`` a failed high-severity rule then raises, so that
    what follows in a pipeline doesn't run.
    """
    lh = lakehouse(spark, data_dir, ctx)
    results = lh.quality_run(layer)
    root = root or store.warehouse_root(spark)
    execution = f"{lh.ctx.quality_execution_id}-{layer}"
    history = store.append_history(results, f"{root}/governance/quality_history", "execution_id", execution)
    kept = history.filter(F.col("execution_id") == execution).select(*results.columns)
    verdict = store.append_history(quality.results_gate(kept), f"{root}/governance/quality_verdicts",
                                   "execution_id", execution)
    if stop_if_blocked:
        quality.raise_if_blocked(verdict.filter(F.col("execution_id") == execution))
    return kept


def bronze_quality_run(spark: SparkSession, data_dir: str, root: str | None = None,
                       stop_if_blocked: bool = False) -> DataFrame:
    return stored_quality_run(spark, data_dir, "bronze", root, stop_if_blocked)


def related_sample(spark: SparkSession, data_dir: str, city: str = "Quillmere", review_cap: int = 400_000,
                   author_cap: int = 150_000, root: str | None = None) -> DataFrame:
    """Write the sampled businesses, reviews, members, tips and check-ins; return the reviews."""
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    parts = sample.sample_related(lh.table("business_feed"), lh.table("review_feed"), lh.table("member_feed"),
                                  lh.table("tip_feed"), lh.table("checkin_feed"), city, review_cap, author_cap)
    return {name: store.write_snapshot(part, f"{root}/sample/{name}") for name, part in parts.items()}["review"]


# -- silver --------------------------------------------------------------------

def silver_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).silver_business


def silver_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).silver_member


def silver_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).silver_review


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).review_quarantine


def silver_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).silver_tip


def silver_checkin_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).silver_checkin_event


def conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return conform.conformance_report(lh.silver_review, lh.review_quarantine, lh.silver_checkin_event)


def silver_quality_run(spark: SparkSession, data_dir: str, root: str | None = None,
                       stop_if_blocked: bool = False) -> DataFrame:
    return stored_quality_run(spark, data_dir, "silver", root, stop_if_blocked)


# -- features ------------------------------------------------------------------

def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_velocity(lakehouse(spark, data_dir).narrow_reviews)


def business_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.business_spikes(lakehouse(spark, data_dir).narrow_reviews)


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.text_repetition(lakehouse(spark, data_dir).narrow_reviews)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).features


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_summary(lakehouse(spark, data_dir).features)


def fastest_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fastest_posters(lakehouse(spark, data_dir).features)


# -- rules and risk --------------------------------------------------------------

def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).active_rules


def enter_run(spark: SparkSession, root: str, run_id: str, status: str, rows: int | None = None) -> None:
    """Enter an event of a run in ``governance/run_events``; a repeated one replaces the first.

    ``rows`` counts the evaluations that a finished run stored.
    """
    event = spark.createDataFrame([(f"{run_id}-{status}", run_id, status, rows)],
                                  "event_id string, evaluation_run_id string, status string, rows bigint")
    store.append_history(event.withColumn("entered_at", F.current_timestamp()), f"{root}/governance/run_events",
                         "event_id", f"{run_id}-{status}")


def store_evaluations(lh: ReviewLakehouse, root: str) -> tuple[DataFrame, int]:
    """Store the run's evaluations, one per review and active rule, and count them; a retry of the run replaces them."""
    run_id = lh.ctx.evaluation_run_id
    rules.require_one_feature_execution(lh.behaviour)
    history = store.append_history(lh.evaluations, f"{root}/silver/rule_evaluations", "evaluation_run_id", run_id)
    run = history.filter(F.col("evaluation_run_id") == run_id).select(*lh.evaluations.columns)
    rows, expected = run.count(), lh.narrow_reviews.count() * len(lh.resolved_rules)
    if rows != expected:
        raise store.ReconciliationError(f"run {run_id}: {rows} evaluations, expected {expected}")
    return run, rows


def rule_evaluations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Evaluate every active rule on every valid review and store the run's rows.

    The run is entered as RUNNING, then as SUCCESS, or as FAILED if anything
    raises or rows are missing.
    """
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    enter_run(spark, root, lh.ctx.evaluation_run_id, "RUNNING")
    try:
        run, rows = store_evaluations(lh, root)
    except Exception:
        enter_run(spark, root, lh.ctx.evaluation_run_id, "FAILED")
        raise
    enter_run(spark, root, lh.ctx.evaluation_run_id, "SUCCESS", rows)
    return run


REFRESH_STAGES = ("bronze", "bronze_gate", "silver", "silver_gate", "features", "evaluation", "risk", "gold")


def gated_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                  ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Run the chain from raw feeds to gold as one registered run; a failed high-severity rule stops it.

    Every gate's results are stored before they are judged.  Gold tables are
    replaced only if both gates are open; without ``root`` they are the run's
    own.  A repeated run replaces its own rows.  Returns what each stage stored.
    """
    lh = lakehouse(spark, data_dir, ctx)
    gold_root = root
    root = root or store.warehouse_root(spark)
    run_id = ctx.evaluation_run_id

    def gate(layer: str) -> tuple[int, int]:
        results = stored_quality_run(spark, data_dir, layer, root, stop_if_blocked=False, ctx=ctx)
        return tuple(results.agg(F.count(F.lit(1)), F.count_if((F.col("severity") == "high") & ~F.col("passed"))).first())

    def evaluation() -> int:
        versions = lh.active_rules.withColumn("evaluation_run_id", F.lit(run_id))
        store.append_history(versions, f"{root}/governance/run_rule_versions", "evaluation_run_id", run_id)
        return store_evaluations(lh, root)[1]

    def merged_risk() -> int:
        return store_risk(lh, root).count()

    def gold() -> int:
        return store_gold(lh, gold_root)["investigation_queue"].count()

    steps = {
        "bronze": lambda: lh.bronze_review.count(), "bronze_gate": lambda: gate("bronze"),
        "silver": lambda: lh.silver_review.count(), "silver_gate": lambda: gate("silver"),
        "features": lambda: lh.features.count(), "evaluation": evaluation, "risk": merged_risk, "gold": gold,
    }
    enter_run(spark, root, run_id, "RUNNING")
    rows, blocked = [], False
    try:
        for position, stage in enumerate(REFRESH_STAGES, 1):
            if blocked:
                rows.append((position, stage, "SKIPPED", None, None))
                continue
            stored, failed = steps[stage](), None
            if stage.endswith("_gate"):
                stored, failed = stored
                blocked = failed > 0
            rows.append((position, stage, "BLOCKED" if blocked else "DONE", stored, failed))
    except Exception:
        enter_run(spark, root, run_id, "FAILED")
        raise
    status = "FAILED" if blocked else "SUCCESS"
    enter_run(spark, root, run_id, status)
    return spark.createDataFrame(
        [(*row, status) for row in rows],
        "position int, stage string, status string, stored_rows bigint, failed_high_rules bigint, run_status string")


def rule_backtest(spark: SparkSession, data_dir: str, candidate: str = "R001-v1.1",
                  root: str | None = None) -> DataFrame:
    """Hits per rule under a candidate version beside the active one.

    Reviews that enter or leave the queue or change in it are stored as
    ``backtest/queue_changes``; the run's own tables stay as they are.
    """
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    changed = rules.with_candidate(lh.resolved_rules, lh.risk_rule_versions, candidate)
    tried = store.write_snapshot(monitoring.candidate_risk(lh.behaviour, lh.narrow_reviews, changed, lh.ctx),
                                 f"{root}/backtest/review_risk")
    store.write_snapshot(monitoring.queue_changes(lh.review_risk, tried), f"{root}/backtest/queue_changes")
    return monitoring.rule_backtest(lh.review_risk, tried, lh.resolved_rules, changed)


def queue_changes(spark: SparkSession, data_dir: str, days: int = 30, root: str | None = None) -> DataFrame:
    """How the reviews landed in the last ``days`` days changed the investigation queue."""
    lh = lakehouse(spark, data_dir)
    earlier = lh.without_last(days, root or store.warehouse_root(spark))
    return monitoring.queue_changes(earlier.review_risk, lh.review_risk)


def review_health(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return monitoring.review_health(lh.silver_review, lh.review_quarantine, lh.review_risk)


def business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.business_ranking(lakehouse(spark, data_dir).risk_mart)


def author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.author_rings(lakehouse(spark, data_dir).behaviour)


def friend_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return communities.friend_reviewers(lh.silver_review, lh.silver_member)


def text_campaigns(spark: SparkSession, data_dir: str, run_words: int = 7, min_businesses: int = 3) -> DataFrame:
    return communities.text_campaigns(lakehouse(spark, data_dir).silver_review, run_words, min_businesses)


def outcome_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    versions = [rule["rule_version_id"] for rule in lh.resolved_rules]
    return outcomes.outcome_precision(lh.review_risk, lh.table("case_outcomes"), versions)


def outcome_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return outcomes.outcome_training_set(lh.behaviour, lh.narrow_reviews, lh.table("case_outcomes"))


def outcome_ranking(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The open investigation queue in the order in which analysts are likely to confirm its cases.

    The parameters and the quality on held-out cases are stored as the run's
    row of ``governance/outcome_model_runs``.
    """
    lh = lakehouse(spark, data_dir)
    rule_ids = [rule["rule_id"] for rule in lh.resolved_rules]
    ranking = outcomes.outcome_ranking(lh.review_risk, lh.behaviour, lh.table("case_outcomes"), rule_ids)
    root = root or store.warehouse_root(spark)
    ranking = store.write_snapshot(ranking, f"{root}/gold/outcome_ranking")
    store_model_run(outcomes.ranking_quality(ranking), outcomes.RANKING, f"{root}/governance/outcome_model_runs", lh.ctx)
    return ranking


def store_model_run(quality_row: DataFrame, parameters: dict, path: str, ctx: RunContext) -> None:
    """Store a learned model's parameters and held-out quality as the run's row; a repeated run replaces it."""
    run = quality_row.select(F.lit(ctx.evaluation_run_id).alias("evaluation_run_id"),
                             F.lit(json.dumps(parameters)).alias("parameters"), "*")
    store.append_history(run, path, "evaluation_run_id", ctx.evaluation_run_id)


def rule_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_activity(lakehouse(spark, data_dir).evaluations)


def publishable_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return rules.publishable_run(lakehouse(spark, data_dir).run_ledger, run_id)


def store_risk(lh: ReviewLakehouse, root: str, at=None) -> DataFrame:
    """Merge the run's risk, with the features that speak for it, into the risk table and return the run's rows."""
    return store.merge_run(lh.risk_with_evidence.drop("_row_id"), f"{root}/silver/review_risk", "evaluation_run_id",
                           lh.ctx.evaluation_run_id, ["review_id"], at or lh.ctx.published_at)


def review_risk(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store_risk(lakehouse(spark, data_dir), root or store.warehouse_root(spark)).select(*risk.RISK_COLUMNS)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_distribution(lakehouse(spark, data_dir).review_risk)


def top_cases(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return risk.top_cases(lakehouse(spark, data_dir).review_risk, n)


def evaluation_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return quality.check_grain(lh.evaluations, lh.narrow_reviews, lh.behaviour, len(lh.resolved_rules),
                               EVALUATION_COLUMNS)


# -- gold ----------------------------------------------------------------------

def gold_tables(lh: ReviewLakehouse) -> dict[str, DataFrame]:
    return {
        "dim_business": lh.dim_business,
        "dim_member": marts.dim_member(lh.narrow_reviews, lh.silver_member),
        "dim_rule": lh.dim_rule,
        "dim_run": marts.dim_run(rules.publishable_run(lh.run_ledger)),
        "fact_evaluation": marts.fact_from_features(lh.behaviour, lh.resolved_rules, lh.ctx),
        "risk_mart": lh.risk_mart,
        "investigation_queue": lh.investigation_queue,
        "kpi_overview": marts.kpi_overview(lh.risk_mart),
        "kpi_business": lh.kpi_business,
        "kpi_daily": lh.kpi_daily,
        "kpi_rule": lh.kpi_rule,
    }


def dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).dim_business


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return marts.dim_member(lh.silver_review, lh.silver_member)


def dim_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).dim_rule


def dim_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return marts.dim_run(rules.publishable_run(lakehouse(spark, data_dir).run_ledger, run_id))


def fact_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return marts.fact_from_features(lh.behaviour, lh.resolved_rules, lh.ctx)


def risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).risk_mart


def store_gold(lh: ReviewLakehouse, root: str | None) -> dict[str, DataFrame]:
    """Replace every gold table under ``root`` (by default the run's own) with the run's; a run without risk rows is refused."""
    rules.require_risk_rows(lh.review_risk, lh.ctx.evaluation_run_id)
    there = GOLD_STAGES if root in (None, lh.root) else ()
    return {name: table if name in there else store.write_snapshot(table, f"{root or lh.root}/gold/{name}")
            for name, table in gold_tables(lh).items()}


def investigation_queue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store all gold tables of the run and return the queue."""
    return store_gold(lakehouse(spark, data_dir), root)["investigation_queue"]


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.kpi_overview(lakehouse(spark, data_dir).risk_mart)


def kpi_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).kpi_business


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).kpi_daily


def kpi_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).kpi_rule


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).business_monthly_ratings


def business_rating_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store and return the gold dimension of displayed ratings; without new reviews it stays the same."""
    history = marts.business_rating_history(lakehouse(spark, data_dir).silver_review)
    return store.write_snapshot(history, f"{root or store.warehouse_root(spark)}/gold/business_rating_history")


def platform_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.platform_rating_trend(lakehouse(spark, data_dir).business_monthly_ratings)


# -- reports -------------------------------------------------------------------

def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_rollup(lakehouse(spark, data_dir).kpi_daily)


def daily_series(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return reports.daily_series(lakehouse(spark, data_dir).kpi_daily, days)


def business_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_watchlist(lakehouse(spark, data_dir).kpi_business)


def business_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return reports.business_yearly_trend(lh.risk_mart, reports.business_watchlist(lh.kpi_business))


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    trend = reports.business_yearly_trend(lh.risk_mart, reports.business_watchlist(lh.kpi_business))
    return reports.yearly_change(trend, lh.risk_mart)


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return reports.rule_cooccurrence(lh.review_risk, [r["rule_id"] for r in lh.resolved_rules])


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rule_combinations(lakehouse(spark, data_dir).review_risk)


def public_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.public_queue(lakehouse(spark, data_dir).investigation_queue)


def search_queue(spark: SparkSession, data_dir: str, priority: str | None = None, text: str | None = None,
                 n: int = 50) -> DataFrame:
    return reports.search_queue(lakehouse(spark, data_dir).investigation_queue, priority, text, n)


def daily_checkins(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store and return the gold table of check-ins and reviews per business and day."""
    lh = lakehouse(spark, data_dir)
    counts = reports.daily_checkins(lh.silver_checkin_event, features.business_spikes(lh.narrow_reviews))
    return store.write_snapshot(counts, f"{root or store.warehouse_root(spark)}/gold/daily_checkins")


def run_provenance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows behind one run by stage; its rule versions are stored as ``governance/run_rule_versions``."""
    lh = lakehouse(spark, data_dir)
    store.write_snapshot(reports.run_rule_versions(lh.resolved_rules, spark),
                         f"{root or store.warehouse_root(spark)}/governance/run_rule_versions")
    stages = {
        "bronze_review": lh.bronze_review, "silver_review": lh.silver_review,
        "review_quarantine": lh.review_quarantine, "review_features": lh.features,
        "rule_evaluations": lh.evaluations, "review_risk": lh.review_risk,
        "investigation_queue": lh.investigation_queue,
    }
    return reports.run_provenance(stages, lh.ctx.evaluation_run_id, lh.ctx.feature_execution_id,
                                  lh.ctx.pipeline_version)


def dashboard_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every dashboard extract as JSON records and report rows per extract."""
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    extracts = {
        "overview": marts.kpi_overview(lh.risk_mart),
        "daily": reports.daily_series(lh.kpi_daily),
        "monthly": reports.monthly_rollup(lh.kpi_daily),
        "rules": lh.kpi_rule,
        "cooccurrence": reports.rule_cooccurrence(lh.review_risk, [r["rule_id"] for r in lh.resolved_rules]),
        "combinations": reports.rule_combinations(lh.review_risk),
        "queue": reports.public_queue(lh.investigation_queue),
        "watchlist": reports.business_watchlist(lh.kpi_business),
        "quality": quality.quality_scorecard(lh.dq_history),
        "runs": marts.dim_run(rules.publishable_run(lh.run_ledger)),
    }
    counts = [(name, export.export_json(df, f"{root}/extracts/{name}")) for name, df in extracts.items()]
    return spark.createDataFrame(counts, "extract string, rows bigint")


# -- quality and governance ------------------------------------------------------

def quality_rule_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The defects of the rule catalog; its rules per dimension and table are stored as ``governance/quality_rule_counts``."""
    catalog = lakehouse(spark, data_dir).quality_catalog
    store.write_snapshot(quality.rule_counts(catalog), f"{root or store.warehouse_root(spark)}/governance/quality_rule_counts")
    return quality.audit_quality_rules(catalog)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scorecard(lakehouse(spark, data_dir).dq_history)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_trend(lakehouse(spark, data_dir).dq_history)


def quality_gate(spark: SparkSession, data_dir: str, root: str | None = None, stop_if_blocked: bool = False) -> DataFrame:
    """Store and return the verdict on each layer; with ``stop_if_blocked``, raise if one is blocked."""
    lh = lakehouse(spark, data_dir)
    verdict = quality.quality_gate(lh.dq_history, lh.quality_catalog)
    verdict = store.write_snapshot(verdict, f"{root or store.warehouse_root(spark)}/governance/quality_gate")
    if stop_if_blocked:
        quality.raise_if_blocked(verdict)
    return verdict


def raw_feeds(lh: ReviewLakehouse) -> dict[str, DataFrame]:
    return {FEEDS[e].name: lh.table(FEEDS[e].name) for e in FEEDS}


def column_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Completeness of every raw column.

    The mean per table and the least complete columns are stored as
    ``governance/table_completeness`` and ``governance/least_complete_columns``.
    """
    root = root or store.warehouse_root(spark)
    profile = store.write_snapshot(quality.profile_columns(raw_feeds(lakehouse(spark, data_dir))), f"{root}/governance/column_profile")
    per_table, least = quality.profile_summary(profile)
    store.write_snapshot(per_table, f"{root}/governance/table_completeness")
    store.write_snapshot(least, f"{root}/governance/least_complete_columns")
    return profile


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_duplicates(raw_feeds(lakehouse(spark, data_dir)))


def quality_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return quality.quality_as_of(lh.run_ledger, lh.dq_history)


def run_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return quality.certify_run(lh.run_ledger, lh.dq_history)


def queue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored risk table with the stored queue of the run."""
    lh = lakehouse(spark, data_dir)
    return governance.reconcile_queue(lh.review_risk, lh.investigation_queue)


def mask_names(spark: SparkSession, data_dir: str, privileged: bool = False) -> DataFrame:
    return governance.mask_names(lakehouse(spark, data_dir).silver_member, ("name",), privileged)


def draft_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return governance.draft_dictionary(lh.table("catalog_columns"), lh.table("data_dictionary"))


def documentation_coverage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Documented columns per layer; those without entry or comment are stored as ``governance/undocumented_columns``."""
    lh = lakehouse(spark, data_dir)
    missing = governance.undocumented_columns(lh.table("catalog_columns"), lh.table("data_dictionary"))
    store.write_snapshot(missing, f"{root or store.warehouse_root(spark)}/governance/undocumented_columns")
    return governance.documentation_coverage(lh.table("catalog_columns"), lh.table("data_dictionary"))


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return governance.audit_dictionary(lh.table("data_dictionary"), lh.quality_catalog)


def glossary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return governance.audit_glossary(governance.hand_kept_glossary(lh.table("business_glossary")),
                                     ("review", "business", "risk signal", "investigation priority"))


def tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return governance.tag_drift(lh.table("catalog_columns"), lh.table("data_dictionary"))


def ownership_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.ownership_drift(lakehouse(spark, data_dir).table("catalog_columns"))


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end acceptance of the run: inputs, the evaluation grid, gold
    agreement and governance tags, one row per check with a stage scorecard.
    Only CRITICAL failures set ``run_blocked``."""
    Check, CRITICAL, WARNING = acceptance.Check, acceptance.CRITICAL, acceptance.WARNING
    measured, rows, distinct = acceptance.measured, acceptance.rows, F.count_distinct
    lh = lakehouse(spark, data_dir)
    versions = len(lh.resolved_rules)
    mart, risk_rows, evals = lh.risk_mart, lh.review_risk, lh.evaluations
    cols = lh.table("catalog_columns")
    gold_cols = cols.filter(F.col("table_schema") == "gold")
    gold = gold_tables(lh)
    overview = gold["kpi_overview"]
    owned = F.col("table_owner_tag").isNotNull()
    is_user_id = F.col("column_name") == "user_id"
    uncatalogued = evals.select("rule_version_id").distinct().join(lh.risk_rule_versions, "rule_version_id", "left_anti")
    metrics = [measured(lh.bronze(e), **{f"{e}_feed_rows": rows()}) for e in FEEDS]
    metrics += [
        measured(quality.quality_gate(lh.dq_history, lh.quality_catalog), blocked_quality_layers=F.count_if("blocked")),
        measured(lh.narrow_reviews, silver_reviews=rows(), silver_review_ids=distinct("review_id"),
                 expected_evaluations=rows() * versions),
        measured(lh.behaviour, feature_rows=rows(), feature_review_ids=distinct("review_id")),
        measured(evals, evaluations=rows(), evaluation_keys=distinct("review_id", "rule_version_id")),
        measured(uncatalogued, uncatalogued_versions=rows()),
        measured(risk_rows, risk_rows=rows(), risk_review_ids=distinct("review_id"), risk_runs=distinct("evaluation_run_id"),
                 risk_rows_wrong_rule_count=F.count_if(F.col("rule_count") != versions),
                 investigation_candidates=F.count_if("requires_investigation")),
        measured(mart, mart_rows=rows(), mart_prioritised=F.count_if(F.col("investigation_priority").isin("P1", "P2", "P3"))),
        measured(overview, overview_reviews=F.sum("reviews"), overview_p1_p2=F.sum(F.col("p1") + F.col("p2")),
                 overview_p1_p2_p3=F.sum(F.col("p1") + F.col("p2") + F.col("p3"))),
        measured(gold_cols, gold_catalog_tables=distinct("table_name"),
                 gold_tables_with_owner=distinct(F.when(owned, F.col("table_name")))),
        measured(cols, catalog_tables=distinct("table_schema", "table_name"),
                 catalog_tables_with_owner=distinct(F.when(owned, F.concat_ws(".", "table_schema", "table_name"))),
                 user_id_columns=F.count_if(is_user_id),
                 user_id_columns_classified=F.count_if(is_user_id & F.col("sensitivity_tag").isNotNull())),
        measured(lh.investigation_queue, queue_rows=rows()),
        acceptance.constant("active_rule_versions", versions, spark),
    ]
    metrics += [measured(df.limit(1), **{f"gold_{name}_rows": rows()}) for name, df in gold.items()]

    checks = [Check("inputs", f"{e}_feed_not_empty", f"{e}_feed_rows", 1, op="ge") for e in FEEDS]
    checks += [
        Check("inputs", "quality_gates_open", "blocked_quality_layers", 0),
        Check("inputs", "silver_reviews_unique", "silver_review_ids", "silver_reviews"),
        Check("inputs", "one_feature_row_per_review", "feature_rows", "silver_reviews"),
        Check("inputs", "feature_reviews_unique", "feature_review_ids", "feature_rows"),
        Check("run", "active_rule_versions", "active_rule_versions", 1, op="ge"),
        Check("run", "full_evaluation_grid", "evaluations", "expected_evaluations"),
        Check("run", "evaluation_keys_unique", "evaluation_keys", "evaluations"),
        Check("run", "versions_in_catalog", "uncatalogued_versions", 0),
        Check("run", "one_risk_row_per_review", "risk_rows", "silver_reviews"),
        Check("run", "risk_reviews_unique", "risk_review_ids", "risk_rows"),
        Check("run", "risk_rule_count", "risk_rows_wrong_rule_count", 0),
        Check("gold", "one_run_only", "risk_runs", 1),
        Check("gold", "mart_matches_risk", "mart_rows", "risk_rows"),
        Check("gold", "overview_matches_mart", "overview_reviews", "mart_rows"),
        Check("gold", "queue_matches_candidates", "queue_rows", "investigation_candidates"),
        Check("gold", "queue_priorities_match_overview", "overview_p1_p2", "investigation_candidates"),
        Check("gold", "priorities_cover_mart", "overview_p1_p2_p3", "mart_prioritised"),
    ]
    # A run may rightly queue nothing, so an empty queue only warns.
    checks += [Check("gold", f"{name}_not_empty", f"gold_{name}_rows", 1, op="ge",
                     severity=WARNING if name == "investigation_queue" else CRITICAL)
               for name in gold]
    checks += [
        Check("governance", "gold_tables_owned", "gold_tables_with_owner", "gold_catalog_tables", WARNING),
        Check("governance", "tables_owned", "catalog_tables_with_owner", "catalog_tables", WARNING),
        Check("governance", "user_ids_classified", "user_id_columns_classified", "user_id_columns", WARNING),
    ]
    return acceptance.evaluate_checks(metrics, checks)


# -- anomaly detection ---------------------------------------------------------

def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.hash_split(lakehouse(spark, data_dir).behaviour)


def anomaly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).anomaly_matrix


def explain_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The features that stand out per review; how often each does among anomalies is stored as ``gold/feature_leads``."""
    root = root or store.warehouse_root(spark)
    explained = anomaly.explain_features(lakehouse(spark, data_dir).anomaly_matrix)
    explained = store.write_snapshot(explained, f"{root}/gold/explained_features")
    anomalies = _ranked(spark, data_dir)[0].filter("is_anomaly")
    store.write_snapshot(anomaly.feature_leads(explained, anomalies), f"{root}/gold/feature_leads")
    return explained


def _clusters(lh: ReviewLakehouse, k: int = 8, seed: int = anomaly.SEED, max_iter: int = 30):
    model, scored = anomaly.behaviour_clusters(lh.behaviour, k, seed, max_iter)
    distances = anomaly.centroid_distance(scored, anomaly.cluster_centres(model))
    return model, scored, anomaly.cluster_outliers(distances)


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored, _ = _clusters(lakehouse(spark, data_dir))
    return scored.select("review_id", "user_id", "business_id", F.col("cluster").cast("int"))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(lakehouse(spark, data_dir))[2]


def in_sections(**parts: DataFrame) -> DataFrame:
    """Several results as one table: ``section`` names the result, columns of the others are null."""
    named = [part.select(F.lit(name).alias("section"), "*") for name, part in parts.items()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), named)


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cluster, and a row for the run with its parameters and centres."""
    lh = lakehouse(spark, data_dir)
    model, scored, outliers = _clusters(lh)
    per, run = anomaly.cluster_report(outliers, scored, model, 8, anomaly.SEED, 30, f"{lh.ctx.evaluation_run_id}-kmeans")
    return in_sections(cluster=per, run=run)


def isolation_scores(spark: SparkSession, data_dir: str, trees: int = 300) -> DataFrame:
    return lakehouse(spark, data_dir).isolation_scores(trees)


def _ranked(spark: SparkSession, data_dir: str):
    return anomaly.rank_anomalies(isolation_scores(spark, data_dir))


def rank_anomalies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every review's percentile and whether it is an anomaly; the top 100 are stored as ``gold/top_anomalies``."""
    ranked, top = _ranked(spark, data_dir)
    store.write_snapshot(top, f"{root or store.warehouse_root(spark)}/gold/top_anomalies")
    return ranked


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _ = _ranked(spark, data_dir)
    return anomaly.model_rule_agreement(ranked, lakehouse(spark, data_dir).review_risk)


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.score_rank_correlation(isolation_scores(spark, data_dir), lakehouse(spark, data_dir).review_risk)


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature medians of anomalies against the rest, and both groups' score
    histograms, as one long table: ``section`` is 'median' (item = feature)
    or 'histogram' (item = bin number, with its bounds)."""
    ranked, _ = _ranked(spark, data_dir)
    medians, hist = anomaly.anomaly_profile(ranked, lakehouse(spark, data_dir).behaviour)
    long_medians = medians.unpivot("is_anomaly", list(anomaly.MATRIX_FEATURES), "item", "value").select(
        F.lit("median").alias("section"), "is_anomaly", "item", F.lit(None).cast("double").alias("bin_start"),
        F.lit(None).cast("double").alias("bin_end"), F.col("value").cast("double").alias("value"))
    long_hist = hist.select(
        F.lit("histogram").alias("section"), "is_anomaly", F.col("bin").cast("string").alias("item"),
        "bin_start", "bin_end", F.col("reviews").cast("double").alias("value"))
    return long_medians.unionByName(long_hist)


def novel_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top anomalies that fired no rule, and anomalies with both a rule and a text signal."""
    ranked, _ = _ranked(spark, data_dir)
    unflagged, both = anomaly.novel_candidates(ranked, lakehouse(spark, data_dir).review_risk,
                                               sentiment_mismatch(spark, data_dir))
    return in_sections(no_rule=unflagged, rule_and_text=both)


# -- text signals --------------------------------------------------------------

def balanced_text_sample(spark: SparkSession, data_dir: str, n: int = 250) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    scored = lh.risk_with_evidence.withColumn("signal_rules_text", F.array_join("signal_rules", ", "))
    sample = text_signals.balanced_sample(scored, n, text="_row_id")
    return lh.with_written(sample).select(*text_signals.SAMPLE_COLUMNS)


def text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_signals.label_text(balanced_text_sample(spark, data_dir), lakehouse(spark, data_dir).text_scores)


def rating_text_conflicts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every valid review's text score, and whether its stars contradict it.

    The model's parameters and its quality on held-out reviews are stored as
    the run's row of ``governance/text_model_runs``.
    """
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    store_model_run(text_model.held_out_quality(lh.text_scores), text_model.PARAMETERS, f"{root}/governance/text_model_runs", lh.ctx)
    return text_model.rating_text_conflicts(lh.text_scores)


def sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_signals.missed_by_rules(text_signals.sentiment_mismatch(text_labels(spark, data_dir)))


def mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars by sentiment, mismatch rates per sample group, and new against already flagged mismatches."""
    grid, per_group, totals = text_signals.mismatch_report(sentiment_mismatch(spark, data_dir))
    return in_sections(stars_by_sentiment=grid, sample_group=per_group, totals=totals)


# -- governed tables: upserts ------------------------------------------------------

def publish_table(spark: SparkSession, table_root: str, source: DataFrame, keys: list[str],
                  published_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upsert ``source`` into the table at ``table_root`` as a new version.

    ``created_at`` (and any ``keep`` column) holds its first stored value;
    ``updated_at`` is the time of the last publication that touched the row.
    Nothing is deleted.
    """
    stamped = source.withColumns({
        "created_at": F.lit(published_at).cast("timestamp") if "created_at" not in source.columns
        else F.col("created_at"),
        "updated_at": F.lit(published_at).cast("timestamp"),
    })
    current = store.read_current(spark, table_root)
    merged = store.upsert(current, stamped, keys, keep=("created_at",) + tuple(keep))
    return store.publish_version(merged, table_root)


def risk_history_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish run r1, then r2, then r2 again into the risk history."""
    root = root or store.warehouse_root(spark)
    base = DEFAULT_CONTEXT
    plan = [
        (base.with_run("run-2022-03-22-a"), base.published_at),
        (base.with_run("run-2022-03-22-b"), base.published_at.replace(hour=6)),
        (base.with_run("run-2022-03-22-b"), base.published_at.replace(hour=7)),
    ]
    for ctx, at in plan:
        store_risk(lakehouse(spark, data_dir, ctx), root, at)
    return spark.read.parquet(f"{root}/silver/review_risk").select("review_id", "evaluation_run_id", "weighted_risk_score", "investigation_priority",
                         "created_at", "updated_at")


def publishable_quality_rules(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rules to publish, refused rule ids with their violations).

    Exact repeated rows count once; a rule id that is still repeated after
    that carries conflicting definitions and is refused like any other
    violation, so the upsert key stays unique.
    """
    unique_rows = catalog.distinct()
    refused = quality.audit_quality_rules(unique_rows)
    ok = unique_rows.join(refused.select("rule_id").distinct(), "rule_id", "left_anti")
    return ok, refused


def publish_quality_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Audit the quality-rule catalog, then upsert the clean rules into the governed table.

    Refused rules and their violations are stored as ``governance/refused_dq_rules``.
    """
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    ok, refused = publishable_quality_rules(lh.quality_catalog)
    store.write_snapshot(refused, f"{root}/governance/refused_dq_rules")
    stored = publish_table(spark, f"{root}/governance/dq_rules", ok, ["rule_id"], lh.ctx.published_at)
    return stored.select("rule_id", "layer", "table_name", "column_name", "dimension", "rule_type", "description",
                         "predicate", "severity", "threshold_pct", "created_at", "updated_at")


def publish_risk_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert risk rules and versions into the governed tables; return versions joined to rules."""
    lh = lakehouse(spark, data_dir)
    root = root or store.warehouse_root(spark)
    rules.resolve_active_rules(lh.risk_rules, lh.risk_rule_versions)
    at = lh.ctx.published_at
    stored_rules = publish_table(spark, f"{root}/governance/risk_rules", lh.risk_rules, ["rule_id"], at)
    stored_versions = publish_table(spark, f"{root}/governance/risk_rule_versions", lh.risk_rule_versions,
                                    ["rule_version_id"], at, keep=("valid_from",))
    r = stored_rules.select("rule_id", "rule_name", "rule_type", "owner", "active_flag", "created_at")
    v = stored_versions.drop("created_at", "updated_at")
    return v.join(r, "rule_id", "inner").select(
        "rule_version_id", "rule_id", "rule_name", "rule_type", "owner", "active_flag", "created_at", "version",
        "status", "parameters_json", "threshold", "weight", "valid_from")
