"""What jobs store beside the rows they return."""

import tempfile
from datetime import datetime

import pytest

from revsight.operators import risk
from revsight.operators.quality import QualityGateBlocked, raise_if_blocked
from revsight.plans import jobs


def test_quality_run_keeps_one_copy_per_execution_and_a_verdict(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    first = jobs.bronze_quality_run(spark, sf0001, root).count()
    jobs.bronze_quality_run(spark, sf0001, root)
    jobs.silver_quality_run(spark, sf0001, root)
    history = spark.read.parquet(f"{root}/governance/quality_history")
    assert history.where("layer = 'bronze'").count() == first > 0
    verdicts = spark.read.parquet(f"{root}/governance/quality_verdicts")
    assert {r["layer"] for r in verdicts.collect()} == {"bronze", "silver"}
    failed = history.where("severity = 'high' and not passed").count()
    assert sum(r["failed_high_rules"] for r in verdicts.collect()) == failed
    if failed:
        with pytest.raises(QualityGateBlocked):
            raise_if_blocked(verdicts)


def test_evaluation_run_is_entered_and_stored(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    rows = jobs.rule_evaluations(spark, sf0001, root).count()
    events = {r["status"]: r["rows"] for r in spark.read.parquet(f"{root}/governance/run_events").collect()}
    assert events == {"RUNNING": None, "SUCCESS": rows}
    assert spark.read.parquet(f"{root}/silver/rule_evaluations").count() == rows


def test_reports_hold_all_their_sections(spark, sf0001):
    report = jobs.mismatch_report(spark, sf0001)
    by_section = {r["section"]: r["n"] for r in report.groupBy("section").agg({"reviews": "sum"}).toDF("section", "n").collect()}
    assert by_section["stars_by_sentiment"] == by_section["sample_group"] > 0
    assert "totals" in by_section
    assert jobs.cluster_report(spark, sf0001).where("section = 'run'").count() == 1
    assert "section" in jobs.novel_candidates(spark, sf0001).columns


def test_sample_writes_every_set(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    reviews = jobs.related_sample(spark, sf0001, root=root)
    businesses = spark.read.parquet(f"{root}/sample/business")
    assert reviews.join(businesses, "business_id", "left_anti").count() == 0
    for name in ("member", "tip", "checkin"):
        assert spark.read.parquet(f"{root}/sample/{name}").columns


def test_risk_table_keeps_other_runs_and_first_times(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    lh = jobs.lakehouse(spark, sf0001)
    other = jobs.lakehouse(spark, sf0001, lh.ctx.with_run("another-run"))
    first, later = datetime(2022, 4, 1), datetime(2022, 4, 2)
    reviews = jobs.store_risk(lh, root, first).count()
    jobs.store_risk(other, root, first)
    again = jobs.store_risk(lh, root, later)
    assert {(r["created_at"], r["updated_at"]) for r in again.select("created_at", "updated_at").distinct().collect()} == {(first, later)}
    table = spark.read.parquet(f"{root}/silver/review_risk")
    assert table.count() == 2 * reviews == 2 * lh.silver_review.count()
    assert set(risk.EVIDENCE_FEATURES) <= set(table.columns)


def test_second_results_are_stored(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    jobs.column_profile(spark, sf0001, root)
    jobs.documentation_coverage(spark, sf0001, root)
    jobs.quality_rule_audit(spark, sf0001, root)
    jobs.publish_quality_catalog(spark, sf0001, root)
    jobs.quality_gate(spark, sf0001, root)
    jobs.run_provenance(spark, sf0001, root)

    def rows(name):
        return spark.read.parquet(f"{root}/governance/{name}").collect()

    assert len(rows("table_completeness")) == 5 and len(rows("least_complete_columns")) == 15
    assert all(not (r["has_entry"] and r["has_comment"]) for r in rows("undocumented_columns"))
    catalog = spark.read.parquet(f"{sf0001}/dq_rule_catalog.parquet")
    by_table = [r for r in rows("quality_rule_counts") if r["grouping"] == "table"]
    assert sum(r["rules"] for r in by_table) == catalog.select("rule_id", "table_name").distinct().count()
    assert "BLANK_PREDICATE" in {r["violation"] for r in rows("refused_dq_rules")}
    assert {r["layer"] for r in rows("quality_gate")} == {"bronze", "silver"}
    assert len(rows("run_rule_versions")) == 6


def test_queue_comes_with_all_gold_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    queue = jobs.investigation_queue(spark, sf0001, root)
    stored = {name: spark.read.parquet(f"{root}/gold/{name}").count() for name in jobs.gold_tables(jobs.lakehouse(spark, sf0001))}
    assert stored["investigation_queue"] == queue.count() == spark.read.parquet(f"{root}/gold/risk_mart").where("requires_investigation").count()
    assert min(stored.values()) > 0


def test_texts_are_joined_only_where_they_are_shown(spark, sf0001):
    lh = jobs.lakehouse(spark, sf0001)
    for stage in (lh.review_flags, lh.behaviour, lh.risk_with_evidence):
        assert "review_text" not in stage.columns
    written = ["review_id", "review_text", "useful", "funny", "cool"]
    assert lh.features.count() == lh.silver_review.count() > 0
    assert lh.features.select(written).exceptAll(lh.silver_review.select(written)).count() == 0
    mart = lh.risk_mart.select("review_id", "review_text")
    assert mart.count() == lh.features.count() and mart.exceptAll(lh.features.select(mart.columns)).count() == 0
    sample = jobs.balanced_text_sample(spark, sf0001).select("review_id", "review_text")
    assert sample.count() > 0 and sample.exceptAll(mart).count() == 0
