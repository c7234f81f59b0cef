"""Queue changes, backtests, rings, rankings and the gated refresh against brute force and their laws."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from revsight.context import DEFAULT_CONTEXT
from revsight.operators import monitoring, rules
from revsight.operators.graph import components
from revsight.plans import jobs
from revsight.sources import store


def test_positions_number_all_rows_in_order(spark):
    random.seed(3)
    rows = [(f"{random.choice('abc')}{i:03d}", float(random.choice([1, 1, 1, 2, 3]))) for i in range(300)]
    frame = spark.createDataFrame(rows, "id string, score double").withColumn("initial", F.substring("id", 1, 1))
    placed = monitoring.positions(frame, "place", {"score": F.desc, "initial": F.asc}, [F.col("id")])
    got = {r["id"]: r["place"] for r in placed.collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {id_: i for i, (id_, _) in enumerate(want, 1)}


def test_author_rings_reach_over_several_texts(spark):
    # Made-up authors: a-b share text 1, b-c text 2, so a, b and c are one ring; d and e another.
    posts = [("a", "x", "1", 50), ("b", "x", "1", 50), ("b", "y", "2", 50), ("c", "y", "2", 50), ("a", "z", "1", 50),
             ("d", "x", "3", 50), ("e", "x", "3", 50), ("f", "x", "4", 50), ("f", "y", "4", 50),
             ("g", "x", "5", 39), ("a", "x", "5", 39), (None, "x", "4", 50), ("h", "x", None, 50)]
    frame = spark.createDataFrame(posts, "user_id string, business_id string, normalized_text_hash string, text_length int")
    got = {tuple(r) for r in monitoring.author_rings(frame).collect()}
    assert got == {("a", "a", 3, 2, 3, 2), ("b", "a", 3, 2, 3, 2), ("c", "a", 3, 2, 3, 1),
                   ("d", "d", 2, 1, 1, 1), ("e", "d", 2, 1, 1, 1)}
    assert monitoring.author_rings(frame.limit(0)).count() == 0


def test_queue_changes_add_up(spark, sf0001):
    changes = jobs.queue_changes(spark, sf0001)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    lh = jobs.lakehouse(spark, sf0001)
    before = lh.without_last(30, store.warehouse_root(spark)).review_risk.filter("requires_investigation").count()
    after = lh.investigation_queue.count()
    assert after == before + counts.get("ENTERED", 0) - counts.get("LEFT", 0)
    assert jobs.queue_changes(spark, sf0001, days=0).count() == 0


def test_backtest_counts_the_candidate_window(spark, sf0001):
    lh = jobs.lakehouse(spark, sf0001)
    active = next(r for r in lh.resolved_rules if r["rule_id"] == "R001")
    # A made-up version with an hour's window, which the stored features also count.
    changed = [{**r, "parameters": r["parameters"] | {"window_minutes": 60.0, "min_reviews": 2.0}}
               if r is active else r for r in lh.resolved_rules]
    tried = store.kept(monitoring.candidate_risk(lh.features, lh.narrow_reviews, changed, lh.ctx))
    table = monitoring.rule_backtest(lh.review_risk, tried, lh.resolved_rules, changed)
    rows = {r["rule_id"]: r for r in table.collect()}
    assert rows["R001"]["candidate_hits"] == lh.features.filter("user_reviews_1h >= 2").count()
    assert rows["QUEUE"]["active_hits"] == lh.investigation_queue.count()
    assert len(rows) == len(lh.resolved_rules) + 1
    for r in rows.values():
        assert r["delta"] == r["candidate_hits"] - r["active_hits"] == r["gained"] - r["lost"]
    assert all(rows[r]["delta"] == 0 for r in rows if r not in ("R001", "QUEUE"))


def test_backtest_refuses_unknown_versions(spark, sf0001):
    with pytest.raises(rules.RuleCatalogError):
        jobs.rule_backtest(spark, sf0001, "no-such-version")


@pytest.fixture
def changed_catalog(spark, sf0001, tmp_path):
    """A copy of the tables whose quality catalog has every severity set to one value."""
    def make(severity: str) -> str:
        folder = tmp_path / severity
        folder.mkdir()
        for name in os.listdir(sf0001):
            if name != "dq_rule_catalog.parquet":
                os.symlink(os.path.join(sf0001, name), folder / name)
        catalog = spark.read.parquet(os.path.join(sf0001, "dq_rule_catalog.parquet"))
        catalog.withColumn("severity", F.lit(severity)).write.parquet(str(folder / "dq_rule_catalog.parquet"))
        return str(folder)
    return make


def test_refresh_stores_gold_only_behind_open_gates(spark, changed_catalog):
    root = store.warehouse_root(spark)
    folder = changed_catalog("low")
    first = jobs.gated_refresh(spark, folder, root).collect()
    assert [r["status"] for r in first] == ["DONE"] * 8 and {r["run_status"] for r in first} == {"SUCCESS"}
    assert jobs.gated_refresh(spark, folder, root).collect() == first
    run = F.col("evaluation_run_id") == DEFAULT_CONTEXT.evaluation_run_id
    evaluations = spark.read.parquet(f"{root}/silver/rule_evaluations").filter(run).count()
    assert evaluations == first[5]["stored_rows"]
    assert spark.read.parquet(f"{root}/governance/run_events").count() == 2
    queue = spark.read.parquet(f"{root}/gold/investigation_queue").inputFiles()

    blocked = jobs.gated_refresh(spark, changed_catalog("high"), root,
                                 DEFAULT_CONTEXT.with_run("blocked-run")).collect()
    statuses = [r["status"] for r in blocked]
    at = statuses.index("BLOCKED")
    assert blocked[at]["failed_high_rules"] > 0 and set(statuses[at + 1:]) == {"SKIPPED"}
    assert {r["run_status"] for r in blocked} == {"FAILED"}
    assert spark.read.parquet(f"{root}/gold/investigation_queue").inputFiles() == queue


def test_refresh_keeps_one_copy_of_the_gold_tables(spark, changed_catalog):
    folder = changed_catalog("low")
    rows = jobs.gated_refresh(spark, folder).collect()
    run = jobs.lakehouse(spark, folder)
    assert spark.read.parquet(f"{run.root}/gold/investigation_queue").count() == rows[-1]["stored_rows"]
    assert set(os.listdir(f"{run.root}/gold")) >= set(jobs.gold_tables(run))
    with_texts = [name for name in os.listdir(f"{run.root}/silver") if "review_text" in spark.read.parquet(f"{run.root}/silver/{name}").columns]
    assert sorted(with_texts) == ["review_conformance", "review_features"]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 230))}
    assert {r["node"]: r["component"] for r in found} == expected
    assert len(found) == len(expected)
