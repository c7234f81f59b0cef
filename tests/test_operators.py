"""Operators checked against brute-force Python, exact round trips or
held-out accuracy, on small rows built here (including odd rows: NULL keys,
same-second events, window-edge ties, repeated keys)."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revsight.context import RunContext
from revsight.operators import acceptance, anomaly, features, forest, risk, rules
from revsight.plans import jobs
from revsight.plans.lakehouse import ReviewLakehouse
from revsight.sources import store


# -- trailing velocity windows --------------------------------------------------

def _brute_trailing(rows, window):
    out = {}
    for rid, user, t in rows:
        if user is None:
            continue
        out[rid] = sum(1 for _, u, s in rows if u == user and t - window <= s <= t)
    return out


def test_trailing_counts_match_brute_force(spark):
    day = 86400
    base = 1_600_000_000 - 1_600_000_000 % day
    rows = [
        # one busy author: same-second pair, an exact 30-minute edge, a run across midnight
        ("r1", "hot", base + 100), ("r2", "hot", base + 100), ("r3", "hot", base + 1900),
        ("r4", "hot", base + 3700), ("r5", "hot", base + day - 10), ("r6", "hot", base + day + 5),
        ("r7", "hot", base + day + 1795), ("r8", "hot", base + 2 * day - 1), ("r9", "hot", base + 2 * day),
        ("r10", "hot", base + 3 * day + 86399),
        # a single review, an author with NULL id, and a far-apart pair
        ("r11", "solo", base + 50), ("r12", None, base + 100), ("r13", None, base + 101),
        ("r14", "pair", base), ("r15", "pair", base + 86400),
    ]
    rng = random.Random(7)
    rows += [(f"x{i}", f"u{rng.randint(0, 3)}", base + rng.randint(0, 4 * day)) for i in range(300)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, review_epoch long")
    got = {r["review_id"]: r for r in features.trailing_counts(df).collect()}
    assert set(got) == {rid for rid, u, _ in rows if u is not None}
    for name, window in features.VELOCITY_WINDOWS.items():
        want = _brute_trailing(rows, window)
        assert {k: got[k][name] for k in want} == want, name


# -- rules and risk -------------------------------------------------------------

RESOLVED = [
    {"rule_id": "R001", "rule_version_id": "R001-v1", "weight": 0.4,
     "parameters": {"min_reviews": 3.0, "window_minutes": 30.0}},
    {"rule_id": "R002", "rule_version_id": "R002-v2", "weight": 0.35,
     "parameters": {"rating_difference": 2.0}},
    {"rule_id": "R005", "rule_version_id": "R005-v1", "weight": 0.25,
     "parameters": {"min_business_reviews": 2.0, "concentration": 0.5}},
]


def _feature_rows(spark):
    schema = ("review_id string, user_id string, business_id string, review_ts timestamp, stars double, "
              "user_reviews_30m long, rating_deviation double, business_stars double, "
              "user_business_review_count long, user_business_concentration double, "
              "feature_execution_id string")
    t = dt.datetime(2022, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "u1", "b1", t, 1.0, 5, 3.0, 4.0, 4, 0.8, "f"),     # all three signal
        ("b", "u1", "b1", t, 5.0, 3, 1.0, 4.0, 1, 0.2, "f"),     # only R001, exactly at its threshold
        ("c", "u2", "b2", t, 3.0, None, 2.0, 5.0, 2, 0.5, "f"),  # R001 not evaluable; R002, R005 at edge
        ("d", None, "b2", t, 4.0, 1, None, None, None, None, "f"),  # business rating missing
        ("e", "u3", None, t, 2.0, 0, 0.0, 2.0, 0, 0.0, "f"),     # nothing
    ]
    return spark.createDataFrame(rows, schema)


def _brute_outcome(row, rule):
    p = rule["parameters"]
    if rule["rule_id"] == "R001":
        need, hit = ["user_reviews_30m"], lambda: row["user_reviews_30m"] >= p["min_reviews"]
    elif rule["rule_id"] == "R002":
        need, hit = ["rating_deviation", "business_stars"], lambda: row["rating_deviation"] >= p["rating_difference"]
    else:
        need = ["user_business_review_count", "user_business_concentration"]
        hit = lambda: (row["user_business_review_count"] >= p["min_business_reviews"]
                       and row["user_business_concentration"] >= p["concentration"])
    if any(row[c] is None for c in need):
        return rules.NOT_EVALUABLE
    return rules.SIGNAL if hit() else rules.NO_SIGNAL


def test_rule_outcomes_are_three_valued(spark):
    feats = _feature_rows(spark)
    ctx = RunContext()
    evals = rules.evaluate_rules(feats, RESOLVED, ctx).collect()
    assert len(evals) == feats.count() * len(RESOLVED)
    rows = {r["review_id"]: r.asDict() for r in feats.collect()}
    by_rule = {r["rule_id"]: r for r in RESOLVED}
    for e in evals:
        want = _brute_outcome(rows[e["review_id"]], by_rule[e["rule_id"]])
        assert e["evaluation_result"] == want, (e["review_id"], e["rule_id"])
        assert e["risk_score"] == (by_rule[e["rule_id"]]["weight"] if want == rules.SIGNAL else 0.0)


def test_in_row_risk_equals_grouped_evaluations(spark):
    feats = _feature_rows(spark)
    ctx = RunContext()
    grouped = risk.review_risk(risk.consolidate_signals(rules.evaluate_rules(feats, RESOLVED, ctx)), feats)
    in_row = risk.risk_from_features(feats, rules.outcome_structs(RESOLVED), ctx.evaluation_run_id)
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, in_row.select(*grouped.columns).collect()))
    a = {r["review_id"]: r for r in in_row.collect()}
    assert a["a"]["weighted_risk_score"] == 1.0 and a["a"]["signal_count"] == 3
    assert a["c"]["has_incomplete_evaluation"] and a["c"]["not_evaluable_rules"] == ["R001"]


def test_a_failed_named_run_leaves_the_latest_success_published(spark):
    t = dt.datetime(2022, 3, 1)
    rows = [("a", "SUCCESS", t), ("b", "SUCCESS", t + dt.timedelta(days=1)), ("c", "FAILED", t + dt.timedelta(days=2))]
    ledger = spark.createDataFrame(
        [(i, "p", "d", s, at, at, at) for i, s, at in rows],
        "evaluation_run_id string, pipeline_version string, dataset_version string, execution_status string, "
        "started_at timestamp, finished_at timestamp, recorded_at timestamp")
    for named, published in ((None, "b"), ("a", "a"), ("c", "b"), ("unknown", "b")):
        runs = rules.publishable_run(ledger, named).filter("is_published").collect()
        assert [r["evaluation_run_id"] for r in runs] == [published]


# -- acceptance checks ----------------------------------------------------------

def test_acceptance_checks_and_scorecard(spark):
    m = [acceptance.constant(n, v, spark) for n, v in
         [("rows", 10), ("keys", 10), ("grid", 9), ("expected_grid", 10), ("tags", 2), ("tables", 3)]]
    checks = [
        acceptance.Check("inputs", "not_empty", "rows", 1, op="ge"),
        acceptance.Check("inputs", "unique", "keys", "rows"),
        acceptance.Check("run", "grid", "grid", "expected_grid"),
        acceptance.Check("run", "missing_metric", "absent", 0),
        acceptance.Check("governance", "tags", "tags", "tables", acceptance.WARNING),
    ]
    out = {r["check_name"]: r for r in acceptance.evaluate_checks(m, checks).collect()}
    assert len(out) == len(checks)
    assert out["not_empty"]["passed"] and out["unique"]["passed"]
    assert not out["grid"]["passed"] and out["grid"]["actual"] == 9 and out["grid"]["expected"] == 10
    assert not out["missing_metric"]["passed"] and out["missing_metric"]["actual"] is None
    assert out["not_empty"]["stage_status"] == "PASSED"
    assert out["grid"]["stage_status"] == "BLOCKED" and out["grid"]["stage_critical_failed"] == 2
    assert out["tags"]["stage_status"] == "PASSED_WITH_WARNINGS"
    assert all(r["run_blocked"] for r in out.values())


def test_warnings_alone_do_not_block(spark):
    m = [acceptance.constant("a", 1, spark), acceptance.constant("b", 2, spark)]
    checks = [acceptance.Check("s", "ok", "a", 1), acceptance.Check("s", "warn", "a", "b", acceptance.WARNING)]
    out = acceptance.evaluate_checks(m, checks).collect()
    assert not any(r["run_blocked"] for r in out)
    assert {r["stage_status"] for r in out} == {"PASSED_WITH_WARNINGS"}


# -- storage ----------------------------------------------------------------------

def test_upsert_updates_inserts_and_keeps(spark):
    schema = "k string, v long, created string"
    target = spark.createDataFrame([("a", 1, "t0"), ("b", 2, "t0"), (None, 3, "t0")], schema)
    source = spark.createDataFrame([("b", 20, "t1"), ("c", 30, "t1"), (None, 40, "t1")], schema)
    out = sorted(store.upsert(target, source, ["k"], keep=("created",)).collect(), key=lambda r: str(r["k"]))
    # NULL keys match each other; "created" keeps the target's value on a match.
    assert [tuple(r) for r in out] == [(None, 40, "t0"), ("a", 1, "t0"), ("b", 20, "t0"), ("c", 30, "t1")]


def test_upsert_rejects_repeated_source_keys(spark):
    source = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v long")
    with pytest.raises(ValueError):
        store.upsert(None, source, ["k"])


def test_published_versions_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    assert store.read_current(spark, root) is None
    first = spark.createDataFrame([(1, "x"), (2, None)], "id int, s string")
    store.publish_version(first, root)
    assert sorted(store.read_current(spark, root).collect()) == sorted(first.collect())
    second = spark.createDataFrame([(3, "y")], "id int, s string")
    store.publish_version(second, root)
    assert store.read_current(spark, root).collect() == second.collect()


def test_a_publication_that_stops_halfway_changes_nothing(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    first = spark.createDataFrame([(1, "x")], "id int, s string")
    store.publish_version(first, root)

    def written_then_lost(df, path, partition_by=None):
        df.write.parquet(path)
        raise OSError("the job was lost")

    monkeypatch.setattr(store, "write_snapshot", written_then_lost)
    with pytest.raises(OSError):
        store.publish_version(spark.createDataFrame([(2, "y")], "id int, s string"), root)
    assert store.read_current(spark, root).collect() == first.collect()


def test_snapshot_round_trip_keeps_every_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "snap")
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("g"),
                                     F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id")).alias("n"))
    stored = store.write_snapshot(df, path, partition_by=["g"])
    assert stored.count() == 5000
    assert stored.agg(F.sum("id")).first()[0] == sum(range(5000))


# -- anomaly helpers --------------------------------------------------------------

def test_hash_split_is_repeatable_and_near_share(spark):
    df = spark.range(0, 20000).select(F.concat(F.lit("rev-"), F.col("id").cast("string")).alias("review_id"))
    a = anomaly.hash_split(df).orderBy("review_id").collect()
    b = anomaly.hash_split(df.repartition(13)).orderBy("review_id").collect()
    assert a == b
    share = sum(r["in_train"] for r in a) / len(a)
    assert 0.78 < share < 0.82
    assert all(0 <= r["bucket"] < 100 for r in a)


def test_mean_tie_ranks_match_pandas(spark):
    rng = random.Random(3)
    vals = [(f"r{i}", rng.choice([0.1, 0.2, 0.2, 0.3, 0.5, 0.9])) for i in range(400)]
    df = spark.createDataFrame(vals, "review_id string, s double")
    got = {r["review_id"]: r["rank"] for r in anomaly.mean_tie_ranks(df, "s").collect()}
    pdf = pd.DataFrame(vals, columns=["review_id", "s"])
    want = dict(zip(pdf["review_id"], pdf["s"].rank(method="average")))
    assert got == pytest.approx(want)


def _walk(table: pd.DataFrame, x: np.ndarray) -> float:
    """Isolation score of one point by walking every tree of the node table."""
    psi = table.attrs["sample_size"]
    total = 0.0
    trees = table.groupby("tree")
    for _, nodes in trees:
        nodes = nodes.set_index("node")
        node, depth = 0, 0
        while nodes.at[node, "feature"] >= 0:
            go_left = x[int(nodes.at[node, "feature"])] < nodes.at[node, "split"]
            node = int(nodes.at[node, "left"] if go_left else nodes.at[node, "right"])
            depth += 1
        total += depth + forest.average_path(float(nodes.at[node, "size"]))
    return 2.0 ** (-(total / len(trees)) / forest.average_path(psi))


def test_isolation_forest_scores_and_held_out_outliers(spark):
    # Made-up points: a dense cloud plus points far out in every dimension.
    rng = np.random.default_rng(11)
    cloud = rng.normal(0, 1, size=(3000, 3))
    far = np.array([[9, 9, 9], [-8, 7, -9], [10, -10, 8], [-9, -9, -9], [8, -8, 9]], dtype=float)
    pts = np.vstack([cloud, far])
    ids = [f"c{i}" for i in range(len(cloud))] + [f"far{i}" for i in range(len(far))]
    rows = [(ids[i], *map(float, pts[i])) for i in range(len(pts))]
    matrix = spark.createDataFrame(rows, "review_id string, x double, y double, z double")
    cols = ["x", "y", "z"]
    table = forest.fit_isolation_forest(matrix, cols, trees=60, sample_size=128, seed=5)
    assert table["tree"].nunique() == 60
    assert (table.groupby("tree")["node"].count() <= 2 * 128 - 1).all()
    scores = forest.score_isolation_forest(matrix, cols, table).toPandas().set_index("review_id")["isolation_score"]
    assert len(scores) == len(pts)
    # The distributed scorer equals a direct walk of the trees.
    for i in (0, 17, 2999, 3000, 3004):
        assert scores[ids[i]] == pytest.approx(_walk(table, pts[i]), abs=1e-5)
    # Every planted point lands in the top 1% of scores.
    cut = scores.quantile(0.99)
    assert all(scores[f"far{i}"] > cut for i in range(len(far)))
    refit = forest.fit_isolation_forest(matrix.repartition(7), cols, trees=60, sample_size=128, seed=5)
    assert refit.reset_index(drop=True).equals(table.reset_index(drop=True))


# -- quality catalog publication ---------------------------------------------------

def test_publishable_rules_collapse_exact_repeats_and_refuse_conflicts(spark):
    from revsight.plans.jobs import publishable_quality_rules

    schema = ("rule_id string, layer string, table_name string, column_name string, dimension string, "
              "rule_type string, description string, predicate string, severity string, threshold_pct double")
    ok_row = ("DQ-BR-001", "bronze", "bronze_business", None, "completeness", "not_empty", "has rows", None,
              "high", 100.0)
    rows = [
        ok_row, ok_row,                                                       # exact repeat: published once
        ("DQ-BR-002", "bronze", "bronze_tip", None, "completeness", "not_empty", None, None, "medium", 100.0),
        ("DQ-BR-002", "bronze", "bronze_tip", None, "completeness", "not_empty", "tip rows", None, "medium", 100.0),
        ("DQ-BR-003", "silver", "bronze_member", "user_id", "validity", "not_null", "x", "user_id IS NOT NULL",
         "low", 100.0),                                                       # wrong layer for its prefix
        ("DQ-SL-001", "silver", "silver_review", "review_id", "uniqueness", "unique", "unique ids", None,
         "high", 100.0),
    ]
    ok, refused = publishable_quality_rules(spark.createDataFrame(rows, schema))
    assert sorted(r["rule_id"] for r in ok.collect()) == ["DQ-BR-001", "DQ-SL-001"]
    violations = {(r["rule_id"], r["violation"]) for r in refused.collect()}
    assert ("DQ-BR-002", "REPEATED_ID") in violations and ("DQ-BR-003", "WRONG_LAYER") in violations
    assert not any(rid == "DQ-BR-001" and v == "REPEATED_ID" for rid, v in violations)


# -- stored runs ---------------------------------------------------------------------

def test_stored_run_is_reused_until_an_input_changes(spark, sf0001):
    import shutil

    from revsight.plans import jobs

    data_dir = os.path.join(tempfile.mkdtemp(prefix="run-"), "raw")
    shutil.copytree(sf0001, data_dir, copy_function=shutil.copyfile)
    os.chmod(data_dir, 0o755)  # copytree also copies the folder's mode, which may be read-only
    first = jobs.lakehouse(spark, data_dir)
    assert jobs.lakehouse(spark, data_dir) is first
    before = first.silver_business.count()
    # Rewrite one input with a row fewer: the next call must start a new run.
    path = os.path.join(data_dir, "business_feed.parquet")
    feed = spark.read.parquet(path)
    kept = feed.orderBy("business_id").limit(feed.count() - 1).collect()
    shutil.rmtree(path) if os.path.isdir(path) else os.remove(path)
    spark.createDataFrame(kept, feed.schema).coalesce(1).write.parquet(path)
    second = jobs.lakehouse(spark, data_dir)
    assert second is not first and second.root != first.root
    assert second.silver_business.count() <= before
    assert jobs.lakehouse(spark, data_dir, stored=False) is not second


# -- key duplicates ------------------------------------------------------------------

def test_key_duplicates_keep_exactly_one_copy_per_id(spark):
    from revsight.operators.conform import flag_key_duplicates

    rows = [("hot", f"c{i % 5}", f"f{i % 3}") for i in range(600)]            # one id copied many times
    rows += [("same", "c1", "f1")] * 4                                         # identical copies, one file
    rows += [("pair", "c2", "f1"), ("pair", "c1", "f9"), ("solo", "c0", "f0")]
    rows += [(None, "c0", "f0"), (None, "c0", "f0")]                           # NULL ids are never duplicates
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                               "review_id string, _record_checksum string, _source_file string, _row_id long")
    out = flag_key_duplicates(df).collect()
    assert len(out) == len(rows)
    kept = [(r["review_id"], r["_record_checksum"], r["_source_file"]) for r in out if r["_dup_rank"] == 1]
    ids = {r[0] for r in rows if r[0] is not None}
    assert sorted(k[0] for k in kept) == sorted(ids)
    for rid in ids:
        want = min((c, f) for i, c, f in rows if i == rid)
        assert [(c, f) for i, c, f in kept if i == rid] == [want]
    assert all(r["_dup_rank"] is None for r in out if r["review_id"] is None)


# -- model against rules ----------------------------------------------------------------

def _scores_and_risk(spark, n=500, seed=5):
    rng = random.Random(seed)
    scores, risk_rows = [], []
    for i in range(n):
        rid = f"r{i}"
        s = round(rng.choice([0.3, 0.4, 0.4, 0.5]) + rng.random() / 10, 2)   # many tied scores
        w = rng.choice([0.0, 0.0, 0.15, 0.35, 0.6])
        scores.append((rid, s, s > 0.5))
        risk_rows.append((rid, w, int(w > 0) + int(w > 0.3), w >= 0.35))
    scores.append(("model-only-id", 0.99, True))                               # no risk row: left out
    s_df = spark.createDataFrame(scores, "review_id string, isolation_score double, is_anomaly boolean")
    r_df = spark.createDataFrame(risk_rows, "review_id string, weighted_risk_score double, signal_count int, "
                                            "requires_investigation boolean")
    return scores, risk_rows, s_df, r_df


def test_spearman_matches_pandas(spark):
    scores, risk_rows, s_df, r_df = _scores_and_risk(spark)
    got = anomaly.score_rank_correlation(s_df, r_df).first()
    a = pd.DataFrame(scores, columns=["review_id", "s", "m"]).set_index("review_id")
    b = pd.DataFrame(risk_rows, columns=["review_id", "w", "n", "q"]).set_index("review_id")
    j = a.join(b, how="inner")
    assert got["reviews"] == len(j)
    want = j["s"].rank(method="average").corr(j["w"].rank(method="average"))
    assert got["spearman"] == pytest.approx(round(want, 4), abs=1e-4)


def test_model_rule_agreement_matches_brute_force(spark):
    scores, risk_rows, s_df, r_df = _scores_and_risk(spark)
    got = anomaly.model_rule_agreement(s_df, r_df).first()
    risk_by = {r[0]: r for r in risk_rows}
    pairs = [(m, risk_by[rid][3], risk_by[rid][2] >= 1) for rid, _, m in scores if rid in risk_by]
    both = sum(m and q for m, q, _ in pairs)
    rules_only = sum(q and not m for m, q, _ in pairs)
    model_only = sum(m and not q for m, q, _ in pairs)
    assert (got["both"], got["rules_only"], got["model_only"], got["neither"]) == (
        both, rules_only, model_only, len(pairs) - both - rules_only - model_only)
    assert got["jaccard"] == pytest.approx(round(both / (both + rules_only + model_only), 4))
    flagged = [a for m, _, a in pairs if m]
    assert got["anomalies_with_signal_pct"] == pytest.approx(round(100.0 * sum(flagged) / len(flagged), 2))


# -- cluster distances -------------------------------------------------------------------

def test_centroid_distances_and_cluster_thresholds_match_numpy(spark):
    import math

    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(2)
    centres = [[0.0, 0.0, 0.0], [5.0, -1.0, 2.0]]
    rows = []
    for i in range(400):
        c = i % 2
        x = np.array(centres[c]) + rng.normal(0, 1, 3)
        rows.append((f"r{i}", f"u{i % 7}", None if i % 11 == 0 else f"b{i % 5}", c, Vectors.dense(x.tolist())))
    rows.append(("same", "u0", "b0", 0, Vectors.dense(centres[0])))      # a point exactly on its centre
    scored = spark.createDataFrame(rows, ["review_id", "user_id", "business_id", "cluster", "features"])
    dist = {r["review_id"]: r["distance"] for r in anomaly.centroid_distance(scored, centres).collect()}
    for rid, _, _, c, v in rows:
        assert dist[rid] == pytest.approx(float(np.linalg.norm(v.toArray() - np.array(centres[c]))), abs=1e-9)
    q = 0.9
    out = anomaly.cluster_outliers(anomaly.centroid_distance(scored, centres), q=q).collect()
    for c in (0, 1):
        d = sorted(dist[rid] for rid, _, _, cl, _ in rows if cl == c)
        want = d[math.ceil(q * len(d)) - 1]
        members = [r for r in out if r["cluster"] == c]
        assert all(r["threshold"] == pytest.approx(want) for r in members)
        assert sum(r["is_anomaly"] for r in members) == sum(x > want for x in d)


# -- text labels ---------------------------------------------------------------------------

def _brute_topic(text):
    import regex

    from revsight.operators import text_signals as ts

    tokens = [w for w in regex.split(r"[^\p{L}]+", (text or "").lower()) if w]
    hits = [(sum(w in words for w in tokens), name) for name, words in ts.TOPIC_WORDS.items()]
    best = max(h for h, _ in hits)
    return next(name for h, name in hits if h == best) if best > 0 else "other"


def test_topics_and_mismatches_match_brute_force(spark):
    from revsight.operators import text_signals as ts

    # Made-up review texts, including empty, blank, NULL, accents and punctuation runs.
    rows = [
        ("t1", 5.0, "Terrible, rude staff... the WORST!!"),
        ("t2", 1.0, "Delicious pizza; great service and a lovely patio."),
        ("t3", 3.0, "good bad good bad"),
        ("t4", 4.0, "The price was fine."),
        ("t5", 2.0, ""),
        ("t6", 5.0, "   "),
        ("t7", None, None),
        ("t8", 2.0, "Café crème was nice—but cold & overpriced; cheap décor"),
        ("t9", 4.0, "menu menu service service price"),
    ]
    df = spark.createDataFrame(rows, "review_id string, stars double, review_text string")
    told = {"t1": (0.1, "NEGATIVE"), "t2": (0.9, "POSITIVE"), "t4": (0.9, "POSITIVE"), "t8": (0.5, "NEUTRAL")}
    scores = spark.createDataFrame([(k, *v) for k, v in told.items()], "review_id string, text_score double, sentiment string")
    out = {r["review_id"]: r for r in ts.sentiment_mismatch(ts.label_text(df, scores)).collect()}
    for rid, _, text in rows:
        assert out[rid]["topic"] == _brute_topic(text), rid
        assert (out[rid]["text_score"], out[rid]["sentiment"]) == told.get(rid, (None, None)), rid
        assert out[rid]["sentiment_mismatch"] == (rid in ("t1", "t2")), rid


def test_a_given_scorer_labels_texts(spark):
    from revsight.operators import text_signals as ts

    def by_length(texts):
        return pd.DataFrame({"sentiment": ["POSITIVE" if len(t) > 3 else "NEGATIVE" for t in texts], "topic": "food"})

    df = spark.createDataFrame([("a", 1.0, "long text"), ("b", 5.0, "no")], "review_id string, stars double, review_text string")
    out = ts.sentiment_mismatch(ts.label_text_with(df, by_length, "length")).collect()
    assert [(r["sentiment"], r["label_source"], r["sentiment_mismatch"]) for r in out] == [
        ("POSITIVE", "length", True), ("NEGATIVE", "length", True)]


# -- quality scoring -------------------------------------------------------------------------

def test_quality_scores_match_rule_by_rule_duckdb(spark):
    import duckdb

    from revsight.operators import quality

    kids = pd.DataFrame({"kid": ["k1", "k2", "k2", None, "k4", "k5"],
                         "parent": ["p1", "p2", None, "p1", "p9", "p2"],
                         "stars": [1.0, 6.0, 3.0, None, 5.0, 4.0]})
    parents = pd.DataFrame({"pid": ["p1", "p2", "p2", None]})
    schema = ("rule_id string, layer string, table_name string, column_name string, dimension string, "
              "rule_type string, description string, predicate string, severity string, threshold_pct double")
    catalog = spark.createDataFrame([
        ("Q1", "x", "kids", None, "completeness", "not_empty", "has rows", None, "high", 100.0),
        ("Q2", "x", "kids", "kid", "completeness", "not_null", "kid set", "kid IS NOT NULL", "high", 80.0),
        ("Q3", "x", "kids", "kid", "uniqueness", "unique", "kid unique", None, "medium", 100.0),
        ("Q4", "x", "kids", "stars", "validity", "condition", "stars 1-5", "stars BETWEEN 1 AND 5", "low", 50.0),
        ("Q5", "x", "kids", "parent", "integrity", "referential", "parent known",
         "parent IN (SELECT pid FROM parents)", "high", 90.0),
        ("Q6", "x", "parents", "pid", "uniqueness", "unique", "pid unique", None, "low", 100.0),
        ("Q7", "x", "kids", None, "validity", "condition", "unusable", None, "low", 100.0),   # no predicate
    ], schema)
    tables = {"kids": spark.createDataFrame(kids, "kid string, parent string, stars double"),
              "parents": spark.createDataFrame(parents, "pid string")}
    con = duckdb.connect()
    con.register("kids", kids)
    con.register("parents", parents)

    def ok_rows(rule_id, table, null_once):
        q = {
            "Q1": "count(*)", "Q2": "count(*) FILTER (WHERE kid IS NOT NULL)",
            "Q3": "count(DISTINCT kid)" + (" + max(CASE WHEN kid IS NULL THEN 1 ELSE 0 END)" if null_once else ""),
            "Q4": "count(*) FILTER (WHERE coalesce(stars BETWEEN 1 AND 5, false))",
            "Q5": "count(*) FILTER (WHERE parent IN (SELECT pid FROM parents WHERE pid IS NOT NULL))",
            "Q6": "count(DISTINCT pid)" + (" + max(CASE WHEN pid IS NULL THEN 1 ELSE 0 END)" if null_once else ""),
        }[rule_id]
        return con.execute(f"SELECT {q}, count(*) FROM {table}").fetchone()

    table_of = {"Q1": "kids", "Q2": "kids", "Q3": "kids", "Q4": "kids", "Q5": "kids", "Q6": "parents"}
    threshold = {"Q1": 100.0, "Q2": 80.0, "Q3": 100.0, "Q4": 50.0, "Q5": 90.0, "Q6": 100.0}
    for layer_mode in (False, True):
        layer = "silver" if layer_mode else "bronze"
        cat = catalog.withColumn("layer", F.lit(layer))
        got = {r["rule_id"]: r for r in quality.run_quality(tables, cat, layer, "e1", dt.datetime(2022, 1, 1)).collect()}
        assert set(got) == set(table_of)
        for rid, table in table_of.items():
            ok, total = ok_rows(rid, table, layer_mode)
            pct = 0.0 if total == 0 else round(ok * 100.0 / total, 2)
            assert (got[rid]["total_rows"], got[rid]["bad_rows"]) == (total, total - ok), (layer, rid)
            assert got[rid]["pct"] == pytest.approx(pct) and got[rid]["passed"] == (pct >= threshold[rid])


# -- exact quantiles -----------------------------------------------------------------------------

@pytest.mark.parametrize("accuracy", [5, 100_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(4)
    n = 3000
    hot = np.where(rng.random(n) < 0.4, 0.0, rng.normal(10, 3, n))          # a value holding 40% of rows
    ratio = np.round(rng.random(n), 6)
    few = rng.integers(0, 4, n).astype(float)
    rows = [(float(hot[i]), None if i % 13 == 0 else float(ratio[i]), float(few[i]), None) for i in range(n)]
    df = spark.createDataFrame(rows, "hot double, ratio double, few double, empty double")
    qs = (0.0, 0.25, 0.5, 0.75, 0.995, 1.0)
    got = anomaly.exact_quantiles(df, ("hot", "ratio", "few", "empty"), qs, accuracy=accuracy)
    for i, c in enumerate(("hot", "ratio", "few")):
        vals = np.array([r[i] for r in rows if r[i] is not None])
        assert got[c] == pytest.approx(list(np.quantile(vals, qs)), abs=1e-9), c
    assert got["empty"] == [None] * len(qs)


def test_reevaluation_shares_upstream_layers_only(spark, sf0001):
    from revsight.context import DEFAULT_CONTEXT
    from revsight.plans import jobs

    first = jobs.lakehouse(spark, sf0001, DEFAULT_CONTEXT)
    first.features  # build and store the upstream layers
    again = jobs.lakehouse(spark, sf0001, DEFAULT_CONTEXT.with_run("run-again"))
    assert again is not first and again.root != first.root
    assert again.features is first.features and again.silver_review is first.silver_review
    runs = {r[0] for r in again.review_risk.select("evaluation_run_id").distinct().collect()}
    assert runs == {"run-again"}
    other = jobs.lakehouse(spark, sf0001, DEFAULT_CONTEXT.with_run("run-x", feature_execution_id="feat-x"))
    assert "features" not in other.__dict__


@pytest.mark.parametrize("ranges", [3, 256])
def test_range_split_ranks_match_pandas(spark, ranges):
    rng = np.random.default_rng(8)
    vals = np.round(rng.normal(0, 1, 5000), 3)
    vals[:1500] = 0.5                                                          # a third of rows tie on one score
    rows = [(f"r{i}", float(v)) for i, v in enumerate(vals)] + [("null-score", None)]
    df = spark.createDataFrame(rows, "review_id string, s double")
    got = {r["review_id"]: r["rank"] for r in anomaly.mean_tie_ranks(df, "s", ranges=ranges).collect()}
    pdf = pd.DataFrame(rows[:-1], columns=["review_id", "s"])
    want = dict(zip(pdf["review_id"], pdf["s"].rank(method="average")))
    assert got.pop("null-score") is None
    assert got == pytest.approx(want)


def test_in_row_queue_equals_joined_queue(spark, sf0001):
    from revsight.operators import marts
    from revsight.plans import jobs

    lh = jobs.lakehouse(spark, sf0001)
    joined = marts.investigation_queue(marts.risk_mart(lh.review_risk, lh.silver_review, lh.silver_business),
                                       lh.features)
    in_row = lh.investigation_queue
    assert in_row.columns == joined.columns
    assert sorted(map(tuple, in_row.collect())) == sorted(map(tuple, joined.collect()))


def test_conflicting_rows_of_one_quality_rule_are_scored_once(spark):
    from revsight.operators import quality

    schema = ("rule_id string, layer string, table_name string, column_name string, dimension string, "
              "rule_type string, description string, predicate string, severity string, threshold_pct double")
    rows = [("Q1", "bronze", "t", None, "completeness", "not_empty", d, None, "high", 100.0) for d in ("a", "b", None)]
    table = spark.createDataFrame([(1,)], "id int")
    results = quality.run_quality({"t": table}, spark.createDataFrame(rows, schema), "bronze", "e", dt.datetime(2022, 1, 1))
    assert [r["rule_id"] for r in results.collect()] == ["Q1"]


def test_quality_trend_flags_rules_that_got_worse(spark):
    from revsight.operators import quality

    days = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    rows = [("up", 0, 100), ("up", 0, 100), ("up", 1, 30000), ("down", 5, 10), ("down", 6, 10), ("down", 0, 10), ("once", 0, 0)]
    rows = [(r, f"e{i}", "bronze", "t", "high", days[i % 3], total, bad, 100.0, 90.0, True) for i, (r, bad, total) in enumerate(rows)]
    history = spark.createDataFrame(
        rows, "rule_id string, execution_id string, layer string, table_name string, severity string, "
        "executed_at timestamp, total_rows long, bad_rows long, pct double, threshold_pct double, passed boolean")
    out = {r["execution_id"]: r for r in quality.quality_trend(history).collect()}
    assert [out[f"e{i}"]["failure_rose"] for i in range(7)] == [None, False, True, None, True, False, None]
    assert [out[f"e{i}"]["rule_flagged"] for i in range(7)] == [True] * 3 + [False] * 4
    assert out["e6"]["failure_pct"] == 100.0 and out["e4"]["previous_failure_pct"] == 50.0


def test_ownership_drift_needs_every_column_to_agree(spark):
    from revsight.operators import governance

    rows = [("gold", "a", "x"), ("gold", "a", "x"), ("gold", "b", "x"), ("gold", "b", None), ("gold", "c", None),
            ("gold", "d", "y"), ("gold", "d", "x"), ("other", "e", "x")]
    columns = spark.createDataFrame(rows, "table_schema string, table_name string, table_owner_tag string")
    out = {r["table_name"]: (r["actual_owner"], r["status"]) for r in governance.ownership_drift(columns, {"gold": "x"}).collect()}
    assert out == {"a": ("x", "MATCH"), "b": ("x", "DIFFERENT"), "c": (None, "MISSING"), "d": ("x, y", "DIFFERENT"),
                   "e": ("x", "UNDEFINED")}


# -- what travels in joins -------------------------------------------------------------

def _sent(df, column, capsys, broadcast="-1") -> int:
    """How many shuffles of a plan carry the column, if only tables up to ``broadcast`` bytes are broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = df.sparkSession.conf.get(threshold)
    df.sparkSession.conf.set(threshold, broadcast)
    try:
        df.select("*").explain("formatted")
    finally:
        df.sparkSession.conf.set(threshold, before)
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    return sum(f"{column}#" in columns for columns in inputs)


def test_conformance_sends_text_hashes_for_one_join_only(spark, capsys):
    from revsight.operators.conform import review_candidates

    bronze = spark.createDataFrame(
        [("r", "u", "b", 4.0, "text", "2022-01-01 00:00:00", 0, 0, 0, "f", "x", "ab")],
        "review_id string, user_id string, business_id string, stars double, text string, date string, useful long, "
        "funny long, cool long, _source_file string, _execution_id string, _record_checksum string")
    out = review_candidates(bronze, bronze.select("business_id"), bronze.select("user_id"), RunContext())
    assert out.first()["reject_reason"] is None
    assert 1 <= _sent(out, "logical_hash", capsys) <= 2  # the rows and the group sizes


def test_velocity_takes_no_join_by_review(spark, capsys):
    narrow = spark.createDataFrame([("r", "u", "b", 5)], "review_id string, user_id string, business_id string, review_epoch long")
    out = features.user_velocity(narrow)
    assert out.first()["user_reviews_24h"] == 1
    assert 1 <= _sent(out, "review_id", capsys) <= 3


def test_rows_descend_trees_together_as_one_by_one():
    import numpy as np
    import pandas as pd

    from revsight.operators import forest

    rng = np.random.default_rng(3)
    x = rng.normal(size=(64, 3)).round(1)
    trees = [forest.grow_tree(x[i::2], rng, 5) for i in (0, 1)] + [forest.grow_tree(x[:1], rng, 5)]
    table = pd.DataFrame([(t, *node) for t, tree in enumerate(trees) for node in tree],
                         columns=["tree", "node", "feature", "split", "left", "right", "size"])

    def walked(tree, row):
        node, steps = tree[0], 0
        while node[1] >= 0:
            node, steps = tree[node[3] if row[node[1]] < node[2] else node[4]], steps + 1
        return steps + forest.average_path(node[5])

    got = forest.path_lengths(x, forest._pack(table)["trees"])
    assert got.tolist() == [sum(walked(tree, row) for tree in trees) for row in x]


def test_members_are_not_moved_for_their_signup_time(spark, sf0001):
    lh = ReviewLakehouse(spark, sf0001, root=tempfile.mkdtemp(prefix="run-"))
    assert lh.behaviour.where("member_since is not null").count() > 0
    assert "silver_member" not in lh.__dict__
    members = lh.silver_member.select("user_id", "member_since")
    assert lh.signups.count() == members.count() and lh.signups.exceptAll(members).count() == 0


def test_texts_are_scored_where_they_lie(spark, sf0001, capsys):
    lh = ReviewLakehouse(spark, sf0001, root=tempfile.mkdtemp(prefix="run-"))
    assert _sent(lh.valid_texts, "text", capsys, broadcast="4096") == 0  # only the few rejected rows are smaller
    want = lh.silver_review.select("review_id", "stars", "review_text")
    assert lh.valid_texts.count() == want.count() > 0 and lh.valid_texts.exceptAll(want).count() == 0


def test_ranks_of_counted_scores_match_those_of_all_rows(spark):
    counts = {0.1: 3, 0.2: 1, 0.7: 5}
    df = spark.createDataFrame([*counts.items(), (None, 2)], "s double, n long")
    got = {r["s"]: r["rank"] for r in anomaly.mean_tie_ranks(df, "s", rows="n").collect()}
    assert got == {0.1: 2.0, 0.2: 4.0, 0.7: 7.0, None: None}


def test_earlier_reviews_keep_a_copy_of_their_own(spark):
    from revsight.operators.conform import repeated_ids, spare_copies

    rows = spark.createDataFrame([(0, "twice", "b", "f1", 1), (1, "twice", "a", "f2", 2), (2, "once", "c", "f1", 1)],
                                 "_row_id long, review_id string, _record_checksum string, _source_file string, day int")
    assert [r[0] for r in spare_copies(rows).collect()] == [0]
    assert spare_copies(rows.where("day = 1"), repeated_ids(rows)).count() == 0


def test_earlier_run_stores_no_texts_again(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    earlier = jobs.lakehouse(spark, sf0001).without_last(30, root)
    assert earlier.review_risk.count() > 0
    assert "review_behaviour" in os.listdir(f"{root}/silver") and not os.path.exists(f"{root}/bronze")
