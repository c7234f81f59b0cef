"""Learned case ranking and text campaigns, against what they promise and a brute-force search."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revsight.operators import communities, outcomes
from revsight.plans import jobs
from revsight.sources import store


def test_ranking_learns_what_analysts_confirm(spark, sf001):
    ranking = jobs.outcome_ranking(spark, sf001).toPandas()
    risk = jobs.review_risk(spark, sf001).select("review_id", "requires_investigation").toPandas()
    assert len(ranking) == len(risk)
    assert ranking["confirm_score"].between(0, 1).all()
    rows = ranking.merge(risk, on="review_id")
    waiting = rows[rows["requires_investigation"] & rows["final_outcome"].isna()]
    in_order = waiting.sort_values(["confirm_score", "review_id"], ascending=[False, True])
    assert in_order["queue_rank"].tolist() == list(range(1, len(waiting) + 1))
    assert rows["queue_rank"].notna().sum() == len(waiting)
    quality = outcomes.ranking_quality(spark.createDataFrame(ranking[["final_outcome", "weighted_risk_score", "confirm_score"]])).first()
    assert quality["confirmed"] > 20 and quality["dismissed"] > 20
    assert quality["held_out_area"] > quality["risk_score_area"]


def test_one_sided_outcomes_are_refused(spark, sf0001):
    lh = jobs.lakehouse(spark, sf0001)
    confirmed = lh.table("case_outcomes").where("upper(trim(outcome)) = 'CONFIRMED'")
    with pytest.raises(outcomes.OneSidedOutcomesError):
        outcomes.outcome_ranking(lh.review_risk, lh.features, confirmed, ["R001"])


def test_ranks_have_no_gaps_over_many_tasks(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("score")).repartition(13)
    found = outcomes.ranked(rows, [F.desc("score"), F.asc("id")]).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r["score"], r["id"]))] == list(range(1, 1001))


def test_campaigns_equal_a_search_of_all_pairs(spark):
    """Made-up reviews that share runs of words in other case, spacing and punctuation."""
    text = "Best PLACE in town, we loved the crispy noodles — and çay!"
    rows = [
        ("r1", "u1", "b1", text), ("r2", "u2", "b2", f"Honestly: {text.upper()} Go."), ("r3", None, "b3", "we loved the crispy noodles and çay are great at this new place ok"),
        ("r4", "u2", "b1", "in town we loved the crispy noodles"), ("r5", "u5", "b4", "çay are great at this new place ok, really"),
        ("r6", "u6", "b5", "only two reviews share these seven plain words here"), ("r7", "u7", "b6", "two reviews share these seven plain words here"),
        ("r8", "u8", "b1", "too short"), ("r9", "u8", "b2", "too short"), ("s1", "u9", "b3", None), ("s2", "u9", "b3", ""),
    ]
    rows = [(*r, datetime(2022, 1, i + 1)) for i, r in enumerate(rows)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_text string, review_ts timestamp")

    runs = {}
    for key, _, _, words, _ in rows:
        words = re.findall(r"[^\W_]+", (words or "").lower())
        runs[key] = {tuple(words[i : i + 7]) for i in range(len(words) - 6)}
    group = {key: key for key in runs}
    for one in sorted(runs):
        for other in sorted(runs):
            if runs[one] & runs[other]:
                low, high = sorted((group[one], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = set()
    for campaign in set(group.values()):
        members = [r for r in rows if group[r[0]] == campaign]
        if len(members) > 1 and len({r[2] for r in members}) >= 3:
            sizes = len(members), len({r[1] for r in members} - {None}), len({r[2] for r in members})
            expected |= {(r[0], campaign, *sizes, members[0][4], members[-1][4]) for r in members}
    assert len(expected) == 5
    assert {tuple(r) for r in communities.text_campaigns(reviews).collect()} == expected
    assert communities.text_campaigns(reviews.limit(0)).count() == 0


def test_text_campaigns_store_less_than_the_texts(spark, tmp_path, monkeypatch):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(500)]  # made-up words
    rows = [(f"r{i}", f"u{i}", f"b{i % 9}", " ".join(pick.choices(words, k=120)), datetime(2022, 1, 1)) for i in range(400)]
    rows += [(f"c{i}", f"u{i}", f"b{i}", f"w{i} " + " ".join(words[:9]), datetime(2022, 1, 2)) for i in range(5)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_text string, review_ts timestamp")
    monkeypatch.setattr(store, "checkpoint_root", lambda _: str(tmp_path))
    found = {r["review_id"] for r in communities.text_campaigns(reviews).collect()}
    assert found == {f"c{i}" for i in range(5)}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(r[3]) for r in rows)
