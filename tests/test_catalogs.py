"""Rule catalogs that must be refused, the glossary audit and the daily check-in counts."""

import pytest
from pyspark.sql import functions as F

from revsight.operators import governance, rules
from revsight.plans import jobs

BROKEN = {
    "unknown rule": {"rule_id": "'R999'"},
    "no active version": {"status": "'DRAFT'"},
    "parameters that are no JSON": {"parameters_json": "'{'"},
    "weights that don't sum to one": {"weight": "weight + 0.5"},
    "neither parameter nor threshold": {"parameters_json": "'{}'", "threshold": "cast(null as double)"},
}


@pytest.mark.parametrize("defect", BROKEN)
def test_broken_rule_versions_are_refused(spark, sf0001, defect):
    lh = jobs.lakehouse(spark, sf0001, stored=False)
    versions = lh.risk_rule_versions
    assert len(rules.resolve_active_rules(lh.risk_rules, versions)) == 6
    first = (F.col("rule_id") == "R001") & (F.col("status") == "ACTIVE")
    broken = versions.select(*[
        F.when(first, F.expr(BROKEN[defect][c])).otherwise(F.col(c)).alias(c) if c in BROKEN[defect] else F.col(c)
        for c in versions.columns])
    with pytest.raises(rules.RuleCatalogError):
        rules.resolve_active_rules(lh.risk_rules, broken)


def test_glossary_audit_finds_repeated_and_unowned_terms(spark):
    # A made-up glossary with a term repeated in other case, and an owner that is still a note.
    terms = [("Review", "Content", "a", "Member"), ("review ", "Content", "a", None), ("Member", "People", "✏️ to be named", "Review"),
             ("Business", "Places", None, "Review")]
    glossary = spark.createDataFrame(terms, "term string, data_domain string, owner string, relations string")
    audit = governance.audit_glossary(governance.hand_kept_glossary(glossary), ("review", "score"), min_terms=4, min_domains=3)
    found = {r["check_name"]: (r["actual"], r["passed"]) for r in audit.collect()}
    assert found["min_terms"] == (4, True) and found["no_repeated_terms"] == (1, False)
    assert found["all_owned"] == (2, False) and found["min_domains"] == (3, True) and found["related_pct"] == (75, False)
    assert found["required_term:review"][1] and not found["required_term:score"][1]


def test_daily_checkins_add_up_to_all_checkins_and_reviews(spark, sf0001):
    lh = jobs.lakehouse(spark, sf0001)
    days = jobs.daily_checkins(spark, sf0001)
    assert days.groupBy("business_id", "day").count().where("count > 1").count() == 0
    totals = days.agg(F.sum("checkins"), F.sum("reviews")).first()
    assert totals[0] == lh.silver_checkin_event.where("business_id is not null and checkin_ts is not null").count()
    assert totals[1] == lh.silver_review.count()
