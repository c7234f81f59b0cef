"""What changed and what to look at next: health of landed reviews, rankings
without suspicious reviews, queue changes, rule backtests and author rings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.context import RunContext
from revsight.functions.columns import pct
from revsight.operators import features, risk, rules
from revsight.operators.graph import components
from revsight.sources.store import kept


def review_health(valid: DataFrame, rejected: DataFrame, risk_rows: DataFrame) -> DataFrame:
    """Per business and month: reviews landed, quarantined, duplicated, signalled and investigated.

    Each source is counted by itself and the counts are added, so no review
    is joined to another.  Reviews without a business or a time form groups
    of their own.
    """
    def counts(rows: DataFrame, **conditions: Column) -> DataFrame:
        month = F.trunc(F.to_date("review_ts"), "month").alias("month")
        return rows.groupBy("business_id", month).agg(*[F.count_if(c).alias(n) for n, c in conditions.items()])

    every = F.lit(True)
    parts = counts(valid, valid=every, logical_duplicates=F.col("is_logical_duplicate"))
    parts = parts.unionByName(
        counts(rejected, quarantined=every, duplicates=F.col("reject_reason") == "DUPLICATE_REVIEW_ID"),
        allowMissingColumns=True)
    parts = parts.unionByName(
        counts(risk_rows, signalled=F.col("signal_count") >= 1, investigated=F.col("requires_investigation")),
        allowMissingColumns=True)
    names = ("valid", "quarantined", "duplicates", "logical_duplicates", "signalled", "investigated")
    total = parts.groupBy("business_id", "month").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    landed = F.col("quarantined") + F.col("valid")
    return total.select(
        "business_id", "month", landed.alias("landed"), *names,
        pct("quarantined", landed, 2).alias("quarantined_pct"), pct("signalled", "valid", 2).alias("signalled_pct"),
        pct("investigated", "valid", 2).alias("investigated_pct"))


def positions(rows: DataFrame, name: str, levels: dict[str, Callable[[str], Column]], order: list[Column]) -> DataFrame:
    """Number all rows from 1 in an order, without sorting them in one task.

    ``levels`` name the columns that cut the order into ever finer groups, each
    with its direction; they must not be null.  ``order`` sorts the rows of the finest.  A row's position is its place
    there after the sizes of all groups before, so a window only ever holds
    the groups of one parent.
    """
    keys = [f"_{name}_{i}" for i in range(len(levels))]
    rows = rows.withColumns({k: F.col(c) for k, c in zip(keys, levels)})
    directions = [direction(k) for k, direction in zip(keys, levels.values())]
    before = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    starts = F.lit(0)
    for depth, key in enumerate(keys):
        sizes = before.groupBy(*keys[:depth + 1]).agg(F.sum("_size").alias("_n"))
        earlier = Window.partitionBy(*keys[:depth]).orderBy(directions[depth]).rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = sizes.select(*keys[:depth + 1], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"_o{depth}"))
        before = before.join(offsets, keys[:depth + 1])
        starts = starts + F.col(f"_o{depth}")
    placed = rows.join(before.select(*keys, starts.alias("_start")), keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return placed.withColumn(name, (F.col("_start") + place).cast("int")).drop("_start", *keys)


def business_ranking(mart: DataFrame, m: float = 50.0) -> DataFrame:
    """Rank businesses by mean stars, drawn towards the overall mean as if by ``m`` more reviews.

    Ranked twice: over all reviews, and without those under investigation.
    """
    overall = F.lit(mart.agg(F.avg("stars")).first()[0]).cast("double")
    clean = ~F.col("requires_investigation")

    def rating(stars: str, reviews: str) -> Column:
        return F.round((F.col(stars) + F.lit(m) * overall) / (F.col(reviews) + F.lit(m)), 4)

    rated = mart.groupBy("business_id").agg(
        F.first("business_name", ignorenulls=True).alias("business_name"),
        F.first("city", ignorenulls=True).alias("city"),
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("_stars"),
        F.count_if(clean).alias("clean_reviews"),
        F.coalesce(F.sum(F.when(clean, F.col("stars"))), F.lit(0.0)).alias("_clean_stars"),
    ).withColumns({
        "weighted_rating": rating("_stars", "reviews"),
        "clean_rating": F.when(F.col("clean_reviews") == 0, F.round(overall, 4)).otherwise(
            rating("_clean_stars", "clean_reviews")),
        "_initials": F.substring("business_id", 1, 2),
    })
    for name, by, count in (("rank", "weighted_rating", "reviews"), ("clean_rank", "clean_rating", "clean_reviews")):
        rated = positions(rated, name, {by: F.desc, count: F.desc, "_initials": F.asc}, [F.col("business_id")])
    return rated.select("business_id", "business_name", "city", "reviews", "weighted_rating", "rank", "clean_reviews",
                        "clean_rating", "clean_rank", (F.col("rank") - F.col("clean_rank")).alias("rank_change"))


def queue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reviews that entered or left the investigation queue, or changed in it, between two risk tables."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "review_id", F.col("requires_investigation").alias(f"_{name}"),
            F.col("investigation_priority").alias(f"priority_{name}"), F.col("weighted_risk_score").alias(f"score_{name}"),
            F.array_join("signal_rules", ", ").alias(f"rules_{name}"))

    both = side(before, "before").join(side(after, "after"), "review_id", "full_outer")
    was, is_ = F.coalesce("_before", F.lit(False)), F.coalesce("_after", F.lit(False))
    columns = ("priority", "score", "rules")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = F.when(is_ & ~was, "ENTERED").when(was & ~is_, "LEFT").when(was & is_ & ~same, "CHANGED")
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        "review_id", "change", *[f"{c}_{side_}" for c in columns for side_ in ("before", "after")])


def candidate_risk(feature_rows: DataFrame, narrow: DataFrame, resolved: list[dict], ctx: RunContext) -> DataFrame:
    """Risk under rules whose posting window may have any length.

    ``narrow`` gives the posting times that a window other than the stored
    one is counted from.
    """
    window = next((r["parameters"]["window_minutes"] for r in resolved if r["rule_id"] == "R001"), None)
    if window not in (None, rules.ACCEPTED_WINDOW_MINUTES):
        counts = features.trailing_counts(narrow, {"user_reviews_30m": int(window * 60)})
        feature_rows = feature_rows.drop("user_reviews_30m").join(counts, "review_id", "left")
    return risk.risk_from_features(feature_rows, rules.outcome_structs(resolved), ctx.evaluation_run_id)


def rule_backtest(active: DataFrame, candidate: DataFrame, active_rules: list[dict],
                  candidate_rules: list[dict]) -> DataFrame:
    """Hits per rule under both rule sets, and those gained and lost; 'QUEUE' counts reviews to investigate."""
    def hits(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("review_id", F.col("signal_rules").alias(f"{name}_rules"),
                           F.col("requires_investigation").alias(f"{name}_queue"))

    both = hits(active, "active").join(hits(candidate, "candidate"), "review_id")
    versions = [(a["rule_id"], a["rule_version_id"], c["rule_version_id"])
                for a, c in zip(active_rules, candidate_rules, strict=True)]

    def row(rule: str, active_version: str | None, candidate_version: str | None) -> Column:
        was, is_ = ((F.col(f"{side}_queue") if rule == "QUEUE" else F.array_contains(f"{side}_rules", rule))
                    for side in ("active", "candidate"))
        return F.struct(
            F.lit(rule).alias("rule_id"), F.lit(active_version).cast("string").alias("active_version_id"),
            F.lit(candidate_version).cast("string").alias("candidate_version_id"),
            F.count_if(was).alias("active_hits"), F.count_if(is_).alias("candidate_hits"),
            F.count_if(is_ & ~was).alias("gained"), F.count_if(was & ~is_).alias("lost"))

    table = both.agg(F.array(*[row(*v) for v in versions], row("QUEUE", None, None)).alias("_rows"))
    return table.select(F.inline("_rows")).withColumn("delta", F.col("candidate_hits") - F.col("active_hits"))


def author_rings(feature_rows: DataFrame, min_length: int = 40) -> DataFrame:
    """Authors who posted each other's texts, directly or through further authors, with their ring.

    Each text links its authors to the smallest of them, not to each other,
    so a text that thousands posted gives thousands of links, not millions.
    Texts shorter than ``min_length`` link nobody.
    """
    posted = feature_rows.filter(
        F.col("normalized_text_hash").isNotNull() & (F.col("text_length") >= min_length) & F.col("user_id").isNotNull()
    ).select("user_id", "business_id", "normalized_text_hash")
    shared = posted.groupBy(F.col("normalized_text_hash").alias("_text")).agg(
        F.min("user_id").alias("_first"), F.max("user_id").alias("_last")).filter("_first != _last")
    posted = kept(posted.join(shared.drop("_last"), F.col("normalized_text_hash") == F.col("_text")).select(
        "user_id", "business_id", "_text", "_first"))
    rings = components(posted.select("user_id", "_first"), "user_id", "_first").select(
        F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
    per_author = posted.groupBy("user_id").agg(F.count(F.lit(1)).alias("author_reviews")).join(rings, "user_id")
    rows = posted.select("user_id", "business_id", "_text").distinct().join(rings, "user_id")
    per_ring = rows.groupBy("ring_id").agg(
        F.count_distinct("user_id").alias("ring_authors"), F.count_distinct("_text").alias("ring_texts"),
        F.count_distinct("business_id").alias("ring_businesses"))
    return per_author.join(per_ring, "ring_id").select(
        "user_id", "ring_id", "ring_authors", "ring_texts", "ring_businesses", "author_reviews")
