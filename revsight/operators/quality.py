"""Catalog-driven data quality.

Rules are rows of a catalog table.  All rules of one table are scored in a
single aggregate over that table (one scan, partial aggregation), and the
per-rule counts are unpivoted with ``inline``.  Gates return verdict rows;
raising on a blocked layer is left to the caller, after the evidence is
stored.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsight.functions.columns import blank, exact_mean, null_spreading_key, pct
from revsight.operators.rules import run_status

DIMENSIONS = ("completeness", "uniqueness", "validity", "consistency", "integrity", "timeliness")
RULE_TYPES = ("not_empty", "not_null", "unique", "condition", "referential", "lineage")
SEVERITIES = ("high", "medium", "low")
LAYER_PREFIX = {"DQ-BR": "bronze", "DQ-SL": "silver"}
# The stock catalog: 22 bronze and 22 silver rules.
EXPECTED_RULE_IDS = tuple(f"DQ-BR-{i:03d}" for i in range(1, 23)) + tuple(f"DQ-SL-{i:03d}" for i in range(1, 23))
PREDICATE_FREE_TYPES = ("not_empty", "unique")
RESULT_COLUMNS = (
    "execution_id", "executed_at", "rule_id", "layer", "table_name", "column_name", "dimension", "rule_type",
    "severity", "total_rows", "ok_rows", "bad_rows", "pct", "threshold_pct", "passed", "status",
)
REFERENTIAL = re.compile(r"^\s*(\w+)\s+IN\s*\(\s*SELECT\s+(\w+)\s+FROM\s+(\w+)\s*\)\s*$", re.IGNORECASE)


class QualityGateBlocked(RuntimeError):
    """A layer's quality verdict blocks the chain."""


def runnable_rules(catalog: DataFrame, layer: str) -> DataFrame:
    """The layer's rules, one row per rule id, minus ones that cannot be scored.

    Of several usable rows with one id, the greatest counts, columns compared
    in order with NULLs lowest.
    """
    rules = catalog.filter(F.col("layer") == layer)
    needs_predicate = ~F.col("rule_type").isin(*PREDICATE_FREE_TYPES)
    unusable = (needs_predicate & blank("predicate")) | F.col("threshold_pct").isNull() | \
        (F.col("threshold_pct") < 0) | (F.col("threshold_pct") > 100)
    usable = rules.filter(~F.coalesce(unusable, F.lit(False)))
    return usable.groupBy("rule_id").agg(F.max(F.struct(*catalog.columns)).alias("_rule")).select("_rule.*")


def _ok_expression(rule: dict, count_null_once: bool, ref_flag: str | None) -> Column:
    kind = rule["rule_type"]
    if kind == "not_empty":
        return F.count(F.lit(1))
    if kind == "unique":
        c = F.col(rule["column_name"])
        distinct = F.count_distinct(c)
        if count_null_once:
            return distinct + F.max(F.when(c.isNull(), 1).otherwise(0))
        return distinct
    if kind == "referential" and ref_flag is not None:
        return F.count_if(F.col(ref_flag))
    return F.count_if(F.coalesce(F.expr(rule["predicate"]), F.lit(False)))


def score_table(df: DataFrame, rules: list[dict], tables: dict[str, DataFrame],
                count_null_once: bool) -> DataFrame:
    """(rule_id, total_rows, ok_rows) for every rule of one table, from one aggregate."""
    flagged = df
    flags: dict[str, str] = {}
    row_keys = [r["column_name"] for r in rules if r["rule_type"] == "unique"]
    for i, rule in enumerate(rules):
        if rule["rule_type"] != "referential":
            continue
        m = REFERENTIAL.match(rule["predicate"] or "")
        if not m or m.group(3) not in tables:
            continue
        child, parent_col, parent = m.groups()
        flag = f"_ref_{i}"
        keys = tables[parent].select(F.col(parent_col).cast("string").alias(f"{flag}_key")).filter(
            F.col(f"{flag}_key").isNotNull()).distinct().withColumn(flag, F.lit(True))
        child_key = null_spreading_key(F.col(child).cast("string"), *(row_keys or [child]))
        flagged = flagged.join(keys, child_key == F.col(f"{flag}_key"), "left").withColumn(
            flag, F.coalesce(F.col(flag), F.lit(False)))
        flags[rule["rule_id"]] = flag
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, rule in enumerate(rules):
        aggs.append(_ok_expression(rule, count_null_once, flags.get(rule["rule_id"])).cast("bigint").alias(f"_ok_{i}"))
    one = flagged.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(r["rule_id"]).alias("rule_id"), F.col("_total").alias("total_rows"),
                 F.col(f"_ok_{i}").alias("ok_rows"))
        for i, r in enumerate(rules)
    ])))


def finish_results(scores: DataFrame, rules: DataFrame, execution_id: str, executed_at) -> DataFrame:
    """Add bad rows, rounded percentage, pass flag and status to per-rule counts."""
    meta = F.broadcast(rules.select("rule_id", "layer", "table_name", "column_name", "dimension", "rule_type",
                                    "severity", "threshold_pct"))
    out = scores.join(meta, "rule_id", "inner").withColumns({
        "bad_rows": F.col("total_rows") - F.col("ok_rows"),
        "pct": F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
            F.round(F.col("ok_rows") * 100.0 / F.col("total_rows"), 2)),
        "execution_id": F.lit(execution_id),
        "executed_at": F.lit(executed_at).cast("timestamp"),
    })
    out = out.withColumn("passed", F.col("pct") >= F.col("threshold_pct"))
    out = out.withColumn("status", F.when(~F.col("passed"), "FAIL").when(F.col("bad_rows") > 0, "WARNING")
                         .otherwise("PASS"))
    return out.select(*RESULT_COLUMNS)


def run_quality(tables: dict[str, DataFrame], catalog: DataFrame, layer: str, execution_id: str,
                executed_at) -> DataFrame:
    """Score every runnable rule of ``layer`` against the named tables.

    Bronze uniqueness counts distinct non-NULL values; silver counts NULL
    once as a value.  The rule list is a small catalog and is read on the
    driver to build the aggregate expressions.
    """
    rules_df = runnable_rules(catalog, layer)
    rules = [r.asDict() for r in rules_df.orderBy("rule_id").collect()]
    per_table = []
    for name in sorted({r["table_name"] for r in rules}):
        if name not in tables:
            raise KeyError(f"quality rules name table {name}, which was not supplied")
        group = [r for r in rules if r["table_name"] == name]
        per_table.append(score_table(tables[name], group, tables, count_null_once=(layer == "silver")))
    scores = reduce(DataFrame.unionByName, per_table)
    return finish_results(scores, rules_df, execution_id, executed_at)


def audit_quality_rules(catalog: DataFrame, expected_ids: tuple[str, ...] = EXPECTED_RULE_IDS) -> DataFrame:
    """One row per (rule_id, violation) found in the quality-rule catalog."""
    spark = catalog.sparkSession
    expected = spark.createDataFrame([(i,) for i in expected_ids], "rule_id string")
    prefix = F.substring("rule_id", 1, 5)
    layer_ok = F.coalesce(
        F.when(prefix == "DQ-BR", F.col("layer") == "bronze").when(prefix == "DQ-SL", F.col("layer") == "silver"),
        F.lit(True))
    checks = {
        "WRONG_LAYER": ~layer_ok,
        "UNKNOWN_DIMENSION": ~F.coalesce(F.col("dimension").isin(*DIMENSIONS), F.lit(False)),
        "UNKNOWN_RULE_TYPE": ~F.coalesce(F.col("rule_type").isin(*RULE_TYPES), F.lit(False)),
        "UNKNOWN_SEVERITY": ~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False)),
        "THRESHOLD_INVALID": F.col("threshold_pct").isNull() | (F.col("threshold_pct") < 0)
        | (F.col("threshold_pct") > 100),
        "BLANK_PREDICATE": ~F.coalesce(F.col("rule_type").isin(*PREDICATE_FREE_TYPES), F.lit(False))
        & blank("predicate"),
        "UNIQUE_WITHOUT_COLUMN": (F.col("rule_type") == "unique") & blank("column_name"),
    }
    row_level = catalog.select("rule_id", F.explode(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()
    ])).alias("violation")).filter(F.col("violation").isNotNull())
    repeated = catalog.groupBy("rule_id").count().filter("count > 1").select(
        "rule_id", F.lit("REPEATED_ID").alias("violation"))
    ids = catalog.select("rule_id").distinct()
    missing = expected.join(ids, "rule_id", "left_anti").select("rule_id", F.lit("MISSING_ID").alias("violation"))
    extra = ids.join(expected, "rule_id", "left_anti").select("rule_id", F.lit("EXTRA_ID").alias("violation"))
    return row_level.unionByName(repeated).unionByName(missing).unionByName(extra).distinct()


def rule_counts(catalog: DataFrame) -> DataFrame:
    """Rules per dimension and per table, as (grouping, value, rules) rows."""
    rules = catalog.select("rule_id", "dimension", "table_name").distinct()
    by_dim = rules.groupBy(F.lit("dimension").alias("grouping"), F.col("dimension").alias("value")).count()
    by_table = rules.groupBy(F.lit("table").alias("grouping"), F.col("table_name").alias("value")).count()
    return by_dim.unionByName(by_table).withColumnRenamed("count", "rules")


def latest_executions(history: DataFrame) -> DataFrame:
    """Per layer, the execution id with the greatest execution time."""
    return history.groupBy("layer").agg(
        F.max_by("execution_id", F.struct("executed_at", "execution_id")).alias("execution_id"),
        F.max("executed_at").alias("executed_at"),
    )


def result_status() -> Column:
    return F.when(~F.col("passed"), "FAIL").when(F.col("bad_rows") > 0, "WARNING").otherwise("PASS")


def quality_scorecard(history: DataFrame) -> DataFrame:
    """Latest execution of each layer scored by dimension, per layer and overall."""
    latest = latest_executions(history).select("layer", "execution_id")
    rows = history.join(latest, ["layer", "execution_id"], "inner").withColumn("_status", result_status())
    aggs = [
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("_status") == "PASS").alias("passed_rules"),
        F.count_if(F.col("_status") == "WARNING").alias("warning_rules"),
        F.count_if(F.col("_status") == "FAIL").alias("failed_rules"),
        exact_mean("pct", 2).alias("mean_pct"),
    ]
    by_dim = rows.groupBy("layer", "dimension").agg(F.first("execution_id").alias("execution_id"), *aggs)
    by_layer = rows.groupBy("layer").agg(F.first("execution_id").alias("execution_id"), *aggs).withColumn(
        "dimension", F.lit("ALL"))
    overall = rows.agg(*aggs).withColumns({"layer": F.lit("ALL"), "dimension": F.lit("ALL"),
                                           "execution_id": F.lit(None).cast("string")})
    cols = ["layer", "dimension", "execution_id", "rules", "passed_rules", "warning_rules", "failed_rules", "mean_pct"]
    return by_dim.select(*cols).unionByName(by_layer.select(*cols)).unionByName(overall.select(*cols))


def quality_gate(history: DataFrame, catalog: DataFrame, layers: tuple[str, ...] = ("bronze", "silver")) -> DataFrame:
    """Per layer: does its latest execution let the chain continue?"""
    spark = history.sparkSession
    audit = audit_quality_rules(catalog).filter(F.col("violation") != "REPEATED_ID").select("rule_id").distinct()
    expected = catalog.select("layer", "rule_id").distinct().join(audit, "rule_id", "left_anti")
    latest = latest_executions(history)
    layer_df = spark.createDataFrame([(l,) for l in layers], "layer string")
    chosen = layer_df.join(latest, "layer", "left")
    rows = history.join(latest.select("layer", "execution_id"), ["layer", "execution_id"], "inner")
    per_rule = rows.groupBy("layer", "rule_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("severity") == "high") & ~F.col("passed")).alias("high_failed"),
    )
    stats = per_rule.groupBy("layer").agg(
        F.count_if(F.col("n") > 1).alias("repeated_rules"),
        F.sum("high_failed").cast("bigint").alias("failed_high_rules"),
    )
    missing = expected.join(latest.select("layer"), "layer", "inner").join(
        per_rule.select("layer", "rule_id"), ["layer", "rule_id"], "left_anti"
    ).groupBy("layer").agg(F.count(F.lit(1)).alias("missing_rules"))
    out = chosen.join(stats, "layer", "left").join(missing, "layer", "left")
    no_exec = F.col("execution_id").isNull()
    mr = F.coalesce(F.col("missing_rules"), F.lit(0)).cast("bigint")
    rr = F.coalesce(F.col("repeated_rules"), F.lit(0)).cast("bigint")
    fh = F.coalesce(F.col("failed_high_rules"), F.lit(0)).cast("bigint")
    reason = F.when(no_exec, "NO_EXECUTION").when(mr > 0, "MISSING_RULE").when(rr > 0, "REPEATED_RULE") \
        .when(fh > 0, "HIGH_RULE_FAILED")
    return out.select(
        "layer", "execution_id", "executed_at",
        F.when(no_exec, F.lit(None)).otherwise(mr).cast("bigint").alias("missing_rules"),
        F.when(no_exec, F.lit(None)).otherwise(rr).cast("bigint").alias("repeated_rules"),
        F.when(no_exec, F.lit(None)).otherwise(fh).cast("bigint").alias("failed_high_rules"),
        reason.isNotNull().alias("blocked"), reason.alias("reason"),
    )


def quality_trend(history: DataFrame) -> DataFrame:
    """Each rule's failure rate in every stored execution, beside the execution before.

    A rule is flagged while its latest execution failed more rows than the one
    before.  An empty table counts as failing all rows, as it scores 0.
    """
    failure = F.when(F.col("total_rows") == 0, 100.0).otherwise(F.col("bad_rows") * 100.0 / F.col("total_rows"))
    in_order = Window.partitionBy("rule_id").orderBy("executed_at", "execution_id")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return history.select(
        "rule_id", "execution_id", "layer", "table_name", "severity", "executed_at", "total_rows", "bad_rows", "pct",
        "threshold_pct", "passed", failure.alias("failure_pct"),
    ).withColumn("previous_failure_pct", F.lag("failure_pct").over(in_order)) \
        .withColumn("failure_rose", F.col("failure_pct") > F.col("previous_failure_pct")) \
        .withColumn("rule_flagged", F.coalesce(F.last("failure_rose").over(whole), F.lit(False)))


def results_gate(results: DataFrame) -> DataFrame:
    """Verdict for one freshly scored execution: blocked if a high-severity rule failed."""
    return results.groupBy("layer", "execution_id").agg(
        F.count_if((F.col("severity") == "high") & ~F.col("passed")).alias("failed_high_rules")
    ).withColumn("blocked", F.col("failed_high_rules") > 0)


def raise_if_blocked(verdict: DataFrame) -> None:
    """Raise after the verdict rows have been stored by the caller."""
    blocked = verdict.filter("blocked").collect()
    if blocked:
        raise QualityGateBlocked(f"quality gate blocked: {[r.asDict() for r in blocked]}")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: nulls, completeness, type, key guess and severity."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        one = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
        parts.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
                     F.col(f"_n{i}").alias("null_count"))
            for i, f in enumerate(fields)
        ]))))
    allp = reduce(DataFrame.unionByName, parts)
    share = F.try_divide(F.col("null_count") * 100.0, F.col("rows"))
    return allp.select(
        "table_name", "column_name", "data_type", "rows", "null_count",
        F.coalesce(F.round(share, 2), F.lit(0.0)).alias("null_pct"),
        F.coalesce(F.round(F.lit(100.0) - share, 2), F.lit(100.0)).alias("complete_pct"),
        F.col("column_name").endswith("_id").alias("key_guess"),
        F.when(share >= 50, "critical").when(share >= 10, "high").when(F.col("null_count") > 0, "medium")
        .otherwise("none").alias("severity"),
    )


def profile_summary(profile: DataFrame, worst: int = 15) -> tuple[DataFrame, DataFrame]:
    """Mean completeness per table, and the least complete columns."""
    per_table = profile.groupBy("table_name").agg(F.round(F.avg("complete_pct"), 2).alias("mean_complete_pct"))
    least = profile.orderBy(F.col("complete_pct").asc(), "table_name", "column_name").limit(worst)
    return per_table, least


def _fingerprint(df: DataFrame) -> Column:
    """128 bits that stand for a whole row.  Hashes pass over NULLs, so these count as values of their own."""
    parts = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            value = F.to_json(value, {"ignoreNullFields": "false"})
        parts += [value, value.isNull()]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def profile_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: whole-row duplicates and duplicates over the key-like columns.

    Rows are told apart by two 64-bit hashes, so no long text is shuffled.
    """
    parts = []
    for name, df in tables.items():
        keys = [c for c in df.columns if c.endswith("_id")]
        key_struct = F.struct(*[F.col(c) for c in keys]) if keys else F.lit(0)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(_fingerprint(df)).alias("distinct_rows"),
            F.count_distinct(key_struct).alias("_key_distinct"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("row_duplicates"),
                 F.lit(",".join(keys)).alias("key_columns"),
                 (F.col("rows") - F.col("_key_distinct")).alias("key_duplicates")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumns({
        "row_dup_pct": F.coalesce(pct("row_duplicates", "rows", 2), F.lit(0.0)),
        "key_dup_pct": F.coalesce(pct("key_duplicates", "rows", 2), F.lit(0.0)),
    })


def quality_as_of(runs: DataFrame, history: DataFrame, layers: tuple[str, ...] = ("bronze", "silver")) -> DataFrame:
    """Link each run to the last execution of each layer at or before its start.

    An as-of join written as one timeline per layer: executions and run
    starts are unioned, ordered by time (an execution before a run start at
    the same instant), and each run start takes the last execution seen so
    far.  That emits one row per run and execution, never run x execution
    pairs.  A run with no execution before it falls back to the layer's
    latest execution, unlinked.
    """
    starts = runs.groupBy("evaluation_run_id").agg(F.min("started_at").alias("started_at"))
    grid = starts.withColumn("layer", F.explode(F.array(*[F.lit(l) for l in layers])))
    execs = history.groupBy("layer", "execution_id").agg(F.min("executed_at").alias("executed_at"))
    timed = execs.filter(F.col("executed_at").isNotNull())
    timeline = timed.select(
        "layer", F.col("executed_at").alias("_t"), F.lit(0).alias("_kind"), F.col("execution_id").alias("_e"),
        F.struct(F.col("executed_at").alias("at"), F.col("execution_id").alias("id")).alias("_exec"),
        F.lit(None).cast("string").alias("evaluation_run_id"),
    ).unionByName(grid.select(
        "layer", F.col("started_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_e"),
        F.lit(None).cast("struct<at:timestamp,id:string>").alias("_exec"), "evaluation_run_id",
    ))
    so_far = Window.partitionBy("layer").orderBy(F.col("_t").asc_nulls_first(), "_kind", F.col("_e").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = timeline.withColumn("_linked", F.last("_exec", ignorenulls=True).over(so_far)).filter(
        (F.col("_kind") == 1) & F.col("_t").isNotNull()).select("evaluation_run_id", "layer", "_linked")
    latest = execs.groupBy("layer").agg(F.max_by("execution_id", F.struct("executed_at", "execution_id")).alias(
        "_latest_id"), F.max("executed_at").alias("_latest_at"))
    out = grid.join(before, ["evaluation_run_id", "layer"], "left").join(latest, "layer", "left")
    has_any = F.col("_latest_id").isNotNull() | F.col("_latest_at").isNotNull()
    linked = F.col("_linked").isNotNull()
    return out.select(
        "evaluation_run_id", "layer", "started_at",
        F.when(linked, F.col("_linked.id")).otherwise(F.col("_latest_id")).alias("execution_id"),
        F.when(linked, F.col("_linked.at")).otherwise(F.col("_latest_at")).alias("executed_at"),
        F.when(has_any, linked).alias("linked"),
    )


def certify_run(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Certify each run from its final status and the quality executions linked to it."""
    status = run_status(runs).select("evaluation_run_id", F.col("final_status").alias("run_status"))
    links = quality_as_of(runs, history)
    linked = links.filter(F.col("linked"))
    facts = history.groupBy("execution_id").agg(
        F.count_if(~F.col("passed")).alias("_failed"),
        F.count_if(~F.col("passed") & (F.col("severity") == "high")).alias("_high_failed"),
    )
    per = linked.join(facts, "execution_id", "left").groupBy("evaluation_run_id").agg(
        F.max(F.when(F.col("layer") == "bronze", F.col("execution_id"))).alias("bronze_execution_id"),
        F.max(F.when(F.col("layer") == "silver", F.col("execution_id"))).alias("silver_execution_id"),
        F.sum(F.coalesce(F.col("_failed"), F.lit(0))).cast("bigint").alias("failed_rules"),
        F.max(F.when(F.col("layer") == "silver", F.col("_high_failed"))).alias("_silver_high_failed"),
        F.count_distinct("layer").alias("_linked_layers"),
    )
    out = status.join(per, "evaluation_run_id", "left")
    cert = (
        F.when((F.col("run_status") != "SUCCESS") | (F.coalesce(F.col("_silver_high_failed"), F.lit(0)) > 0),
               "NOT_CERTIFIED")
        .when(F.coalesce(F.col("_linked_layers"), F.lit(0)) < 2, "NOT_VERIFIABLE")
        .when(F.coalesce(F.col("failed_rules"), F.lit(0)) > 0, "CERTIFIED_WITH_REMARKS")
        .otherwise("CERTIFIED")
    )
    return out.select("evaluation_run_id", "run_status", "bronze_execution_id", "silver_execution_id",
                      F.coalesce(F.col("failed_rules"), F.lit(0)).cast("bigint").alias("failed_rules"),
                      cert.alias("certification"))


def check_grain(evaluations: DataFrame, reviews: DataFrame, features: DataFrame, active_versions: int,
                required: dict[str, str]) -> DataFrame:
    """Checks that evaluations form the full review x active-version grid."""
    spark = evaluations.sparkSession
    present = sum(1 for f in evaluations.schema.fields
                  if f.name in required and f.dataType.simpleString() == required[f.name])
    valid = reviews.count()
    ev = evaluations.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("review_id", "rule_version_id").alias("distinct_keys"),
    ).first()
    per_review = evaluations.groupBy("review_id", "rule_version_id").count().groupBy("review_id").agg(
        F.count(F.lit(1)).alias("versions"), F.max("count").alias("most"))
    complete = per_review.filter((F.col("versions") == active_versions) & (F.col("most") == 1)).count()
    feature_rows = features.count()
    rows = [
        ("required_columns", present, len(required)),
        ("rows", ev["rows"], valid * active_versions),
        ("distinct_keys", ev["distinct_keys"], valid * active_versions),
        ("complete_reviews", complete, valid),
        ("feature_rows", feature_rows, valid),
    ]
    return spark.createDataFrame([(n, int(a), int(e), int(a) == int(e)) for n, a, e in rows],
                                 "check_name string, actual bigint, expected bigint, passed boolean")
