"""End-to-end acceptance of one run: checks as rows plus a per-stage scorecard.

Each table contributes one aggregate (its row count, distinct keys, and so
on) as ``(metric, value)`` rows.  The metrics are unioned and pivoted into a
single row, and every check compares two of them (or a metric with a
constant).  The row is expanded into one row per check, and the per-stage
scorecard and the run verdict are small aggregates over those rows.  Every
table is scanned once; nothing is collected to the driver.

Only CRITICAL failures block a run; WARNING failures are reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRITICAL, WARNING = "CRITICAL", "WARNING"


@dataclass(frozen=True)
class Check:
    """``actual`` names a metric; ``expected`` names a metric or is a constant.

    ``op`` is ``eq`` (equal) or ``ge`` (at least).
    """

    stage: str
    name: str
    actual: str
    expected: str | int
    severity: str = CRITICAL
    op: str = "eq"


def rows() -> Column:
    return F.count(F.lit(1))


def measured(df: DataFrame, **values: Column) -> DataFrame:
    """One ``(metric, value)`` row per named aggregate over ``df``, all from one scan."""
    row = df.agg(*[value.cast("bigint").alias(name) for name, value in values.items()])
    return row.select(F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in values])))


def constant(name: str, value: int, spark) -> DataFrame:
    return spark.createDataFrame([(name, int(value))], "metric string, value bigint")


def evaluate_checks(metrics: list[DataFrame], checks: list[Check]) -> DataFrame:
    """Rows ``stage, check_name, actual, expected, severity, passed`` with the
    stage scorecard (``stage_checks, stage_passed, stage_critical_failed,
    stage_status``) and the run verdict ``run_blocked`` on each row."""
    names = sorted({c.actual for c in checks} | {c.expected for c in checks if isinstance(c.expected, str)})
    long = reduce(DataFrame.unionByName, metrics)
    wide = long.groupBy().pivot("metric", names).agg(F.first("value"))

    def expected(c: Check) -> Column:
        return F.col(c.expected) if isinstance(c.expected, str) else F.lit(c.expected).cast("bigint")

    def passed(c: Check) -> Column:
        test = F.col(c.actual) >= expected(c) if c.op == "ge" else F.col(c.actual) == expected(c)
        return F.coalesce(test, F.lit(False))

    rows = wide.select(F.lit(1).alias("_run"), F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("_order"), F.lit(c.stage).alias("stage"), F.lit(c.name).alias("check_name"),
            F.col(c.actual).alias("actual"), expected(c).alias("expected"),
            F.lit(c.severity).alias("severity"), passed(c).alias("passed"),
        )
        for i, c in enumerate(checks)
    ])))
    blocking = ~F.col("passed") & (F.col("severity") == CRITICAL)
    stages = rows.groupBy("_run", "stage").agg(
        F.count(F.lit(1)).alias("stage_checks"),
        F.count_if("passed").alias("stage_passed"),
        F.count_if(blocking).alias("stage_critical_failed"),
    ).withColumn(
        "stage_status",
        F.when(F.col("stage_critical_failed") > 0, "BLOCKED")
        .when(F.col("stage_passed") < F.col("stage_checks"), "PASSED_WITH_WARNINGS")
        .otherwise("PASSED"),
    )
    verdict = stages.groupBy("_run").agg((F.sum("stage_critical_failed") > 0).alias("run_blocked"))
    return (rows.join(stages, ["_run", "stage"]).join(verdict, "_run")
            .orderBy("_order").drop("_run", "_order"))
