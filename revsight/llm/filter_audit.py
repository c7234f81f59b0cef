"""Show how text filters interact: what each one removes at each place in the order.

Every filter is judged on all documents once, and each document keeps the set
of filters that it fails.  Documents are then counted by that set, and the
result of any order of filters follows from these few counts.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.mixing import word_count
from revsight.llm.tables import stored

WHITE_SPACE = "\t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = "E"  # the filter for texts that a smaller id has too
ROWS_PER_SLICE = 4096


def text_filters(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails the filters that look at it alone.

    A: too short.  B: too few distinct words.  C: too many capital letters.
    D: holds a symbol of markup or code.
    """
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": word_count(text) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * word_count(text),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What every filter removes in every order, for each part of the documents.

    One row per ``part`` (null counts as empty), ``filter_order`` and ``step``:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail its filter but were gone), ``unique_fails`` (they fail no other),
    ``good_lost`` and ``toxic_lost`` (removed here and so labelled), and
    ``shapley``, what its filter removes over all orders together.

    Null texts count as empty.  A text is a copy if an equal one has a smaller
    id; rows that share an id and a text are no copies of each other, and rows
    without an id are copies of none and make none.  Documents without a label are neither good
    nor toxic; of several labels any counts.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    failed = text_filters(text)
    bits = {name: 1 << i for i, name in enumerate([*failed, COPY])}
    whole = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text")
    )
    rows = stored(
        docs.select(
            F.col(key).alias("id"),
            F.coalesce(F.col(part), F.lit("")).alias("part"),
            F.xxhash64(text).alias("hash"),
            sum(F.when(fails, bits[name]).otherwise(0) for name, fails in failed.items()).alias("fails"),
        )
    )
    copies = _copies(whole, rows).select("id", "part", "hash", F.lit(bits[COPY]).alias("fails"), F.lit(0).alias("rows"))
    judged = (
        rows.withColumn("rows", F.lit(1))
        .unionByName(copies)
        .groupBy("id", "part", "hash")
        .agg(F.bit_or("fails").alias("fails"), F.sum("rows").alias("rows"))
    )
    labels = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    sets = judged.join(labels, "id", "left").groupBy("part", "fails").agg(
        F.sum("rows").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"),
    )
    return _in_every_order(stored(sets), bits)


def _copies(whole: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose exact text a smaller id has too.

    Only texts whose hash occurs more than once are looked at.  Each distinct
    one is represented by its smallest id, and the rows of a text with many
    copies are spread over slices.
    """
    repeated = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(repeated.select("hash", F.ceil(F.col("n") / ROWS_PER_SLICE).cast("int").alias("slices")))
    suspects = whole.join(repeated, "hash").withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))
    first = suspects.groupBy("hash", F.col("text").alias("first_text")).agg(
        F.min("id").alias("first_id"), F.first("slices").alias("slices")
    )
    first = first.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    same = [suspects[c] == first[c] for c in ("hash", "slice")]
    return suspects.join(first, [*same, F.col("text") == F.col("first_text"), F.col("first_id") < F.col("id")], "left_semi")


def _in_every_order(sets: DataFrame, bits: dict[str, int]) -> DataFrame:
    """Count each part's sets of failed filters at every step of every order."""
    steps = []
    for order in permutations(sorted(bits)):
        for at, name in enumerate(order):
            before = sum(bits[n] for n in order[:at])
            steps.append({"filter_order": "".join(order), "step": at + 1, "bit": bits[name], "before": before})
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>")

    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    fails = F.col("fails").bitwiseAND(F.col("bit")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    counted = (
        sets.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step", "bit")
        .agg(
            total("docs", ~gone & ~fails).alias("kept"),
            total("docs", ~gone & fails).alias("removed"),
            total("docs", gone & fails).alias("redundant"),
            total("docs", F.col("fails") == F.col("bit")).alias("unique_fails"),
            total("good", ~gone & fails).alias("good_lost"),
            total("toxic", ~gone & fails).alias("toxic_lost"),
        )
    )
    shapley = counted.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return counted.join(shapley, ["part", "bit"]).drop("bit")
