"""Find texts that are identical, by merging sorted runs of digests in a tree.

Rows are dealt into small runs by their id.  Each run is sorted and merged
with its neighbours, ``fan_in`` at a time, and at every level one entry per
text stays, with the id to keep and the number of copies.  The answers then
travel back down the same tree.  A text with any number of copies therefore
never meets more than ``fan_in`` entries, or one run's rows, in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.tables import stored

TEXT_KEY = ["digest", "n_bytes"]  # a digest counts as equal only if the lengths agree too


def exact_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str | Column = "text",
    keep_largest: bool = True,
    rows_per_run: int = 4096,
    fan_in: int = 16,
) -> DataFrame:
    """One row per row of ``docs``: which id of its equal texts stays.

    ``text`` names or computes the text to compare, unchanged; null counts as
    empty.  Of equal texts the largest id stays, or the smallest if
    ``keep_largest`` is false.  Rows that repeat an id count as copies and
    share the id's fate; a null id stays only if its text has no other.
    Returns doc_id, keep_id, group_size, kept and text_sha256.  An empty
    table gives no rows; other columns are not read.
    """
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.octet_length(content).alias("n_bytes"),
    )
    rows = stored(rows)
    runs = max(1, -(-rows.count() // rows_per_run))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))

    best = F.max if keep_largest else F.min
    levels = [_merged(rows, best("doc_id"), F.count(F.lit(1)))]
    while runs > 1:
        runs = -(-runs // fan_in)
        upper = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in))
        levels.append(_merged(upper, best("keep_id"), F.sum("group_size")))

    answer = levels.pop()
    for level in reversed(levels):
        answer = _answered(level.select("run", *TEXT_KEY), answer, fan_in)
    return _answered(rows, answer, 1).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _merged(entries: DataFrame, keep_id: Column, group_size: Column) -> DataFrame:
    """Merge the sorted entries of each run: one entry per text."""
    merged = entries.groupBy("run", *TEXT_KEY).agg(keep_id.alias("keep_id"), group_size.alias("group_size"))
    return stored(merged.sortWithinPartitions("run", *TEXT_KEY))


def _answered(entries: DataFrame, answer: DataFrame, fan_in: int) -> DataFrame:
    """Give each entry the answer found in the run that took its own run in."""
    answer = answer.withColumnRenamed("run", "into")
    return (
        entries.withColumn("into", F.floor(F.col("run") / fan_in))
        .join(answer, ["into", *TEXT_KEY])
        .drop("into")
    )
