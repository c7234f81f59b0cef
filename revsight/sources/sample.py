"""A consistent one-city sample of the feeds.

Businesses are chosen by city; every other feed is cut to match with
``left_semi`` joins, so the sample is self-consistent.  Caps keep the rows
with the smallest MD5 of their id: a repeatable order that does not depend
on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, key: str, n: int, sorted_rows: int = 10_000) -> DataFrame:
    """The ``n`` rows whose ``key`` has the smallest MD5 (NULL keys last).

    Counts per leading digits show which rows are in for certain; only those
    that share the digits on the boundary are looked at again, by more digits,
    until few enough are left to sort.
    """
    digest = F.coalesce(F.md5(F.col(key)), F.lit("g"))  # after all hexadecimal digits
    rows = rows.withColumn("_digest", digest)
    boundary, left = "", n
    while len(boundary) < 32:
        digits = F.substring("_digest", 1, len(boundary) + 3)
        counts = rows.where(F.startswith("_digest", F.lit(boundary))).groupBy(digits.alias("digits")).count()
        for row in sorted(counts.collect()):  # at most 4,097 rows
            if row["count"] >= left:
                break
            left -= row["count"]
        else:
            return rows.drop("_digest")
        boundary = row["digits"]
        if row["count"] <= sorted_rows or boundary == "g":
            break
    on_boundary = rows.where(F.startswith("_digest", F.lit(boundary)))
    chosen = on_boundary.orderBy("_digest", F.col(key).asc_nulls_last()).limit(left)
    return rows.where(F.col("_digest") < boundary).unionByName(chosen).drop("_digest")


def sample_related(businesses: DataFrame, reviews: DataFrame, members: DataFrame, tips: DataFrame,
                   checkins: DataFrame, city: str = "Quillmere", review_cap: int = 400_000,
                   author_cap: int = 150_000) -> dict[str, DataFrame]:
    """The city's businesses, their tips and check-ins, capped reviews and capped authors."""
    b = businesses.filter(F.lower(F.trim(F.col("city"))) == city.strip().lower())
    keys = b.select("business_id").filter(F.col("business_id").isNotNull()).distinct()
    r = reviews.join(keys, "business_id", "left_semi")
    r = smallest_hashes(r, "review_id", review_cap)
    authors = smallest_hashes(r.select("user_id").filter(F.col("user_id").isNotNull()).distinct(), "user_id", author_cap)
    m = members.join(authors, "user_id", "left_semi")
    return {
        "business": b,
        "review": r.select(*reviews.columns),
        "member": m,
        "tip": tips.join(keys, "business_id", "left_semi"),
        "checkin": checkins.join(keys, "business_id", "left_semi"),
    }
