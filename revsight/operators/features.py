"""Behavioural features of each valid review.

Every per-author, per-text and per-business statistic is computed on a
narrow frame (ids, times, hashes) and joined back, so long review texts
never travel through those shuffles.  Hot authors and businesses are handled
without whole-key windows:

* whole-data counts are aggregates (map-side combined) joined back;
* trailing-window velocities run in (author, day) partitions: each review is
  also copied into the next day's partition as context, so a window of up to
  one day never needs rows from further back, and one author's history is
  split across many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.context import RunContext
from revsight.functions.columns import null_spreading_key, ratio

VELOCITY_WINDOWS = {"user_reviews_30m": 1800, "user_reviews_1h": 3600, "user_reviews_24h": 86400}
BASE_COLUMNS = ("review_id", "user_id", "business_id", "stars", "review_text", "review_ts",
                "useful", "funny", "cool")
WRITTEN_COLUMNS = ("review_text", "useful", "funny", "cool")  # no other feature is computed from these
FEATURE_COLUMNS = (
    "review_id", "user_id", "business_id", "stars", "review_text", "review_ts", "useful", "funny", "cool",
    "member_since", "business_stars", "rating_deviation", "review_date", "review_hour",
    "review_day_of_week", "account_age_days", "text_length", "normalized_text_hash",
    "user_reviews_30m", "user_reviews_1h", "user_reviews_24h", "user_review_count",
    "user_business_review_count", "user_business_concentration", "text_repeat_count",
    "business_reviews_day", "business_avg_daily_reviews", "business_std_daily_reviews",
    "business_spike_ratio", "business_day_zscore", "feature_execution_id",
)


def calendar_features(df: DataFrame) -> DataFrame:
    """Epoch seconds, UTC date, hour and weekday (Sunday = 1) of ``review_ts``."""
    ts = F.col("review_ts")
    return df.withColumns({
        "review_epoch": F.unix_seconds(ts),
        "review_date": F.to_date(ts),
        "review_hour": F.hour(ts),
        "review_day_of_week": F.dayofweek(ts),
    })


def narrow_reviews(flags: DataFrame) -> DataFrame:
    """The id, time and text-hash columns of the valid reviews, which every feature is computed from."""
    valid = flags.filter(F.col("reject_reason").isNull())
    return calendar_features(valid).select(
        "review_id", "user_id", "business_id", "stars", "review_ts", "review_epoch", "review_date",
        "review_hour", "review_day_of_week", "text_length", F.lower(F.hex("normalized_text_hash")).alias("normalized_text_hash"),
        "_row_id",
    )


def trailing_counts(narrow: DataFrame, windows: dict[str, int] = VELOCITY_WINDOWS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per review with an author: the author's reviews with epoch in [t - w, t].

    Both ends count, as do the row itself and same-second peers.  Windows
    longer than one bucket are not supported by the bucketing, so the bucket
    is the longest window.  ``carry`` names further columns to keep.
    """
    span = max(1, *windows.values())
    rows = narrow.filter(F.col("user_id").isNotNull()).select(
        "review_id", "user_id", "review_epoch",
        F.floor(F.col("review_epoch") / F.lit(span)).alias("_bucket"), *[F.col(c).alias(f"_{c}") for c in carry],
    )
    # Offset 0: the review itself; offset 1: context for the next bucket.
    copies = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_offset")).withColumn(
        "_bucket", F.col("_bucket") + F.col("_offset")
    )
    own = ["review_id", *[f"_{c}" for c in carry]]
    copies = copies.withColumns({c: F.when(F.col("_offset") == 0, F.col(c)) for c in own})
    base = Window.partitionBy("user_id", "_bucket").orderBy("review_epoch")

    def up_to(seconds: int) -> Column:
        """Reviews so far.  The frame only grows, so Spark adds each row once; a sliding one is recounted per row."""
        return F.count(F.lit(1)).over(base.rangeBetween(Window.unboundedPreceding, seconds))

    counted = copies.select(
        "review_id", "_offset", *[F.col(f"_{c}").alias(c) for c in carry], *[(up_to(0) - up_to(-w - 1)).alias(name) for name, w in windows.items()]
    )
    return counted.filter(F.col("_offset") == 0).drop("_offset")


def user_velocity(narrow: DataFrame) -> DataFrame:
    """Trailing counts plus whole-data author and author-business counts and their ratio.

    NULL authors get NULL in all six columns.
    """
    authored = narrow.filter(F.col("user_id").isNotNull())
    pair_counts = authored.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("user_business_review_count")
    )
    user_counts = pair_counts.groupBy("user_id").agg(
        F.sum("user_business_review_count").alias("user_review_count")
    )
    out = (
        trailing_counts(narrow, carry=("user_id", "business_id", "review_epoch"))
        .join(user_counts, "user_id", "left")
        .join(pair_counts, ["user_id", "business_id"], "left")
        .unionByName(narrow.filter(F.col("user_id").isNull()).select("review_id", "user_id", "business_id", "review_epoch"),
                     allowMissingColumns=True)
    )
    return out.select(
        "review_id", "user_id", "business_id", F.col("review_epoch").cast("bigint"),
        *VELOCITY_WINDOWS,
        F.col("user_review_count").cast("bigint"),
        "user_business_review_count",
        ratio("user_business_review_count", "user_review_count").alias("user_business_concentration"),
    )


def text_repetition(narrow: DataFrame) -> DataFrame:
    """Per normalised-text hash: valid reviews with it, distinct authors, text length."""
    return (
        narrow.filter(F.col("normalized_text_hash").isNotNull())
        .groupBy("normalized_text_hash")
        .agg(
            F.count(F.lit(1)).alias("text_repeat_count"),
            F.count_distinct("user_id").alias("distinct_authors"),
            F.first("text_length").alias("text_length"),
        )
    )


def business_spikes(narrow: DataFrame) -> DataFrame:
    """Per business-day: count, and the business's mean and spread over its active days."""
    daily = narrow.groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("business_reviews_day")
    )
    stats = daily.groupBy("business_id").agg(
        F.avg("business_reviews_day").alias("business_avg_daily_reviews"),
        F.stddev_pop("business_reviews_day").alias("business_std_daily_reviews"),
    )
    out = daily.join(stats, "business_id", "inner")
    return out.select(
        "business_id", "review_date", "business_reviews_day", "business_avg_daily_reviews",
        "business_std_daily_reviews",
        ratio("business_reviews_day", "business_avg_daily_reviews").alias("business_spike_ratio"),
        F.when(F.col("business_std_daily_reviews") != 0,
               (F.col("business_reviews_day") - F.col("business_avg_daily_reviews"))
               / F.col("business_std_daily_reviews")).alias("business_day_zscore"),
    )


def looked_up(rows: DataFrame, keys: list[str], table: DataFrame) -> DataFrame:
    """``review_id`` and the columns that ``table`` has for a review's ``keys``; reviews without a match are left out."""
    return rows.select("review_id", *keys).dropna(subset=keys).join(table, keys).drop(*keys)


def build_features(narrow: DataFrame, members: DataFrame, businesses: DataFrame, ctx: RunContext) -> DataFrame:
    """One feature row per valid review, without its text and votes; always a full rebuild.

    A late review changes older rows' counts and means, so features are not
    incremental.  Every statistic is looked up with the row id and its own key
    only, and all meet on the row id: a review's other columns travel once.
    """
    rows = narrow.withColumns({"review_id": F.col("_row_id"), "normalized_text_hash": F.unhex("normalized_text_hash")})
    ratings = businesses.select("business_id", F.col("stars").alias("business_stars"))
    parts = [
        user_velocity(rows).drop("user_id", "business_id", "review_epoch"),
        looked_up(rows, ["user_id"], members.select("user_id", "member_since")),
        looked_up(rows, ["normalized_text_hash"], text_repetition(rows).select("normalized_text_hash", "text_repeat_count")),
        looked_up(rows, ["business_id", "review_date"], business_spikes(rows).join(ratings, "business_id", "left")),
    ]
    own = narrow.withColumn("normalized_text_hash", F.unhex("normalized_text_hash"))  # half as long in the join
    feats = reduce(lambda left, right: left.join(right.withColumnRenamed("review_id", "_row_id"), "_row_id", "left"), parts, own)
    return feats.withColumns({
        "rating_deviation": F.abs(F.col("stars") - F.col("business_stars")),
        "account_age_days": F.datediff(F.col("review_date"), F.to_date("member_since")),
        "text_repeat_count": F.coalesce(F.col("text_repeat_count"), F.lit(0).cast("bigint")),
        "normalized_text_hash": F.lower(F.hex("normalized_text_hash")),
        "feature_execution_id": F.lit(ctx.feature_execution_id),
    }).select(*[c for c in FEATURE_COLUMNS if c not in WRITTEN_COLUMNS], "_row_id")


def feature_summary(features: DataFrame) -> DataFrame:
    """One row of feature maxima for a quick sanity read."""
    return features.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.max("user_reviews_30m").alias("max_reviews_30m"),
        F.max("user_reviews_24h").alias("max_reviews_24h"),
        F.max("text_repeat_count").alias("max_text_repeat"),
        F.max("business_spike_ratio").alias("max_business_spike_ratio"),
    )


def fastest_posters(features: DataFrame, n: int = 100) -> DataFrame:
    """The n reviews whose authors posted most in the trailing 30 minutes."""
    return features.orderBy(F.col("user_reviews_30m").desc_nulls_last(), F.col("review_id").asc()).limit(n).select(
        "review_id", "user_id", "business_id", "rating_deviation", "account_age_days", "user_reviews_30m",
        "user_reviews_1h", "user_reviews_24h", "user_business_concentration", "text_repeat_count",
        "business_reviews_day", "business_spike_ratio",
    )
