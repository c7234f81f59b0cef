"""Silver conformance: typed, cleaned, de-duplicated entities and a quarantine.

Bronze keeps every landed line; silver keeps one row per entity key.  When a
key repeats, the copy with the smallest record checksum (then source file)
wins, which is deterministic and independent of file order.  Reviews are
never silently dropped: each row is either valid or carries the first
rejection reason that applies, so valid + rejected = bronze rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.context import RunContext
from revsight.functions.columns import (
    joined_hash,
    null_spreading_key,
    parse_time,
    pct,
    split_list,
    text_fingerprint,
    trim_spaces,
)

SILVER_LAYER = "silver"
SILVER_LINEAGE = (
    "_source_file",
    "_bronze_execution_id",
    "_bronze_record_checksum",
    "_silver_execution_id",
    "_silver_processed_at",
    "_layer",
)

# Rejection reasons in the order they are tested; the first match wins.
REJECT_REASONS = (
    "REVIEW_ID_NULL",
    "BUSINESS_ID_NULL",
    "BUSINESS_NOT_FOUND",
    "STARS_NULL_OR_INVALID",
    "STARS_OUT_OF_RANGE",
    "INVALID_REVIEW_DATE",
    "DUPLICATE_REVIEW_ID",
)


def silver_lineage(ctx: RunContext) -> list:
    return [
        F.col("_source_file"),
        F.col("_execution_id").alias("_bronze_execution_id"),
        F.col("_record_checksum").alias("_bronze_record_checksum"),
        F.lit(ctx.silver_execution_id).alias("_silver_execution_id"),
        F.lit(ctx.processed_at).cast("timestamp").alias("_silver_processed_at"),
        F.lit(SILVER_LAYER).alias("_layer"),
    ]


def one_row_per_key(bronze: DataFrame, key: str) -> DataFrame:
    """Drop NULL keys and keep, per key, the row with the smallest (checksum, file).

    Written as an aggregate rather than a window so that a hot key is
    pre-aggregated on the map side instead of landing whole in one task.
    """
    cols = bronze.columns
    order = F.struct("_record_checksum", "_source_file")
    picked = (
        bronze.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), order).alias("_row"))
    )
    return picked.select(key, "_row.*")


def conform_business(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per business id with trimmed text, title-cased city and a category list."""
    b = one_row_per_key(bronze, "business_id")
    return b.select(
        "business_id",
        trim_spaces("name").alias("name"),
        trim_spaces("address").alias("address"),
        F.initcap(F.trim("city")).alias("city"),
        F.upper(F.trim("state")).alias("state"),
        trim_spaces("postal_code").alias("postal_code"),
        "latitude",
        "longitude",
        "stars",
        "review_count",
        (F.col("is_open") == 1).alias("is_open"),
        split_list("categories").alias("categories"),
        "attributes",
        "hours",
        *silver_lineage(ctx),
    )


def signup_times(bronze: DataFrame) -> DataFrame:
    """``user_id`` and ``member_since`` as ``conform_member`` gives them, without moving the members' other columns."""
    order = F.struct(F.unhex("_record_checksum"), "_source_file")
    return bronze.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(parse_time("member_since"), order).alias("member_since"))


def _list_or_empty(c: str):
    """NULL or blank (only spaces) gives []; otherwise split on a comma and white space."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.array().cast("array<string>")).otherwise(
        split_list(c)
    )


def conform_member(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per user id with a parsed signup time and elite/friends lists."""
    m = one_row_per_key(bronze, "user_id")
    return m.select(
        "user_id",
        trim_spaces("name").alias("name"),
        parse_time("member_since").alias("member_since"),
        "review_count",
        "useful",
        "funny",
        "cool",
        "fans",
        "average_stars",
        _list_or_empty("elite").alias("elite"),
        _list_or_empty("friends").alias("friends"),
        *silver_lineage(ctx),
    )


def conform_review(bronze: DataFrame) -> DataFrame:
    """Per-row typing of bronze reviews; drops nothing."""
    return bronze.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        trim_spaces("text").alias("review_text"),
        parse_time("date").alias("review_ts"),
        "useful",
        "funny",
        "cool",
        "_source_file",
        "_execution_id",
        "_record_checksum",
        *[c for c in ("_row_id", "landed_at") if c in bronze.columns],
    )


def flag_reference(df: DataFrame, key: str, parent_keys: DataFrame, flag: str,
                   spread: tuple[str, ...] = ("_record_checksum", "_source_file")) -> DataFrame:
    """Add ``flag`` = the row's ``key`` is a key of ``parent_keys`` (false when NULL).

    The parent side is reduced to distinct keys; NULL child keys are spread
    over many partitions because they can never match.
    """
    parents = parent_keys.select(F.col(key).alias("_parent_key")).distinct().withColumn("_hit", F.lit(True))
    joined = df.withColumn("_child_key", null_spreading_key(key, *spread)).join(
        parents, F.col("_child_key") == F.col("_parent_key"), "left"
    )
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_child_key", "_parent_key", "_hit"
    )


def flag_logical_duplicates(df: DataFrame) -> DataFrame:
    """Group size over all rows of each ``logical_hash``: author, business and case-folded trimmed text.

    Sizes come from an aggregate joined back on the hash, not a window, so a
    heavily copied text does not become one oversized task.
    """
    sizes = df.groupBy("logical_hash").agg(F.count(F.lit(1)).alias("logical_group_size"))
    return df.join(sizes, "logical_hash", "left").withColumn(
        "is_logical_duplicate", F.col("logical_group_size") > 1
    )


def flag_key_duplicates(df: DataFrame, spares: DataFrame | None = None) -> DataFrame:
    """``_dup_rank`` 1 for the kept copy of each non-NULL review id, 2 for the others.

    ``spares`` may give the ``spare_copies``, so that ``df`` can do without checksums and files.
    """
    spares = (spare_copies(df) if spares is None else spares).withColumn("_spare", F.lit(True))
    rank = F.when(F.col("review_id").isNull(), F.lit(None)).when(F.col("_spare"), 2).otherwise(1)
    return df.join(spares, "_row_id", "left").withColumn("_dup_rank", rank.cast("int")).drop("_spare")


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Hashes of the review ids that come more than once.  Only hashes travel, and only rows with these can be copies."""
    hashes = rows.filter(F.col("review_id").isNotNull()).groupBy(F.xxhash64("review_id").alias("_id_hash"))
    return hashes.agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_id_hash")


def spare_copies(rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The ``_row_id`` of every copy of a review id but the kept one, which has the smallest (checksum, file).

    An aggregate (combined map-side) finds it, not a window, so an id copied a
    great many times never lands whole in one task.  Identical copies from one
    file tie on both; ``_row_id`` breaks the tie.  ``repeated`` may give the
    stored ``repeated_ids`` of these rows or of more.
    """
    repeated = repeated_ids(rows) if repeated is None else repeated
    copies = rows.filter(F.col("review_id").isNotNull()).select(
        "_row_id", "review_id", "_record_checksum", "_source_file", F.xxhash64("review_id").alias("_id_hash"))
    copies = copies.join(repeated, "_id_hash", "left_semi")
    order = F.struct("_record_checksum", "_source_file", "_row_id")
    kept = copies.groupBy("review_id").agg(F.min(order)["_row_id"].alias("_row_id"))
    return copies.select("_row_id").join(kept, "_row_id", "left_anti")


def reject_reason():
    stars = F.col("stars")
    return (
        F.when(F.col("review_id").isNull(), "REVIEW_ID_NULL")
        .when(F.col("business_id").isNull(), "BUSINESS_ID_NULL")
        .when(~F.col("business_exists"), "BUSINESS_NOT_FOUND")
        .when(stars.isNull() | F.isnan(stars), "STARS_NULL_OR_INVALID")
        .when((stars < 1) | (stars > 5), "STARS_OUT_OF_RANGE")
        .when(F.col("review_ts").isNull(), "INVALID_REVIEW_DATE")
        .when(F.col("_dup_rank") > 1, "DUPLICATE_REVIEW_ID")
    )


def numbered(bronze: DataFrame) -> DataFrame:
    """Tell rows apart by ``_row_id``.

    Where the result isn't stored, ``bronze`` must be a file scan with no
    shuffle after it, so that rows get the same id each time they are read.
    """
    return bronze if "_row_id" in bronze.columns else bronze.withColumn("_row_id", F.monotonically_increasing_id())


def logical_hash() -> Column:
    return joined_hash("user_id", "business_id", F.lower(F.trim("review_text")))


def review_flags(bronze: DataFrame, businesses: DataFrame, spares: DataFrame | None = None) -> DataFrame:
    """Every bronze review's ids, times and rejection reason (NULL if valid), without its text.

    Length and hash stand for the text in all that follows.  ``spares`` may
    pass the stored ``spare_copies`` of the same numbered rows: there are few,
    so the reviews needn't move to meet them.
    """
    rows = text_fingerprint(conform_review(numbered(bronze)))
    own = rows.select("_row_id", "review_id", "user_id", "business_id", "stars", "review_ts", "text_length",
                      F.unhex("normalized_text_hash").alias("normalized_text_hash"),
                      *[c for c in ("landed_at",) if c in rows.columns])
    spares = spare_copies(rows) if spares is None else spares
    return with_reason(flag_reference(own, "business_id", businesses, "business_exists", ("_row_id",)), spares)


def with_reason(flags: DataFrame, spares: DataFrame) -> DataFrame:
    """Add the rejection reason, given which rows are ``spare_copies``."""
    return flag_key_duplicates(flags, spares).withColumn("reject_reason", reject_reason()).drop("_dup_rank")


def review_candidates(bronze: DataFrame, businesses: DataFrame, members: DataFrame,
                      ctx: RunContext, flags: DataFrame | None = None) -> DataFrame:
    """Every bronze review, typed and flagged, with its rejection reason (NULL if valid).

    Each flag is looked up with the row id and its own key only, and all meet
    on the row id, so no text travels with them.  ``flags`` may pass the stored
    ``review_flags`` of the same numbered rows.
    """
    rows = conform_review(numbered(bronze))
    flags = review_flags(bronze, businesses) if flags is None else flags
    lookups = [
        flags.select("_row_id", "business_exists", "reject_reason"),
        flag_logical_duplicates(rows.select("_row_id", F.unhex(logical_hash()).alias("logical_hash"))).drop("logical_hash"),
        flag_reference(rows.select("_row_id", "user_id"), "user_id", members, "user_in_sample", ("_row_id",)).drop("user_id"),
    ]
    joined = rows.join(reduce(lambda left, right: left.join(right, "_row_id"), lookups), "_row_id").withColumn(
        "logical_hash", logical_hash())
    return joined.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "review_text",
        "review_ts",
        "useful",
        "funny",
        "cool",
        "business_exists",
        "user_in_sample",
        "logical_hash",
        "logical_group_size",
        "is_logical_duplicate",
        "reject_reason",
        *silver_lineage(ctx),
    )


def split_quarantine(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid reviews, rejected reviews) from ``review_candidates``."""
    valid = candidates.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = candidates.filter(F.col("reject_reason").isNotNull()).select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "review_text",
        "review_ts",
        "business_exists",
        "reject_reason",
        "_source_file",
        F.col("_bronze_record_checksum"),
    )
    return valid, rejected


def conform_tip(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per content-hash tip id; NULL ids stay, text is trimmed."""
    hashed = bronze.withColumn("tip_id", joined_hash("user_id", "business_id", "date", "text"))
    one = one_row_per_key(hashed, "tip_id")
    return one.select(
        "tip_id",
        "user_id",
        "business_id",
        trim_spaces("text").alias("tip_text"),
        parse_time("date").alias("tip_ts"),
        "compliment_count",
        *silver_lineage(ctx),
    )


def explode_checkins(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per comma-separated item of each check-in list.

    Items are trimmed; one that does not parse (including '' from a stray
    trailing comma) gives a NULL time.  A NULL list gives no rows.
    """
    items = bronze.select(
        "business_id",
        F.explode(F.split("date", ",")).alias("_item"),
        "_source_file",
        "_execution_id",
        "_record_checksum",
    )
    return items.select(
        "business_id",
        parse_time(F.trim("_item")).alias("checkin_ts"),
        *silver_lineage(ctx),
    )


def conformance_report(valid: DataFrame, rejected: DataFrame, checkins: DataFrame) -> DataFrame:
    """Metric rows: quarantine reasons, author coverage, logical duplicates, check-ins."""
    ts_null = F.lit(None).cast("timestamp")
    quarantine = rejected.groupBy(F.col("reject_reason").alias("item")).agg(
        F.count(F.lit(1)).alias("value")
    )
    total_rejected = F.sum("value").over(Window.partitionBy())
    quarantine = quarantine.select(
        F.lit("quarantine").alias("section"), "item", "value",
        pct("value", total_rejected, 2).alias("pct"), ts_null.alias("first_ts"), ts_null.alias("last_ts"),
    )
    cov = valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_in_sample")).alias("in_sample"),
        F.count_if(F.col("is_logical_duplicate")).alias("dups"),
        F.count_distinct(F.when(F.col("is_logical_duplicate"), F.col("logical_hash"))).alias("groups"),
    )
    def metric(section: str, item: str, value, share):
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"),
                        value.cast("bigint").alias("value"), share.cast("double").alias("pct"))

    n, ins, dups = F.col("n"), F.col("in_sample"), F.col("dups")
    coverage = cov.select(F.inline(F.array(
        metric("coverage", "in_sample", ins, pct(ins, n, 2)),
        metric("coverage", "not_in_sample", n - ins, pct(n - ins, n, 2)),
        metric("logical", "duplicate_rows", dups, pct(dups, n, 2)),
        metric("logical", "groups", F.col("groups"), F.lit(None)),
    ))).select("section", "item", "value", "pct", ts_null.alias("first_ts"), ts_null.alias("last_ts"))
    ck = checkins.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("checkin_ts").alias("first_ts"),
        F.max("checkin_ts").alias("last_ts"),
    )
    checkin = ck.select(
        F.inline(F.array(
            F.struct(F.lit("checkin").alias("section"), F.lit("events").alias("item"),
                     F.col("events").cast("bigint").alias("value"), F.lit(None).cast("double").alias("pct"),
                     F.col("first_ts").alias("first_ts"), F.col("last_ts").alias("last_ts")),
            F.struct(F.lit("checkin").alias("section"), F.lit("businesses").alias("item"),
                     F.col("businesses").cast("bigint").alias("value"), F.lit(None).cast("double").alias("pct"),
                     ts_null.alias("first_ts"), ts_null.alias("last_ts")),
        ))
    )
    return quarantine.unionByName(coverage).unionByName(checkin)
