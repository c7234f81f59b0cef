"""The five landing feeds and where the raw tables live.

A feed table holds one row per landed line.  ``landing_file`` names the file
the line arrived in and becomes the ``_source_file`` lineage column; it is
not a source column.  The review feed also records ``landed_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    name: str          # raw table name
    entity: str        # lineage entity
    bronze: str        # bronze table name
    key: str | None    # natural key used by the ingest audit


FEEDS = {
    "business": Feed("business_feed", "business", "bronze_business", "business_id"),
    "member": Feed("member_feed", "member", "bronze_member", "user_id"),
    "review": Feed("review_feed", "review", "bronze_review", "review_id"),
    "tip": Feed("tip_feed", "tip", "bronze_tip", None),
    "checkin": Feed("checkin_feed", "checkin", "bronze_checkin", None),
}

_WEEK = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# The fields of each feed's records, as raw files carry them.
RECORD_SCHEMAS = {
    "business": (
        "business_id string, name string, address string, city string, state string, postal_code string, "
        "latitude double, longitude double, stars double, review_count bigint, is_open bigint, categories string, "
        "attributes struct<price_range: string, wifi: string, accepts_cards: string>, "
        f"hours struct<{', '.join(f'{day}: string' for day in _WEEK)}>"
    ),
    "member": (
        "user_id string, name string, member_since string, review_count bigint, useful bigint, funny bigint, "
        "cool bigint, fans bigint, average_stars double, elite string, friends string"
    ),
    "review": (
        "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, "
        "text string, date string, client_lang string"
    ),
    "tip": "user_id string, business_id string, text string, date string, compliment_count bigint",
    "checkin": "business_id string, date string",
}

# Columns of a feed table that describe the landing, not the record.
LANDING_COLUMNS = ("landing_file", "landed_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return read_table(spark, data_dir, FEEDS[entity].name)


def source_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDING_COLUMNS]
