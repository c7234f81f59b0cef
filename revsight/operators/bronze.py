"""Bronze technical audit: row, checksum, key, time and lineage checks per execution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.sources.landing import BRONZE_LAYER, LINEAGE_COLUMNS, SOURCE_SYSTEM


def ingest_audit(tables: dict[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """One row per bronze table and execution id.

    ``tables`` maps a table name to (bronze DataFrame, entity, key column or None).
    """
    parts = []
    for name, (df, entity, key) in tables.items():
        bad = F.lit(False)
        for c in LINEAGE_COLUMNS:
            bad = bad | F.col(c).isNull()
        bad = bad | (F.col("_layer") != BRONZE_LAYER) | (F.col("_source_system") != SOURCE_SYSTEM) | \
            (F.col("_source_entity") != entity)
        keyed = [F.count_if(F.col(key).isNull()).alias("null_keys"), F.count_distinct(key).alias("distinct_keys")] \
            if key else [F.lit(None).cast("bigint").alias("null_keys"), F.lit(None).cast("bigint").alias("distinct_keys")]
        parts.append(df.groupBy(F.col("_execution_id").alias("execution_id")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_record_checksum").alias("distinct_checksums"),
            *keyed,
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.count_if(F.col("corrupt_record").isNotNull()).alias("malformed_rows"),
            F.count_if(F.coalesce(bad, F.lit(True))).alias("bad_lineage_rows"),
        ).withColumn("table_name", F.lit(name)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "execution_id", "row_count", "distinct_checksums", F.col("null_keys").cast("bigint"),
        F.col("distinct_keys").cast("bigint"), "first_ingested_at", "last_ingested_at", "malformed_rows",
        "bad_lineage_rows",
        F.when((F.col("row_count") > 0) & (F.col("bad_lineage_rows") == 0), "PASS").otherwise("FAIL").alias("status"),
    )
