"""Bronze landing: read raw lines and stamp nine lineage columns.

Lineage columns: ``_source_file, _ingested_at, _source_system, _source_entity,
_pipeline_name, _execution_id, _layer, _schema_hash, _record_checksum``.  The
checksum is SHA-256 of the record's source columns as compact JSON with keys
sorted by name and NULLs kept, so column order never changes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.context import RunContext
from revsight.functions.columns import record_checksum, schema_hash
from revsight.sources.feeds import LANDING_COLUMNS

SOURCE_SYSTEM = "landing"
BRONZE_LAYER = "bronze"
LINEAGE_COLUMNS = (
    "_source_file",
    "_ingested_at",
    "_source_system",
    "_source_entity",
    "_pipeline_name",
    "_execution_id",
    "_layer",
    "_schema_hash",
    "_record_checksum",
)
CORRUPT_COLUMN = "corrupt_record"


class EmptyInputError(ValueError):
    """Raised when a feed that must have rows is empty."""


def read_landing(spark: SparkSession, folder: str, schema: str, file_name: Callable[[Column], Column] | None = None) -> DataFrame:
    """Read landing files of JSON lines, gzipped or not, as typed rows: one per line that is not blank.

    A line that is not one complete JSON object keeps its text in
    ``corrupt_record``; all its other fields are NULL.  A field that a line or
    a whole file lacks reads NULL, and so does a value of another type.
    ``landing_file`` is the file's path, or what ``file_name`` makes of it, and
    ``landed_at`` the time it was last written.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    lines = lines.where(F.col("line").rlike(r"\S"))
    # A line is complete if it and a mark that it can't hold make a list of these two.
    mark = F.sha2("line", 256)
    listed = F.from_json(F.concat(F.lit("["), "line", F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    whole = F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == mark) & F.col("line").rlike(r"^\s*\{"), F.lit(False))
    return lines.withColumn("whole", whole).select(
        F.from_json(F.when(F.col("whole"), F.col("line")), schema, STRICT_JSON).alias("record"),
        F.when(~F.col("whole"), F.col("line")).alias(CORRUPT_COLUMN),
        (file_name or (lambda path: path))(F.col("path")).alias("landing_file"),
        "landed_at",
    ).select("record.*", CORRUPT_COLUMN, "landing_file", "landed_at")


STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def require_lines(spark: SparkSession, folder: str, landed: DataFrame, file_name: Callable[[Column], Column] | None = None) -> None:
    """Raise if a file under ``folder`` gave no row of ``landed``, naming it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)  # reads no contents
    files = files.select((file_name or (lambda path: path))(F.col("path")).alias("landing_file"))
    empty = files.join(landed.select("landing_file").distinct(), "landing_file", "left_anti").first()
    if empty:
        raise EmptyInputError(f"{empty['landing_file']} has no lines")


def lineage_columns(entity: str, ctx: RunContext, schema_digest: Column, checksum: Column,
                    source_file: Column) -> list[Column]:
    return [
        source_file.alias("_source_file"),
        F.lit(ctx.ingest_time).cast("timestamp").alias("_ingested_at"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        F.lit(entity).alias("_source_entity"),
        F.lit(ctx.pipeline_name).alias("_pipeline_name"),
        F.lit(ctx.bronze_execution_id).alias("_execution_id"),
        F.lit(BRONZE_LAYER).alias("_layer"),
        schema_digest.alias("_schema_hash"),
        checksum.alias("_record_checksum"),
    ]


def stamp_lineage(df: DataFrame, entity: str, ctx: RunContext,
                  source_file: Column | None = None) -> DataFrame:
    """Add the nine bronze lineage columns to one landing of a feed.

    Every row of ``df`` shares one schema; its hash is computed once on the
    driver from the schema text.  ``landing_file`` (if present) becomes
    ``_source_file`` and is dropped from the source columns.
    """
    src = [c for c in df.columns if c not in LANDING_COLUMNS]
    if source_file is None:
        source_file = F.col("landing_file") if "landing_file" in df.columns else F.input_file_name()
    digest = F.lit(schema_hash(df.select(*src).schema))
    return df.select(
        *[F.col(c) for c in src],
        *lineage_columns(entity, ctx, digest, record_checksum(src), source_file),
    )


def column_first_seen(feed: DataFrame, order_col: str = "landed_at") -> dict[str, int | None]:
    """For each source column, the earliest landing instant (UTC microseconds)
    at which it carries a value; None when it never does.

    The column for malformed lines comes with the reader, not with a file, so
    it counts as there from the start.  One aggregate over the feed; the
    result holds one value per column.
    """
    src = [c for c in feed.columns if c not in LANDING_COLUMNS]
    at = F.unix_micros(F.col(order_col).cast("timestamp"))
    row = feed.agg(*[F.min(F.when(F.col(c).isNotNull(), at)).alias(c) for c in src]).first()
    return {c: None if c == CORRUPT_COLUMN else row[c] for c in src}


def columns_present(first_seen: dict[str, int | None], at: int | None) -> list[str]:
    """Source columns in a file landed at ``at``: those already seen by then.

    A column that never carries a value belongs to the schema from the start.
    """
    return [c for c, seen in first_seen.items() if seen is None or at is None or seen <= at]


def replay_landing_history(feed: DataFrame, entity: str, ctx: RunContext, order_col: str = "landed_at",
                           keep_time: bool = False) -> DataFrame:
    """Land a whole archive of files in one batch, as file-by-file landing would.

    ``keep_time`` adds the time at which each row landed, as ``landed_at``.

    A column that starts arriving partway through the history was absent from
    the schema of earlier files: it reads NULL there and is left out of those
    rows' checksum and schema hash.  A column exists in every file landed at
    or after the first one in which it carries a value.
    """
    first_seen = column_first_seen(feed, order_col)
    src = list(first_seen)
    instants = sorted({v for v in first_seen.values() if v is not None})
    at = F.unix_micros(F.col(order_col).cast("timestamp"))

    def variant(cols: list[str]) -> tuple[Column, Column]:
        return F.lit(schema_hash(feed.select(*cols).schema)), record_checksum(cols)

    # Rows before the first instant (or a feed with no values) use the earliest schema.
    digest, checksum = variant(columns_present(first_seen, instants[0] if instants else None))
    for instant in instants[1:]:
        d, c = variant(columns_present(first_seen, instant))
        digest = F.when(at >= F.lit(instant), d).otherwise(digest)
        checksum = F.when(at >= F.lit(instant), c).otherwise(checksum)
    return feed.select(
        *[F.col(c) for c in src],
        *lineage_columns(entity, ctx, digest, checksum, F.col("landing_file")),
        *([F.col(order_col).cast("timestamp").alias("landed_at")] if keep_time else []),
    )
