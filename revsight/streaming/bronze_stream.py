"""Append landing files to a bronze table, each file exactly once.

The stream carries the names of new files, and each micro-batch reads the
files it names.  ``trigger(availableNow=True)`` drains whatever is new and
stops; the checkpoint remembers the files already taken, so a restart or a
rerun with no new file adds nothing, and no drain looks at old files again.

Files are read with their own columns, so a column that appears in later
files widens the bronze table and earlier rows read NULL.  The columns of
every file are kept beside the table in ``<target>_files``.  A file's checksums
and schema hash cover only its own columns, whatever other files bring.

Each micro-batch is written to its own ``_batch=<id>`` folder with
overwrite, so a batch that is retried after a failure replaces its own
output instead of duplicating it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsight.context import RunContext
from revsight.functions.columns import record_checksum, schema_hash
from revsight.sources.landing import lineage_columns

BATCH_COLUMN = "_batch"
FILES = "path string, modificationTime timestamp, length bigint, content binary"
LANDED_FILES = "landing_file string, columns array<string>, schema_hash string"


def ingest_incremental(spark: SparkSession, landing_dir: str, target: str, checkpoint: str, entity: str,
                       ctx: RunContext, source_file: Callable[[Column], Column] | None = None,
                       fmt: str = "parquet", max_files_per_trigger: int = 100) -> DataFrame:
    """Drain new landing files into ``target`` and return the stored table.

    ``source_file`` maps the file path to the recorded ``_source_file``
    (default: the path itself).
    """
    to_name = source_file or (lambda c: c)
    names = (spark.readStream.format("binaryFile").schema(FILES)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing_dir)
             .select("path"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        by_schema = defaultdict(list)
        for (path,) in batch.collect():  # at most max_files_per_trigger names
            by_schema[spark.read.format(fmt).load(path).schema.json()].append(path)
        parts, landed = [], []
        for paths in by_schema.values():
            rows = spark.read.format(fmt).load(paths)
            digest, present = schema_hash(rows.schema), rows.columns
            parts.append(rows.select(*present, *lineage_columns(
                entity, ctx, F.lit(digest), record_checksum(present), to_name(F.col("_metadata.file_path")))))
            landed += [(path, present, digest) for path in paths]
        if not parts:
            return
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        rows.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
        files = spark.createDataFrame(landed, LANDED_FILES).withColumn("landing_file", to_name(F.col("landing_file")))
        files.coalesce(1).write.mode("overwrite").parquet(f"{target}_files/{BATCH_COLUMN}={batch_id}")

    query = (names.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_bronze_stream(spark, target)


def read_bronze_stream(spark: SparkSession, target: str) -> DataFrame:
    """The stored stream table, widened to every column any file brought.

    The columns come from the list of landed files, in the order in which they
    first appeared, so no data file is opened to find them.
    """
    files = spark.read.schema(f"{LANDED_FILES}, {BATCH_COLUMN} bigint").parquet(f"{target}_files")
    newest = files.groupBy("schema_hash").agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN)).orderBy(BATCH_COLUMN).collect()
    batches = [spark.read.parquet(f"{target}/{BATCH_COLUMN}={row[BATCH_COLUMN]}").schema for row in newest]
    fields = {field.name: field for schema in batches for field in schema}
    lineage = [name for name in fields if name.startswith("_")]
    ordered = [fields[name] for name in fields if name not in lineage] + [fields[name] for name in lineage]
    return spark.read.schema(StructType(ordered)).parquet(target)
