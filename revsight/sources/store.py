"""Writing lakehouse tables as Parquet: snapshots, run history and upserts.

There is no transaction log.  Writers therefore never overwrite a path they
are reading: an upsert writes a new version directory and then publishes it
by recording that version as current.  One writer per table is assumed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


class ReconciliationError(RuntimeError):
    """Stored rows differ from the rows that were written."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` is used when the
    setting is absent.  A local session with neither (a test or a laptop run)
    gets a fresh folder under the system temporary directory; a cluster
    session must name a shared folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def warehouse_root(spark: SparkSession, name: str = "revsight") -> str:
    """A fresh folder for one job's tables under the shared checkpoint folder.

    Each call gets its own sub-folder, so runs never collide and nothing
    needs deleting.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str = "revsight") -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    Later steps then start from files, so a lost executor costs a re-read and
    what several branches need runs once.
    """
    path = warehouse_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and check stored rows = input rows.

    The input count is observed during the write itself, so the data is
    produced once.  Returns the stored table.
    """
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = obs.get["rows"]
    stored_df = df.sparkSession.read.parquet(path)
    stored = stored_df.count()
    if stored != written:
        raise ReconciliationError(f"{path}: wrote {written} rows, stored {stored}")
    return stored_df


def append_history(df: DataFrame, path: str, run_column: str, run_id: str) -> DataFrame:
    """Append one run's rows to a history table partitioned by run id.

    Dynamic partition overwrite replaces only this run's partition, so a
    retry of the same run leaves one copy.  The run's stored count is
    reconciled with the rows written.  Returns the whole stored history.
    """
    spark = df.sparkSession
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    rows = df.filter(F.col(run_column) == F.lit(run_id))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").option("compression", "zstd").partitionBy(run_column).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    history = spark.read.schema(df.schema).parquet(path)
    stored = history.filter(F.col(run_column) == F.lit(run_id)).count()
    if stored != obs.get["rows"]:
        raise ReconciliationError(f"{path}: run {run_id} wrote {obs.get['rows']} rows, stored {stored}")
    return history


def merge_run(df: DataFrame, path: str, run_column: str, run_id: str, keys: list[str], at) -> DataFrame:
    """Merge one run's rows by ``keys`` into a history partitioned by run; other runs are not touched.

    Rows that the run stored before and ``df`` lacks stay.  ``created_at``
    holds the time of a row's first merge, ``updated_at`` that of its last.
    Returns the run's stored rows.
    """
    spark = df.sparkSession
    now = F.lit(at).cast("timestamp")
    source = df.withColumns({"created_at": now, "updated_at": now})
    try:
        earlier = spark.read.schema(source.schema).parquet(path).filter(F.col(run_column) == run_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = None
    if earlier is not None:
        source = kept(upsert(earlier, source, keys, keep=("created_at",)), "merge")  # its own path can't be read while written
    return append_history(source, path, run_column, run_id).filter(F.col(run_column) == run_id)


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``: update matches, insert the rest.

    Nothing is deleted: target rows absent from the source stay as they are.
    Columns in ``keep`` hold the target's value on a match (first creation
    or validity times).  Repeated source keys are rejected.
    """
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"repeated source key {[dup[0][k] for k in keys]}")
    if target is None:
        return source
    cols = source.columns
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_source"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_target"))
    cond = [F.col(f"s_{k}").eqNullSafe(F.col(f"t_{k}")) for k in keys]
    joined = s.join(t, cond, "full_outer")
    matched = F.coalesce(F.col("_in_source"), F.lit(False))
    out = []
    for c in cols:
        if c in keep:
            value = F.when(F.col("_in_target"), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            value = F.when(matched, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def publish_version(df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as a new version of a table and make it current.

    The version is written under ``table_root/v-<id>``; only after the write
    succeeded is it added to the list in ``table_root/versions``.  Nothing is
    overwritten or deleted, so a publication that stops halfway leaves the
    version before it current.
    """
    latest = _latest_version(df.sparkSession, table_root)
    number = latest["number"] + 1 if latest else 1
    version = f"v-{uuid.uuid4().hex[:12]}"
    stored = write_snapshot(df, f"{table_root}/{version}")
    (df.sparkSession.createDataFrame([(number, version)], VERSIONS)
     .coalesce(1).write.mode("append").parquet(f"{table_root}/versions"))
    return stored


VERSIONS = "number bigint, version string"


def _latest_version(spark: SparkSession, table_root: str) -> Row | None:
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{table_root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.orderBy(F.col("number").desc(), "version").first()


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Read the current version of a table written by ``publish_version``, or None if it has none."""
    latest = _latest_version(spark, table_root)
    return spark.read.parquet(f"{table_root}/{latest['version']}") if latest else None
