"""Watch the review landing for authors who post in bursts.

An episode is a chain of one author's postings, each at most ``gap`` after the
one before.  The stream keeps, as aggregation state, the distinct postings of
every author and day, so a row that arrives late changes only the days it
touches.  Each micro-batch stores the pieces of episodes that its changed days
hold; a day's latest pieces replace its earlier ones.  Reading joins pieces
that meet at midnight into episodes.

No state or task holds more than one author's postings of one day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsight.functions.columns import parse_time

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
POSTED = "review_id string, user_id string, business_id string, date string"
PIECES = (
    "user_id string, day bigint, piece_start bigint, piece_end bigint, postings bigint, businesses array<string>, "
    "peak bigint, goes_on boolean"
)
DAY = 86_400
BATCH_BYTES = 1 << 30


def watch_bursts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
    least: int = 8,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the review files that are new under ``landing`` and return all episodes so far.

    ``checkpoint`` remembers the files that were read, so a restart or a run
    without new files changes nothing.  The order in which files arrive makes
    no difference.  ``gap`` and ``least`` must stay the same for a checkpoint.
    State is kept by RocksDB, on disk and in the checkpoint.

    A micro-batch takes files of up to ``BATCH_BYTES``, or so many files as
    ``max_files_per_trigger`` says.  Each one visits all of the state's
    partitions, so many small files are best taken together.
    """
    seconds = int(gap.total_seconds())
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    rows = (
        spark.readStream.format(fmt).schema(POSTED).option(*limit).load(landing)
        .select("user_id", F.unix_seconds(parse_time("date")).alias("at"), "review_id", "business_id")
        .where("user_id is not null and review_id is not null and at is not null")
    )
    days = _on_days(rows, seconds).groupBy("user_id", "day").agg(
        F.collect_set(F.struct("at", "review_id", "business_id")).alias("posted")
    )

    def store(changed: DataFrame, batch_id: int) -> None:
        _pieces(changed, seconds, least).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        query = (
            days.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(provider, before)
    query.awaitTermination()
    return read_episodes(spark, target, least)


def _on_days(rows: DataFrame, gap: int) -> DataFrame:
    """Give each posting to its day; one within ``gap`` of midnight also to the next day, as what came before."""
    day = F.floor(F.col("at") / DAY)
    return rows.withColumn("day", F.explode(F.array_distinct(F.array(day, F.floor((F.col("at") + gap) / DAY)))))


def _pieces(days: DataFrame, gap: int, least: int) -> DataFrame:
    """The parts of episodes in each author's day that are dense enough or may go on into another day.

    ``goes_on`` tells that a part follows one of the day before.
    """
    posted = days.select("user_id", "day", F.inline("posted"))
    postings = posted.groupBy("user_id", "day", "at", "review_id").agg(F.collect_set("business_id").alias("businesses"))
    by_time = Window.partitionBy("user_id", "day").orderBy("at")
    recent = F.count(F.lit(1)).over(by_time.rangeBetween(-gap, 0))
    before = F.lag("at").over(by_time)
    begins = F.when(F.col("at") - before <= gap, 0).otherwise(1)
    chained = postings.withColumn("recent", recent).withColumn("begins", begins)
    chained = chained.withColumn("piece", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("at") >= F.col("day") * DAY

    def of_day(value: Column) -> Column:
        return F.when(own, value)

    pieces = chained.groupBy("user_id", "day", "piece").agg(
        F.min(of_day(F.col("at"))).alias("piece_start"),
        F.max(of_day(F.col("at"))).alias("piece_end"),
        F.count_if(own).alias("postings"),
        F.array_distinct(F.flatten(F.collect_list(of_day(F.col("businesses"))))).alias("businesses"),
        F.max(of_day(F.col("recent"))).alias("peak"),
        F.bool_or(~own).alias("goes_on"),
    )
    may_go_on = F.col("piece_end") + gap >= (F.col("day") + 1) * DAY
    # A part that was stored once is never left out later, as postings only ever join it.
    return pieces.where(F.col("postings") > 0).where((F.col("peak") >= least) | F.col("goes_on") | may_go_on).drop("piece")


def read_episodes(spark: SparkSession, target: str, least: int = 8) -> DataFrame:
    """All episodes in which an author posted at least ``least`` times within the gap.

    One row per user_id and episode_start, with episode_end, postings, distinct
    businesses and peak_30m, the most postings that any window of the length of
    the gap held.
    """
    try:
        stored = spark.read.schema(f"{PIECES}, batch bigint").parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], f"{PIECES}, batch bigint")
    latest = stored.groupBy("user_id", "day").agg(F.max("batch").alias("batch"))
    pieces = stored.join(latest, ["user_id", "day", "batch"])
    by_start = Window.partitionBy("user_id").orderBy("piece_start").rowsBetween(Window.unboundedPreceding, 0)
    chained = pieces.withColumn("episode", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(by_start))
    episodes = chained.groupBy("user_id", "episode").agg(
        F.timestamp_seconds(F.min("piece_start")).alias("episode_start"),
        F.timestamp_seconds(F.max("piece_end")).alias("episode_end"),
        F.sum("postings").alias("postings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("businesses")))).cast("long").alias("businesses"),
        F.max("peak").alias("peak_30m"),
    )
    return episodes.where(F.col("peak_30m") >= least).drop("episode")
