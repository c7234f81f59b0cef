"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame that is written as Parquet and read again as the next
stage's docs.  All but the last return documents with their columns as they
came, extra ones included.  Ids are expected to be unique; rows that share an
id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm import exact_copies, mixing, near_copies, packing, queries, toxicity
from revsight.llm.tables import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not among the rejected."""
    rejected = rejected.select(F.col("doc_id").alias("__rejected"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["__rejected"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model of the labelled ones does not call toxic; all if the labels tell no texts apart."""
    model = queries.toxicity_model(spark, data_dir)
    if not model.weights:
        return docs
    scored = toxicity.score(docs, model)
    return _without(docs, scored.where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    return _without(docs, exact_copies.exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    groups = near_copies.join_near_copies(docs)
    return _without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    mix = mixing.mix(docs).select(F.col("doc_id").alias("__mixed"), F.col("times").alias("__times")).distinct()
    taken = docs.join(mix, docs["doc_id"].eqNullSafe(mix["__mixed"]))
    repeated = taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__times").cast("int"))))
    return repeated.drop("__mixed", "__times", "__copy")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack(docs, packing.word_tokenizer_path(), end_id=2, words_kept=80_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
