"""The corpus jobs over a folder of Parquet tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm import exact_copies as copies
from revsight.llm import (
    extraction,
    filter_audit,
    hard_negatives,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    repeats,
    top_products,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences that each document is or carries."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_articles(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, "vec_id", "embedding")
    return neighbours.search(index, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding", nearest=10)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, one row per piece."""
    return packing.pack(table(spark, data_dir, "documents"), packing.word_tokenizer_path(), end_id=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return copies.exact_copies(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix of the sources weighted 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A model of the labelled documents, but for the fifth held out to measure it."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    return toxicity.fit(labelled.where(~toxicity.held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, and the label it speaks for."""
    scored = toxicity.score(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 100-byte strings that stand earlier in the corpus."""
    return repeats.kept_digests(repeats.remove_repeats(table(spark, data_dir, "documents")))


def near_copies_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.join_near_copies(table(spark, data_dir, "documents"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, data_dir, "embeddings")
    return top_products.search(top_products.build_lists(vectors), vectors.where("vec_id % 50 = 0"))


def mine_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, for each of its five best positives."""
    return hard_negatives.mine(hard_negatives.build_buckets(vectors), vectors.where("vec_id % 100 = 0"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
