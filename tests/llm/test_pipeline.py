"""The corpus pipeline: each stage drops what it should and keeps the rest as it came."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of random words: plain ones, exact copies and near copies, in two sources."""
    chance = random.Random(8)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(500)]
    plain = [(i, " ".join(chance.choices(words, k=120)), "web" if i % 3 else "book") for i in range(60)]
    exact = [(100 + i, plain[i][1], "web") for i in range(5)]
    near = [(200 + i, plain[10 + i][1] + " ending", "web") for i in range(5)]
    return plain + exact + near + [(300, None, None), (301, "", "web")]


def ids(docs):
    return Counter(r["doc_id"] for r in docs.select("doc_id").collect())


def test_copies_go_and_one_of_each_group_stays(spark, make_docs, rows):
    docs = make_docs(rows)
    every = {r[0] for r in rows}
    unlike = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert set(ids(unlike)) == every - set(range(5)) - {300}  # the largest id stays; a null text equals an empty one
    assert unlike.columns == docs.columns
    distinct = corpus_pipeline.drop_near_copies(spark, unlike, "")
    assert set(ids(distinct)) == every - set(range(5)) - {300} - set(range(200, 205))
    assert distinct.columns == docs.columns


def test_mix_repeats_whole_documents(spark, make_docs, rows):
    docs = make_docs(rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert max(ids(mixed).values()) <= 2
    assert mixed.exceptAll(docs.unionAll(docs)).count() == 0


def test_run_packs_all_that_is_left(spark, make_docs, rows, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens")).collect()
    assert all(r["length"] % r["tokens"] == 0 and r["length"] <= 2 * r["tokens"] for r in packed)
    left = {r[0] for r in rows} - set(range(5)) - {300} - set(range(200, 205))
    assert {r["doc_id"] for r in packed} <= left
    assert len(packed) > len(left) / 2
