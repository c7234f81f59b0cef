"""Vectors dealt into shards of bounded size, and queries brought to every shard in blocks.

An exact search compares all queries with all vectors.  Pairing one shard with
one block of queries keeps each step within a fixed amount of memory, and the
pairs spread over the cluster by shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """Not null, not empty, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def deal(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Add ``dim``, the length of ``vector``, and the ``shard`` among rows of that length."""
    rows = rows.withColumn("dim", F.size("vector"))
    sizes = rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    rows = rows.join(F.broadcast(sizes), "dim")  # a row per vector length
    return rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), "shards").cast("int")).drop("shards")


def meet(index: DataFrame, queries: DataFrame, block_rows: int) -> DataFrame:
    """Pair every shard of ``index`` with every block of the queries of its vector length.

    ``index`` has one row per ``dim`` and ``shard``.  The columns of ``queries``
    come as ``asked``, an array with a struct per query.
    """
    shards = index.groupBy("dim").agg(F.max("shard").alias("last"))
    count = queries.count()
    block = F.pmod(F.xxhash64("query"), F.lit(max(1, -(-count // block_rows))))
    blocks = queries.groupBy(F.size("vector").alias("dim"), block.alias("block")).agg(
        F.collect_list(F.struct(*queries.columns)).alias("asked")
    )
    everywhere = blocks.join(F.broadcast(shards), "dim")  # a row per vector length
    everywhere = everywhere.withColumn("shard", F.explode(F.sequence(F.lit(0), "last"))).drop("last", "block")
    return index.join(everywhere, ["dim", "shard"])


def matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors of one length as rows, each component x as floor(scale * x)."""
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))
