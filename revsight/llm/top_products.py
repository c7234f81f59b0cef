"""Exact search for the highest inner products, by Fagin's threshold algorithm.

Each shard of vectors keeps one list per dimension, sorted by that component.
A search reads all lists from the end that raises its score, scores every
vector it meets, and stops once the components it has reached can't add up to
the score of the last place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.shards import complete, deal, matrix, meet
from revsight.llm.tables import stored

LISTS = "dim int, shard int, vec_ids array<long>, vectors binary, sorted binary"
FOUND = "query long, query_id long, vec_id long, score long"
FIRST_DEPTH = 8  # entries read from each list at first; then twice as many each time


def build_lists(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256, shard_rows: int = 4096
) -> DataFrame:
    """One row per shard: its vectors as whole numbers, and their order by each component.

    A component x counts as floor(``scale`` * x).  Null vectors and vectors
    with a null or non-finite component are left out, and so are rows without
    an id.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        points = matrix(shard["vector"].chunk(0), scale)
        order = np.argsort(points, axis=0, kind="stable").T.astype("<i4")
        row = {
            "dim": [points.shape[1]],
            "shard": shard["shard"][:1].to_pylist(),
            "vec_ids": [shard["vec_id"].to_pylist()],
            "vectors": [points.tobytes()],
            "sorted": [order.tobytes()],
        }
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.table([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

    usable = rows.where(F.col("vec_id").isNotNull() & complete(F.col("vector")))
    return stored(deal(usable, shard_rows).groupBy("dim", "shard").applyInArrow(build, LISTS))


def search(
    lists: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    best: int = 5,
    scale: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """The ``best`` highest inner products of each query with the vectors of ``lists``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  Vectors with the query's own id are left out, and so are those of
    another length.  Queries that could not be in ``lists`` themselves give no
    rows; each row asked is a query of its own, also if it repeats an id.
    With fewer vectors than ``best`` all are returned.  ``scale`` must be that
    of ``lists``; scores are exact up to 2**53.
    """
    asked = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = asked.where(F.col("query_id").isNotNull() & complete(F.col("vector")))
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                yield from _visited(batch.slice(shard, 1), best, scale)

    found = meet(lists, asked, block_rows).select("vec_ids", "vectors", "sorted", "asked").mapInArrow(visit, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _visited(pair: pa.RecordBatch, best: int, scale: int) -> Iterator[pa.RecordBatch]:
    """The best of one shard for each query of one block."""
    ids = pair["vec_ids"].flatten().to_numpy()
    points = np.frombuffer(pair["vectors"][0].as_py()).reshape(len(ids), -1)
    order = np.frombuffer(pair["sorted"][0].as_py(), "<i4").reshape(-1, len(ids))
    asked = pair["asked"].flatten()
    tables = []
    for query, own, weights in zip(
        asked.field("query").to_pylist(), asked.field("query_id").to_pylist(), matrix(asked.field("vector"), scale)
    ):
        places, scores = highest_products(points, ids, order, weights, own, best)
        tables.append(pd.DataFrame({"query": query, "query_id": own, "vec_id": ids[places], "score": scores.astype("int64")}))
    if tables:
        schema = pa.schema([(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")])
        yield pa.RecordBatch.from_pandas(pd.concat(tables), schema=schema, preserve_index=False)


def highest_products(
    points: np.ndarray, ids: np.ndarray, order: np.ndarray, weights: np.ndarray, own: int | None, best: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` points, the highest first; ties go to the smaller id.

    ``order`` holds, for each dimension, the places sorted by that component.
    """
    n = len(ids)
    rising, falling = np.flatnonzero(weights < 0), np.flatnonzero(weights >= 0)
    met = np.zeros(n, dtype=bool)
    places, scores = np.zeros(0, dtype=int), np.zeros(0)
    depth = 0
    while depth < n and not met.all():
        to = min(n, 2 * depth or FIRST_DEPTH)
        read = np.zeros(n, dtype=bool)
        read[order[rising, depth:to]] = True
        read[order[falling, n - to : n - depth]] = True
        new = np.flatnonzero(read & ~met)
        met |= read
        new = new[ids[new] != own]
        places = np.concatenate([places, new])
        scores = np.concatenate([scores, points[new] @ weights])
        first = np.lexsort((ids[places], -scores))[:best]
        places, scores = places[first], scores[first]
        reached = weights[rising] @ points[order[rising, to - 1], rising]
        reached += weights[falling] @ points[order[falling, n - to], falling]
        if len(places) == best and reached < scores[-1]:  # a vector that ties may have a smaller id
            break
        depth = to
    return places, scores
