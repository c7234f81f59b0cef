"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard gets a hierarchy of
graphs: every vector is in the lowest layer, and each layer above holds a
random few of the one below.  A graph is a flat array of neighbour numbers,
so an index is an ordinary table with one row per shard.  Queries walk every
shard's graph in blocks, and the nearest of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.shards import meet
from revsight.llm.tables import stored

INDEX = (
    "dim int, shard int, vec_ids array<long>, copies_from array<int>, vectors binary, "
    "layer_nodes array<binary>, layer_links array<binary>"
)
FOUND = "query long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Graph:
    """Sizes of the graphs and of the search; larger ones find more and cost more."""

    shard_rows: int = 4096
    links: int = 16  # per vector; twice as many in the lowest layer
    considered: int = 64  # nearest vectors among which links are chosen
    beam: int = 96  # best vectors a search keeps open
    query_block: int = 1024


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, key: str, vector: str, graph: Graph = Graph()) -> DataFrame:
    """One row per shard: its distinct vectors, their ids and the graph's layers.

    Vectors of different length go to different shards; unusable ones and rows
    without an id are left out, and an empty table gives an empty index.
    Vectors that are equal share a place in the graph and keep all ids.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("dim", F.size("vector"))
    sizes = rows.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(F.broadcast(sizes), "dim")  # a row per vector length
    shard = F.pmod(F.xxhash64("vec_id", "vector"), F.ceil(F.col("n") / graph.shard_rows)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        points, place = np.unique(np.stack(rows["vector"].to_numpy()), axis=0, return_inverse=True)
        place = place.ravel()
        by_place = np.argsort(place, kind="stable")
        layers = _layers(points, graph)
        return pd.DataFrame(
            {
                "dim": rows["dim"].iloc[:1].to_numpy(),
                "shard": rows["shard"].iloc[:1].to_numpy(),
                "vec_ids": [rows["vec_id"].to_numpy()[by_place]],
                "copies_from": [np.searchsorted(place[by_place], np.arange(len(points) + 1)).astype("int32")],
                "vectors": [points.tobytes()],
                "layer_nodes": [[nodes.tobytes() for nodes, _ in layers]],
                "layer_links": [[links.tobytes() for _, links in layers]],
            }
        )

    return stored(rows.withColumn("shard", shard).drop("n").groupBy("dim", "shard").applyInPandas(build, INDEX))


def _layers(points: np.ndarray, graph: Graph) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers from top to bottom, each as (vector numbers, neighbours by position in the layer)."""
    chance = np.random.default_rng(len(points))
    height = np.floor(-np.log(1 - chance.random(len(points))) / np.log(graph.links)).astype(int)
    height[0] = max(height[0], height.max())
    layers = []
    for level in range(height.max(), -1, -1):
        nodes = np.flatnonzero(height >= level).astype("int32")
        links = graph.links * (2 if level == 0 else 1)
        layers.append((nodes, _linked(points[nodes], graph.links, links, graph.considered)))
    return layers


def _linked(points: np.ndarray, chosen: int, most: int, considered: int) -> np.ndarray:
    """Neighbours of each point, -1 where there are fewer than ``most``.

    A point links to near points among those before it, as if points were
    inserted one by one, so early points get the far links that make a graph
    navigable; then to near points at large.  Links run both ways.
    """
    n = len(points)
    squares = (points**2).sum(axis=1)
    far = np.maximum(squares[:, None] + squares[None, :] - 2 * points @ points.T, 0).astype("float32")
    np.fill_diagonal(far, np.inf)
    earlier = np.where(np.tri(n, k=-1, dtype=bool), far, np.inf)
    ends = []
    for distances in (earlier, far):
        near = _nearest(distances, considered)
        picked = _diverse(far, near, distances, chosen)
        start, column = np.nonzero(picked >= 0)
        ends.append(np.stack([start, picked[start, column]]))
    pairs = np.concatenate(ends, axis=1)
    pairs = np.unique(np.concatenate([pairs, pairs[::-1]], axis=1), axis=1)
    order = np.lexsort((far[pairs[0], pairs[1]], pairs[0]))
    start, end = pairs[:, order]
    rank = np.arange(len(start)) - np.searchsorted(start, start)
    offered = np.full((n, int(rank.max(initial=0)) + 1), -1)
    offered[start, rank] = end
    return _diverse(far, offered, far, most).astype("int32")


def _nearest(distances: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest of each row, nearest first."""
    count = min(count, distances.shape[1])
    near = np.argpartition(distances, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(distances, near, axis=1), axis=1), axis=1)


def _diverse(far: np.ndarray, offered: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
    """Pick up to ``most`` of the offered points: first those nearer to the point than to any picked one."""
    n = len(far)
    rows = np.arange(n)
    picked = np.full((n, most), -1)
    count = np.zeros(n, dtype=int)
    passed = np.zeros(offered.shape, dtype=bool)
    for fill in (False, True):
        for k in range(offered.shape[1]):
            point = offered[:, k]
            away = np.where(point >= 0, distances[rows, point], np.inf)
            good = np.isfinite(away) & (count < most) & ~passed[:, k]
            if not fill:
                between = np.where(picked >= 0, far[point[:, None], picked], np.inf)
                good &= (between > away[:, None]).all(axis=1)
            picked[rows[good], count[good]] = point[good]
            count += good
            passed[:, k] |= good
    return picked


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Follow links from ``start`` towards each query; returns the best positions found, nearest first."""
    rows = np.arange(len(queries))[:, None]

    def distance(at: np.ndarray) -> np.ndarray:
        return ((points[at] - queries[:, None, :]) ** 2).sum(axis=2)

    best = start[:, None]
    away = distance(best)
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)  # the last column stands for "no neighbour"
    seen[:, -1] = True
    seen[rows, best] = True
    done = np.zeros(best.shape, dtype=bool)
    while not done.all():
        waiting = np.where(done, np.inf, away)
        at = waiting.argmin(axis=1)[:, None]
        open_ = np.isfinite(np.take_along_axis(waiting, at, axis=1))
        np.put_along_axis(done, at, True, axis=1)
        reached = np.where(open_, links[np.take_along_axis(best, at, axis=1)[:, 0]], -1)
        new = ~seen[rows, reached]
        seen[rows, reached] = True
        best = np.concatenate([best, np.maximum(reached, 0)], axis=1)
        away = np.concatenate([away, np.where(new, distance(np.maximum(reached, 0)), np.inf)], axis=1)
        done = np.concatenate([done, ~new], axis=1)
        keep = np.argsort(away, axis=1, kind="stable")[:, :beam]
        best, away, done = (np.take_along_axis(x, keep, axis=1) for x in (best, away, done))
    return np.where(np.isfinite(away), best, -1)


def search(
    index: DataFrame, queries: DataFrame, key: str, vector: str, nearest: int = 10, graph: Graph = Graph()
) -> DataFrame:
    """The nearest indexed vectors of each query, without the query's own id.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller vec_id.  Unusable queries,
    queries without an id and queries without vectors of their length give no
    rows.  Each row asked is a query of its own, also if it repeats an id.
    ``index`` is read several times, so it should be a stored table.
    """
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = asked.where(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()))
    pairs = meet(index, asked, graph.query_block).select(
        *index.columns, F.col("asked.query").alias("numbers"), F.col("asked.id").alias("ids"), F.flatten("asked.vector").alias("asked")
    )

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _visited(row, nearest, graph.beam)

    found = pairs.mapInPandas(visit, FOUND)
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def _visited(shard: object, nearest: int, beam: int) -> pd.DataFrame:
    """The nearest vectors of one shard for one block of queries."""
    points = np.frombuffer(shard.vectors).reshape(-1, shard.dim)
    queries = np.asarray(shard.asked, dtype=float).reshape(-1, shard.dim)
    ids = np.asarray(shard.ids)
    at = np.zeros(len(queries), dtype=int)
    layers = list(zip(shard.layer_nodes, shard.layer_links))
    for i, (nodes, links) in enumerate(layers):
        nodes = np.frombuffer(nodes, dtype="int32")
        links = np.frombuffer(links, dtype="int32").reshape(len(nodes), -1)
        lowest = i == len(layers) - 1
        start = np.searchsorted(nodes, at)
        best = _walk(points[nodes], links, queries, start, max(beam, 2 * nearest) if lowest else 1)
        at = nodes[best[:, 0]]
    query, column = np.nonzero(best >= 0)
    place = best[query, column]
    # Each place stands for all ids of its vector, smallest first; more than nearest + 1 can't be among the nearest.
    first = np.asarray(shard.copies_from)
    copies = np.minimum(first[place + 1] - first[place], nearest + 1)
    query, place = np.repeat(query, copies), np.repeat(place, copies)
    nth = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
    found = np.asarray(shard.vec_ids)[first[place] + nth]
    score = np.sqrt(((points[place] - queries[query]) ** 2).sum(axis=1))
    table = pd.DataFrame({"query": np.asarray(shard.numbers)[query], "query_id": ids[query], "vec_id": found, "score": score})
    table = table[table["query_id"] != table["vec_id"]].sort_values(["query", "score", "vec_id"])
    return table.groupby("query").head(nearest)
