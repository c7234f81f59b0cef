"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

The search prunes by length and by coordinate.  Each shard sorts its vectors by
length and cuts them into buckets, and each bucket keeps one list per
coordinate, sorted by the coordinate of the normalised vectors.  A score that
must be reached sets, with the lengths, the angle that a vector may have to the
anchor at most, and so a range of values in each of the anchor's largest
coordinates.  Vectors that lie in all these ranges are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.shards import complete, deal, matrix, meet
from revsight.llm.tables import stored

BUCKETS = "dim int, shard int, bucket_rows int, vec_ids array<long>, labels array<string>, vectors binary, sorted binary"
FOUND = "query long, anchor_id long, positive int, positive_id long, positive_score long, vec_id long, score long"
FOCUS = 4  # coordinates of an anchor whose ranges are looked up
SLACK = 1e-9  # ranges are wider by this, for rounding


def build_buckets(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    shard_rows: int = 4096,
    bucket_rows: int = 1024,
) -> DataFrame:
    """One row per shard: its labelled vectors by falling length, and each bucket's sorted coordinates.

    A component x counts as floor(``scale`` * x).  Rows without an id or label
    and vectors that are null or hold null or non-finite components are left out.
    """
    rows = _labelled(vectors, key, vector, label)

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        points = matrix(shard["vector"].chunk(0), scale)
        longest = np.argsort(-np.linalg.norm(points, axis=1), kind="stable")
        points = points[longest]
        unit = _unit(points)
        sorted_ = [
            np.argsort(unit[at : at + bucket_rows], axis=0, kind="stable").T.ravel()
            for at in range(0, len(points), bucket_rows)
        ]
        row = {
            "dim": [points.shape[1]],
            "shard": shard["shard"][:1].to_pylist(),
            "bucket_rows": [bucket_rows],
            "vec_ids": [shard["vec_id"].take(longest).to_pylist()],
            "labels": [shard["label"].take(longest).to_pylist()],
            "vectors": [points.tobytes()],
            "sorted": [np.concatenate(sorted_).astype("<i4").tobytes()],
        }
        types = [*[pa.int32()] * 3, pa.list_(pa.int64()), pa.list_(pa.string()), pa.binary(), pa.binary()]
        return pa.table([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

    return stored(deal(rows, shard_rows).groupBy("dim", "shard").applyInArrow(build, BUCKETS))


def mine(
    buckets: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in a range of scores.

    Scores are inner products of whole numbers, exact up to 2**53; higher ones
    come first, ties by smaller id.  Positives are the anchor's best others of
    its label.  Negatives have another label and score from ``percent[0]`` to
    ``percent[1]`` percent of the positive, ends included; a positive that
    scores below 0 has none.  Rows with the anchor's id are never among them.
    Where there are fewer, all are returned.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Anchors that could not be in ``buckets`` themselves
    give no rows; each row asked is an anchor of its own, also if it repeats
    an id.
    """
    asked = _labelled(anchors, key, vector, label).withColumnRenamed("vec_id", "anchor_id")
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()))

    alone = F.struct(F.lit(0).alias("positive"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"))
    near = _best(buckets, asked.withColumn("wanted", F.array(alone)), True, positives, percent, scale, block_rows)
    near = near.groupBy("query").agg(
        F.collect_list(F.struct(F.col("rank").alias("positive"), F.col("vec_id").alias("id"), "score")).alias("wanted")
    )
    asked = stored(asked.join(near, "query"))
    hard = _best(buckets, asked, False, negatives, percent, scale, block_rows)
    return hard.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _labelled(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    rows = rows.select(
        F.col(key).cast("long").alias("vec_id"),
        F.col(label).cast("string").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("vector")))


def _best(
    buckets: DataFrame, asked: DataFrame, same_label: bool, most: int, percent: tuple[int, int], scale: int, block_rows: int
) -> DataFrame:
    """The best ``most`` vectors of all shards for each query and each wanted positive."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                yield _visited(batch.slice(pair, 1), same_label, most, percent, scale)

    pairs = meet(buckets, asked, block_rows).select("bucket_rows", "vec_ids", "labels", "vectors", "sorted", "asked")
    order = Window.partitionBy("query", "positive").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(visit, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


class Range(NamedTuple):
    """The scores that count for one positive."""

    low: float
    high: float


class Bucket(NamedTuple):
    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    order: np.ndarray  # per coordinate, the places sorted by it
    values: np.ndarray  # the coordinates of the normalised vectors in that order
    longest: float


def _unit(points: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(length > 0, length, 1)


def _visited(pair: pa.RecordBatch, same_label: bool, most: int, percent: tuple[int, int], scale: int) -> pa.RecordBatch:
    """The best of one shard for each query of one block."""
    ids = pair["vec_ids"].flatten().to_numpy()
    codes, names = pd.factorize(pair["labels"].flatten().to_pandas())
    code = {name: i for i, name in enumerate(names)}
    points = np.frombuffer(pair["vectors"][0].as_py()).reshape(len(ids), -1)
    order = np.frombuffer(pair["sorted"][0].as_py(), "<i4")
    buckets, step = [], pair["bucket_rows"][0].as_py()
    for at in range(0, len(ids), step):
        rows = slice(at, at + step)
        part = points[rows]
        places = order[at * points.shape[1] :][: part.size].reshape(-1, len(part))
        values = np.take_along_axis(_unit(part).T, places, axis=1)
        buckets.append(Bucket(part, ids[rows], codes[rows], places, values, np.linalg.norm(part[0])))

    asked = pair["asked"].flatten()
    vectors = matrix(asked.field("vector"), scale)
    found = []
    for i, query in enumerate(asked.field("wanted").to_pylist()):
        number, own = asked.field("query")[i].as_py(), asked.field("anchor_id")[i].as_py()
        ranges = [Range(-np.inf, np.inf)]
        if not same_label:
            ranges = [Range(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in query]
        label = code.get(asked.field("label")[i].as_py(), -1)
        for positive, (got, scores) in zip(query, best_in_ranges(buckets, vectors[i], own, label, same_label, ranges, most)):
            found += [
                (number, own, positive["positive"], positive["id"], positive["score"], int(v), int(s))
                for v, s in zip(got, scores)
            ]
    names = [c.split()[0] for c in FOUND.split(", ")]
    types = [pa.int32() if n == "positive" else pa.int64() for n in names]
    columns = list(zip(*found)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def best_in_ranges(
    buckets: list[Bucket], anchor: np.ndarray, own: int, label: int, same_label: bool, ranges: list[Range], most: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range, ids and scores of the ``most`` best vectors whose scores lie in it."""
    length = np.linalg.norm(anchor)
    ids, scores = np.zeros(0, dtype=int), np.zeros(0)
    picked = [slice(0, 0)] * len(ranges)
    needed = min((r.low for r in ranges if r.low <= r.high), default=np.inf)
    for bucket in buckets:
        if needed > length * bucket.longest * (1 + SLACK):
            break  # the vectors that follow are shorter still
        near = _in_focus(bucket, anchor, length, needed)
        near = near[((bucket.labels[near] == label) == same_label) & (bucket.ids[near] != own)]
        ids = np.concatenate([ids, bucket.ids[near]])
        scores = np.concatenate([scores, bucket.points[near] @ anchor])
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        picked = [_slice(scores, r, most) for r in ranges]
        kept = np.zeros(len(ids), dtype=bool)
        for part in picked:
            kept[part] = True
        ids, scores = ids[kept], scores[kept]
        picked = [_slice(scores, r, most) for r in ranges]
        # From now on a vector counts only if it reaches the last place of a range.
        needed = min(
            (scores[p.stop - 1] if p.stop - p.start == most else r.low for p, r in zip(picked, ranges) if r.low <= r.high),
            default=np.inf,
        )
    return [(ids[p], scores[p]) for p in picked]


def _slice(scores: np.ndarray, wanted: Range, most: int) -> slice:
    """Where the best ``most`` of the falling ``scores`` within a range stand."""
    start = int(np.searchsorted(-scores, -wanted.high))
    end = int(np.searchsorted(-scores, -wanted.low, side="right"))
    return slice(start, max(start, min(end, start + most)))


def _in_focus(bucket: Bucket, anchor: np.ndarray, length: float, needed: float) -> np.ndarray:
    """Places of the vectors that may score ``needed`` by their values in the anchor's largest coordinates."""
    if needed <= 0 or length == 0:
        return np.arange(len(bucket.ids))
    least = min(1.0, needed / (length * bucket.longest))  # the cosine that is needed
    wide = np.arccos(least) + SLACK
    hits = np.zeros(len(bucket.ids), dtype=int)
    focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
    for f in focus:
        angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
        low = np.cos(min(np.pi, angle + wide)) - SLACK
        high = np.cos(max(0.0, angle - wide)) + SLACK
        start, end = np.searchsorted(bucket.values[f], [low, high])
        hits[bucket.order[f, start:end]] += 1
    return np.flatnonzero(hits == len(focus))
