"""Isolation forest on Spark (Liu, Ting and Zhou, ICDM 2008).

Spark ML has no isolation forest, so it is built from Spark primitives:

1. A hash-chosen pool of rows (one hash per row, so independent of order and
   partitioning) is drawn from the matrix; each tree then takes the
   ``sample_size`` pool rows with the smallest per-tree hash.
2. Trees are grown in parallel with ``applyInPandas``, one group per tree,
   each from at most ``sample_size`` rows.  Depth is limited to
   ceil(log2(sample_size)).
3. The trees (at most trees x (2 x sample_size - 1) nodes: a fixed bound) are
   collected, broadcast and applied to every row in Arrow batches with
   ``mapInPandas``.  Score = 2^(-mean path length / c(sample_size)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

EULER = 0.5772156649015329
NODE_SCHEMA = StructType([
    StructField("tree", LongType()), StructField("node", LongType()), StructField("feature", LongType()),
    StructField("split", DoubleType()), StructField("left", LongType()), StructField("right", LongType()),
    StructField("size", LongType()),
])


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful binary-search-tree lookup."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """One isolation tree as (node, feature, split, left, right, size) rows; leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx)])
        if parent is not None:
            nodes[parent][3 if side == "l" else 4] = node_id
        if depth >= depth_limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        q = int(rng.choice(candidates))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        nodes[node_id][1], nodes[node_id][2] = q, p
        stack.append((idx[~go_left], depth + 1, node_id, "r"))
        stack.append((idx[go_left], depth + 1, node_id, "l"))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(matrix: DataFrame, features: list[str], trees: int = 300, sample_size: int = 256,
                         seed: int = 42, key: str = "review_id") -> pd.DataFrame:
    """Grow the forest; returns the node table (bounded by trees x (2 x sample_size - 1))."""
    n = matrix.count()
    psi = max(1, min(sample_size, n))
    depth_limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    # A pool about twice what all trees need; then about 2 x psi candidates per tree.
    pool_fraction = min(1.0, 2.0 * trees * psi / max(n, 1))
    unit = F.lit(float(2 ** 63))
    u = F.abs(F.xxhash64(F.col(key), F.lit(seed))).cast("double") / unit
    pool = matrix.filter(u < F.lit(pool_fraction))
    pool_n = max(1, int(n * pool_fraction))
    pick = min(1.0, 2.0 * psi / pool_n)
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    chosen = F.filter(tree_ids, lambda t: (F.abs(F.xxhash64(F.col(key), t, F.lit(seed))).cast("double") / unit)
                      < F.lit(pick))
    members = pool.select(key, *features, F.explode(chosen).alias("tree"),).withColumn(
        "_h", F.xxhash64(F.col(key), F.col("tree"), F.lit(seed + 1)))
    ranked = members.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h", key))).filter(
        F.col("_r") <= psi)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", key])
        rng = np.random.default_rng([seed, t])
        rows = grow_tree(pdf[features].to_numpy(dtype=float), rng, depth_limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    nodes = ranked.select("tree", "_h", key, *features).groupBy("tree").applyInPandas(build, NODE_SCHEMA)
    table = nodes.toPandas().sort_values(["tree", "node"])
    table.attrs["sample_size"] = psi
    return table


def _pack(table: pd.DataFrame) -> dict:
    """The trees as arrays that all rows descend in step: a leaf leads to itself and knows its path length."""
    packed = []
    for _, nodes in table.groupby("tree", sort=True):
        feature, left, right = (nodes[c].to_numpy() for c in ("feature", "left", "right"))
        own, inner = np.arange(len(nodes)), feature >= 0
        depth = np.zeros(len(nodes), dtype=np.int64)
        for node in own[inner]:  # a node comes before its children
            depth[[left[node], right[node]]] = depth[node] + 1
        packed.append({
            "feature": np.where(inner, feature, 0), "split": nodes["split"].to_numpy(),
            "next": np.column_stack([np.where(inner, right, own), np.where(inner, left, own)]).ravel(),
            "path": depth + np.array([average_path(float(n)) for n in nodes["size"]]), "depth": int(depth.max()),
        })
    return {"trees": packed, "psi": table.attrs.get("sample_size", 256)}


def path_lengths(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Per row of ``x``, the sum of its path lengths in all trees."""
    values, start = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for tree in trees:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(tree["depth"]):
            goes_left = values.take(start + tree["feature"].take(node)) < tree["split"].take(node)
            node = tree["next"].take(2 * node + goes_left)
        total += tree["path"].take(node)
    return total


def score_isolation_forest(matrix: DataFrame, features: list[str], table: pd.DataFrame,
                           key: str = "review_id", places: int = 5) -> DataFrame:
    """Score every row; higher means easier to isolate (rarer)."""
    spark = matrix.sparkSession
    forest = spark.sparkContext.broadcast(_pack(table))
    out_schema = StructType([StructField(key, StringType()), StructField("isolation_score", DoubleType())])

    def score(batches):
        f = forest.value
        c_psi = average_path(f["psi"]) or 1.0
        for pdf in batches:
            mean_path = path_lengths(pdf[features].to_numpy(dtype=float), f["trees"]) / len(f["trees"])
            s = np.power(2.0, -mean_path / c_psi)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "isolation_score": np.round(s, places)})

    return matrix.select(key, *features).mapInPandas(score, out_schema)
