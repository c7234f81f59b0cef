"""Join near copies by the Jaccard similarity of their word n-grams, exactly.

Texts are sets of shingles (runs of five words).  The heart is an R-tree over
count vectors: shingles are hashed into groups, a text is the point of its
counts per group, and two texts share at most the sum of the smaller counts.
The tree skips all pairs of nodes whose bound is too small, and the pairs left
are verified on their shingles.

A tree over the whole corpus would compare too much, so texts that can't be
similar are kept apart first, without losing a link:

* A text with over a fifth of its shingles nowhere else has no near copy.
* Equal sets are one point.
* Similar texts share one of their rarest shingles; texts chained by such
  sharing form a neighbourhood, and each neighbourhood gets its own tree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm import blocks as b
from revsight.llm.tables import stored
from revsight.operators.graph import components

GROUPS = 64  # coordinates of a count vector
LEAF = 32
TREE_ROWS = 2048  # a larger neighbourhood is compared in pairs of parts

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets: list[np.ndarray] = []
    weights = b.mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for low, high in b.slices(texts):
        data = _LOWER[np.frombuffer(b" ".join(texts[low:high]) + b" ", dtype=np.uint8)]
        space = _SPACE[data]
        inside = np.concatenate([[False], ~space])
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(~inside[1:] & inside[:-1])
        hashes = b.SubstringHashes(data).of(starts, ends)
        count = max(0, len(hashes) - words + 1)
        runs = np.zeros(count, dtype=np.uint64)
        for i in range(words):
            runs += hashes[i : i + count] * weights[i]
        runs = b.mixed(runs)
        limits = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts[low:high]]))
        for first, last in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if last - first >= words:
                sets.append(np.unique(runs[first : last - words + 1]))
            elif last > first:
                few = hashes[first:last]
                sets.append(b.mixed((few * weights[: len(few)]).sum(keepdims=True) + np.uint64(len(few))))
            else:
                sets.append(hashes[:0])
    return sets


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """What a set of this size must at least share with any similar one."""
    return -(-percent * size // 100)


class Tree:
    """An R-tree over count vectors, as arrays of node bounds."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.points, self.sizes = points, sizes
        self.members: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.most: list[np.ndarray] = []
        self.least_size: list[int] = []
        self._add(np.arange(len(points)))

    def _add(self, members: np.ndarray) -> int:
        node = len(self.members)
        points = self.points[members]
        self.members.append(members)
        self.children.append(None)
        self.most.append(points.max(axis=0))
        self.least_size.append(int(self.sizes[members].min()))
        if len(members) > LEAF:
            order = np.argsort(points[:, np.argmax(points.max(axis=0) - points.min(axis=0))], kind="stable")
            half = len(members) // 2
            self.children[node] = (self._add(members[order[:half]]), self._add(members[order[half:]]))
        return node

    def pairs(self, percent: int, joined: "Joined"):
        """Pairs of points whose bound lets them be similar, but for those joined already."""
        waiting = [(0, 0)]
        while waiting:
            one, two = waiting.pop()
            shared = np.minimum(self.most[one], self.most[two]).sum()
            if (100 + percent) * shared < percent * (self.least_size[one] + self.least_size[two]):
                continue
            if self.children[one] is None and self.children[two] is None:
                yield from self._leaf_pairs(one, two, percent, joined)
            elif one == two:
                left, right = self.children[one]
                waiting += [(left, right), (right, right), (left, left)]
            elif self.children[two] is None or self.children[one] and len(self.members[one]) >= len(self.members[two]):
                waiting += [(child, two) for child in self.children[one]]
            else:
                waiting += [(one, child) for child in self.children[two]]

    def _leaf_pairs(self, one: int, two: int, percent: int, joined: "Joined"):
        rows, columns = self.members[one], self.members[two]
        shared = np.minimum(self.points[rows][:, None], self.points[columns][None]).sum(axis=2)
        fits = (100 + percent) * shared >= percent * (self.sizes[rows][:, None] + self.sizes[columns][None])
        fits &= joined.roots(rows)[:, None] != joined.roots(columns)[None]
        if one == two:
            fits = np.triu(fits, 1)
        for i, j in zip(*np.nonzero(fits)):
            yield int(rows[i]), int(columns[j])


class Joined:
    """Which points are known to be connected."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def roots(self, points: np.ndarray) -> np.ndarray:
        return np.array([self.root(i) for i in points.tolist()])


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that connect all similar sets; links inside a connected part may be left out."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
    joined = Joined(len(sets))
    links = []
    for i, j in Tree(points, sizes).pairs(percent, joined):
        one, two = joined.root(i), joined.root(j)
        if one == two:
            continue
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
            joined.parent[max(one, two)] = min(one, two)
            links.append((i, j))
    return links


def join_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: its number of shingles and its component.

    Two texts link when their shingles' Jaccard similarity is at least
    ``percent``.  ``component_id`` is the smallest id reachable by links.
    Letters A to Z are lower-cased; words stand between ASCII white space; a
    text of fewer words is one shingle.  Null texts and texts without words
    have none and link with nothing.  Rows that share an id share its
    links.  Null ids come out null and count as the smallest.  An empty table
    gives no rows; other columns are not read.
    """
    texts, block_count = b.text_blocks(docs, key, text)
    buckets = min(block_count, b.MOST_BUCKETS)

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shingles = np.concatenate(_shingle_sets(rows["text"].tolist(), words))
        code, count = np.unique(b.codes(shingles, buckets), return_counts=True)
        columns = {"code": code.astype("<u4"), "texts": count.astype("<u4")}
        return b.packed("bucket", (code >> np.uint64(32)).astype("int32"), columns).assign(block=key[0])

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        code, count = b.unpacked(rows["code"], "<u4"), b.unpacked(rows["texts"], "<u4")
        block = b.repeated_for(rows["code"], rows["block"], "<u4")
        _, group = np.unique(code, return_inverse=True)
        total = np.bincount(group, weights=count)[group]
        shared = total > 1
        columns = {"code": code[shared], "texts": total[shared].astype("<u4")}
        return b.packed("block", block[shared], columns).assign(bucket=key[0])

    def describe(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        low = b.unpacked(answers["code"], "<u4").astype(np.uint64)
        bucket = b.repeated_for(answers["code"], answers["bucket"], "<u4").astype(np.uint64)
        known = (bucket << np.uint64(32)) | low
        order = np.argsort(known)
        known, texts_with = known[order], b.unpacked(answers["texts"], "<u4")[order]
        out = []
        for doc_id, shingles in zip(rows["doc_id"], _shingle_sets(rows["text"].tolist(), words)):
            size = len(shingles)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if size else None
            code = b.codes(shingles, buckets)
            at = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
            shared = known[at] == code if len(known) else np.zeros(size, dtype=bool)
            need = _least_shared(size, percent)
            if size and shared.sum() >= need:
                spread = np.where(shared, texts_with[at], 1)
                rarest = np.lexsort((shingles, spread))[: size - need + 1]
                rare = shingles[rarest[shared[rarest]]].view(np.int64)
                out.append((doc_id, size, digest, shingles.tobytes(), rare))
            else:
                out.append((doc_id, size, digest, None, None))
        return pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "shingles", "rare"])

    sent = texts.groupBy("block").applyInPandas(send, "bucket int, block int, code binary, texts binary")
    answers = sent.groupBy("bucket").applyInPandas(compare, "bucket int, block int, code binary, texts binary")
    described = stored(
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            describe, "doc_id long, n_shingles long, digest binary, shingles binary, rare array<long>"
        )
    )
    found = _joined(described, percent)
    return found.select(b.id_or_null("doc_id"), "n_shingles", b.id_or_null("component_id"))


def _joined(described: DataFrame, percent: int) -> DataFrame:
    """The rows of ``described`` with the smallest id that each can reach."""
    # Equal sets are one point, which gets a number here and keeps it in the stored table.
    candidates = described.where("shingles is not null")
    first = stored(candidates.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    points = candidates.join(first, "digest").where("doc_id = first_id").dropDuplicates(["digest"])
    points = stored(points.select(F.monotonically_increasing_id().alias("point"), "digest", "shingles", "rare"))

    sharing = points.select("point", F.explode("rare").alias("shingle"))
    heads = sharing.groupBy("shingle").agg(F.min("point").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = sharing.join(heads, "shingle").where("point != head").select("point", "head").distinct()
    places = components(near, "point", "head")

    rows = stored(described.select("doc_id", "n_shingles", "digest").join(points.select("digest", "point"), "digest", "left"))
    with_id = rows.where((F.col("doc_id") != b.NO_ID) & F.col("point").isNotNull())
    several = with_id.groupBy("doc_id").agg(F.min("point").alias("one"), F.max("point").alias("last")).where("one != last")
    same_id = with_id.join(several, "doc_id").select("one", F.col("point").alias("other"))
    links = components(_verified(points, places, percent).unionByName(same_id), "one", "other")

    linked = stored(rows.join(links, F.col("point") == F.col("node"), "left").withColumn("component", F.coalesce("component", "point")))
    first = stored(linked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    found = linked.join(first, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    # A row without near copies reaches what other rows of its id reach.
    shared = found.where(F.col("doc_id") != b.NO_ID).groupBy("doc_id").agg(F.min("component_id").alias("least"), F.count(F.lit(1)).alias("n"))
    found = found.join(shared.where("n > 1").drop("n"), "doc_id", "left")
    return found.withColumn("component_id", F.least("component_id", "least"))


def _verified(points: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) that connect all similar points of each neighbourhood."""
    sizes = places.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("parts"))
    tasks = -(-places.count() // TREE_ROWS) * 4 + 1
    part = F.pmod(F.xxhash64("point"), F.col("parts"))
    # A neighbourhood of several parts is compared once for every two of them.
    other = F.explode(
        F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
            F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part"))
        )
    )
    rows = (
        points.select("point", "shingles")
        .join(places, F.col("point") == F.col("node"))
        .join(sizes, "component")
        .withColumn("part", part)
        .select("point", "shingles", "component", "part", "parts", other.alias("other"))
        .select(
            "point",
            "shingles",
            F.struct("component", F.least("part", "other"), F.greatest("part", "other")).alias("place"),
            "parts",
        )
        .withColumn("place", F.xxhash64("place"))
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod("place", F.lit(tasks))).otherwise(F.col("place")))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("place"):
            ids = group["point"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
            found += [(ids[i], ids[j]) for i, j in _links(sets, percent)]
        return pd.DataFrame(found, columns=["one", "other"], dtype="int64")

    return rows.groupBy("task").applyInPandas(link, "one long, other long")
