"""Exact vector searches against brute force, on vectors that the tests build."""

import numpy as np
import pytest

from revsight.llm import hard_negatives, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, dim int, shard int, vector string, query int, rank int, score int"


@pytest.fixture(scope="module")
def rows():
    """Vectors of uneven length with ties, copies, zeros, other dimensions and unusable ones."""
    chance = np.random.default_rng(3)
    found = []
    for i in range(400):
        vector = chance.normal(size=6) * chance.choice([0.05, 0.2, 1.0])
        found.append((i, [float(np.float32(x)) for x in vector], int(chance.integers(4))))
    for i in range(400, 430):
        found.append((i, found[7][1], i % 3))  # one vector many times
    found += [(430 + i, [1.0, 0.5], i % 2) for i in range(5)]
    found += [
        (500, None, 1), (600, [0.0] * 6, 1), (601, [0.0] * 6, 2), (700, [float("nan")] * 6, 1), (800, [1.0, None] * 3, 1),
        (900, [float("inf")] * 6, 1), (1000, [0.5] * 6, None), (1100, [], 1), (None, [0.5] * 6, 1), (1200, [0.3] * 6, 9),
    ]
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 1, "x", 1, 1, 1) for r in rows], SCHEMA)


def whole(rows, labelled):
    """The vectors that take part, as whole numbers."""
    good = {}
    for key, vector, label in rows:
        if key is None or not vector or (labelled and label is None):
            continue
        if all(x is not None and np.isfinite(x) for x in vector):
            good[key] = (np.floor(256 * np.array(vector)).astype(int), label)
    return good


def ranked(good, own, accept):
    """(score, id) of all accepted others, the best first."""
    vector = good[own][0]
    found = [(int(v @ vector), k) for k, (v, label) in good.items() if k != own and len(v) == len(vector) and accept(label)]
    return sorted(found, key=lambda f: (-f[0], f[1]))


def test_highest_products_equal_brute_force(spark, rows):
    vectors = frame(spark, rows)
    lists = top_products.build_lists(vectors, shard_rows=100)
    found = top_products.search(lists, vectors.where("vec_id % 5 = 0"), best=5, block_rows=20).collect()
    good = whole(rows, labelled=False)
    expected = {
        (q, rank, key, score)
        for q in good if q % 5 == 0
        for rank, (score, key) in enumerate(ranked(good, q, lambda label: True)[:5], 1)
    }
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_search_stops_early():
    """A long vector ahead of all others ends the search before most are read."""
    points = np.ones((1000, 2))
    points[10] = [50, 50]
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return super().__getitem__(at)

    order = np.argsort(points, axis=0, kind="stable").T
    places, scores = top_products.highest_products(points.view(Counted), np.arange(1000), order, np.ones(2), None, 1)
    assert (list(places), list(scores)) == ([10], [100])
    assert sum(read) < 100


@pytest.mark.parametrize("percent", [(30, 90), (0, 100), (95, 99)])
def test_hard_negatives_equal_brute_force(spark, rows, percent):
    vectors = frame(spark, rows)
    buckets = hard_negatives.build_buckets(vectors, shard_rows=150, bucket_rows=32)
    found = hard_negatives.mine(buckets, vectors.where("vec_id % 10 = 0"), percent=percent, block_rows=16).collect()
    good = whole(rows, labelled=True)
    expected = set()
    for anchor in (k for k in good if k % 10 == 0):
        own = good[anchor][1]
        others = ranked(good, anchor, lambda label: label != own)
        for positive, key in ranked(good, anchor, lambda label: label == own)[:5]:
            fit = [o for o in others if percent[0] * positive <= 100 * o[0] <= percent[1] * positive][:10]
            expected |= {(anchor, key, rank, k, positive, score) for rank, (score, k) in enumerate(fit, 1)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_empty_tables_give_no_rows(spark, rows):
    vectors, none = frame(spark, rows[:20]), frame(spark, [])
    for candidates, queries in [(none, vectors), (vectors, none), (none, none)]:
        assert top_products.search(top_products.build_lists(candidates), queries).count() == 0
        assert hard_negatives.mine(hard_negatives.build_buckets(candidates), queries).count() == 0


def test_repeated_ids_are_asked_one_by_one(spark):
    vectors = frame(spark, [(1, [1.0], 0), (1, [2.0], 0), (2, [3.0], 0), (2, [3.0], 0)])
    found = top_products.search(top_products.build_lists(vectors, scale=1), vectors, scale=1).collect()
    assert sorted(tuple(r) for r in found if r.query_id == 1) == [(1, 1, 2, 3), (1, 1, 2, 6), (1, 2, 2, 3), (1, 2, 2, 6)]
