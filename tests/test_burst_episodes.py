"""The burst stream against a brute-force chain over all rows, however they arrive."""

import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from revsight.streaming.burst_episodes import POSTED, watch_bursts

GAP = timedelta(seconds=1800)


def made_up_rows():
    """Bursts over midnight, exact gaps, repeated lines, nulls and bad dates, made up for the test."""
    chance = random.Random(11)
    start = datetime(2022, 1, 1, 20, tzinfo=timezone.utc)
    rows = []
    for user in range(12):
        at = start + timedelta(hours=chance.randint(0, 5))
        for n in range(60):
            at += timedelta(seconds=chance.choice([0, 60, 300, 900, 1799, 1800, 1801, 4000] if user % 3 else [60, 200]))
            rows.append((f"r{user}-{n}", f"u{user}", chance.choice(["b1", "b2", "b3", None]), f"{at:%Y-%m-%d %H:%M:%S}"))
    for n in range(200):  # a chain of more than two days
        at = start + timedelta(seconds=1000 * n if n % 40 > 8 else 1000 * (n - n % 40) + 10 * (n % 40))
        rows.append((f"long-{n}", "long", f"b{n % 5}", f"{at:%Y-%m-%d %H:%M:%S}"))
    rows += chance.sample(rows, 80)
    rows += [(r, u, "other", d) for r, u, _, d in chance.sample(rows, 20)]
    rows += [(None, "u1", "b1", rows[0][3]), ("x", None, "b1", rows[0][3]), ("y", "u1", "b1", "not a date"), ("z", "u1", "b1", None)]
    return rows


def episodes(rows):
    by_user = defaultdict(lambda: defaultdict(set))
    for review, user, business, date in rows:
        try:
            at = datetime.strptime(date or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if review is not None and user is not None:
            by_user[user][at, review].add(business)
    found = set()
    for user, postings in by_user.items():
        chains = []
        for at, review in sorted(postings):
            if not chains or at - chains[-1][-1][0] > GAP:
                chains.append([])
            chains[-1].append((at, review))
        for chain in chains:
            peak = max(sum(at - GAP <= other <= at for other, _ in chain) for at, _ in chain)
            if peak >= 8:
                businesses = set().union(*(postings[p] for p in chain)) - {None}
                found.add((user, chain[0][0], chain[-1][0], len(chain), len(businesses), peak))
    return found


def test_late_rows_restarts_and_order_make_no_difference(spark):
    rows = made_up_rows()
    expected = episodes(rows)
    assert len(expected) > 10
    for seed in (1, 2):
        mixed = random.Random(seed).sample(rows, len(rows))
        folder = tempfile.mkdtemp(prefix="run-")
        landing, run = f"{folder}/landing", (f"{folder}/pieces", f"{folder}/progress")
        for part in range(3):
            spark.createDataFrame(mixed[part::3], POSTED).repartition(2).write.mode("append").parquet(landing)
            got = [tuple(r) for r in watch_bursts(spark, landing, *run, max_files_per_trigger=1 + 9 * part).collect()]
            seen = [r for p in range(part + 1) for r in mixed[p::3]]
            assert sorted(got) == sorted(episodes(seen))
        assert sorted(tuple(r) for r in watch_bursts(spark, landing, *run).collect()) == sorted(expected)


def test_no_postings_give_no_episodes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], POSTED).write.parquet(f"{folder}/landing")
    assert watch_bursts(spark, f"{folder}/landing", f"{folder}/pieces", f"{folder}/progress").count() == 0


def test_many_small_files_are_one_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(f"r{n}", "u", f"b{n % 3}", f"2022-01-01 10:{n // 60:02}:{n % 60:02}") for n in range(120)]  # made up for the test
    spark.createDataFrame(rows, POSTED).repartition(120, "review_id").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/landing")
    found = watch_bursts(spark, f"{folder}/landing", f"{folder}/pieces", f"{folder}/progress").collect()
    assert [(r["postings"], r["businesses"], r["peak_30m"]) for r in found] == [(120, 3, 120)]
    assert [r["batch"] for r in spark.read.parquet(f"{folder}/pieces").select("batch").distinct().collect()] == [0]
