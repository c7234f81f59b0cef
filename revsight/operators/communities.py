"""Reviewers and reviews that belong together: friends at one business, and campaigns that reuse a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.operators.graph import components
from revsight.sources.store import kept

BUCKET_BYTES = 4 << 20  # of texts, for each bucket that their runs are dealt to
MOST_BUCKETS = 4096


def friend_reviewers(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Per business: its reviewers, how many are friends of each other, and how each side rates it.

    Friends are two reviewers of whom at least one lists the other.  Each pair
    is looked up from the one with fewer businesses, so a busy reviewer with
    many friends doesn't multiply.
    """
    rated = reviews.where("user_id is not null").groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    rated = kept(rated, "reviewers")
    busy = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("at"))

    listed = members.select("user_id", F.explode("friends").alias("friend")).where("user_id != friend")
    pairs = listed.select(F.least("user_id", "friend").alias("one"), F.greatest("user_id", "friend").alias("other")).distinct()
    pairs = pairs.join(busy.select(F.col("user_id").alias("one"), F.col("at").alias("one_at")), "one")
    pairs = pairs.join(busy.select(F.col("user_id").alias("other"), F.col("at").alias("other_at")), "other")
    fewer = F.col("one_at") <= F.col("other_at")
    pairs = pairs.select(F.when(fewer, F.col("one")).otherwise(F.col("other")).alias("user_id"),
                         F.when(fewer, F.col("other")).otherwise(F.col("one")).alias("friend"))
    at = rated.select("business_id", "user_id")
    met = kept(at.join(pairs, "user_id").join(at.withColumnRenamed("user_id", "friend"), ["business_id", "friend"]), "friends")

    connected = met.select("business_id", "user_id").union(met.select("business_id", "friend")).distinct()
    rated = rated.join(connected.withColumn("connected", F.lit(True)), ["business_id", "user_id"], "left")
    known = F.coalesce("connected", F.lit(False))
    stars = {name: F.try_divide(F.sum(F.when(side, F.col("stars"))), F.sum(F.when(side, F.col("n"))))
             for name, side in (("connected_stars", known), ("other_stars", ~known))}
    per_business = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviewers"), F.count_if(known).alias("connected_reviewers"),
        *[value.alias(name) for name, value in stars.items()])
    friends = met.groupBy("business_id").agg(F.count(F.lit(1)).alias("friend_pairs"))
    return per_business.join(friends, "business_id", "left").fillna(0, ["friend_pairs"]).select(
        "business_id", "reviewers", "friend_pairs", "connected_reviewers", *stars)


def text_campaigns(reviews: DataFrame, run_words: int = 7, min_businesses: int = 3) -> DataFrame:
    """Reviews that share runs of words, directly or through others, over several businesses.

    Words are runs of letters and digits in lower case.
    """
    texts = reviews.where("review_text is not null")
    found = components(_shared_runs(texts, run_words), "one", "other")
    told = reviews.select(F.xxhash64("review_id").alias("node"), "review_id", "user_id", "business_id", "review_ts")
    found = kept(told.join(found, "node").drop("node"), "campaigns")
    campaigns = found.groupBy("component").agg(
        F.min("review_id").alias("campaign_id"),
        F.count(F.lit(1)).alias("campaign_reviews"), F.count_distinct("user_id").alias("campaign_authors"),
        F.count_distinct("business_id").alias("campaign_businesses"),
        F.min("review_ts").alias("first_ts"), F.max("review_ts").alias("last_ts"))
    return found.select("review_id", "component").join(campaigns.where(F.col("campaign_businesses") >= min_businesses), "component").select(
        "review_id", "campaign_id", "campaign_reviews", "campaign_authors", "campaign_businesses", "first_ts", "last_ts")


def _shared_runs(texts: DataFrame, run_words: int) -> DataFrame:
    """Links (one, other) between hashed review ids that connect all reviews which share a run of words.

    A run travels as a 64-bit hash to a bucket that a second hash chooses, in
    packed arrays and at most once from each batch of texts, however many
    texts hold it.  Its texts are linked to one of them, not to each other.
    """
    size = texts.agg(F.sum(F.octet_length("review_text"))).first()[0] or 0
    buckets = min(size // BUCKET_BYTES + 1, MOST_BUCKETS)
    weights = np.random.default_rng(run_words).integers(0, 1 << 63, (2, run_words), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def links(run: np.ndarray, text: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
        """Each text with the first that holds the same run, and where each distinct run comes first."""
        _, first, group = np.unique(run, return_index=True, return_inverse=True)
        pairs = pd.DataFrame({"one": text[first][group], "other": text})
        return pairs[pairs["one"] != pairs["other"]].drop_duplicates(), first

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = np.concatenate([*rows["words"], np.zeros(0, dtype=np.int64)]).astype(np.int64).view(np.uint64)
            owner = np.repeat(np.arange(len(rows)), rows["words"].map(len))
            count = max(0, len(words) - run_words + 1)
            run, place = (sum((words[i:i + count] * w for i, w in enumerate(row)), np.zeros(count, dtype=np.uint64)) for row in weights)
            whole = owner[:count] == owner[len(owner) - count:]
            run, place = run[whole], (place[whole] >> np.uint64(20)) % np.uint64(buckets)
            text = rows["text"].to_numpy()[owner[:count][whole]]
            here, first = links(run, text)
            first = first[np.argsort(place[first], kind="stable")]
            bucket, starts = np.unique(place[first], return_index=True)
            parts = [part for part in np.split(first, starts[1:]) if len(part)]
            yield pd.DataFrame({"bucket": bucket.astype(np.int32), "runs": [run[part].tobytes() for part in parts],
                                "texts": [text[part].tobytes() for part in parts], "one": None, "other": None})
            if len(here):
                pairs = {name: [here[name].to_numpy().tobytes()] for name in ("one", "other")}
                yield pd.DataFrame({"bucket": [int(here["one"].iloc[0] % buckets)], "runs": None, "texts": None, **pairs})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        run, text, one, other = (np.frombuffer(b"".join(rows[c].dropna()), dtype=np.int64) for c in ("runs", "texts", "one", "other"))
        return pd.concat([links(run, text)[0], pd.DataFrame({"one": one, "other": other})]).drop_duplicates()

    words = F.array_remove(F.split(F.lower("review_text"), r"[^\p{L}\p{N}]+"), "")
    hashed = texts.select(F.xxhash64("review_id").alias("text"), F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
    sent = hashed.mapInPandas(send, "bucket int, runs binary, texts binary, one binary, other binary")
    return sent.groupBy("bucket").applyInPandas(meet, "one long, other long")
