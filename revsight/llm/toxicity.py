"""Score texts for toxicity by their highest-scoring passages.

Words weigh the log-odds of standing in a toxic text, with a Dirichlet prior
from the whole vocabulary.  A linear scan finds every maximal run of tokens
whose weights add up highest.  The runs of a text are set against what chance
gives in a text of its length (extreme-value statistics), and a logistic
curve fitted to the labels turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+")
TOKEN_SQL = r"[\p{L}\p{N}_]+"
PASSAGE = 100  # tokens within which a repeated word adds nothing


@dataclass(frozen=True)
class Model:
    """What scoring a text needs; its size is bounded by ``fit``'s parameters."""

    weights: dict[str, float]  # tokens whose odds differ from the rest's
    other: float  # weight of every other token
    decay: float  # lambda of the extreme-value distribution
    density: float  # its K
    slope: float
    offset: float


def segments(at: np.ndarray, gain: np.ndarray, other: float) -> list[float]:
    """Scores of all maximal scoring runs, in one pass.

    Token ``at[i]`` weighs ``gain[i]``; every token between weighs ``other``,
    which is negative.  A run is maximal if no run around it scores more and
    none inside it either.
    """
    runs: list[tuple[float, float]] = []  # the sum before a run, and after it
    links: list[int] = []  # the last earlier run that began lower
    total, before = 0.0, -1
    for place, score in zip(at.tolist(), gain.tolist()):
        total += other * (place - before - 1)
        before = place
        left, total = total, total + score
        if score <= 0:
            continue
        right = total
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][0] >= left:
                j = links[j]
            if j < 0 or runs[j][1] >= right:
                runs.append((left, right))
                links.append(j)
                break
            left = runs[j][0]
            del runs[j:], links[j:]
    return [right - left for left, right in runs]


def evidence(text: str, model: Model) -> tuple[float, int]:
    """How far the passages of a text exceed chance, and how many do.

    A word speaks once in a passage, however often it repeats there, and
    again further on: after ``PASSAGE`` tokens, or later if it takes the tokens
    between longer to outweigh it, so that no single word adds up.
    """
    tokens = TOKEN.findall(text.lower())
    weights = model.weights
    silent: dict[str, float] = {}  # where a word may speak again
    found = []
    for i, t in enumerate(tokens):
        if t in weights and i >= silent.get(t, 0):
            silent[t] = i + max(PASSAGE, abs(weights[t] / model.other))
            found.append((i, weights[t]))
    if not found:
        return 0.0, 0
    at, gain = zip(*found)
    scores = segments(np.array(at), np.array(gain), model.other)
    by_chance = math.log(model.density * len(tokens) + 1)
    beyond = [s for s in (model.decay * s - by_chance for s in scores) if s > 0]
    return math.log1p(sum(beyond)), len(beyond)


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    most_rows: int = 20_000,
    prior: float = 1.0,
    least_z: float = 3.0,
    most_tokens: int = 50_000,
) -> Model:
    """Learn a model from rows labelled 1 (toxic) or 0.

    Fits on at most about ``most_rows`` rows, picked by the hash of their
    text; null labels are left out, null texts are empty.  Equal texts count
    once, and so does a word within a text.  At most
    ``most_tokens`` tokens, the most telling ones, get a weight of their own.
    Without rows of both labels every text scores the share of label 1 (0.5
    without any label).
    """
    rows = labelled.select(
        F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"), F.col(label).cast("int").alias("label")
    ).where("label in (0, 1)")
    share = min(1.0, most_rows / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = rows.groupBy("text").agg(F.max("label").alias("label"))  # copies would make a text's chance words typical
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        rate = 0.5 if not sizes else min(max(float(next(iter(sizes))), 1e-3), 1 - 1e-3)
        return Model({}, -1.0, 1.0, 1.0, 0.0, math.log(rate / (1 - rate)))

    token = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TOKEN_SQL), F.lit(0))))
    counts = rows.select("label", token.alias("token")).groupBy("token").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    sums = counts.agg(F.sum("toxic"), F.sum("clean"), F.count(F.lit(1))).first()
    toxic_all, clean_all, vocabulary = (float(x or 0) for x in sums)
    mass = prior * vocabulary
    # Each token's prior is its share of the vocabulary's counts in both classes together.
    expected = (F.col("toxic") + F.col("clean")) * (mass / max(1.0, toxic_all + clean_all))
    in_toxic, in_clean = F.col("toxic") + expected, F.col("clean") + expected
    odds = F.log(in_toxic / (toxic_all + mass - in_toxic)) - F.log(in_clean / (clean_all + mass - in_clean))
    telling = (
        counts.select("token", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
        .where(F.abs("z") >= least_z)
        .orderBy(F.abs("z").desc(), "token")
        .limit(most_tokens)
        .collect()
    )
    weights = {r["token"]: r["odds"] for r in telling}
    model = Model(weights, -0.05, 1.0, 0.05, 1.0, 0.0)
    return _calibrated(rows, model)


def _calibrated(rows: DataFrame, model: Model) -> Model:
    """Fit the logistic curve to the evidence of the labelled texts."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [evidence(t, model)[0] for t in batch["text"]], "label": batch["label"]})

    sample = rows.mapInPandas(measured, "x double, label int").toPandas()
    x, y = sample["x"].to_numpy(), sample["label"].to_numpy(dtype=float)
    coefficients = np.zeros(2)
    design = np.column_stack([x, np.ones_like(x)])
    for _ in range(50):  # Newton steps with a small ridge, so separable labels stay finite
        p = 1 / (1 + np.exp(-np.clip(design @ coefficients, -30, 30)))
        slope = design.T @ (y - p) - 0.1 * coefficients
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    return Model(model.weights, model.other, model.decay, model.density, *map(float, coefficients))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, score from 0 to 1, and toxic passages found.

    Null texts are empty; an empty text scores as one without evidence.  An
    empty table gives no rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [evidence(t.as_py(), model) for t in batch.column("text")]  # one text at a time leaves Arrow
            logit = np.array([x for x, _ in found], dtype=float) * model.slope + model.offset
            scores = pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
            passages = pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, passages], ["doc_id", "score", "passages"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, passages long")


def held_out(key: Column) -> Column:
    """Rows kept from learning: a fifth, by the checksum of the id."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
