"""Scores learned from labelled rows, none of which has a part in its own score."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.sources.store import warehouse_root


def held_out_scores(rows: DataFrame, folds: int, **settings) -> DataFrame:
    """Add ``score``, how likely ``kind`` is 1, by logistic regression of the other folds.

    ``rows`` has ``fold`` from 0, ``features`` and ``kind``: 1, 0, or NULL for
    rows that teach nothing.  It is read several times, so it should be a
    stored table.  Where the other folds lack a kind, all scores are 0.5.
    """
    taught = rows.where("kind is not null")
    counts = {(row["fold"], row["kind"]): row["count"] for row in taught.groupBy("fold", "kind").count().collect()}

    def scored(fold: int) -> DataFrame:
        part = rows.where(F.col("fold") == fold)
        size = [sum(n for (f, k), n in counts.items() if f != fold and k == kind) for kind in (0, 1)]
        if not all(size):
            return part.withColumn("score", F.lit(0.5))
        # Both kinds weigh the same, so that a score of 0.5 speaks for neither.
        weight = F.when(F.col("kind") == 1, sum(size) / size[1]).otherwise(sum(size) / size[0])
        learner = LogisticRegression(labelCol="kind", weightCol="weight", **settings)
        # The stored model leaves out the training summary, which can't travel to tasks.
        path = warehouse_root(rows.sparkSession, "model")
        learner.fit(taught.where(F.col("fold") != fold).withColumn("weight", weight)).save(path)
        model = LogisticRegressionModel.load(path)
        # Sums of many numbers differ in their last digits from run to run.
        return model.transform(part).withColumn("score", F.round(vector_to_array("probability")[1], 6))

    return reduce(DataFrame.unionByName, [scored(f).select(*rows.columns, "score") for f in range(folds)])


def area(rows: DataFrame, score: str) -> float | None:
    """How often, of two rows of each kind, that of kind 1 has the higher score; a tie counts half."""
    rows = rows.where(F.col("kind").isNotNull() & F.col(score).isNotNull())
    if rows.select("kind").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="kind", rawPredictionCol=score).evaluate(rows)
