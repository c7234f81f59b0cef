"""Unsupervised anomaly scores that complement the rules.

K-means clusters reviews on nine standardised behaviour features and scores
each by its distance to its own centre; an isolation forest (see
``forest``) scores thirteen prepared features.  Both are compared with the
rule outcomes.  Only fitted models and per-feature statistics (a few
numbers) reach the driver; the feature rows never do.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.columns import pct
from revsight.sources.store import kept

SEED = 42
KMEANS_FEATURES = (
    "rating_deviation", "account_age_days", "user_reviews_30m", "user_reviews_1h", "user_reviews_24h",
    "user_review_count", "user_business_concentration", "text_repeat_count", "business_spike_ratio",
)
MATRIX_FEATURES = (
    "user_reviews_30m", "user_reviews_1h", "user_reviews_24h", "rating_deviation", "text_length",
    "text_repeat_count", "account_age_days", "user_review_count", "user_business_review_count",
    "user_business_concentration", "business_spike_ratio", "business_day_zscore", "review_hour",
)
LOG_FEATURES = (
    "user_reviews_30m", "user_reviews_1h", "user_reviews_24h", "text_length", "text_repeat_count",
    "account_age_days", "user_review_count", "user_business_review_count",
)


def hash_bucket(key: str, buckets: int = 100) -> Column:
    """Non-negative remainder of the XXH64 hash (seed 42) of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def hash_split(df: DataFrame, key: str = "review_id", pct_train: int = 80) -> DataFrame:
    """Repeatable training split independent of data order and partitioning."""
    return df.select(key, hash_bucket(key).alias("bucket")).withColumn("in_train", F.col("bucket") < pct_train)


def _order_statistic(values: list[tuple[float, int]], below: int, rank: int) -> float | None:
    """The value at 0-based ``rank`` given sorted (value, count) pairs that start at rank ``below``."""
    seen = below
    for value, count in values:
        if rank < seen + count:
            return value if rank >= seen else None
        seen += count
    return None


def exact_quantiles(df: DataFrame, columns: tuple[str, ...], qs: tuple[float, ...],
                    accuracy: int = 100_000, gathered: int = 10_000) -> dict[str, list[float | None]]:
    """Exact quantiles (linear interpolation between order statistics) of several columns.

    No task ever holds a whole column: an approximate pass brackets each
    wanted order statistic within a narrow value range, and brackets are
    narrowed again until at most ``gathered`` rows are left in each.  Only the
    distinct values inside the brackets reach Spark's driver, with their counts
    (a heavily repeated value is one row), and the order statistics are placed
    exactly from those.  A bracket that misses
    its order statistic falls back to Spark's exact ``percentile`` for that
    column.  NULLs are ignored.  Returns a handful of numbers per column.
    """
    margin = 3.0 / accuracy
    probes = sorted({min(1.0, max(0.0, q + d)) for q in qs for d in (-margin, margin)})
    first = df.agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(columns)],
                   *[F.percentile_approx(F.col(c), probes, accuracy).alias(f"a_{i}")
                     for i, c in enumerate(columns)]).first()
    brackets: dict[tuple[int, int], tuple[float, float]] = {}
    for i, _ in enumerate(columns):
        approx = dict(zip(probes, first[f"a_{i}"] or []))
        for j, q in enumerate(qs):
            if first[f"n_{i}"]:
                brackets[(i, j)] = (approx[min(1.0, max(0.0, q - margin))], approx[min(1.0, max(0.0, q + margin))])
    if not brackets:
        return {c: [None] * len(qs) for c in columns}

    def inside(i: int, j: int) -> Column:
        lo, hi = brackets[(i, j)]
        return F.col(columns[i]).between(F.lit(lo), F.lit(hi))

    below: dict[tuple[int, int], int] = {}
    while True:
        counts = df.agg(*[count for i, j in brackets for count in (
            F.count_if(F.col(columns[i]) < F.lit(brackets[(i, j)][0])).alias(f"b_{i}_{j}"),
            F.count_if(inside(i, j)).alias(f"in_{i}_{j}"))]).first()
        below = {(i, j): counts[f"b_{i}_{j}"] for i, j in brackets}
        narrower = {}
        for i, j in brackets:
            rows = counts[f"in_{i}_{j}"]
            if rows > gathered and brackets[(i, j)][0] < brackets[(i, j)][1]:
                rank = (first[f"n_{i}"] - 1) * qs[j] - below[(i, j)]
                ends = (math.floor(rank) / rows - margin, (math.ceil(rank) + 1) / rows + margin)
                narrower[(i, j)] = F.percentile_approx(
                    F.when(inside(i, j), F.col(columns[i])), [min(1.0, max(0.0, e)) for e in ends], accuracy)
        found = df.agg(*[value.alias(f"a_{i}_{j}") for (i, j), value in narrower.items()]).first() if narrower else None
        changed = {(i, j): tuple(found[f"a_{i}_{j}"]) for i, j in narrower}
        if all(brackets[at] == ends for at, ends in changed.items()):
            break
        brackets |= changed
    tagged = df.select(F.explode(F.array(*[
        F.when(reduce(lambda a, b: a | b, [inside(i, j) for (k, j) in brackets if k == i]),
               F.struct(F.lit(i).alias("col"), F.col(columns[i]).cast("double").alias("value")))
        for i in sorted({i for i, _ in brackets})
    ])).alias("hit")).filter(F.col("hit").isNotNull()).select("hit.*")
    near = tagged.groupBy("col", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    by_col: dict[int, list[tuple[float, int]]] = {}
    for r in near:
        by_col.setdefault(r["col"], []).append((r["value"], r["n"]))

    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        n = first[f"n_{i}"]
        if not n:
            out[c] = [None] * len(qs)
            continue
        values = sorted(by_col.get(i, []))
        result: list[float | None] = []
        for j, q in enumerate(qs):
            lo, hi = brackets[(i, j)]
            window = [(v, k) for v, k in values if lo <= v <= hi]
            h = (n - 1) * q
            low_rank, high_rank = math.floor(h), math.ceil(h)
            a = _order_statistic(window, below[(i, j)], low_rank)
            b = _order_statistic(window, below[(i, j)], high_rank)
            if a is None or b is None:
                result = list(df.agg(F.percentile(F.col(c), list(qs))).first()[0])
                break
            result.append(a + (h - low_rank) * (b - a))
        out[c] = result
    return out


def anomaly_feature_matrix(features: DataFrame) -> DataFrame:
    """Thirteen doubles per review: |deviation|, log-compressed counts, median-filled gaps."""
    cast = features.select("review_id", *[F.col(c).cast("double").alias(c) for c in MATRIX_FEATURES])
    prepared = cast.withColumns({
        "rating_deviation": F.abs("rating_deviation"),
        **{c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in LOG_FEATURES},
    })
    medians = exact_quantiles(prepared, MATRIX_FEATURES, (0.5,))
    fill = {c: v[0] for c, v in medians.items() if v[0] is not None}
    return prepared.fillna(fill)


def robust_scales(matrix: DataFrame) -> dict[str, tuple[float, float]]:
    """(median, IQR) per matrix feature."""
    q = exact_quantiles(matrix, MATRIX_FEATURES, (0.25, 0.5, 0.75))
    return {c: (v[1], (v[2] - v[0]) if v[0] is not None else None) for c, v in q.items()}


def robust_z(matrix: DataFrame, scales: dict[str, tuple[float, float]]) -> list[Column]:
    zs = []
    for c in MATRIX_FEATURES:
        med, iqr = scales[c]
        if med is None or not iqr:
            zs.append(F.lit(0.0))
        else:
            zs.append(F.abs(F.col(c) - F.lit(med)) / F.lit(iqr))
    return zs


def explain_features(matrix: DataFrame, k: int = 3) -> DataFrame:
    """The k features furthest from typical in robust units, per review."""
    scales = robust_scales(matrix)
    zs = robust_z(matrix, scales)
    entries = F.array(*[F.struct((-z).alias("neg_z"), F.lit(i).alias("idx"), F.lit(c).alias("name"))
                        for i, (c, z) in enumerate(zip(MATRIX_FEATURES, zs))])
    top = F.slice(F.array_sort(entries), 1, k)
    return matrix.select(
        "review_id",
        F.array_join(F.transform(top, lambda e: e["name"]), ",").alias("top_features"),
        (-F.element_at(top, 1)["neg_z"]).alias("top_z"),
    )


def feature_leads(explained: DataFrame, anomalies: DataFrame) -> DataFrame:
    """How often each feature appears among the anomalies' top features."""
    rows = explained.join(anomalies.select("review_id"), "review_id", "left_semi")
    return rows.select(F.explode(F.split("top_features", ",")).alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("anomalies")).orderBy(F.col("anomalies").desc(), "feature")


# -- k-means -----------------------------------------------------------------

def behaviour_clusters(features: DataFrame, k: int = 8, seed: int = SEED, max_iter: int = 30, pct_train: int = 80):
    """Median imputation, standardisation and k-means, fitted on the training split.

    Returns (model, scored) where scored holds every review with its cluster
    and its scaled feature vector.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    cols = list(KMEANS_FEATURES)
    base = features.select("review_id", "user_id", "business_id",
                           *[F.col(c).cast("double").alias(c) for c in cols])
    imputed = [f"{c}_imp" for c in cols]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    train = base.join(hash_split(features).filter("in_train").select("review_id"), "review_id", "left_semi")
    model = pipeline.fit(train)
    scored = model.transform(base).select("review_id", "user_id", "business_id", "cluster", "features")
    return model, scored


def cluster_centres(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.stages[-1].clusterCenters()]


def centroid_distance(scored: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Euclidean distance to the row's own centre in scaled space.

    The centres are k short vectors, inlined as a literal array.
    """
    from pyspark.ml.functions import vector_to_array

    table = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    x = vector_to_array("features")
    own = F.element_at(table, F.col("cluster").cast("int") + 1)
    sq = F.aggregate(F.zip_with(x, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    return scored.withColumn("distance", F.sqrt(sq))


def cluster_outliers(distances: DataFrame, q: float = 0.995, accuracy: int = 10000) -> DataFrame:
    """Per-cluster quantile threshold; score = distance / threshold; anomalous strictly above."""
    thresholds = distances.groupBy("cluster").agg(
        F.percentile_approx("distance", q, accuracy).alias("threshold"))
    out = distances.join(F.broadcast(thresholds), "cluster", "left")
    score = F.when(F.col("threshold") == 0, F.lit(0.0)).otherwise(F.col("distance") / F.col("threshold"))
    return out.select("review_id", "user_id", "business_id", F.col("cluster").cast("int"), "distance", "threshold",
                      F.round(score, 6).alias("anomaly_score"), (F.col("distance") > F.col("threshold")).alias(
                          "is_anomaly"))


def cluster_report(outliers: DataFrame, scored: DataFrame, model, k: int, seed: int, max_iter: int,
                   run_id: str) -> tuple[DataFrame, DataFrame]:
    """Per-cluster size, anomalies, mean and max score, and a run row with parameters and centres."""
    import json

    from pyspark.ml.evaluation import ClusteringEvaluator

    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                     distanceMeasure="squaredEuclidean").evaluate(scored)
    per = outliers.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("is_anomaly").alias("anomalies"),
        F.round(F.avg("anomaly_score"), 6).alias("mean_score"), F.max("anomaly_score").alias("max_score"))
    total = F.sum("reviews").over(Window.partitionBy())
    per = per.withColumns({
        "anomaly_rate_pct": pct("anomalies", "reviews", 4),
        "overall_anomaly_rate_pct": pct(F.sum("anomalies").over(Window.partitionBy()), total, 4),
        "silhouette": F.lit(float(silhouette)),
    })
    spark = outliers.sparkSession
    params = json.dumps({"k": k, "seed": seed, "max_iter": max_iter, "features": list(KMEANS_FEATURES)})
    run = spark.createDataFrame([(run_id, "kmeans", params, json.dumps(cluster_centres(model)), float(silhouette))],
                                "model_run_id string, model_type string, parameters_json string, centres_json string,"
                                " silhouette double")
    return per, run


# -- ranks and comparisons ---------------------------------------------------

def mean_tie_ranks(df: DataFrame, score: str, rank_col: str = "rank", ranges: int = 256,
                   rows: str | None = None) -> DataFrame:
    """Mean rank of each row among all rows by ``score`` ascending (ties share their mean rank).

    Rows are counted per distinct score (a heavily tied score is one row),
    the distinct scores are split into value ranges at approximate
    quantiles, running counts are taken within each range, and each range
    adds the rows of the ranges below it.  No task sorts more than one
    range; only the range bounds and per-range totals reach the driver.
    Rows with a NULL score are not ranked.  ``rows`` may name a column that
    says how many rows with the same score each row stands for.
    """
    size = F.count(F.lit(1)) if rows is None else F.sum(rows)
    counts = df.filter(F.col(score).isNotNull()).groupBy(score).agg(size.alias("_n"))
    probes = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx(score, probes, 10 * ranges)).first()[0] or []
    bounds = sorted(set(float(b) for b in bounds))
    cut = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    keyed = counts.withColumn("_range", F.size(F.filter(cut, lambda b: b < F.col(score).cast("double"))))
    totals = {r["_range"]: r["_rows"] for r in keyed.groupBy("_range").agg(F.sum("_n").alias("_rows")).collect()}
    offsets, seen = [], 0
    for i in range(len(bounds) + 1):
        offsets.append(seen)
        seen += totals.get(i, 0)
    w = Window.partitionBy("_range").orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1)
    ranks = keyed.select(score, (start_of + F.sum("_n").over(w) - (F.col("_n") - 1) / 2.0).alias(rank_col))
    return df.join(ranks, score, "left")


def rank_anomalies(scores: DataFrame, contamination: float = 0.01, n: int = 100, score: str = "isolation_score"):
    """Percentile (mean tie rank / rows x 100), top-share flag, and the top n."""
    ranked = mean_tie_ranks(scores, score, "_rank")
    total = scores.count()
    cut = exact_quantiles(scores, (score,), (1 - contamination,))[score][0]
    out = ranked.withColumns({
        "percentile": F.round(F.col("_rank") * 100.0 / F.lit(total), 2),
        "is_anomaly": F.col(score) > F.lit(cut) if cut is not None else F.lit(False),
    }).drop("_rank")
    top = out.orderBy(F.col(score).desc(), "review_id").limit(n)
    return out, top


def model_rule_agreement(scores: DataFrame, risk: DataFrame, model_flag: str = "is_anomaly",
                         rule_flag: str = "requires_investigation") -> DataFrame:
    """Both / rules only / model only / neither, Jaccard, share of anomalies with a signal."""
    r = risk.select("review_id", F.col(rule_flag).alias("_rule"), (F.col("signal_count") >= 1).alias("_any"))
    j = scores.select("review_id", F.col(model_flag).alias("_model")).join(r, "review_id", "inner")
    s = j.agg(
        F.count_if(F.col("_model") & F.col("_rule")).alias("both"),
        F.count_if(~F.col("_model") & F.col("_rule")).alias("rules_only"),
        F.count_if(F.col("_model") & ~F.col("_rule")).alias("model_only"),
        F.count_if(~F.col("_model") & ~F.col("_rule")).alias("neither"),
        F.count_if(F.col("_model") & F.col("_any")).alias("_model_any"),
        F.count_if("_model").alias("_model_n"),
    )
    return s.select("both", "rules_only", "model_only", "neither",
                    F.round(F.try_divide(F.col("both").cast("double"),
                                         F.col("both") + F.col("rules_only") + F.col("model_only")), 4).alias("jaccard"),
                    pct("_model_any", "_model_n", 2).alias("anomalies_with_signal_pct"))


def score_rank_correlation(scores: DataFrame, risk: DataFrame, score: str = "isolation_score") -> DataFrame:
    """Spearman correlation: Pearson correlation of mean tie ranks.

    Reviews with the same two scores share both ranks, so each pair of scores
    is stored and ranked once, with the number of its reviews.
    """
    j = scores.select("review_id", score).join(risk.select("review_id", "weighted_risk_score"), "review_id", "inner")
    pairs = kept(j.groupBy(score, "weighted_risk_score").agg(F.count(F.lit(1)).alias("reviews")), "score-pairs")
    ranked = mean_tie_ranks(mean_tie_ranks(pairs, score, "_ra", rows="reviews"), "weighted_risk_score", "_rb", rows="reviews")
    middle = ((pairs.agg(F.sum("reviews")).first()[0] or 0) + 1) / 2
    both = F.when(F.col("_ra").isNotNull() & F.col("_rb").isNotNull(), F.col("reviews"))
    a, b = F.col("_ra") - middle, F.col("_rb") - middle  # around 0, so that sums of squares stay exact enough
    sums = ranked.agg(F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"), F.sum(both).alias("n"), *[
        F.sum(both * value).alias(name) for name, value in {"a": a, "b": b, "aa": a * a, "bb": b * b, "ab": a * b}.items()])
    spread = F.expr("sqrt((aa - a * a / n) * (bb - b * b / n))")
    return sums.select(F.round(F.try_divide(F.expr("ab - a * b / n"), spread), 4).alias("spearman"), "reviews")


def anomaly_profile(scores: DataFrame, features: DataFrame, score: str = "isolation_score", bins: int = 25):
    """Raw-feature medians for anomalies and the rest; score histograms on shared bins.

    The medians are exact, computed per flag value (at most three) with
    ``exact_quantiles`` so no task holds a whole column.
    """
    j = scores.select("review_id", score, "is_anomaly").join(
        features.select("review_id", *[F.col(c).cast("double").alias(c) for c in MATRIX_FEATURES]), "review_id")
    flags = [r[0] for r in j.select("is_anomaly").distinct().collect()]
    rows = []
    for flag in flags:
        part = j.filter(F.col("is_anomaly").eqNullSafe(F.lit(flag)))
        med = exact_quantiles(part, MATRIX_FEATURES, (0.5,))
        rows.append((flag, *[med[c][0] for c in MATRIX_FEATURES]))
    schema = "is_anomaly boolean, " + ", ".join(f"{c} double" for c in MATRIX_FEATURES)
    medians = j.sparkSession.createDataFrame(rows, schema)
    lo, hi = scores.agg(F.min(score), F.max(score)).first()
    width = (hi - lo) / bins if hi is not None and hi > lo else 1.0
    bucket = F.least(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    hist = scores.groupBy("is_anomaly", bucket.alias("bin")).agg(F.count(F.lit(1)).alias("reviews")).withColumns({
        "bin_start": F.lit(lo) + (F.col("bin") - 1) * F.lit(width),
        "bin_end": F.lit(lo) + F.col("bin") * F.lit(width),
    })
    return medians, hist


def novel_candidates(scores: DataFrame, risk: DataFrame, text_labels: DataFrame | None = None, n: int = 100,
                     score: str = "isolation_score"):
    """Top anomalies that fired no rule; and anomalies with both rule and text signals."""
    r = risk.select("review_id", "signal_count", "signal_rules", "weighted_risk_score")
    anomalies = scores.filter("is_anomaly").join(r, "review_id", "inner")
    unflagged = anomalies.filter(F.col("signal_count") == 0).orderBy(F.col(score).desc(), "review_id").limit(n)
    if text_labels is None:
        return unflagged, None
    both = anomalies.filter(F.col("signal_count") >= 1).join(
        text_labels.filter("sentiment_mismatch").select("review_id", "sentiment"), "review_id", "inner")
    return unflagged, both
