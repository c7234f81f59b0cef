"""The lakehouse chain, from raw feeds to the investigation queue.

``ReviewLakehouse`` wires the operators together over one data folder and one
``RunContext``.  Every stage is built once per instance, so a job that needs
several stages shares them.  Nothing is collected except rule catalogs and a
few scalars.

``ReviewLakehouse.open`` returns the stored run of a session, data folder and
context if its input files are unchanged, so jobs that follow one another
read the layers an earlier job published instead of rebuilding them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.context import DEFAULT_CONTEXT, RunContext
from revsight.operators import anomaly, conform, features, forest, marts, quality, risk, rules, text_model
from revsight.sources.feeds import FEEDS, read_table
from revsight.sources.landing import replay_landing_history, stamp_lineage
from revsight.sources.store import write_snapshot

SILVER_TABLES = ("silver_review", "silver_business", "silver_member", "silver_tip", "silver_checkin_event")


def input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """A digest of the path, length and modification time of every file under ``data_dir``.

    Spark's own file index lists the folder (in parallel for large folders)
    through the ``binaryFile`` source, which reads no file contents when only
    these columns are selected; the digest is a single aggregated row.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
             .select("path", "length", "modificationTime"))
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("latest"),
    ).first()
    return tuple(row)


_STORED_RUNS: dict[tuple, "ReviewLakehouse"] = {}

# Context fields that only the rule evaluation and what follows it read.
RUN_FIELDS = ("evaluation_run_id", "evaluated_at", "published_at")
# Stages that depend on the data and the ingest/feature fields of the
# context only, so runs that differ in RUN_FIELDS can share them.
SHARED_STAGES = (
    "bronze_business", "bronze_member", "bronze_tip", "bronze_checkin", "bronze_review", "bronze_tables",
    "bronze_rows", "silver_business", "silver_member", "signups", "repeated_ids", "spare_copies",
    "review_flags", "rejected_rows", "valid_texts", "review_candidates", "silver_review", "review_quarantine", "silver_tip",
    "silver_checkin_event", "silver_tables", "narrow_reviews", "behaviour", "features", "text_scores", "anomaly_matrix", "_isolation_scores",
)

# Gold tables that the run stores by itself, as other stages read them.
GOLD_STAGES = ("dim_business", "risk_mart", "investigation_queue")


def upstream_context(ctx: RunContext) -> RunContext:
    """``ctx`` with its run fields reset, naming what its shared stages depend on."""
    return replace(ctx, **{f: getattr(DEFAULT_CONTEXT, f) for f in RUN_FIELDS})


class ReviewLakehouse:
    """Stages of one lakehouse run over the Parquet tables of ``data_dir``.

    With a ``root`` folder, each layer (bronze, silver, features, risk) is
    written there as a Parquet table the first time it is needed and read
    back from it: later stages then scan the stored layer instead of
    recomputing its lineage, and a lost executor costs a re-read, not a
    rebuild of the chain.  Without a root every stage stays a lazy plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT,
                 root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ctx = ctx
        self.root = root

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, ctx: RunContext, root_for) -> "ReviewLakehouse":
        """The stored run for these inputs, or a new one rooted at ``root_for(spark)``.

        A run is reused only within the same session, for the same context,
        while every input file keeps its path, length and modification time;
        any change starts a new run in a new folder.  A new run whose context
        differs from a stored one only in its run fields (a re-evaluation of
        the same data) starts from that run's stored layers up to features.
        """
        session = (spark.sparkContext.applicationId, id(spark))
        key = (session, data_dir, ctx, input_fingerprint(spark, data_dir))
        run = _STORED_RUNS.get(key)
        if run is None:
            stale = [k for k in _STORED_RUNS if (k[0], k[1]) == key[:2] and k[3] != key[3]]
            for k in stale:
                del _STORED_RUNS[k]
            run = _STORED_RUNS[key] = cls(spark, data_dir, ctx, root=root_for(spark))
            sibling = next((r for k, r in _STORED_RUNS.items() if r is not run and k[:2] == key[:2]
                            and k[3] == key[3] and upstream_context(k[2]) == upstream_context(ctx)), None)
            if sibling is not None:
                run.__dict__.update({s: sibling.__dict__[s] for s in SHARED_STAGES if s in sibling.__dict__})
        return run

    def without_last(self, days: int, root: str) -> "ReviewLakehouse":
        """The same run as if the reviews landed in the last ``days`` days had not come yet.

        Its reviews are rows of this run.  Only which of a review's copies is
        kept is decided anew, so no text is read or stored again.
        """
        landed = F.unix_micros("landed_at")
        latest = self.review_flags.agg(F.max(landed)).first()[0]
        came = landed <= F.lit(latest) - days * 86_400_000_000
        earlier = ReviewLakehouse(self.spark, self.data_dir, self.ctx, root)
        earlier.__dict__.update(bronze_rows=self.bronze_rows.filter(came), repeated_ids=self.repeated_ids,
                                silver_business=self.silver_business, signups=self.signups)
        earlier.__dict__["review_flags"] = conform.with_reason(self.review_flags.filter(came), earlier.spare_copies)
        return earlier

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stored(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``layer/name`` under the root and return the stored table."""
        if self.root is None:
            return df
        return write_snapshot(df, f"{self.root}/{layer}/{name}")

    # -- bronze -----------------------------------------------------------
    def bronze(self, entity: str) -> DataFrame:
        return getattr(self, f"bronze_{entity}")

    @cached_property
    def bronze_business(self) -> DataFrame:
        return self.stored("bronze", "bronze_business", stamp_lineage(self.table(FEEDS["business"].name), "business", self.ctx))

    @cached_property
    def bronze_member(self) -> DataFrame:
        return self.stored("bronze", "bronze_member", stamp_lineage(self.table(FEEDS["member"].name), "member", self.ctx))

    @cached_property
    def bronze_tip(self) -> DataFrame:
        return self.stored("bronze", "bronze_tip", stamp_lineage(self.table(FEEDS["tip"].name), "tip", self.ctx))

    @cached_property
    def bronze_checkin(self) -> DataFrame:
        return self.stored("bronze", "bronze_checkin", stamp_lineage(self.table(FEEDS["checkin"].name), "checkin", self.ctx))

    @cached_property
    def bronze_rows(self) -> DataFrame:
        """Bronze reviews with their landing time and the row id that leads from flags and features back to their texts."""
        landed = replay_landing_history(self.table(FEEDS["review"].name), "review", self.ctx, keep_time=True)
        return self.stored("bronze", "bronze_review", conform.numbered(landed))

    @cached_property
    def bronze_review(self) -> DataFrame:
        """Reviews as landed file by file; a column added later reads NULL before it."""
        return self.bronze_rows.drop("_row_id", "landed_at")

    @cached_property
    def bronze_tables(self) -> dict[str, DataFrame]:
        return {FEEDS[e].bronze: self.bronze(e) for e in FEEDS}

    # -- silver -----------------------------------------------------------
    @cached_property
    def silver_business(self) -> DataFrame:
        return self.stored("silver", "silver_business", conform.conform_business(self.bronze_business, self.ctx))

    @cached_property
    def silver_member(self) -> DataFrame:
        return self.stored("silver", "silver_member", conform.conform_member(self.bronze_member, self.ctx))

    @cached_property
    def signups(self) -> DataFrame:
        """When each member signed up, which is all that features need of members."""
        return self.stored("silver", "signups", conform.signup_times(self.bronze_member))

    @cached_property
    def repeated_ids(self) -> DataFrame:
        return self.stored("silver", "repeated_ids", conform.repeated_ids(self.bronze_rows))

    @cached_property
    def spare_copies(self) -> DataFrame:
        """Row ids of reviews that repeat another's id.  Stored, so that Spark knows how few there are."""
        return self.stored("silver", "spare_copies", conform.spare_copies(self.bronze_rows, self.repeated_ids))

    @cached_property
    def review_flags(self) -> DataFrame:
        """Ids, times, text hashes and rejection reasons of all reviews; what needs no text starts from these."""
        return self.stored("silver", "review_flags", conform.review_flags(self.bronze_rows, self.silver_business, self.spare_copies))

    def with_written(self, rows: DataFrame, columns: tuple[str, ...] = ("review_text",)) -> DataFrame:
        """Add what reviewers wrote, the text or votes, to rows with a row id."""
        return rows.join(conform.conform_review(self.bronze_rows).select("_row_id", *columns), "_row_id").drop("_row_id")

    @cached_property
    def rejected_rows(self) -> DataFrame:
        """Row ids of the rejected reviews.  Stored, so that Spark knows how few there are."""
        rejected = self.review_flags.filter(F.col("reject_reason").isNotNull())
        return self.stored("silver", "rejected_rows", rejected.select("_row_id"))

    @cached_property
    def valid_texts(self) -> DataFrame:
        """Id, stars and text of each valid review.  The rejected ones are left out where they lie, so that texts needn't move."""
        reviews = conform.conform_review(self.bronze_rows).join(self.rejected_rows, "_row_id", "left_anti")
        return reviews.select("review_id", "stars", "review_text")

    @cached_property
    def review_candidates(self) -> DataFrame:
        candidates = conform.review_candidates(self.bronze_rows, self.silver_business, self.silver_member, self.ctx,
                                               self.review_flags)
        return self.stored("silver", "review_conformance", candidates)

    @cached_property
    def silver_review(self) -> DataFrame:
        return conform.split_quarantine(self.review_candidates)[0]

    @cached_property
    def review_quarantine(self) -> DataFrame:
        return conform.split_quarantine(self.review_candidates)[1]

    @cached_property
    def silver_tip(self) -> DataFrame:
        return self.stored("silver", "silver_tip", conform.conform_tip(self.bronze_tip, self.ctx))

    @cached_property
    def silver_checkin_event(self) -> DataFrame:
        return self.stored("silver", "silver_checkin_event", conform.explode_checkins(self.bronze_checkin, self.ctx))

    @cached_property
    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SILVER_TABLES}

    # -- quality ----------------------------------------------------------
    @cached_property
    def quality_catalog(self) -> DataFrame:
        return self.table("dq_rule_catalog")

    def quality_run(self, layer: str) -> DataFrame:
        tables = self.bronze_tables if layer == "bronze" else self.silver_tables
        at = self.ctx.ingest_time if layer == "bronze" else self.ctx.processed_at
        exec_id = f"{self.ctx.quality_execution_id}-{layer}"
        return quality.run_quality(tables, self.quality_catalog, layer, exec_id, at)

    # -- features and rules -----------------------------------------------
    @cached_property
    def narrow_reviews(self) -> DataFrame:
        """Ids, times and text hashes of the valid reviews."""
        return features.narrow_reviews(self.review_flags)

    @cached_property
    def behaviour(self) -> DataFrame:
        """The features without texts and votes, which rules and models don't read."""
        built = features.build_features(self.narrow_reviews, self.signups, self.silver_business, self.ctx)
        return self.stored("silver", "review_behaviour", built)

    @cached_property
    def features(self) -> DataFrame:
        whole = self.with_written(self.behaviour, features.WRITTEN_COLUMNS)
        return self.stored("silver", "review_features", whole.select(*features.FEATURE_COLUMNS))

    @cached_property
    def text_scores(self) -> DataFrame:
        """How positive each valid review's text is, by models of the other reviews."""
        return self.stored("silver", "text_scores", text_model.score_texts(self.valid_texts))

    @cached_property
    def risk_rules(self) -> DataFrame:
        return self.table("risk_rules")

    @cached_property
    def risk_rule_versions(self) -> DataFrame:
        return self.table("risk_rule_versions")

    @cached_property
    def resolved_rules(self) -> list[dict]:
        return rules.resolve_active_rules(self.risk_rules, self.risk_rule_versions, list(features.FEATURE_COLUMNS))

    @cached_property
    def active_rules(self) -> DataFrame:
        return rules.active_rules(self.risk_rules, self.risk_rule_versions)

    @cached_property
    def evaluations(self) -> DataFrame:
        return rules.evaluate_rules(self.behaviour, self.resolved_rules, self.ctx)

    @cached_property
    def risk_with_evidence(self) -> DataFrame:
        """Risk consolidated in-row from the rule outcomes (the same values as
        grouping the evaluations by review, without shuffling them), with the
        features that speak for it.  Stored once; all gold tables that show
        risk are built from it."""
        scored = risk.risk_from_features(self.behaviour, rules.outcome_structs(self.resolved_rules),
                                         self.ctx.evaluation_run_id, with_evidence=True, carry=("_row_id",))
        return self.stored("silver", "review_risk", scored)

    @cached_property
    def review_risk(self) -> DataFrame:
        return self.risk_with_evidence.select(*risk.RISK_COLUMNS)

    # -- anomaly scores ---------------------------------------------------
    @cached_property
    def anomaly_matrix(self) -> DataFrame:
        return self.stored("gold", "anomaly_matrix", anomaly.anomaly_feature_matrix(self.behaviour))

    def isolation_scores(self, trees: int = 300, seed: int = 42) -> DataFrame:
        """Isolation-forest scores of every review, fitted and scored once per
        (trees, seed) and stored, since scoring walks every tree in Python."""
        cache = self.__dict__.setdefault("_isolation_scores", {})
        if (trees, seed) not in cache:
            cols = list(anomaly.MATRIX_FEATURES)
            table = forest.fit_isolation_forest(self.anomaly_matrix, cols, trees=trees, seed=seed)
            scores = forest.score_isolation_forest(self.anomaly_matrix, cols, table)
            cache[(trees, seed)] = self.stored("gold", f"isolation_scores_{trees}_{seed}", scores)
        return cache[(trees, seed)]

    # -- gold -------------------------------------------------------------
    @cached_property
    def dim_rule(self) -> DataFrame:
        return marts.dim_rule(self.risk_rules, self.risk_rule_versions)

    @cached_property
    def dim_business(self) -> DataFrame:
        return self.stored("gold", "dim_business", marts.dim_business(self.silver_business))

    @cached_property
    def risk_mart(self) -> DataFrame:
        """Texts come last, so that no other join carries them, and are stored with the mart only."""
        untold = self.risk_with_evidence.withColumn("review_text", F.lit(None).cast("string"))
        placed = marts.risk_mart(untold, None, self.silver_business, extra=("_row_id",))
        mart = self.with_written(placed.drop("review_text"))
        return self.stored("gold", "risk_mart", mart.select(*[c for c in placed.columns if c != "_row_id"]))

    @cached_property
    def investigation_queue(self) -> DataFrame:
        """The mart's cases with the features that speak for them."""
        evidence = self.risk_with_evidence.filter("requires_investigation")
        return self.stored("gold", "investigation_queue", marts.investigation_queue(self.risk_mart, evidence))

    @cached_property
    def kpi_business(self) -> DataFrame:
        return marts.kpi_business(self.risk_mart)

    @cached_property
    def kpi_daily(self) -> DataFrame:
        return marts.kpi_daily(self.review_risk.withColumn("review_date", F.to_date("review_ts")))

    @cached_property
    def kpi_rule(self) -> DataFrame:
        return marts.kpi_rule(self.evaluations, self.dim_rule)

    @cached_property
    def business_monthly_ratings(self) -> DataFrame:
        return marts.business_monthly_ratings(self.silver_review, self.silver_business)

    @cached_property
    def run_ledger(self) -> DataFrame:
        return self.table("run_ledger")

    @cached_property
    def dq_history(self) -> DataFrame:
        return self.table("dq_history")
