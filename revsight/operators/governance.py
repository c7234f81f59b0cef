"""Governance audits over catalog metadata held as ordinary tables.

Observed columns, their tags and the hand-kept dictionary are input tables,
so every audit is a join that works for any catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.functions.columns import blank

MASK = "****"
# Quality-rule ids cited in dictionary text: DQ-XX-nnn with a layer code, or DQ-nnn.
CITED_RULE_PATTERN = r"DQ-(?:[A-Z]{2}-)?[0-9]{3}"


def mask_names(df: DataFrame, columns: tuple[str, ...] = ("name",), privileged: bool = False,
               keep: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """First character plus four stars unless the reader is privileged.

    A masked projection for sharing, not access control.
    """
    out = [F.col(k) for k in keep]
    for c in columns:
        value = F.col(c) if privileged else F.when(F.col(c).isNotNull(), F.concat(F.substring(c, 1, 1), F.lit(MASK)))
        out.append(value.alias(f"{c}_masked"))
    return df.select(*out)


def qualified_name():
    return F.concat_ws(".", "table_schema", "table_name", "column_name")


def first_word_lower(c: str):
    return F.lower(F.element_at(F.split(F.trim(F.col(c)), r"\s+"), 1))


def draft_dictionary(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A dictionary draft per observed column: qualified name, type, comment, requirement, sensitivity."""
    entries = dictionary.filter(F.col("sensitivity").isNotNull()).groupBy("physical_name").agg(
        F.min(first_word_lower("sensitivity")).alias("dictionary_sensitivity"))
    cols = columns.select(qualified_name().alias("qualified_name"), "data_type", "comment", "is_nullable",
                          "sensitivity_tag")
    out = cols.join(entries, cols.qualified_name == entries.physical_name, "left")
    return out.select(
        "qualified_name", "data_type", "comment",
        F.when(F.col("is_nullable") == "NO", "required").otherwise("optional").alias("requirement"),
        F.col("sensitivity_tag").alias("sensitivity"), "dictionary_sensitivity",
    )


def _documented(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    entries = dictionary.select(F.col("physical_name").alias("_qn")).distinct().withColumn("_entry", F.lit(True))
    cols = columns.withColumn("qualified_name", qualified_name())
    return cols.join(entries, cols.qualified_name == entries._qn, "left").select(
        "table_schema", "table_name", "column_name", "qualified_name",
        F.coalesce("_entry", F.lit(False)).alias("has_entry"),
        (~blank("comment")).alias("has_comment"),
    )


def documentation_coverage(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Share of physical columns with both a dictionary entry and a comment, per layer and overall."""
    doc = _documented(columns, dictionary)
    aggs = [
        F.count(F.lit(1)).alias("columns"),
        F.count_if("has_entry").alias("with_entry"),
        F.count_if("has_comment").alias("with_comment"),
        F.count_if(F.col("has_entry") & F.col("has_comment")).alias("documented"),
    ]
    per = doc.groupBy("table_schema").agg(*aggs)
    overall = doc.agg(*aggs).withColumn("table_schema", F.lit("ALL"))
    out = per.unionByName(overall.select(*per.columns))
    return out.withColumn("documented_pct", F.round(F.col("documented") * 100.0 / F.col("columns"), 1))


def undocumented_columns(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Columns with no dictionary entry or no comment."""
    return _documented(columns, dictionary).filter(~F.col("has_entry") | ~F.col("has_comment"))


def audit_dictionary(dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """Entries missing owner, sensitivity or retention; cited quality rules that do not exist."""
    missing = dictionary.select("physical_name", F.explode(F.array(
        F.when(blank("owner"), F.lit("NO_OWNER")),
        F.when(blank("sensitivity"), F.lit("NO_SENSITIVITY")),
        F.when(blank("retention"), F.lit("NO_RETENTION")),
    )).alias("issue")).filter(F.col("issue").isNotNull()).distinct().withColumn("detail", F.lit(None).cast("string"))
    cited = dictionary.select("physical_name", F.explode(
        F.regexp_extract_all(F.coalesce(F.col("quality_rules"), F.lit("")), F.lit(f"({CITED_RULE_PATTERN})"), 1)
    ).alias("detail")).distinct()
    known = rules.select(F.col("rule_id").alias("detail")).distinct()
    unknown = cited.join(known, "detail", "left_anti").withColumn("issue", F.lit("UNKNOWN_RULE"))
    return missing.unionByName(unknown.select("physical_name", "issue", "detail"))


def expected_sensitivity(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    exp = dictionary.filter(F.col("sensitivity").isNotNull()).groupBy("physical_name").agg(
        F.min(first_word_lower("sensitivity")).alias("expected"))
    cols = columns.select(qualified_name().alias("qualified_name"), "sensitivity_tag")
    return cols.join(exp, cols.qualified_name == exp.physical_name, "inner").drop("physical_name")


def tag_drift(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Expected against observed sensitivity tag per documented column; 'public' expects no tag."""
    joined = expected_sensitivity(columns, dictionary)
    expected_tag = F.when(F.col("expected") == "public", F.lit(None)).otherwise(F.col("expected"))
    actual = F.col("sensitivity_tag")
    status = (
        F.when(expected_tag.isNull() & actual.isNull(), "MATCH")
        .when(expected_tag.isNotNull() & actual.isNull(), "MISSING")
        .when(expected_tag == actual, "MATCH")
        .otherwise("DIFFERENT")
    )
    return joined.select("qualified_name", "expected", actual.alias("actual"), status.alias("status"),
                         (status == "MATCH").alias("passed"))


TABLE_OWNERS = {"bronze": "data-platform", "silver": "trust-safety", "gold": "trust-safety"}


def ownership_drift(columns: DataFrame, expected: dict[str, str] = TABLE_OWNERS) -> DataFrame:
    """Expected against observed owner per table.

    The owner tag is repeated on a table's columns; it matches only if every
    column carries the expected owner.
    """
    owners = columns.sparkSession.createDataFrame(list(expected.items()), "_schema string, expected_owner string")
    tag = F.col("table_owner_tag")
    observed = columns.join(owners, F.col("table_schema") == F.col("_schema"), "left").groupBy(
        "table_schema", "table_name", "expected_owner").agg(
        F.array_join(F.array_sort(F.collect_set(tag)), ", ").alias("_tags"),
        F.count(tag).alias("_tagged"),
        F.bool_and(tag.eqNullSafe(F.col("expected_owner"))).alias("_agreed"))
    status = F.when(F.col("expected_owner").isNull(), "UNDEFINED").when(F.col("_tagged") == 0, "MISSING") \
        .when(F.col("_agreed"), "MATCH").otherwise("DIFFERENT")
    return observed.select("table_schema", "table_name", "expected_owner",
                           F.when(F.col("_tagged") > 0, F.col("_tags")).alias("actual_owner"),
                           status.alias("status"), (status == "MATCH").alias("passed"))


def reconcile_queue(risk: DataFrame, queue: DataFrame) -> DataFrame:
    """Candidates missing from the queue, and queue rows that should not be there."""
    candidates = risk.filter(F.col("requires_investigation")).select("review_id").distinct()
    queued = queue.select("review_id").distinct()
    missing = candidates.join(queued, "review_id", "left_anti").withColumn("issue", F.lit("MISSING_FROM_QUEUE"))
    extra = queued.join(candidates, "review_id", "left_anti").withColumn("issue", F.lit("NOT_A_CANDIDATE"))
    return missing.unionByName(extra)


def audit_glossary(glossary: DataFrame, required_terms: tuple[str, ...] = (), min_terms: int = 20,
                   min_domains: int = 4, min_related_pct: float = 80.0) -> DataFrame:
    """Checks on a business glossary (``term, domain, owner, related_terms``) as rows."""
    spark = glossary.sparkSession
    s = glossary.agg(
        F.count(F.lit(1)).alias("terms"),
        F.count_distinct(F.lower(F.trim("term"))).alias("unique_terms"),
        F.count_if(blank("owner")).alias("unowned"),
        F.count_distinct("domain").alias("domains"),
        F.round(F.try_divide(F.count_if(~blank("related_terms")) * 100.0, F.count(F.lit(1))), 2).alias("related_pct"),
    )
    def check(name: str, actual, expected: float, passed):
        return F.struct(F.lit(name).alias("check_name"), actual.cast("double").alias("actual"),
                        F.lit(float(expected)).alias("expected"), F.coalesce(passed, F.lit(False)).alias("passed"))

    terms, unique, unowned = F.col("terms"), F.col("unique_terms"), F.col("unowned")
    checks = s.select(F.inline(F.array(
        check("min_terms", terms, min_terms, terms >= min_terms),
        check("no_repeated_terms", terms - unique, 0, terms == unique),
        check("all_owned", unowned, 0, unowned == 0),
        check("min_domains", F.col("domains"), min_domains, F.col("domains") >= min_domains),
        check("related_pct", F.col("related_pct"), min_related_pct, F.col("related_pct") >= min_related_pct),
    )))
    if not required_terms:
        return checks
    present = glossary.select(F.lower(F.trim("term")).alias("_t")).distinct()
    req = spark.createDataFrame([(t.lower(),) for t in required_terms], "_t string")
    found = req.join(present.withColumn("_hit", F.lit(True)), "_t", "left").select(
        F.concat(F.lit("required_term:"), "_t").alias("check_name"),
        F.when(F.col("_hit"), 1.0).otherwise(0.0).alias("actual"), F.lit(1.0).alias("expected"),
        F.coalesce("_hit", F.lit(False)).alias("passed"))
    return checks.unionByName(found)


def hand_kept_glossary(terms: DataFrame) -> DataFrame:
    """The glossary's terms as ``audit_glossary`` takes them; an owner that is still a note with a pencil is none."""
    owner = F.when(~F.startswith(F.trim("owner"), F.lit("\u270f")), F.col("owner"))
    return terms.select("term", F.col("data_domain").alias("domain"), owner.alias("owner"), F.col("relations").alias("related_terms"))
