"""Column expressions used across layers.

All helpers return ``Column`` objects built from Spark's built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(c) -> Column:
    """Lower-hex SHA-256 of a string column (NULL stays NULL)."""
    return F.sha2(col_of(c).cast("string"), 256)


def joined_hash(*cols, sep: str = "||") -> Column:
    """SHA-256 of the columns joined by ``sep`` with NULL written as ''."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only (tabs and newlines stay)."""
    return F.trim(col_of(c))


def normalize_text(c) -> Column:
    """Trim spaces, collapse every white-space run to one space, lower-case."""
    return F.lower(F.regexp_replace(F.trim(col_of(c)), r"\s+", " "))


def text_fingerprint(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Length and SHA-256 of the normalised text (hash NULL when the text is NULL or empty)."""
    norm = normalize_text(text_col)
    return df.withColumn("text_length", F.length(norm)).withColumn(
        "normalized_text_hash", F.when(F.length(norm) > 0, F.sha2(norm, 256))
    )


def parse_time(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC session); anything else gives NULL."""
    return F.try_to_timestamp(col_of(c), F.lit(TIME_FORMAT))


def pct(numerator, denominator, places: int) -> Column:
    """100 * numerator / denominator rounded half-up; NULL when the denominator is 0."""
    return F.round(F.try_divide(col_of(numerator) * F.lit(100.0), col_of(denominator)), places)


def exact_mean(c, places: int) -> Column:
    """The mean rounded half-up: values of a few places are summed as decimals, so a mean
    that lands on a half is not pushed down by binary rounding."""
    return F.round(F.avg(col_of(c).cast("decimal(20,10)")), places).cast("double")


def ratio(numerator, denominator) -> Column:
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def split_list(c, pattern: str = r",\s*") -> Column:
    return F.split(col_of(c), pattern)


def record_checksum(columns: Iterable[str]) -> Column:
    """SHA-256 of the named columns as one compact JSON object.

    Keys are written in ascending name order with NULLs kept, so the value
    does not depend on column order, and equal rows get equal checksums.
    """
    ordered = sorted(columns)
    return F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in ordered]), {"ignoreNullFields": "false"}), 256
    )


def schema_hash(schema: StructType) -> str:
    """SHA-256 of a schema's JSON text."""
    return hashlib.sha256(schema.json().encode("utf-8")).hexdigest()


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def blank(c) -> Column:
    """TRUE when the string is NULL or holds only white space."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"\S")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])


def null_spreading_key(key, *spread_cols, buckets: int = 4096) -> Column:
    """A join or window key that sends NULL keys to many partitions.

    NULL keys never match and never share a window, but Spark hashes them all
    to one partition.  Rows with a NULL key get a distinct marker derived from
    other columns so they spread out instead of landing in one task.
    """
    key = col_of(key)
    spread = F.pmod(F.xxhash64(*[col_of(c) for c in spread_cols]), F.lit(buckets))
    return F.when(key.isNull(), F.concat(F.lit("\u0000null-"), spread.cast("string"))).otherwise(key)
