"""Intermediate tables of the corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revsight.sources.store import kept


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    return kept(df, "corpus")
