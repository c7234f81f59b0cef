"""Dashboard extracts as JSON-record files.

NaN and infinities become null, dates and times are ISO 8601, decimals are
written as numbers.  Each extract replaces its folder, so an empty result
also replaces stale output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


def json_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, DecimalType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_json(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON records under ``path`` and return the rows written."""
    ready = json_ready(df)
    (ready.write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false")
     .json(path))
    return df.sparkSession.read.schema(ready.schema).json(path).count()
