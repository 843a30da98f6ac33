"""Gapless numbers within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_parts(df: DataFrame, key: str, part: str, order: Sequence[str], number: str, previous: str) -> DataFrame:
    """Numbers the rows of each key 1, 2, ... by (part, *order), nulls first.

    Each (key, part) is numbered by itself and carries on from the rows of the
    key's earlier parts, so only parts have to fit in a task. `previous` is the
    part of the row before, null for a key's first row. Key and part aren't null.
    """
    within = Window.partitionBy(key, part).orderBy(*[F.asc_nulls_first(c) for c in order])
    numbered = df.withColumn("_place", F.row_number().over(within))
    earlier = Window.partitionBy(key).orderBy(part)
    parts = (numbered.groupBy(key, part).agg(F.max("_place").cast("bigint").alias("_rows"))
             .withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                           "_last": F.lag(part).over(earlier)}).drop("_rows"))
    return (numbered.join(parts, [key, part])
            .withColumns({number: F.col("_before") + F.col("_place"),
                          previous: F.when(F.col("_place") == 1, F.col("_last")).otherwise(F.col(part))})
            .drop("_place", "_before", "_last"))
