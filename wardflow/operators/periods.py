"""Values of versioned entities as they stood on given days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values_on_day(rows: DataFrame, key: str, day: str, versions: DataFrame, values: Sequence[str]) -> DataFrame:
    """Adds `values` from the version of `key` that held on `day` to every row.

    A version holds from its start_date until the day before its end_date, or for
    good if that is null; versions of a key don't overlap. Rows without such a
    version get nulls and stay.

    Versions are looked up once for each day on which a key occurs. The rows then
    meet their values by key and day, so those of a frequent key don't all end up
    in one task.
    """
    days = rows.select(key, day).where(F.col(key).isNotNull()).distinct()
    held = (days.join(versions.select(key, "start_date", "end_date", *values), key)
            .where((F.col("start_date") <= F.col(day)) & (F.col("end_date").isNull() | (F.col("end_date") > F.col(day))))
            .drop("start_date", "end_date"))
    return rows.join(held, [key, day], "left")
