"""Slowly changing dimension (type 2) history from per-batch entity states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_versions(states: DataFrame, key: str, tracked: Sequence[str],
                  batch_col: str = "load_ts") -> DataFrame:
    """Versions of each entity from its validated state after each batch.

    `states` holds one row per (key, batch) in which the entity was touched.
    A version starts at the entity's first state and at every state whose
    tracked columns differ (null-safe) from the state before it; other
    columns are taken from the state that opens the version. A version is
    valid over [start_date, end_date): end_date is the next version's
    start_date, null and is_current for the last one.

    The window is partitioned by entity and holds at most one row per batch,
    so its size is bounded by the number of loads, not by the data.
    """
    w = Window.partitionBy(key).orderBy(F.col(batch_col).asc())
    tracked_now = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(tracked_now).over(w)
    first = F.row_number().over(w) == 1
    opened = (states
              .withColumn("_opens", first | ~prev.eqNullSafe(tracked_now))
              .filter("_opens").drop("_opens")
              .withColumn("start_date", F.to_date(F.col(batch_col))))
    nxt = F.lead("start_date").over(w)
    return (opened.withColumn("end_date", nxt)
            .withColumn("is_current", nxt.isNull()))
