"""Dense, repeatable surrogate keys without a single-partition sort.

A key is the position of a row in the order (batch, md5 of its identity,
identity), counted from `start + 1`. Rows are bucketed by the leading hex
digits of the md5, numbered inside each (batch, bucket) with a window, and
shifted by the rows of the batch's earlier buckets and of all earlier batches.
Only a table with one row per batch passes through one partition.

Because later batches sort after earlier ones, recomputing the keys after
more batches arrive leaves every existing row's key unchanged; an
incremental run gets the same values by passing the previous maximum as
`start` and only the new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket by this many leading hex digits of the md5: 16 ** 2 = 256 buckets.
DEFAULT_BUCKET_DIGITS = 2


def identity_hash(identity: Sequence[str]) -> Column:
    """md5 of the identity columns joined by U+0001 (nulls are skipped)."""
    parts = [F.col(c).cast("string") for c in identity]
    return F.md5(F.concat_ws("\u0001", *parts))


def assign_keys(df: DataFrame, key_col: str, identity: Sequence[str],
                batch: str | None = None, start: int | Column = 0,
                bucket_digits: int = DEFAULT_BUCKET_DIGITS,
                materialize: bool = False) -> DataFrame:
    """Add `key_col`, a unique bigint per row, ordered by (batch, md5, identity).

    Numbering reads the rows twice (to number them and to count each
    bucket). With `materialize`, an expensive input is checkpointed to the
    shared checkpoint folder first, so its plan runs once.
    """
    if materialize:
        from wardflow.session import work_root
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    h = "_key_md5"
    b = "_key_bucket"
    batch_cols = [batch] if batch else []
    with_hash = (df.withColumn(h, identity_hash(identity))
                 .withColumn(b, F.conv(F.substring(h, 1, bucket_digits), 16, 10).cast("int")))
    order = [F.col(h).asc()] + [F.col(c).asc_nulls_first() for c in identity]
    within = Window.partitionBy(*batch_cols, b).orderBy(*order)
    numbered = with_hash.withColumn("_key_pos", F.row_number().over(within))
    # Counted where the rows lie: one row per batch and bucket moves.
    counts = with_hash.groupBy(*batch_cols, b).agg(F.count(F.lit(1)).alias("_key_n"))
    earlier = (Window.unboundedPreceding, -1)
    in_batch = Window.partitionBy(*batch_cols).orderBy(b).rowsBetween(*earlier)
    offsets = counts.select(*batch_cols, b, F.coalesce(F.sum("_key_n").over(in_batch), F.lit(0)).alias("_key_off"))
    if batch:
        # One row per load passes through one partition here, whatever the loads hold.
        loads = counts.groupBy(batch).agg(F.sum("_key_n").alias("_key_n"))
        before = Window.orderBy(batch).rowsBetween(*earlier)
        loads = loads.select(batch, F.coalesce(F.sum("_key_n").over(before), F.lit(0)).alias("_key_start"))
        offsets = offsets.join(loads, batch).withColumn("_key_off", F.col("_key_off") + F.col("_key_start")).drop("_key_start")
    # One join on the columns by which the numbered rows already lie together.
    keyed = numbered.join(offsets, [*batch_cols, b])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (keyed.withColumn(key_col, (start_col + F.col("_key_off") + F.col("_key_pos")).cast("bigint"))
            .drop(h, b, "_key_pos", "_key_off"))
