"""Choosing one row per key without a window over the whole key group.

The warehouse applies raw batches (rows sharing a load_ts) in load order, and
within a batch uses one row per key: the greatest by its other fields, strings
compared by code point and null lowest. Which row a key ends with after all
batches is an aggregate, not a loop: the maximum of a struct that leads with
the batch order and follows with the fields. Spark's struct ordering compares
field by field with null lowest, and strings compare as UTF-8 bytes, which is
code-point order.

As a plain aggregate this is computed partially on the map side before the
shuffle, so one key holding a large share of the rows still spreads across
tasks, which a row_number window partitioned by the key would not do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a bigint.

    Built from the date and clock parts, which a zone-less value carries as
    they are, so the order never depends on the session time zone (a
    conversion through a zone would reorder times inside a clock change).
    """
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint")
    seconds = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + clock * 1_000_000 + seconds


def batch_order(batch_col: str = "load_ts", earliest_first: bool = True) -> Column:
    """A sortable number for the batch: larger for earlier batches when asked.

    The negated microsecond timestamp lets a maximum select the earliest batch.
    """
    micros = ntz_micros(F.col(batch_col))
    return (F.lit(0) - micros) if earliest_first else micros


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  carry: Sequence[str] = (), name: str = "_pick") -> DataFrame:
    """Per group of `keys`, the row with the greatest `order` tuple.

    `order` columns are compared left to right, null lowest; `carry` columns
    ride along and break no ties. Returns the keys and a struct column `name`
    holding the order fields (named _o0, _o1, ... unless aliased) and the
    carried columns.
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c) if isinstance(c, str) else c.alias(f"_o{i}"))
    fields += [F.col(c) for c in carry]
    return df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(name))


def first_batch_rows(df: DataFrame, key: str, fields: Sequence[str],
                     batch_col: str = "load_ts") -> DataFrame:
    """Insert-only selection: per key, its first batch's greatest row.

    Returns `key`, the chosen `fields` and `batch_col` (the inserting batch).
    Rows whose key is null are dropped.
    """
    picked = pick_greatest(
        df.filter(F.col(key).isNotNull()), [key],
        [batch_order(batch_col, earliest_first=True).alias("_order"), *fields],
        carry=[batch_col])
    return picked.select(key, *[F.col(f"_pick.{f}").alias(f) for f in fields],
                         F.col(f"_pick.{batch_col}").alias(batch_col))


def first_batch_copies(df: DataFrame, key: str, fields: Sequence[str],
                       batch_col: str = "load_ts") -> DataFrame:
    """Like first_batch_rows, but with every row that the first batch has for the key."""
    first = (df.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(batch_col).alias(batch_col)))
    return df.select(key, *fields, batch_col).join(first, [key, batch_col], "left_semi")
