"""Profiles of the raw feeds and of their loading state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import is_numeric, parse_date, pct
from wardflow.plans.errors import ERROR_RULES
from wardflow.schemas import FEEDS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(df: DataFrame, cols: list[str], name: str = "column_name",
             value: str = "value") -> DataFrame:
    """Rows (column name, value) for each listed column of each row."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as ({name}, {value})")


def raw_profile(raw) -> DataFrame:
    """Per feed and column: rows, nulls and distinct non-null values."""
    parts = []
    for feed in FEEDS.values():
        df = raw[feed.name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in feed.fields:
            aggs += [F.count(c).alias(f"_nn_{c}"), F.count_distinct(c).alias(f"_nd_{c}")]
        one = df.agg(*aggs)
        stacked = ", ".join(f"'{c}', `_nn_{c}`, `_nd_{c}`" for c in feed.fields)
        parts.append(one.selectExpr(
            f"'{feed.name}' as feed", "_rows as rows",
            f"stack({len(feed.fields)}, {stacked}) as (column_name, non_null, distinct_values)")
            .select("feed", "column_name", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") - F.col("non_null")).cast("bigint").alias("nulls"),
                    F.col("distinct_values").cast("bigint").alias("distinct_values")))
    return _union(parts)


def duplicate_raw_rows(raw) -> DataFrame:
    """Per feed: rows, distinct rows (null equals null) and copies."""
    parts = []
    for feed in FEEDS.values():
        df = raw[feed.name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.sum("_n").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(feed.name).alias("feed"),
                             F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                             F.col("distinct_rows").cast("bigint"),
                             F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0))
                             .cast("bigint").alias("copies")))
    return _union(parts)


# Coded columns whose spelling variants are reported, per feed.
CODED_COLUMNS = {
    "patients": ["gender"],
    "doctors": ["specialization"],
    "appointments": ["status", "visit_type"],
    "billing": ["payment_method"],
    "medical": ["severity", "chronic_flag", "disease"],
}


def category_values(raw) -> DataFrame:
    """Every distinct value (null included) of the coded columns, with row counts."""
    parts = []
    for feed, cols in CODED_COLUMNS.items():
        values = _unpivot(raw[feed], cols)
        parts.append(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed).alias("feed"), "column_name", "value",
                             F.col("rows").cast("bigint")))
    return _union(parts)


# Typed raw columns and the rule each must pass.
TYPED_COLUMNS = [
    ("patients", "age", "number"),
    ("billing", "amount", "number"),
    ("appointments", "appointment_date", "date"),
    ("billing", "billing_date", "date"),
]


def _passes(rule: str, c: Column) -> Column:
    return is_numeric(c) if rule == "number" else parse_date(c).isNotNull()


def unparseable_values(raw) -> DataFrame:
    """Distinct non-null values of typed columns that fail their rule."""
    parts = []
    for feed, col, rule in TYPED_COLUMNS:
        v = F.col(col)
        parts.append(raw[feed].filter(v.isNotNull() & ~_passes(rule, v))
                     .groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed).alias("feed"), F.lit(col).alias("column_name"),
                             "value", F.col("rows").cast("bigint")))
    return _union(parts)


def resend_rate_by_feed(raw) -> DataFrame:
    """Per feed: distinct keys and those sent in two or more batches."""
    parts = []
    for feed in FEEDS.values():
        per_key = (raw[feed.name].filter(F.col(feed.key).isNotNull())
                   .groupBy(feed.key).agg(F.count_distinct("load_ts").alias("_batches")))
        t = per_key.agg(F.count(F.lit(1)).alias("keys"),
                        F.sum(F.when(F.col("_batches") >= 2, 1).otherwise(0)).alias("resent_keys"))
        parts.append(t.select(F.lit(feed.name).alias("feed"), F.col("keys").cast("bigint"),
                              F.coalesce("resent_keys", F.lit(0)).cast("bigint").alias("resent_keys"),
                              pct(F.coalesce("resent_keys", F.lit(0)), "keys").alias("resent_pct")))
    return _union(parts)


# An appointment row is late when loaded more than this many days after its date.
LATE_AFTER_DAYS = 28


def late_arrivals(appointments_raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Raw appointment rows loaded long after the appointment date."""
    d = parse_date("appointment_date")
    t = appointments_raw.select(
        "appointment_id", d.alias("appointment_date"), "load_ts",
        F.datediff(F.to_date("load_ts"), d).cast("int").alias("lag_days"))
    return t.filter(F.col("lag_days") > days)


def latest_appointment_status(appointments_raw: DataFrame) -> DataFrame:
    """The last status sent per appointment id, and how often it was sent."""
    fields = ["patient_id", "doctor_id", "appointment_date", "status", "visit_type"]
    t = (appointments_raw.filter(F.col("appointment_id").isNotNull())
         .groupBy("appointment_id")
         .agg(F.max(F.struct("load_ts", *fields)).alias("r"),
              F.count(F.lit(1)).alias("sends")))
    return t.select("appointment_id", F.col("r.status").alias("status"),
                    F.col("r.load_ts").alias("load_ts"), F.col("sends").cast("bigint"))


def ingest_status(raw) -> DataFrame:
    """Per feed: loaded files, rows and the latest load time."""
    parts = []
    for feed in FEEDS.values():
        parts.append(raw[feed.name].agg(
            F.count_distinct("src_file").alias("files"), F.count(F.lit(1)).alias("rows"),
            F.max("load_ts").alias("last_load_ts"))
            .select(F.lit(feed.name).alias("feed"), F.col("files").cast("bigint"),
                    F.col("rows").cast("bigint"), "last_load_ts"))
    return _union(parts)


def _files(raw) -> DataFrame:
    """One row per raw file: feed, src_file, load_ts and row count.

    Files are few next to rows, so everything downstream of this
    pre-aggregation is small.
    """
    parts = []
    for feed in FEEDS.values():
        parts.append(raw[feed.name].groupBy("src_file").agg(
            F.max("load_ts").alias("load_ts"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed.name).alias("feed"), "src_file", "load_ts",
                    F.col("rows").cast("bigint")))
    return _union(parts)


def pending_changes(raw, consumed_files: DataFrame) -> DataFrame:
    """Raw files with rows that cleaning has not consumed yet. Read-only."""
    consumed = consumed_files.select(F.col("file_path").alias("src_file")).distinct()
    return _files(raw).join(consumed, "src_file", "left_anti") \
        .select("feed", "src_file", "load_ts", "rows")


def has_data_gate(raw, consumed_files: DataFrame) -> DataFrame:
    """Per feed and for 'any': pending raw rows and whether a refresh should run."""
    pending = pending_changes(raw, consumed_files)
    feeds = pending.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    per_feed = (feeds.join(pending.groupBy("feed").agg(F.sum("rows").alias("p")), "feed", "left")
                .select("feed", F.coalesce("p", F.lit(0)).cast("bigint").alias("pending_rows")))
    total = per_feed.agg(F.sum("pending_rows").cast("bigint").alias("pending_rows")) \
        .select(F.lit("any").alias("feed"), "pending_rows")
    return per_feed.unionByName(total).withColumn("has_data", F.col("pending_rows") > 0)


def error_rate_by_batch(raw) -> DataFrame:
    """Per feed and batch: rows, rows the feed's error rule logs, and their share."""
    parts = []
    for feed, rule in ERROR_RULES.items():
        t = raw[feed].groupBy("load_ts").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(rule(), 1).otherwise(0)).alias("error_rows"))
        parts.append(t.select(F.lit(feed).alias("feed"), "load_ts",
                              F.col("rows").cast("bigint"),
                              F.col("error_rows").cast("bigint"),
                              pct("error_rows", "rows").alias("error_pct")))
    return _union(parts)


def stage_listing(landed_lines: DataFrame) -> DataFrame:
    """Landed files: feed, line count, byte size (one line end per line), landing time."""
    return landed_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.max("landed_ts").alias("landed_ts")) \
        .select("file_path", F.split_part("file_path", F.lit("/"), F.lit(1)).alias("feed"),
                "lines", "bytes", "landed_ts")
