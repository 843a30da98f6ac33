"""Parsing landed CSV lines into positional fields, inside the JVM.

A line is comma-separated fields. A field is either text without a double
quote, or a double-quoted string in which a quote is doubled, closed directly
before a comma or the line end. Quotes are removed and doubled quotes become
single; a value that is empty, 'NULL' or 'null' becomes null. A line that
breaks this grammar, or holds a different number of fields than its feed
declares, is malformed and skipped. Line 1 of each file is its header.

The grammar is a regular language, so validation and splitting are two
regular-expression passes with possessive quantifiers (no backtracking, no
recursion on long fields) and run in generated code, not in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import FEEDS

# One field: a quoted string with doubled quotes inside, or unquoted text.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# A whole line of fields.
LINE = rf"^{FIELD}(?:,{FIELD})*+\z"
# A field with its leading comma; a comma is put before the line so that
# every match is non-empty and empty fields are kept.
LEADING_COMMA_FIELD = rf",({FIELD})"
# Field values that mean null.
NULL_TOKENS = ("", "NULL", "null")


def feed_of(path: Column) -> Column:
    """The feed named by the first segment of a landed file's path."""
    return F.split_part(path, F.lit("/"), F.lit(1))


def expected_fields(feed: Column) -> Column:
    """The field count each feed declares (null for an unknown feed)."""
    out = None
    for f in FEEDS.values():
        branch = (feed == f.name)
        out = F.when(branch, len(f.fields)) if out is None else out.when(branch, len(f.fields))
    return out


def split_fields(line: Column) -> Column:
    """The line's field values in order, or null if it breaks the grammar."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(LEADING_COMMA_FIELD), 1)
    values = F.transform(raw_fields, lambda f: F.when(
        f.startswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    cleaned = F.transform(values, lambda v: F.when(
        v.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(v))
    return F.when(line.rlike(LINE), cleaned)


def parse_lines(landed: DataFrame) -> DataFrame:
    """Every data line with its feed, fields (null if ungrammatical) and verdict."""
    data = landed.filter(F.col("line_no") > 1)
    return (data
            .withColumn("feed", feed_of(F.col("file_path")))
            .withColumn("fields", split_fields(F.col("line")))
            .withColumn("field_count", F.size("fields"))
            .withColumn("field_count", F.when(F.col("fields").isNotNull(), F.col("field_count")))
            .withColumn("accepted", F.coalesce(
                F.col("field_count") == expected_fields(F.col("feed")), F.lit(False))))


def csv_scan(landed: DataFrame) -> DataFrame:
    """Accepted data lines: file_path, line_no, feed and the field values."""
    return (parse_lines(landed).filter("accepted")
            .select("file_path", "line_no", "feed", F.col("fields").cast("array<string>")))


def malformed_lines(landed: DataFrame) -> DataFrame:
    """Data lines the load skips, with their field count (null if ungrammatical)."""
    return (parse_lines(landed).filter(~F.col("accepted"))
            .select("file_path", "line_no", "line", F.col("field_count").cast("int")))


def feed_rows(accepted: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of one feed bound by position to its raw columns,
    stamped with the file's landing time and path."""
    f = FEEDS[feed]
    return (accepted.filter(F.col("feed") == feed)
            .select(*[F.col("fields")[i].alias(c) for i, c in enumerate(f.fields)],
                    F.col("landed_ts").cast("timestamp_ntz").alias("load_ts"),
                    F.col("file_path").alias("src_file")))


def ingest_summary(landed: DataFrame) -> DataFrame:
    """Per landed file: feed, path, load time, lines loaded and skipped."""
    parsed = parse_lines(landed)
    files = landed.groupBy("file_path").agg(F.max("landed_ts").alias("load_ts"))
    counts = parsed.groupBy("file_path").agg(
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).alias("rows_loaded"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(1)).alias("rows_skipped"))
    return (files.join(counts, "file_path", "left")
            .select(feed_of(F.col("file_path")).alias("feed"),
                    F.col("file_path").alias("src_file"), "load_ts",
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("rows_skipped", F.lit(0)).cast("bigint").alias("rows_skipped")))
