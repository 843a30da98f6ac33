"""Reading the warehouse's tables by name from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.schemas import (
    CONSUMED_FILES_SCHEMA, FEEDS, LANDED_LINES_SCHEMA, Feed,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """One parquet table, with its declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, feed: str | Feed) -> DataFrame:
    """A feed's raw table: all fields as strings, plus load_ts and src_file."""
    f = FEEDS[feed] if isinstance(feed, str) else feed
    return read_table(spark, root, f.raw_table, f.raw_schema)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines", LANDED_LINES_SCHEMA)


def read_consumed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumed_files", CONSUMED_FILES_SCHEMA)


class RawTables:
    """The five raw feeds of one warehouse folder, read lazily by feed name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, feed: str) -> DataFrame:
        return read_raw(self.spark, self.root, feed)

    @property
    def patients(self) -> DataFrame:
        return self["patients"]

    @property
    def doctors(self) -> DataFrame:
        return self["doctors"]

    @property
    def appointments(self) -> DataFrame:
        return self["appointments"]

    @property
    def billing(self) -> DataFrame:
        return self["billing"]

    @property
    def medical(self) -> DataFrame:
        return self["medical"]
