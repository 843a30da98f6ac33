"""Cleaning the raw feeds as streams, micro-batch by micro-batch.

Each feed is one query. Its streaming aggregation keeps, for every key, the raw
rows that decide the validated value: the first load's greatest row, and for
patients also the last load's. Spark holds that state in the query's checkpoint,
and a micro-batch hands on only the keys whose deciding rows it changed, next to
the rows that break the feed's rule. So nothing depends on where micro-batch
boundaries fall, and a raw row sent again changes nothing.

What comes out is written under the micro-batch's number and committed last:
changed rows to the validated table, errors to the error log. A replay after a
stop overwrites its own output, so nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.picks import batch_order
from wardflow.plans import anomalies as an
from wardflow.plans import errors as er
from wardflow.plans import validate as va
from wardflow.plans.store import RUN, TableStore
from wardflow.schemas import FEEDS
from wardflow.streaming.sources import stream_table

ERROR_FEEDS = {
    "patients": er.patient_errors,
    "appointments": er.appointment_errors,
    "billing": er.billing_errors,
}
MERGE_EVERY = 32   # micro-batches whose parts are merged into one


def changes(feed: str, raw: DataFrame) -> DataFrame:
    """What a stream of raw rows changes: raw rows with a column `use`.

    `new` and `changed` rows decide the validated value of a key that the
    micro-batch brought or changed; `error` rows break the feed's rule.
    """
    f = FEEDS[feed]
    columns = [*f.fields, "load_ts"]
    now = F.unix_micros(F.current_timestamp())   # one value for a whole micro-batch, also when it is run again
    rows = (raw.where("patient_id is not null") if feed == "medical" else raw).withColumn("came", now)
    # Among equal rows the one that came first counts, so that copies change nothing.
    deciding = {"first": F.max(F.struct(batch_order(), *f.fields[1:], "load_ts", (-F.col("came")).alias("came")))}
    if feed == "patients":
        deciding["last"] = F.max(F.struct("load_ts", *f.fields[1:], (-F.col("came")).alias("came")))
    state = rows.where(F.col(f.key).isNotNull()).groupBy(f.key).agg(
        F.min("came").alias("seen"), *[pick.alias(name) for name, pick in deciding.items()])
    changed = F.greatest(*[-F.col(f"{name}.came") for name in deciding], F.lit(0)) == now
    picked = F.array(*[F.struct(*[F.col(f"{name}.{c}").alias(c) for c in columns[1:]]) for name in deciding])
    out = (state.where(changed)
           .select(f.key, F.explode(picked).alias("row"), F.when(F.col("seen") == now, "new").otherwise("changed").alias("use"))
           .select(f.key, "row.*", "use"))
    if feed == "medical":   # records without an id load every time they come
        out = out.unionByName(rows.where("record_id is null").select(*columns, F.lit("new").alias("use")))
    if feed in ERROR_FEEDS:
        out = out.unionByName(raw.where(er.ERROR_RULES[feed]()).select(*columns, F.lit("error").alias("use")))
    return out


class FeedCleaner:
    """foreachBatch handler that writes one feed's validated table and error log."""

    def __init__(self, spark: SparkSession, feed: str, root: str, totals: "Totals | None" = None):
        self.feed, self.totals = feed, totals
        self.table, self.key = FEEDS[feed].validated_table, FEEDS[feed].key
        self.store = TableStore(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, now = self.store, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if batch_id and batch_id % MERGE_EVERY == 0:   # earlier micro-batches are never run again
            store.merge_parts(self.table, batch_id - 1, self.key)
            for table in ["error_log", *([self.totals.table] if self.totals else [])]:
                store.merge_parts(table, batch_id - 1)
        rows = batch.persist()   # both outputs read the very same rows
        try:
            if self.feed in ERROR_FEEDS:
                store.write(ERROR_FEEDS[self.feed](rows.where("use = 'error'"), now), "error_log", batch_id)
            deciding = rows.where("use <> 'error'")
            new = store.write(va.CLEANERS[self.feed](deciding).withColumn(RUN, F.lit(batch_id).cast("bigint")), self.table, batch_id)
            if self.totals:
                old = None
                if batch_id and not deciding.where("use = 'changed'").isEmpty():
                    before = store.read_latest(self.table, self.key, as_of=batch_id - 1)
                    old = before.join(deciding.where("use = 'changed'").select(self.key), self.key, "left_semi")
                store.write(self.totals.change(new, old), self.totals.table, batch_id)
            store.commit(batch_id, now)
        finally:
            rows.unpersist()

    def validated(self) -> DataFrame | None:
        return self.store.read_latest(self.table, self.key)

    def errors(self) -> DataFrame | None:
        return self.store.read_parts("error_log")


def run_feed_stream(spark: SparkSession, raw_root: str, feed: str, work: str,
                    totals: "Totals | None" = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str | None = None):
    """Start the cleaning stream of one feed with its own checkpoint.

    By default it drains what is there (availableNow) and returns the
    finished query; with `processing_time` it keeps running on that schedule.
    The session's number of shuffle partitions at the first start is that of the
    state, for as long as the checkpoint lives.
    """
    f = FEEDS[feed]
    cleaner = FeedCleaner(spark, feed, f"{work}/{feed}", totals)
    source = stream_table(spark, raw_root, f.raw_table, f.raw_schema, max_files_per_trigger)
    writer = (changes(feed, source).writeStream.outputMode("update").foreachBatch(cleaner)
              .option("checkpointLocation", f"{work}/{feed}/_checkpoint")
              .queryName(f"clean_{feed}_{abs(hash(work)) % 10**8}"))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=available_now)
    return writer.start(), cleaner


def clean_feeds(spark: SparkSession, raw_root: str, work: str,
                max_files_per_trigger: int | None = None) -> dict[str, FeedCleaner]:
    """Drain all five feed streams; each keeps its own checkpoint and tables."""
    started = {feed: run_feed_stream(spark, raw_root, feed, work, max_files_per_trigger=max_files_per_trigger)
               for feed in FEEDS}
    for query, _ in started.values():
        query.awaitTermination()
    return {feed: cleaner for feed, (_, cleaner) in started.items()}


def feed_counts(spark: SparkSession, cleaners: dict[str, FeedCleaner]) -> DataFrame:
    """Rows per validated table and of the error log."""
    tables = [(c.table, c.validated()) for c in cleaners.values()]
    tables += [("error_log", c.errors()) for c in cleaners.values()]
    every = spark.createDataFrame([(name,) for name in dict(tables)], "table_name string").withColumn("rows", F.lit(0))
    for name, table in tables:
        if table is not None:
            every = every.unionByName(table.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows")))
    return every.groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("rows"))


# ------------------------------------------------------- running totals

class Totals:
    """Counts and sums over a validated table, kept up to date by its changes.

    A micro-batch adds the totals of its new rows and takes back those of the rows
    that they replace; reading adds all changes up.
    """

    def __init__(self, table: str, groups: dict, measures: dict):
        self.table, self.groups, self.measures = table, groups, measures

    def change(self, new: DataFrame, old: DataFrame | None) -> DataFrame:
        parts = [(new, 1)] + ([(old, -1)] if old is not None else [])
        signed = [rows.select(*[c.alias(n) for n, c in self.groups.items()], *[(c * sign).alias(n) for n, c in self.measures.items()])
                  for rows, sign in parts]
        every = signed[0] if old is None else signed[0].unionByName(signed[1])
        return every.groupBy(*self.groups).agg(*[F.sum(n).alias(n) for n in self.measures])

    def read(self, store: TableStore) -> DataFrame:
        """The totals of all groups that still have a row; the first measure counts rows."""
        return (store.read_parts(self.table).groupBy(*self.groups).agg(*[F.sum(n).alias(n) for n in self.measures])
                .where(F.col(next(iter(self.measures))) > 0))


def doctor_days() -> Totals:
    """Validated appointments of each doctor and day."""
    return Totals("doctor_days", {c: F.col(c) for c in ("doctor_id", "appointment_date")},
                  {"appointments": F.lit(1).cast("bigint")})


def billing_months() -> Totals:
    """Number and amount of validated bills by month."""
    return Totals("billing_months", {"year": F.year("billing_date"), "month": F.month("billing_date")},
                  {"bills": F.lit(1).cast("bigint"), "amount": F.col("amount")})


def overloaded_days(cleaner: FeedCleaner) -> DataFrame:
    """Doctor-days over the limit, from the running totals."""
    return cleaner.totals.read(cleaner.store).where(F.col("appointments") > an.DOCTOR_DAY_LIMIT)


def error_stream(spark: SparkSession, raw_root: str, feed: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """The error rows of one feed as a stream into an exactly-once parquet sink.

    The file sink records committed files in its own log, so a restart
    neither loses nor duplicates error rows.
    """
    f = FEEDS[feed]
    source = stream_table(spark, raw_root, f.raw_table, f.raw_schema, max_files_per_trigger)
    rows = ERROR_FEEDS[feed](source).withColumn(
        "error_time", F.current_timestamp().cast("timestamp_ntz"))
    return (rows.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
