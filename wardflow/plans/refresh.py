"""The scheduled warehouse refresh over a stored folder of tables.

One refresh is one committed run of the store (see plans.store):

1. Gate: count raw rows whose source file is not yet consumed, per feed.
   With none, the run is skipped and nothing is written.
2. Freeze: write the pending raw rows once, so the error log and the merges
   read the very same rows.
3. Clean: append the run's error rows; write the rows that the frozen rows add
   to each validated table or change in it.
4. Curate: merge new versions into the patient, doctor and diagnosis
   dimensions (existing keys kept), write the calendar once, rebuild the
   fact in full.
5. Detect: replace the anomaly log.
6. Record the consumed files, then commit. Now and then, parts are merged.

Everything before the commit is invisible to readers; a stop anywhere
before it is repaired by running again, which redoes the same run number
over the same pending files and overwrites its partial folders.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans import anomalies as an
from wardflow.plans import curate as cu
from wardflow.plans import errors as er
from wardflow.plans import validate as va
from wardflow.plans.store import RUN, TableStore
from wardflow.session import work_root
from wardflow.schemas import FEEDS

VALIDATED_TABLES = ["patients", "doctors", "appointments", "billing", "medical_records"]
CURATED_TABLES = ["dim_patient", "dim_doctor", "dim_diagnosis", "dim_date", "fact_healthcare"]
# Tables kept as one part per run. The insert-only validated tables are among
# them: a run only ever adds rows for keys they lack, so it appends those rows
# instead of rewriting the table. For patients it appends the changed rows too.
INSERT_ONLY = ("doctors", "appointments", "billing", "medical_records")
APPEND_ONLY = ("error_log", "consumed_files") + INSERT_ONLY
REPLACED = ("dim_patient", "dim_doctor", "dim_diagnosis", "fact_healthcare", "anomaly_log")
TASK_ROWS = 500_000   # visits and bills that one task turns into fact rows, at most
MERGE_EVERY = 16   # runs whose parts are merged into one
LOAD_SLACK = dt.timedelta(days=7)   # a load is complete this long after its load_ts at the latest

@dataclass
class RunOutcome:
    run: int
    skipped: bool
    pending_rows: dict[str, int]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def in_parallel(steps: dict) -> dict:
    """Run independent steps (each submits its own Spark jobs) side by side.

    Spark schedules jobs from several threads of one application together,
    so small writes that would each leave most cores idle share the cluster.
    The first failure is raised once every step has finished.
    """
    if len(steps) == 1:
        name, fn = next(iter(steps.items()))
        return {name: fn()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def stored_error_rows(patients: DataFrame, appointments: DataFrame, billing: DataFrame,
                      run_ts: dt.datetime) -> DataFrame:
    """Error rows as stored: the payload as a semi-structured VARIANT, and
    its compact text in rule order (a VARIANT object sorts its keys)."""
    rows = er.error_log(patients, appointments, billing, run_ts)
    return rows.select("table_name", "error_type",
                       F.parse_json("record_data").alias("record_data"),
                       F.col("record_data").alias("record_text"), "error_time")


def new_validated_rows(feed: str, raw: DataFrame, before: DataFrame | None) -> DataFrame:
    """Rows an insert-only feed adds: the new rows' picks for keys the table
    lacks (only its key column is read), and for medical records also every
    row without a record id."""
    fresh = va.CLEANERS[feed](raw)
    if before is None:
        return fresh
    key = FEEDS[feed].key
    keyed = fresh.filter(F.col(key).isNotNull()).join(
        before.filter(F.col(key).isNotNull()).select(key), key, "left_anti")
    if feed == "medical":
        return keyed.unionByName(fresh.filter(F.col(key).isNull()))
    return keyed


class Warehouse:
    """Raw feeds in, a stored, incrementally refreshed warehouse out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # --------------------------------------------------------- pending
    def consumed(self, earlier: DataFrame | None = None) -> DataFrame | None:
        """Files already cleaned: those recorded by committed runs, plus any
        consumed-files list handed over from an earlier system."""
        mine = self.store.read_parts("consumed_files")
        parts = [d.select("file_path") for d in (mine, earlier) if d is not None]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    def pending_files(self, raw, earlier: DataFrame | None = None,
                      only_files: DataFrame | None = None, since: str = "") -> DataFrame:
        """One row per raw file not yet consumed: feed, src_file, first load
        time and rows. Only two columns of each raw table are read, and of them only
        loads from `since` on; files are few next to rows."""
        consumed = self.consumed(earlier)
        parts = []
        for feed in FEEDS:
            rows = raw[feed].where(F.col("load_ts") >= F.lit(since).cast("timestamp_ntz")) if since else raw[feed]
            files = rows.groupBy("src_file").agg(
                F.min("load_ts").alias("load_ts"), F.count(F.lit(1)).alias("rows"))
            parts.append(files.select(F.lit(feed).alias("feed"), "src_file", "load_ts", "rows"))
        files = parts[0]
        for p in parts[1:]:
            files = files.unionByName(p)
        if consumed is not None:
            files = files.join(consumed.withColumnRenamed("file_path", "src_file"),
                               "src_file", "left_anti")
        if only_files is not None:
            files = files.join(only_files.select(F.col("file_path").alias("src_file")).distinct(),
                               "src_file", "left_semi")
        return files

    def pending(self, raw, files: DataFrame, starts: dict) -> dict[str, DataFrame]:
        """The raw rows of the pending files, per feed.

        The earliest load time of a feed's pending files is a plain filter on
        load_ts, which the parquet scan uses to skip row groups of older
        loads; the file list then picks the exact rows.
        """
        out = {}
        for feed in FEEDS:
            rows = raw[feed]
            if starts.get(feed) is None:
                out[feed] = rows.limit(0)
                continue
            # Files are few next to rows, so no row moves to find its file.
            mine = F.broadcast(files.filter(F.col("feed") == feed).select("src_file"))
            start = F.lit(starts[feed].isoformat(sep=" ")).cast("timestamp_ntz")
            out[feed] = rows.filter(F.col("load_ts") >= start) \
                .join(mine, "src_file", "left_semi")
        return out

    # --------------------------------------------------------- refresh
    def refresh(self, raw, run_ts: dt.datetime | None = None, curate: bool = True,
                detect: bool = True, earlier_consumed: DataFrame | None = None,
                only_files: DataFrame | None = None, build_fact: bool = True) -> RunOutcome:
        """Apply every pending raw batch, then curate and detect anomalies.

        Without `build_fact`, curation stops at the dimensions; a later run
        rebuilds the fact in full anyway.

        `only_files` (a DataFrame of file_path) limits the run to those
        files, which replays a known history in order.
        """
        run_ts = run_ts or _now()
        store = self.store
        work_root(self.spark)
        last = store.last_committed() or 0
        run = last + 1
        # Each commit notes up to which load nothing is left to do.
        done_until = store.note(last)
        since = str(dt.datetime.fromisoformat(done_until) - LOAD_SLACK) if done_until else ""
        files = self.pending_files(raw, earlier_consumed, only_files, since).checkpoint()
        per_feed = {r["feed"]: r for r in files.groupBy("feed").agg(
            F.sum("rows").alias("rows"), F.min("load_ts").alias("start"), F.max("load_ts").alias("end")).collect()}
        counts = {feed: int(per_feed[feed]["rows"]) if feed in per_feed else 0 for feed in FEEDS}
        if not any(counts.values()):
            return RunOutcome(last, True, counts)
        pending = self.pending(raw, files, {f: r["start"] for f, r in per_feed.items()})

        frozen = in_parallel({f: (lambda f=f, df=df: store.write(df, f"staging_{f}", run))
                              for f, df in pending.items()})

        def errors():
            return store.write(stored_error_rows(frozen["patients"], frozen["appointments"],
                                                 frozen["billing"], run_ts), "error_log", run)

        def consumed():
            parts = [df.select(F.col("src_file").alias("file_path")).distinct()
                     .select("file_path", F.lit(feed).alias("feed")) for feed, df in frozen.items()]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            return store.write(union.select(
                "file_path", "feed", F.lit(run).cast("bigint").alias("batch_id"),
                F.lit(run_ts).cast("timestamp_ntz").alias("consumed_ts")), "consumed_files", run)

        def merge(feed):
            table = FEEDS[feed].validated_table
            if table in INSERT_ONLY:
                before = store.read_parts(table, as_of=last)
                if before is not None and counts[feed] == 0:
                    return before
                store.write(new_validated_rows(feed, frozen[feed], before), table, run)
                return store.read_parts(table, as_of=run)
            key = FEEDS[feed].key
            before = store.read_latest(table, key, as_of=last)
            if before is not None:
                if counts[feed] == 0:
                    return before
                before = before.join(frozen[feed].select(key), key, "left_semi")
            store.write(va.CLEANERS[feed](frozen[feed], before).withColumn(RUN, F.lit(run).cast("bigint")), table, run)
            return store.read_latest(table, key, as_of=run)

        steps = {feed: (lambda feed=feed: merge(feed)) for feed in FEEDS}
        steps["_errors"] = errors
        steps["_consumed"] = consumed
        done = in_parallel(steps)
        v = va.Validated(done["patients"], done["doctors"], done["appointments"],
                         done["billing"], done["medical"])

        later = {}
        if curate:
            later["curate"] = lambda: self._curate(frozen, v, last, run, build_fact)
        if detect:
            later["detect"] = lambda: store.write(
                an.anomaly_log(v.billing, v.appointments, run_ts), "anomaly_log", run)
        if later:
            in_parallel(later)
        if only_files is None and earlier_consumed is None:
            done_until = max(done_until, *[r["end"].isoformat() for r in per_feed.values()])
        store.commit(run, run_ts, done_until)
        for feed in FEEDS:
            store.drop(f"staging_{feed}", run)
        for table in REPLACED:
            store.drop_superseded(table)
        if run % MERGE_EVERY == 0:
            in_parallel({t: (lambda t=t: store.merge_parts(t, run, "patient_id" if t == "patients" else None))
                         for t in ("patients", *APPEND_ONLY)})
        return RunOutcome(run, False, counts)

    def _curate(self, frozen: dict[str, DataFrame], v: va.Validated, last: int, run: int,
                build_fact: bool) -> None:
        store = self.store
        run_batches = frozen["medical"].select("load_ts").distinct()
        new_medical = v.medical.join(run_batches, "load_ts", "left_semi")

        def calendar():
            existing = store.read("dim_date", last)
            return existing if existing is not None else \
                store.write(cu.dim_date(self.spark), "dim_date", run)

        dims = in_parallel({
            "patient": lambda: store.write(cu.merge_dim_patient(
                store.read("dim_patient", last),
                cu.run_patient_states(frozen["patients"], v.patients),
                lambda versions: store.write(versions, "staging_versions", run)), "dim_patient", run),
            "doctor": lambda: store.write(cu.merge_dim_doctor(store.read("dim_doctor", last),
                                                              v.doctors), "dim_doctor", run),
            "diagnosis": lambda: store.write(cu.merge_dim_diagnosis(
                store.read("dim_diagnosis", last), new_medical), "dim_diagnosis", run),
            "calendar": calendar,
        })
        store.drop("staging_versions", run)
        if not build_fact:
            return
        fact = cu.keyed_fact(cu.build_fact(v, dims["calendar"], self._fact_parts(v)), dims["patient"], dims["doctor"],
                             dims["diagnosis"], dims["calendar"])
        store.write(fact, "fact_healthcare", run)

    def _fact_parts(self, v: va.Validated) -> int | None:
        """Into how many partitions the fact's rows are dealt, so that a task's rows fit
        in memory; None leaves it to Spark, as for a table of a few tasks' rows."""
        rows = v.appointments.count() + v.billing.count()
        if rows <= 4 * TASK_ROWS:
            return None
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))

    # ------------------------------------------------------------ views
    def table(self, name: str) -> DataFrame | None:
        if name in APPEND_ONLY:
            return self.store.read_parts(name)
        if name == "patients":
            return self.store.read_latest(name, "patient_id")
        return self.store.read(name)

    def row_counts(self, tables: list[str]) -> DataFrame:
        return self.store.row_counts(tables, self.table)

