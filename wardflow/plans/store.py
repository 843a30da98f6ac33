"""A folder of parquet tables written in numbered, committed runs.

Parquet cannot be updated in place, and overwriting a path that the same
plan reads destroys it. So every run writes new folders:

    {root}/{table}/run={n}/     one version of a table, or one run's part
    {root}/{table}/upto={n}/    all parts up to run n, merged into one
    {root}/_commits/run={n}/    written last: run n is committed

A reader of "the table as of run n" takes the newest version at or below the
last committed run; an append-only table (the error log, the consumed files)
is the union of the parts of all committed runs. A table of changes is kept in
parts too: each holds the rows that a run added or changed, and the last row
written for a key counts. A run that stops before its
commit marker is invisible, and rerunning it under the same number rewrites
its folders, so a stop and rerun, or a replay, leaves the same end state.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN_DIR = re.compile(r"^run=(\d+)$")
_MERGED_DIR = re.compile(r"^upto=(\d+)$")
RUN = "_run"   # in tables of changes: the run that wrote a row


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[tuple[str, int]] = set()
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ layout
    def path(self, table: str, run: int) -> str:
        return f"{self.root}/{table}/run={run}"

    def _runs_with_success(self, table: str, folder: re.Pattern = _RUN_DIR) -> list[int]:
        base = self._path_cls(f"{self.root}/{table}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            m = folder.match(status.getPath().getName())
            if m and self._fs.exists(self._path_cls(status.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    # ------------------------------------------------------------ commits
    def committed_runs(self) -> list[int]:
        return self._runs_with_success("_commits")

    def last_committed(self) -> int | None:
        """The newest committed run; None before the first commit, as runs may start at 0."""
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def commit(self, run: int, run_ts: dt.datetime, note: str = "") -> None:
        row = [(run, run_ts, note)]
        (self.spark.createDataFrame(row, "run bigint, committed_ts timestamp_ntz, note string")
         .coalesce(1).write.mode("overwrite").parquet(self.path("_commits", run)))

    def note(self, run: int) -> str:
        """What the commit of a run noted down; empty for one that isn't there."""
        if run not in self.committed_runs():
            return ""
        return self.spark.read.parquet(self.path("_commits", run)).first()["note"]

    # -------------------------------------------------------------- reads
    def has(self, table: str, as_of: int | None = None) -> bool:
        return self.latest_version(table, as_of) is not None

    def latest_version(self, table: str, as_of: int | None = None) -> int | None:
        limit = self.last_committed() if as_of is None else as_of
        runs = [r for r in self._runs_with_success(table) if limit is not None and r <= limit]
        return runs[-1] if runs else None

    def read(self, table: str, as_of: int | None = None) -> DataFrame | None:
        """The newest committed version of a replaced table, or None."""
        version = self.latest_version(table, as_of)
        if version is None:
            return None
        return self.spark.read.parquet(self.path(table, version))

    def _part_paths(self, table: str, as_of: int | None) -> list[str]:
        limit = self.last_committed() if as_of is None else as_of
        if limit is None:
            return []
        merged = [r for r in self._runs_with_success(table, _MERGED_DIR) if r <= limit][-1:]
        paths = [f"{self.root}/{table}/upto={r}" for r in merged]
        return paths + [self.path(table, r) for r in self._runs_with_success(table) if (merged or [-1])[0] < r <= limit]

    def read_parts(self, table: str, as_of: int | None = None) -> DataFrame | None:
        """All committed parts of a table, or None."""
        paths = self._part_paths(table, as_of)
        return self.spark.read.parquet(*paths) if paths else None

    def read_latest(self, table: str, key: str, as_of: int | None = None) -> DataFrame | None:
        """A table of changes as it stands: the last row written for each key. Rows
        without a key are all kept."""
        parts = self.read_parts(table, as_of)
        if parts is None:
            return None
        columns = [c for c in parts.columns if c != RUN]
        if len(self._part_paths(table, as_of)) == 1:   # a part has one row for each key
            return parts.select(*columns)
        last = (parts.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.max_by(F.struct(*columns), RUN).alias("_row")).select("_row.*"))
        return last.unionByName(parts.where(F.col(key).isNull()).select(*columns))

    # ------------------------------------------------------------- writes
    def write(self, df: DataFrame, table: str, run: int) -> DataFrame:
        """Write this run's version (or part) and return it read back.

        Reading back cuts the lineage, so later steps and later runs start
        from stored rows rather than re-running the plan.
        """
        target = self.path(table, run)
        df.write.mode("overwrite").parquet(target)
        self._written.add((table, run))
        return self.spark.read.parquet(target)

    def merge_parts(self, table: str, run: int, key: str | None = None) -> None:
        """Merges the parts up to a committed run into one, so that readers open few
        files however many runs there were. With `key`, superseded rows go.

        A stop leaves the parts as they were. Merged parts are removed if this store
        object wrote them; others stay on disk, but nobody reads them any more.
        """
        rows = self.read_latest(table, key, run) if key else self.read_parts(table, run)
        if rows is None:
            return
        if key:
            rows = rows.withColumn(RUN, F.lit(run).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/upto={run}")
        for r in [r for t, r in self._written if t == table and r <= run]:
            self.drop(table, r)

    def drop(self, table: str, run: int) -> None:
        """Removes what this store object itself wrote for a run, such as staged rows."""
        if (table, run) in self._written:
            self._fs.delete(self._path_cls(self.path(table, run)), True)
            self._written.discard((table, run))

    def drop_superseded(self, table: str) -> None:
        """Removes the versions of a replaced table that this store object wrote, but
        for its last two: a report may still be reading the one before."""
        for run in sorted(r for t, r in self._written if t == table)[:-2]:
            self.drop(table, run)

    def row_counts(self, tables: list[str], read=None) -> DataFrame:
        """One row per table: its name and committed row count. `read` returns a
        table by name, by default its newest version."""
        out = None
        for t in tables:
            df = (read or self.read)(t)
            cnt = (df.agg(F.count(F.lit(1)).alias("rows")) if df is not None
                   else self.spark.range(1).select(F.lit(0).cast("bigint").alias("rows")))
            part = cnt.select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"))
            out = part if out is None else out.unionByName(part)
        return out
