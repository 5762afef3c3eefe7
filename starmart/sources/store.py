"""A folder of warehouse tables with staged versions and an atomic publish step.

Layout under ``base``::

    {table}/run={run_id}/                 what one run wrote of a table (Parquet)
    {table}/run={run_id}/part_month=202506/  the same for a table kept by month
    manifest/run={run_id}/                which parts make up every published table
    runs/run={run_id}/                    parameters of a refresh run (for restarts)
    cleansing/run={run_id}/               rows dropped and values nulled while a run built its facts

A run writes new parts, validates them and only then writes one manifest that names the parts of
all tables. Each part and manifest is a Spark write, committed by Spark's output committer, so
readers always see either the previous manifest or the new one and never a partly written table.
Parts never change: an append adds one, and a reload of some months replaces the parts of these.

:meth:`WarehouseStore.clean_up` frees what is no longer published. It deletes only parts that the
same process has written, so it never touches other files or the work of other jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Column (and folder name) of the month, as 202506, in tables that are kept by month.
MONTH = "part_month"
#: Parts of a table: (run, month), or (run, None) for all that the run wrote of it.
Parts = list[tuple[str, int | None]]

#: (base, table, run) of every part that this process has written, and (base, run) of its runs that still go on.
_written: set[tuple[str, str, str]] = set()
_running: set[tuple[str, str]] = set()


def new_run_id() -> str:
    """Sortable, unique id of a refresh run."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


class WarehouseStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    # -- paths -----------------------------------------------------------------
    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.base}/{table}/run={run_id}"

    def _file_system(self, path: str):
        """Hadoop's file system of a path, and the path as it takes it."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        files, p = self._file_system(path)
        return files.exists(p)

    def is_complete(self, table: str, run_id: str) -> bool:
        """A staged version is complete once Spark committed it (``_SUCCESS`` present)."""
        return self._exists(f"{self.version_path(table, run_id)}/_SUCCESS")

    # -- runs ------------------------------------------------------------------
    @contextmanager
    def running(self, run_id: str) -> Iterator[str]:
        """Keep a clean-up off the parts of a run until it has published them or failed."""
        _running.add((self.base, run_id))
        try:
            yield run_id
        finally:
            _running.discard((self.base, run_id))

    def begin_run(self, params: dict[str, str], run_id: str | None = None) -> str:
        run_id = run_id or new_run_id()
        rows = [(k, str(v)) for k, v in sorted(params.items())]
        (self.spark.createDataFrame(rows, "param string, value string").coalesce(1)
         .write.mode("overwrite").json(f"{self.base}/runs/run={run_id}"))
        return run_id

    def note_cleansing(self, run_id: str, fact: str, counts: list[tuple[str, int]]) -> None:
        """Keep what a run dropped or nulled while it built a fact."""
        (self.spark.createDataFrame(counts, "metric string, n long").coalesce(1)
         .write.mode("overwrite").json(f"{self.base}/cleansing/run={run_id}/fact={fact}"))

    def cleansing(self, run_id: str) -> DataFrame:
        """(fact, metric, n) of a run."""
        return self.spark.read.schema("metric string, n long, fact string").json(f"{self.base}/cleansing/run={run_id}").select("fact", "metric", "n")

    def runs(self) -> DataFrame | None:
        if not self._exists(f"{self.base}/runs"):
            return None
        return self.spark.read.schema("param string, value string, run string").json(f"{self.base}/runs")

    def unpublished_run(self, params: dict[str, str]) -> str | None:
        """Latest run with these parameters that never reached a manifest (a stopped refresh)."""
        runs = self.runs()
        if runs is None:
            return None
        wanted = {k: str(v) for k, v in params.items()}
        matching = (runs.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("param", "value"))).alias("p"))
                    .collect())
        published, last = set(self._manifests_runs()), self._latest()[1] or ""
        # A run that began before the published one has seen older sources; it is not taken up again.
        candidates = sorted(r["run"] for r in matching if dict(r["p"]) == wanted and r["run"] not in published and r["run"] > last)
        return candidates[-1] if candidates else None

    # -- versions --------------------------------------------------------------
    def stage(self, table: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write a run's part of a table and return it read back from storage; a column ``part_month`` names subfolders."""
        _written.add((self.base, table, run_id))
        path = self.version_path(table, run_id)
        if MONTH in df.columns:
            df.write.mode("overwrite").partitionBy(MONTH).parquet(path)
        if MONTH not in df.columns or not self.months(table, run_id):  # without rows there is no month to hold the schema
            df.drop(MONTH).write.mode("overwrite").parquet(path)
        return self.read_version(table, run_id)

    def read_version(self, table: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(table, run_id)).drop(MONTH)

    def months(self, table: str, run_id: str) -> list[int]:
        """The months that a run wrote of a table."""
        files, path = self._file_system(self.version_path(table, run_id))
        names = [f.getPath().getName() for f in files.listStatus(path)]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{MONTH}="))

    # -- manifest --------------------------------------------------------------
    def _manifests(self) -> DataFrame | None:
        if not self._exists(f"{self.base}/manifest"):
            return None
        schema = "table_name string, version string, parts array<struct<run: string, month: int>>, published long, run string"
        return self.spark.read.schema(schema).json(f"{self.base}/manifest")

    def _manifests_runs(self) -> list[str]:
        m = self._manifests()
        return [] if m is None else [r[0] for r in m.select("run").distinct().collect()]

    def _latest(self) -> tuple[int, str | None]:
        """Number and run of the last publish; runs may publish in another order than they began."""
        m = self._manifests()
        last = None if m is None else m.agg(F.max(F.struct("published", "run")).alias("last")).first()["last"]
        return (0, None) if last is None else (last["published"] or 0, last["run"])

    def _published(self) -> dict[str, tuple[str, Parts]]:
        """The run that last changed each published table, and the table's parts."""
        run = self._latest()[1]
        if run is None:
            return {}
        rows = self._manifests().where(F.col("run") == run).collect()
        return {r["table_name"]: (r["version"], [tuple(p) for p in r["parts"] or [(r["version"], None)]]) for r in rows}

    def current(self) -> dict[str, str]:
        """Run that last changed each table (empty when nothing was published)."""
        return {table: run for table, (run, _) in self._published().items()}

    def publish(self, versions: dict[str, str], run_id: str, added: Iterable[str] = (), months: Iterable[int] | None = None) -> None:
        """Make what the runs in ``versions`` (table -> run id) wrote the published state; other tables stay.

        It replaces a whole table, or for ``added`` tables adds to it, or with ``months`` replaces
        these months and leaves all others.
        """
        merged, number = self._published(), self._latest()[0] + 1
        for table, run in versions.items():
            parts: Parts = [(run, None)]
            if table in added:
                parts = merged[table][1] + parts
            elif months is not None:
                stored = [(r, m) for r, month in merged[table][1] for m in (self._own_months(table, r) if month is None else [month])]
                parts = [(r, m) for r, m in stored if m not in months] + [(run, m) for m in self.months(table, run)] or parts
            merged[table] = (run, parts)
        rows = [(t, v, parts, number) for t, (v, parts) in sorted(merged.items())]
        (self.spark.createDataFrame(rows, "table_name string, version string, parts array<struct<run: string, month: int>>, published long")
         .coalesce(1).write.mode("overwrite").json(f"{self.base}/manifest/run={run_id}"))

    def _own_months(self, table: str, run_id: str) -> list[int]:
        months = self.months(table, run_id)
        if not months and not self.read_version(table, run_id).isEmpty():
            raise ValueError(f"{table} is not kept by month; reload it as a whole first")
        return months

    # -- reading ---------------------------------------------------------------
    def has(self, table: str) -> bool:
        return table in self.current()

    def _read(self, table: str, parts: Parts) -> DataFrame:
        """The parts of a table as one, with the columns ``run`` and, if it is kept by month, ``part_month``."""
        folders = [self.version_path(table, run) + (f"/{MONTH}={month}" if month else "") for run, month in parts]
        return self.spark.read.option("basePath", f"{self.base}/{table}").parquet(*folders)

    def read(self, table: str, months: Iterable[int] | None = None) -> DataFrame:
        """A published table; with ``months`` only the rows, and the files, of these."""
        published = self._published()
        if table not in published:
            raise KeyError(f"table {table} has not been published in {self.base}")
        found = self._read(table, published[table][1])
        if months is not None and MONTH in found.columns:
            found = found.where(F.col(MONTH).isin(list(months)))
        return found.drop("run", MONTH)

    def members(self, table: str, natural: str, key: str) -> DataFrame:
        """A dimension with one row for each natural id and key: the one stored first.

        Appended rows may repeat members and use keys again that stand for others. Facts refer to
        the rows that were there before. A new id under a used key is left out.
        """
        parts = self._published()[table][1]
        if len(parts) == 1:
            return self.read(table)
        rows = self._read(table, parts)
        for columns in ([natural], [key]):
            first = Window.partitionBy(*columns).orderBy("run", key, natural)
            rows = rows.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").drop("_nth")
        return rows.drop("run", MONTH)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self._read(t, parts).drop("run", MONTH) for t, (_, parts) in self._published().items()}

    # -- removal ---------------------------------------------------------------
    def clean_up(self, superseded: bool = True) -> dict[str, int]:
        """Delete the parts that this process wrote and that are not published; bytes freed for each table.

        Without ``superseded`` only those go that never were. Parts of runs that still go on stay,
        and so does all that other processes wrote.
        """
        ever = set() if superseded else set(self._manifests_runs())
        published = {(table, run, month) for table, (_, parts) in self._published().items() for run, month in parts}
        kept = {(table, run) for table, run, _ in published}
        freed: dict[str, int] = {}
        for base, table, run in sorted(_written):
            if base != self.base or run in ever or (base, run) in _running or (table, run, None) in published:
                continue
            folders = [self.version_path(table, run)]
            if (table, run) in kept:  # some of its months were replaced
                folders = [f"{folders[0]}/{MONTH}={m}" for m in self.months(table, run) if (table, run, m) not in published]
            else:
                _written.discard((base, table, run))
            for folder in folders:
                files, path = self._file_system(folder)
                if files.exists(path):
                    freed[table] = freed.get(table, 0) + files.getContentSummary(path).getLength()
                    files.delete(path, True)
        return freed

    # -- changes ---------------------------------------------------------------
    def truncate(self, schemas: dict, run_id: str | None = None) -> None:
        """Publish empty versions of the given tables in one manifest (all emptied at once)."""
        run_id = run_id or new_run_id()
        for t in schemas:
            self.stage(t, self.spark.createDataFrame([], schemas[t]), run_id)
        self.publish({t: run_id for t in schemas}, run_id)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a published table, matching columns by name; readers see all of them or none."""
        run_id = new_run_id()
        with self.running(run_id):
            self.stage(table, df.select(*[F.col(f.name).cast(f.dataType) for f in self.read(table).schema.fields]), run_id)
            self.publish({table: run_id}, run_id, added=[table])
