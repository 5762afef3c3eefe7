"""Tables that streams maintain, without state in the stream itself.

A micro-batch becomes a run: its rows, merged by key. Runs are merged in their turn like the
digits of a number, ``FAN`` of them into one of the next level, so a table has few live runs after
any number of batches, and a batch costs about as much as its own rows. Readers merge the live runs.

A run is never changed. It counts once Spark has committed it, and its name tells the batches in
it, so a batch that is replayed after a failure finds its run and adds nothing. Runs that were
merged into others stay where they are, as a reader may still need them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: So many runs are merged into one.
FAN = 8


class MergedTable:
    """A table kept as runs below ``path``.

    ``merge`` turns rows of ``schema`` into rows of the same schema, one for each key. It must give
    the same result whether rows are merged at once or in parts.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.path, self.schema, self.merge = path.rstrip("/"), schema, merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch; ids count from 0."""
        spark, end, level = rows.sparkSession, batch_id + 1, 0
        runs = self._runs(spark)
        while end % FAN ** level == 0:
            if (level, end) not in runs:
                if level:
                    step = FAN ** (level - 1)
                    parts = [runs[level - 1, e] for e in range(end - (FAN - 1) * step, end + 1, step) if (level - 1, e) in runs]
                    rows = spark.read.schema(self.schema).parquet(*parts)
                runs[level, end] = f"{self.path}/{level}-{end}-{uuid.uuid4().hex[:8]}"
                self.merge(rows).write.parquet(runs[level, end])
            level += 1

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the last complete batch."""
        live = self.live_runs(spark)
        return self.merge(spark.read.schema(self.schema).parquet(*live)) if live else spark.createDataFrame([], self.schema)

    def live_runs(self, spark: SparkSession) -> list[str]:
        """The fewest runs that hold all batches."""
        runs = self._runs(spark)
        top, last = (max(column, default=0) for column in (zip(*runs) if runs else ((), ())))
        live, at = [], 0
        while at < last:
            level = next((n for n in range(top, -1, -1) if at % FAN ** n == 0 and (n, at + FAN ** n) in runs), None)
            if level is not None:
                live.append(runs[level, at + FAN ** level])
            at += FAN ** (level or 0)
        return live

    def _runs(self, spark: SparkSession) -> dict[tuple[int, int], str]:
        """Committed runs by level and end, the number of batches up to and with their last one."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        names = sorted(status.getPath().getParent().getName() for status in found or [])
        return {(int(level), int(end)): f"{self.path}/{name}" for name in names for level, end, _ in [name.split("-")]}
