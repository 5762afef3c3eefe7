"""Tables that streams maintain."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.schemas import SOURCE_SCHEMAS
from starmart.streaming import jobs, merged
from starmart.streaming.merged import FAN, MergedTable


def test_few_runs_hold_all_batches_and_replays_add_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "FAN", 3)
    table = MergedTable(str(tmp_path / "sums"), "k bigint, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read(spark).collect() == []
    batches = 13
    for i in range(batches):
        rows = spark.createDataFrame([(i % 3, i), (None, 1)], table.schema).coalesce(1)
        table.add(rows, i)
        if i % 4 == 0:
            table.add(rows, i)
    assert len(table.live_runs(spark)) == 3  # of nine, three and one
    expected = {k: sum(i for i in range(batches) if i % 3 == k) for k in range(3)} | {None: batches}
    assert {r.k: r.n for r in table.read(spark).collect()} == expected


def test_a_batch_that_stopped_between_runs_is_finished_by_its_replay(spark, tmp_path):
    table = MergedTable(str(tmp_path / "sums"), "k bigint, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    one = spark.createDataFrame([(1, 1)], table.schema)
    for i in range(FAN - 1):
        table.add(one, i)
    # Made up for the test: the last batch's own run is there, the merged one is not, and one was never committed.
    one.write.parquet(f"{table.path}/0-{FAN}-stopped")
    (tmp_path / "sums" / f"1-{FAN}-unfinished").mkdir()
    assert table.read(spark).first().n == FAN
    table.add(one, FAN - 1)
    assert len(table.live_runs(spark)) == 1 and table.read(spark).first().n == FAN


def test_alerts_come_and_go_with_late_rows(spark, tmp_path):
    day, folder = dt.date(2025, 3, 3), str(tmp_path / "in")
    states = spark.createDataFrame([(i, "", "") for i in range(1, 8)], SOURCE_SCHEMAS["estado"])
    limits = spark.createDataFrame([(1, 9, 30, 60, None, None), (2, 9, 30, None, None, None)],
                                   "id_servicio long, id_cliente long, asignacion long, recogida long, entrega long, cierre long")

    def alerts(*rows):
        spark.createDataFrame([(s, e, day, t, False) for s, e, t in rows], SOURCE_SCHEMAS["estado_servicio"]).write.mode("append").parquet(folder)
        jobs.run_overdue_phases(spark, folder, states, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return {(r.id_servicio, r.phase, r.started.hour) for r in jobs.overdue_phases_table(spark, str(tmp_path / "out"), limits).collect()}

    assert alerts((1, 1, "08:00:00"), (2, 1, "08:10:00")) == set()
    assert alerts((3, 1, "08:30:00")) == set()  # exactly at the limit is in time
    assert alerts((3, 2, "08:30:01")) == {(1, "asignacion", 8)}
    assert alerts((1, 2, "08:20:00"), (2, 7, "08:40:01")) == {(2, "asignacion", 8)}  # late rows: one was in time, one was not
    assert alerts((3, 6, "12:00:00")) == {(2, "asignacion", 8), (1, "recogida", 8)}
