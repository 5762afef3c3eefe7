"""Publishing and restarting in the versioned table store."""

from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore


def test_the_last_publish_counts_whenever_its_run_began(spark):
    store = WarehouseStore(spark, new_work_path(spark, "store"))
    early, late = "20260101T000000-a", "20260102T000000-b"
    for run, value in ((late, 1), (early, 2)):
        store.stage("t", spark.createDataFrame([(value,)], "v int"), run)
        store.publish({"t": run}, run)
        assert store.read("t").first().v == value


def test_a_stopped_run_older_than_the_published_one_is_not_resumed(spark):
    store = WarehouseStore(spark, new_work_path(spark, "store"))
    stopped = store.begin_run({"job": "x"})
    assert store.unpublished_run({"job": "x"}) == stopped
    done = store.begin_run({"job": "x"})
    store.stage("t", spark.createDataFrame([(1,)], "v int"), done)
    store.publish({"t": done}, done)
    assert store.unpublished_run({"job": "x"}) is None
    again = store.begin_run({"job": "x"})
    assert store.unpublished_run({"job": "x"}) == again and store.unpublished_run({"job": "y"}) is None


def test_single_months_are_replaced_and_read(spark):
    store = WarehouseStore(spark, new_work_path(spark, "store"))
    rows = lambda **months: spark.createDataFrame([(v, int(m[1:])) for m, v in months.items()], "v int, part_month int")
    values = lambda *months: sorted(r.v for r in store.read("t", months or None).collect())
    store.stage("t", rows(m202501=1, m202502=2, m202503=3), "20260101T0-a")
    store.publish({"t": "20260101T0-a"}, "20260101T0-a")
    store.stage("t", rows(m202502=20), "20260102T0-b")
    store.publish({"t": "20260102T0-b"}, "20260102T0-b", months=[202502, 202503])
    assert values() == [1, 20] and values(202502) == [20] and store.read("t").columns == ["v"]
    plan = store.read("t", [202502])._jdf.queryExecution().executedPlan().toString()
    assert "202502" in plan.split("PartitionFilters:")[1].split("]")[0]  # other months' files aren't read


def test_clean_up_deletes_only_what_is_not_published(spark):
    store = WarehouseStore(spark, new_work_path(spark, "store"))
    table = lambda v: spark.createDataFrame([(v,)], "v int")
    for run, value in (("20260101T0-a", 1), ("20260102T0-b", 2)):
        store.stage("t", table(value), run)
        store.publish({"t": run}, run)
    store.append("t", table(3))
    table(9).write.parquet(f"{store.base}/t/run=of-another-process")
    store.stage("t", table(4), "20260103T0-stopped")
    with store.running("20260104T0-busy"):
        store.stage("t", table(5), "20260104T0-busy")
        assert set(store.clean_up(superseded=False)) == {"t"}  # the stopped run's part
        assert store.clean_up()["t"] > 0  # the first run's
        assert store.read_version("t", "20260104T0-busy").first().v == 5
    assert sorted(r.v for r in store.read("t").collect()) == [2, 3]
    assert store.read_version("t", "of-another-process").first().v == 9
    assert set(store.clean_up()) == {"t"} and store.clean_up() == {}
