import pytest

from starmart.__main__ import main
from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore


def test_refreshes_share_a_warehouse(spark, sf0001):
    path = new_work_path(spark, "lasting")
    run = ["refresh_full", sf0001, "--warehouse", path, "--load-date", "2026-02-01"]
    main(run)
    loaded = WarehouseStore(spark, path).current()
    main(run)  # nothing is newer
    assert len(loaded) == 8 and WarehouseStore(spark, path).current() == loaded
    main(["services_by_month", sf0001, "--warehouse", path])
    with pytest.raises(SystemExit):
        main(["package_counts", sf0001, "--warehouse", path])
