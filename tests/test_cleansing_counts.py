"""What fact builds count while they run equals the report that counts again."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import audit, refresh
from starmart.plans.warehouse import DEFAULT_LOAD_DATE
from starmart.schemas import DIMENSIONS, FACTS
from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore


@pytest.mark.parametrize("incidents", ["all", "none"])
def test_counts_of_a_build_equal_the_report(spark, sf0001, incidents):
    tables = jobs._wh(spark, sf0001)
    src = jobs._src(spark, sf0001)
    if incidents == "none":
        src = src.replace(novedad=src.novedad.where(F.lit(False)))
    store = WarehouseStore(spark, new_work_path(spark, "warehouse"))
    for fact in FACTS:
        refresh.build_and_stage_fact(store, fact, src, {d: tables[d] for d in DIMENSIONS}, DEFAULT_LOAD_DATE, "run")
    noted = {r.metric: r.n for r in store.cleansing("run").collect()}
    assert noted == {r.metric: r.n for r in audit.cleansing_report(src).collect()} and noted["services_no_keys"] > 0
