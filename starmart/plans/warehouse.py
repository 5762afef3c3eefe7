"""Access to a built warehouse for reports and audits.

``load_warehouse`` returns the eight published tables of a store. For
running reports straight from a source folder, ``warehouse_from_sources``
performs a full refresh into a store below the session's checkpoint folder
once per session and source folder, and reuses it afterwards.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.refresh import refresh_full
from starmart.session import new_work_path
from starmart.sources.store import WarehouseStore
from starmart.sources.tables import SourceTables, folder_signature

# Load date used when a job is run without one (fixed, so reruns are identical).
DEFAULT_LOAD_DATE = dt.date(2026, 2, 1)

_BUILT: dict[tuple, str] = {}


def load_warehouse(store: WarehouseStore) -> dict[str, DataFrame]:
    return store.tables()


def warehouse_from_sources(spark: SparkSession, source_dir: str,
                           load_date: dt.date = DEFAULT_LOAD_DATE) -> dict[str, DataFrame]:
    """The warehouse built from ``source_dir`` with ``load_date`` (built once per session)."""
    key = (spark.sparkContext.applicationId, source_dir if ":" in source_dir else os.path.abspath(source_dir),
           load_date, folder_signature(spark, source_dir))
    base = _BUILT.get(key)
    if base is None:
        base = new_work_path(spark, "warehouse")
        store = WarehouseStore(spark, base)
        refresh_full(spark, SourceTables.from_path(spark, source_dir), store, load_date, force=True,
                     source_id=source_dir)
        _BUILT[key] = base
    return WarehouseStore(spark, base).tables()
