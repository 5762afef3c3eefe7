"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    What follows neither computes it again nor depends on the executors that did.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def join_filters(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter the large side of a join before its shuffle, whatever that side's size.

    Spark builds a Bloom filter from the small side by itself, but by default only for scans
    of 10 GB and more, and only if the small side has a filter of its own.
    """
    with setting(spark, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0"):
        yield


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Another value of a session setting for the jobs that run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
