"""Copying the warehouse to a relational database over JDBC, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import DIMENSIONS, FACTS


def publish_to_database(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                        num_partitions: int = 8) -> DataFrame:
    """Replace the rows of the eight same-named tables of a database, keeping their definitions.

    Facts are emptied first (they reference the dimensions), then dimensions
    are replaced, then facts are filled. ``truncate`` keeps each target
    table's definition, indexes and grants. Rows are written by
    ``num_partitions`` parallel connections. Returns the row counts read back.
    """
    opts = dict(properties)
    for fact in FACTS:
        tables[fact].limit(0).write.mode("overwrite").option("truncate", "true").jdbc(url, fact, properties=opts)
    for name in DIMENSIONS + FACTS:
        (tables[name].repartition(num_partitions).write.mode("overwrite").option("truncate", "true")
         .option("batchsize", "10000").jdbc(url, name, properties=opts))
    counts = []
    for name in DIMENSIONS + FACTS:
        back = spark.read.jdbc(url, f"(SELECT count(*) AS n FROM {name}) AS c", properties=opts).first()[0]
        counts.append((name, int(back)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
