"""Surrogate keys, unknown members and dimension-key lookups.

Surrogate keys number rows 1, 2, ... in ascending natural-key order. A global
``row_number()`` would pull every row into one task, so numbering is done the
way ``zipWithIndex`` does it, with DataFrame operations: range-partition and
sort by the key, checkpoint (so partition contents are fixed), count rows per
partition (one small row per partition), and add each partition's running
offset to the row's position inside its partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import NA_TEXT
from starmart.session import checkpoint_dir

UNKNOWN_ID = -1


def number_rows(df: DataFrame, order_cols: str | list[str], key_col: str, start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start + 1, ... following ascending ``order_cols``.

    The order columns must identify rows uniquely for the numbering to be
    repeatable. No step moves all rows into one task; only one count per
    partition reaches the Spark driver.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    checkpoint_dir(df.sparkSession)
    # Range partitioning samples its input before shuffling it; keeping the input for the
    # duration of the numbering means the (possibly expensive) plan runs once, not twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    # Without an explicit count, adaptive execution sizes the range partitions from the data.
    ranged = (source.repartitionByRange(num_partitions, *cols) if num_partitions else source.repartitionByRange(*cols))
    ranged = ranged.sortWithinPartitions(*cols)
    try:
        fixed = ranged.checkpoint(eager=True)
    finally:
        source.unpersist()
    counts = dict(fixed.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, acc = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(acc)
        acc += counts.get(p, 0)
    if not offsets:
        return fixed.withColumn(key_col, F.lit(None).cast("long"))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), pid + 1)
    return fixed.withColumn(key_col, offset + position + F.lit(start))


def unknown_member_row(schema: T.StructType, load_date: dt.date | None = None,
                       overrides: dict | None = None) -> dict:
    """Values of the unknown member for a dimension schema.

    Natural ids are -1, text is ``NA_TEXT``, flags are false and ``saved`` is
    the load date; the surrogate key is assigned later with the other rows.
    """
    row = {}
    for f in schema.fields:
        if f.name.startswith("key_"):
            row[f.name] = None
        elif isinstance(f.dataType, T.StringType):
            row[f.name] = NA_TEXT
        elif isinstance(f.dataType, T.BooleanType):
            row[f.name] = False
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            row[f.name] = UNKNOWN_ID
        elif isinstance(f.dataType, T.DateType):
            row[f.name] = load_date
        else:
            row[f.name] = None
    row.update(overrides or {})
    return row


def with_unknown_member(df: DataFrame, load_date: dt.date | None = None, overrides: dict | None = None) -> DataFrame:
    """Union (by name) the unknown member in front of a dimension's rows."""
    schema = df.schema
    unknown = df.sparkSession.createDataFrame([unknown_member_row(schema, load_date, overrides)], schema)
    return unknown.unionByName(df)


def unknown_key(dim: DataFrame, natural_col: str, key_col: str, unknown_id: int = UNKNOWN_ID) -> int | None:
    """Surrogate key of a dimension's unknown member (a single scalar)."""
    row = dim.where(F.col(natural_col) == unknown_id).agg(F.min(key_col)).first()
    return None if row is None else row[0]


def member_key(dim: DataFrame, natural_col: str, key_col: str, natural_id, fallback: int | None) -> int | None:
    """Key of one member (e.g. status 3), else ``fallback``."""
    value = dim.where(F.col(natural_col) == natural_id).agg(F.min(key_col)).first()[0]
    return fallback if value is None else value


# Number of shuffle buckets over which rows with a NULL join key are spread.
NULL_SPREAD = 64


def hot_keys(df: DataFrame, column: str, share: float | None = None) -> list:
    """Values of ``column`` held by at least ``share`` of the rows (default: half a shuffle partition's worth).

    At most ``1 / share`` values can qualify, so the list is bounded whatever
    the data size. Computed with a partially aggregated count over one column.
    """
    if share is None:
        share = 1.0 / (2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = df.count()
    if total == 0:
        return []
    limit = max(2, int(total * share))
    counts = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
              .where(F.col("_c") >= limit).select(column))
    return [r[0] for r in counts.collect()]


def left_join_spreading_nulls(left: DataFrame, probe: Column, right: DataFrame, right_key: str,
                              spread: int = NULL_SPREAD, hot: list | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` (unique on ``right_key``) on ``probe == right_key``,
    with NULL and hot probe values spread over many shuffle partitions.

    A hash-partitioned join sends all rows of one key to one task. Rows whose
    probe is NULL (they can never match) or one of the ``hot`` values get a
    salt in 1..``spread`` from a hash of the row, the same if a task runs again; other rows get salt 0. On the right side only
    the hot keys' rows are replicated once per salt value (a bounded number of
    rows); the rest get salt 0. The salt is part of the join key, so the
    result is unchanged while no task receives a whole hot group.
    """
    hot = list(hot or [])
    is_hot = probe.isin(hot) if hot else F.lit(False)
    salt = F.when(probe.isNull() | is_hot, F.pmod(F.xxhash64(*left.columns), F.lit(spread)).cast("int") + 1).otherwise(F.lit(0))
    l = left.withColumn("_salt", salt)
    # a column expression (not a literal) so the optimizer keeps the salt in the shuffle key
    base_salt = (F.col(right_key) * 0).cast("int")
    if hot:
        salts = F.when(F.col(right_key).isin(hot), F.sequence(F.lit(1), F.lit(spread))).otherwise(F.array(base_salt))
        r = right.withColumn("_salt0", F.explode(salts))
    else:
        r = right.withColumn("_salt0", base_salt)
    joined = l.join(r, (probe == F.col(right_key)) & (F.col("_salt") == F.col("_salt0")), "left")
    return joined.drop("_salt", "_salt0")


def attach_key(fact: DataFrame, fact_col: str | Column, dim: DataFrame, natural_col: str, key_col: str,
               out_col: str, default_key: int | None, broadcast: bool = False, hot: list | None = None) -> DataFrame:
    """Left-join a dimension's surrogate key onto ``fact``.

    A NULL or unmatched natural id takes ``default_key`` (the unknown member).
    Only the two key columns of the dimension are read. ``broadcast`` is for
    dimensions whose size is bounded by construction (calendar, hours, fixed
    lookups); growing dimensions are left to adaptive execution, which
    broadcasts them at run time only when their measured size is small, and
    are joined with NULL keys and the ``hot`` ids spread over many partitions.
    """
    lookup = dim.select(F.col(natural_col).alias("_nk"), F.col(key_col).alias("_k"))
    probe = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    if broadcast:
        joined = fact.join(F.broadcast(lookup), probe == F.col("_nk"), "left")
    else:
        joined = left_join_spreading_nulls(fact, probe, lookup, "_nk", hot=hot)
    key = F.col("_k") if default_key is None else F.coalesce(F.col("_k"), F.lit(default_key).cast("long"))
    return joined.withColumn(out_col, key).drop("_nk", "_k")
