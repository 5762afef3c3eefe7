"""Exact order statistics over very large columns, without one task holding a whole column.

Values are first reduced to (group, value, count), which absorbs repeated
values. The reduced rows are range-partitioned by (group, value) and fixed
with a checkpoint; per-partition totals (one small row per partition and
group) give each partition's starting rank; a running sum inside each
partition gives every value's rank interval. The few ranks a percentile
needs are then looked up with an equi-join on the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def value_ranks(counts: DataFrame, group_col: str, value_col: str, weight_col: str = "cnt") -> DataFrame:
    """Add ``rank_lo``: number of rows of the same group with a smaller value (0-based start rank)."""
    checkpoint_dir(counts.sparkSession)
    fixed = (counts.repartitionByRange(group_col, value_col)
             .sortWithinPartitions(group_col, value_col)
             .withColumn("_p", F.spark_partition_id())
             .checkpoint(eager=True))
    totals = fixed.groupBy("_p", group_col).agg(F.sum(weight_col).alias("_tot"))
    w_off = Window.partitionBy(group_col).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w_off), F.lit(0))).drop("_tot")
    w_in = Window.partitionBy("_p", group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = fixed.withColumn("_before", F.coalesce(F.sum(weight_col).over(w_in), F.lit(0)))
    # one row per (partition, group): bounded by partitions x groups, so broadcast
    return (ranked.join(F.broadcast(offsets), ["_p", group_col], "left")
            .withColumn("rank_lo", F.col("_off") + F.col("_before"))
            .drop("_p", "_off", "_before"))


def exact_percentiles(values: DataFrame, group_col: str, value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics (position p * (n - 1)).

    ``values`` holds (group, value) rows; NULL values are ignored. Returns one
    row per group that has at least one value, with ``n`` and one column per
    entry of ``probs`` (column name -> probability).
    """
    vals = values.where(F.col(value_col).isNotNull())
    counts = vals.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    sizes = counts.groupBy(group_col).agg(F.sum("cnt").alias("n"))
    ranked = value_ranks(counts, group_col, value_col)
    # ranks needed per group: floor and ceil of p * (n - 1) for every probability
    wanted = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        wanted.append(F.struct(F.lit(name).alias("pname"), pos.alias("pos")))
    needs = (sizes.select(group_col, "n", F.explode(F.array(*wanted)).alias("w"))
             .select(group_col, "n", "w.pname", "w.pos")
             .withColumn("lo", F.floor("pos").cast("long"))
             .withColumn("hi", F.ceil("pos").cast("long")))
    idx = needs.select(group_col, "pname", F.explode(F.array(F.col("lo"), F.col("hi"))).alias("i")).distinct()
    # One row per (group, percentile, end); its size does not grow with the data.
    at = (ranked.join(F.broadcast(idx), group_col)
          .where((F.col("i") >= F.col("rank_lo")) & (F.col("i") < F.col("rank_lo") + F.col("cnt")))
          .select(group_col, "pname", "i", F.col(value_col).cast("double").alias("v")))
    lo = at.select(group_col, "pname", F.col("i").alias("lo"), F.col("v").alias("v_lo"))
    hi = at.select(group_col, "pname", F.col("i").alias("hi"), F.col("v").alias("v_hi"))
    res = (needs.join(lo, [group_col, "pname", "lo"]).join(hi, [group_col, "pname", "hi"])
           .withColumn("val", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("lo"))))
    wide = res.groupBy(group_col, "n").pivot("pname", list(probs)).agg(F.first("val"))
    return wide
