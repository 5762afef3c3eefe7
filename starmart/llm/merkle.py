"""Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Every row becomes a leaf. The leaves of a group ascend by an order column; runs of two neighbours
become their common hash until one node is left, and the groups' last nodes become one root in the
same way. A node without a neighbour is hashed alone.

Storing all levels would cost as much as the leaves again, and a proof would need a join for each
of them. So only every ``step``-th level is written. A proof regenerates the missing levels of an
aligned subtree from its ``2 ** step`` stored nodes, takes the neighbours on the way up and forgets
the rest. Subtrees are spread evenly over tasks, however large a group is.

Hashes are SHA-256 in lower-case hex; the hash of several nodes is that of their digits end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def record_hash(*fields: Column) -> Column:
    """Hash of one row: each field as its length in bytes, a colon and its text; ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["node"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)
    return F.aggregate(path, leaf, up)


def prove_rows(rows: DataFrame, leaf: Column, group: Column, order: Column, keep: list[str], step: int = 8) -> DataFrame:
    """Every row's ``leaf``, its group's ``subroot``, the ``root`` and the ``path`` to it, with the columns ``keep``.

    ``path`` has a ``node`` for each level, the neighbour's hash or null, and whether it stands to
    the ``left``. Groups are ordered by their text, null first, and so is ``order``; rows that are
    equal in it are ordered by their leaves. Repeated rows are leaves of their own. A column may
    be null and have any name; other columns are left out. No rows give no result.
    """
    # A mark keeps the null group apart from the empty one, and before it.
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    levels = _stored_levels(_numbered(rows.select(
        name.alias("group"), order.alias("order"), leaf.alias("node"), F.struct(*keep).alias("row"))), step)
    subroots = levels[0].where("size = 1").select("group", "node")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("size = 1").select("group", "node"))
    upper = _stored_levels(_numbered(subroots.select(
        F.lit("").alias("group"), F.col("group").alias("order"), "node", F.struct("group", F.col("node").alias("subroot")).alias("row"))), step)
    root = upper[-1].select("group", F.expr("cast(array() as array<struct<node: string, left: boolean>>)").alias("path"), F.col("node").alias("top"))
    tops = _with_paths(upper, root, step).select("row.group", "path", F.struct("row.subroot", F.col("top").alias("root")).alias("top"))
    return _with_paths(levels, tops, step).select("row.*", F.col("node").alias("leaf"), "top.subroot", "top.root", "path")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Write the leaves with their ``position`` in their group, from 0, and the group's ``size``."""
    # The last sort key only spreads rows that are equal in all others.
    order = ["group", "order", "node", "spread"]
    placed = stored(leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("group", "node", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle-leaves")
    # A group has at most one row here for each partition.
    runs = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("group")
    runs = runs.select("group", "part", F.sum("rows").over(own).alias("size"),
                       (F.sum("rows").over(own.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return placed.join(runs, ["group", "part"]).select("group", "size", (F.col("at") + F.col("shift")).alias("position"), "node", "row")


def _subtrees(level: DataFrame, step: int) -> DataFrame:
    """Each aligned subtree in one row: its stored nodes as ``members``, and ``levels`` from them up to a single node.

    Below the top of its group a subtree has ``step`` levels above the stored one, even with few
    nodes; at the top it ends with the group's last node.
    """
    def parents(nodes: Column) -> Column:
        pair = lambda i: F.sha2(F.concat(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))), 256)
        return F.transform(F.sequence(F.lit(0), ((F.size(nodes) - 1) / 2).cast("int")), pair)

    def grow(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when((F.col("size") <= 2 ** step) & (F.size(last) == 1), levels).otherwise(F.concat(levels, F.array(parents(last))))

    blocks = level.groupBy("group", "size", F.shiftright("position", step).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", *(c for c in ("node", "row") if c in level.columns))),
                     lambda a, b: (a["position"] - b["position"]).cast("int")).alias("members"))
    return blocks.withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(step)), F.array(F.col("members.node")), grow))


def _stored_levels(leaves: DataFrame, step: int) -> list[DataFrame]:
    """The leaves and every ``step``-th level above them, until each group has a level with one node."""
    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        above = _subtrees(levels[-1].where("size > 1").select("group", "size", "position", "node"), step).select(
            "group", F.ceil(F.col("size") / 2 ** step).alias("size"), F.col("block").alias("position"),
            F.element_at(F.element_at("levels", -1), 1).alias("node"))
        levels.append(stored(above, "merkle-level"))
        largest = -(-largest // 2 ** step)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame, step: int) -> DataFrame:
    """The leaves with the ``path`` to the root. ``tops`` has the path and other values (``top``) of each group's last node."""
    found = None
    for level in reversed(levels):
        row = [c for c in level.columns if c == "row"]
        here = level.where("size = 1").join(tops, "group").select("group", "position", "node", *row, "path", "top")
        if found is not None:
            above = found.select("group", F.col("position").alias("block"), F.col("path").alias("upper"), "top")
            here = here.unionByName(_subtrees(level.where("size > 1"), step).join(above, ["group", "block"]).select(
                "group", "top", F.inline(F.transform("members", lambda m: _member_with_path(m, step, row)))))
        found = here
    return found


def _member_with_path(member: Column, step: int, row: list[str]) -> Column:
    place = (member["position"] - F.shiftleft("block", step)).cast("int")

    def neighbour(nodes: Column, level: Column) -> Column:
        at = F.call_function("shiftright", place, level)
        return F.struct(F.get(nodes, at.bitwiseXOR(F.lit(1))).alias("node"), (at % 2 == 1).alias("left"))

    own = F.transform(F.slice("levels", 1, F.size("levels") - 1), neighbour)
    return F.struct(member["position"].alias("position"), member["node"].alias("node"), *(member[c].alias(c) for c in row),
                    F.concat(own, F.col("upper")).alias("path"))
