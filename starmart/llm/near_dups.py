"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``k`` smallest hashes. Two
similar documents share most of their sketches, so an inverted list for each retained value
meets every similar pair many times over. The steps:

1. Documents with equal shingle sets form a class; from here on, one document stands for it.
2. Inverted lists count how many retained values two classes share. A value that very many
   classes hold comes from a passage or a text that was copied often. Its list is not expanded
   into pairs: at first, each class in it is compared with the list's most typical class only.
3. The shared count, out of the union's ``k`` smallest values, estimates the similarity. Pairs
   that can't reach the threshold, but for a chance of under one in a million, are dropped.
4. Exact Jaccard similarity of the full shingle sets confirms the rest.
5. Connected components of the confirmed links, by repeated joins.
6. Classes that share long lists only, and are still in different components, are compared in
   full: those outside a family's largest component with the whole family, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import lists, text_runs
from starmart.llm.storage import join_filters, stored
from starmart.llm.words import SPACE_WORDS, mix, shingle_sets, split_words

SHINGLE_WORDS = 5
SKETCH = 32
#: Lists with more classes are compared with their most typical class first instead of pair by pair.
LONG_LIST = 64
#: Shingles in a block of classes that one task compares with another block, and the least that a class counts for.
BLOCK_SHINGLES, LEAST_SHINGLES = 200_000, 200
_COLUMNS = 4096


def _sketches(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_runs(batch.column(1)):
                sets = shingle_sets(split_words(texts, SPACE_WORDS), size)
                # Two independent 64-bit sums identify a set; order doesn't matter to a sum.
                marks = [np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)]
                marks = marks[0].reshape(-1, 2)
                sketches = [s[:k] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.ascontiguousarray(marks[:, 0])), pa.array(np.ascontiguousarray(marks[:, 1])),
                     lists(np.concatenate(sketches).view(np.int64), np.array([len(s) for s in sketches]), pa.int64())],
                    ["id", "n_shingles", "mark_a", "mark_b", "sketch"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_runs(batch.column(1)):
                sets = shingle_sets(split_words(texts, SPACE_WORDS), size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
                a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                both = np.concatenate((a, b))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def shared_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``one`` shares with each set of ``two``."""
    common, sides = np.intersect1d(np.concatenate(one), np.concatenate(two)), []
    for sets in (one, two):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        keep = np.isin(values, common)
        column, owner = np.searchsorted(common, values[keep]), owner[keep]
        order = np.argsort(column, kind="stable")
        sides.append((len(sets), column[order], owner[order]))
    total = np.zeros((len(one), len(two)), np.int64)
    for start in range(0, len(common), _COLUMNS):
        held = []
        for n, column, owner in sides:
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            held.append(np.zeros((n, _COLUMNS), np.float32))
            held[-1][owner[a:b], column[a:b] - start] = 1
        total += (held[0] @ held[1].T).astype(np.int64)
    return total


def _unite(percent: int):
    """Links between the outside classes and the others of a cell, as many as it takes to join their components."""
    def run(cell: pa.Table) -> pa.Table:
        ids, component, outside = (cell.column(c).to_numpy() for c in ("id", "component", "outside"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        rows, columns, links = np.flatnonzero(outside), np.flatnonzero(~outside), []
        if len(rows) and len(columns):
            n, component = np.array([len(s) for s in sets]), component.copy()
            shared = shared_counts([sets[i] for i in rows], [sets[i] for i in columns])
            linked = 100 * shared >= percent * (n[rows][:, None] + n[columns] - shared)
            for i, hits in zip(rows, linked):
                near = columns[hits & (component[columns] != component[i])]
                joined, at = np.unique(component[near], return_index=True)
                if len(joined):
                    links += [(ids[i], ids[j]) for j in near[at]]
                    component[np.isin(component, joined)] = component[i]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": np.ascontiguousarray(found[:, 0]), "b": np.ascontiguousarray(found[:, 1])})
    return run


def fewest_shared(k: int, similarity: float, chance: float = 1e-6) -> int:
    """The count of shared values among the union's ``k`` smallest that similar sets miss with less than ``chance``."""
    p, below = (1 - similarity) ** k, 0.0
    for n in range(k + 1):
        below += p
        if below > chance:
            return n
        p *= (k - n) / (n + 1) * similarity / (1 - similarity)
    return k


def retained_values(classes: DataFrame) -> DataFrame:
    """(value, id, n_shingles, classes): the sketch values that several classes hold, and how many do."""
    held = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    sizes = held.groupBy("value").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    return stored(held.join(sizes, "value"), "retained-values")


def candidate_pairs(held: DataFrame, percent: int, k: int = SKETCH, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs (a, b) of classes whose sketches agree well enough to be compared in full.

    Of the pairs that share long lists only, these are the ones with a list's most typical class.
    """
    short, long = held.where(F.col("classes") <= long_list), held.where(F.col("classes") > long_list)

    similar_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    a = short.select("value", F.col("id").alias("a"), F.col("n_shingles").alias("n_a"))
    b = short.select("value", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))
    met = a.join(b, "value").where((F.col("a") < F.col("b")) & similar_size).select("a", "b", "n_a", "n_b")

    # The class that holds the most, and the most common, long lists is the most typical one.
    typical = long.groupBy("id").agg(F.sum("classes").alias("weight"), F.count(F.lit(1)).alias("common"))
    ranked = long.join(typical.select("id", "weight"), "id")
    hubs = ranked.groupBy("value").agg(F.max(F.struct("weight", -F.col("id"), "n_shingles")).alias("hub"))
    hubs = hubs.select("value", (-F.col("hub")["col2"]).alias("h"), F.col("hub")["n_shingles"].alias("n_h"))
    spokes = long.join(hubs, "value").where("id <> h").select(
        F.least("id", "h").alias("a"), F.greatest("id", "h").alias("b"),
        F.when(F.col("id") < F.col("h"), F.col("n_shingles")).otherwise(F.col("n_h")).alias("n_a"),
        F.when(F.col("id") < F.col("h"), F.col("n_h")).otherwise(F.col("n_shingles")).alias("n_b")).where(similar_size)

    pairs = met.unionAll(spokes).groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared"))
    # Values with long lists may be shared too, though not counted for this pair.
    common = typical.select("id", "common")
    pairs = (pairs.join(common.toDF("a", "common_a"), "a", "left").join(common.toDF("b", "common_b"), "b", "left"))
    shared = F.col("shared") + F.least(F.coalesce("common_a", F.lit(0)), F.coalesce("common_b", F.lit(0)))
    # Small sets are in their sketches whole, so the count is exact there.
    whole = F.greatest("n_a", "n_b") <= k
    enough = F.when(whole, shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent).otherwise(
        shared >= fewest_shared(k, percent / 100))
    return pairs.where(enough).select("a", "b")


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, component_id) for the ids in ``links`` (a, b): the smallest id that can be reached.

    Each round links every id to the smallest id among its neighbours (large-star, then
    small-star), which takes about log(n) rounds; every round's links go to shared storage.
    """
    def star(df: DataFrame, large: bool) -> DataFrame:
        both = df.unionAll(df.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else df
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        near = both.join(least, "a")
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    total = None
    for _ in range(max_rounds):
        links = stored(star(star(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == total:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        total = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def open_families(held: DataFrame, components: DataFrame, percent: int, k: int = SKETCH, long_list: int = LONG_LIST) -> DataFrame:
    """(id, n_shingles, component, family) of classes that may have a link to another component by long lists only.

    Similar classes without a short list in common share at least ``need`` long ones. So they meet
    in the shortest of these already, when each leaves out its ``need - 1`` longest.
    """
    need = F.least(F.lit(max(1, fewest_shared(k, percent / 100))), F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    own = held.where(F.col("classes") > long_list).groupBy("id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("classes", "value"))).alias("own")).where(F.size("own") >= need)
    met = own.select("id", "n_shingles", F.explode(F.slice("own", F.lit(1), F.size("own") - need + 1)["value"]).alias("value"))
    met = stored(met.join(components.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id")), "long-lists")
    mixed = met.groupBy("value").agg(F.min("id").alias("least"), F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    met = met.join(mixed.select("value", "least"), "value")
    families = connected_components(met.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return met.select("id", "n_shingles", "component").distinct().join(families.toDF("id", "family"), "id", "left").withColumn(
        "family", F.coalesce("family", "id"))


def links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each family wherever two of its classes are similar.

    Only the classes outside a family's largest component are compared with all others. Both
    sides are dealt out in blocks, so that no task holds a whole family.
    """
    weight = F.greatest("n_shingles", F.lit(LEAST_SHINGLES))
    parts = members.groupBy("family", "component").agg(F.sum(weight).alias("weight"), F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("family").agg(F.max(F.struct("weight", "component", "n")).alias("main"), F.sum("weight").alias("weight"), F.sum("n").alias("n"))
    blocks = lambda weight, n: F.least(F.ceil(weight / BLOCK_SHINGLES), n).cast("int")
    parts = parts.select("family", F.col("main.component").alias("main"), blocks(F.col("weight"), F.col("n")).alias("all_blocks"),
                         blocks(F.col("weight") - F.col("main.weight"), F.col("n") - F.col("main.n")).alias("outside_blocks"))
    members = members.join(parts, "family").join(sets.toDF("id", "shingles"), "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = members.where("component <> main").select("family", block("outside_blocks").alias("i"), every("all_blocks").alias("j"),
                                                     F.lit(True).alias("outside"), "id", "component", "shingles")
    columns = members.where("outside_blocks > 0").select("family", every("outside_blocks").alias("i"), block("all_blocks").alias("j"),
                                                         F.lit(False).alias("outside"), "id", "component", "shingles")
    return rows.unionAll(columns).groupBy("family", "i", "j").applyInArrow(_unite(percent), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, k: int = SKETCH, long_list: int = LONG_LIST) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Documents are linked when ``100 * shared shingles >= percent * all shingles`` of the two.
    ``component_id`` is the smallest id that links lead to, and that document is kept. Words are
    runs of anything but white space, A-Z lower-cased; a text of fewer than ``shingle_words``
    words is one shingle. A null, empty or blank text is linked with nothing. Ids are integers
    and identify rows; other columns are ignored.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs = stored(source.mapInArrow(_sketches(shingle_words, k), "id long, n_shingles long, mark_a long, mark_b long, sketch array<long>"), "sketches")
    mark = ["n_shingles", "mark_a", "mark_b"]
    first = docs.where("n_shingles > 0").groupBy(*mark).agg(F.min("id").alias("class_id"))
    members = docs.select("id", *mark).join(first, mark, "left").select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id"))
    classes = docs.join(first.select(F.col("class_id").alias("id")), "id", "left_semi").select("id", "n_shingles", "sketch")

    def full_sets(ids: DataFrame) -> DataFrame:
        # The comparison is true of every id; it tells Spark that these few ids are worth a join filter.
        wanted = stored(ids.distinct(), "compared").where(F.col("id") >= -2**63)
        with join_filters(documents.sparkSession):
            return stored(source.join(wanted, "id", "left_semi").mapInArrow(_full_sets(shingle_words), "id long, shingles binary"), "shingles")

    held = retained_values(classes)
    pairs = stored(candidate_pairs(held, percent, k, long_list), "candidates")
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = (pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
             .mapInArrow(_confirm(percent), "a long, b long"))
    components = connected_components(links)
    apart = stored(open_families(held, components, percent, k, long_list), "families")
    if not apart.isEmpty():
        more = links_between_components(apart, full_sets(apart.select("id")), percent)
        components = connected_components(components.toDF("a", "b").unionAll(more))
    found = members.join(components.toDF("class_id", "component_id"), "class_id", "left")
    component = F.coalesce("component_id", "class_id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
