"""Pack tokenized documents into fixed-size training sequences with little padding.

Sequences are planned on the *lengths* of the pieces, of which there are at most ``capacity``
different ones, so the plan's size does not depend on the corpus. Minimum bin slack: for the
longest piece left, a subset-sum over the lengths still available (a bit set of reachable
sums) finds the fullest sequence that holds it; that combination is then used as often as the
counts allow. Spark hands each piece its place from its rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import text_runs
from starmart.llm.storage import stored
from starmart.llm.tokens import word_encoder

CAPACITY = 2048


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best, with at most ``counts`` of each."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach = (reach | reach << (length * take)) & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each, covering all ``counts``."""
    left, out = {n: c for n, c in counts.items() if c > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = Counter(fullest_fill(left, capacity - longest))
        left[longest] += 1
        combination[longest] += 1
        times = min(left[n] // k for n, k in combination.items())
        for n, k in combination.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        out.append((dict(combination), times))
    return out


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """One row for each length of each combination, by (length, first rank): see :func:`_place`."""
    rows, given, sequence = [], Counter(), 0
    for combination, times in plan:
        offset = 0
        for length, k in sorted(combination.items(), reverse=True):
            rows.append((length, given[length], k, sequence, offset))
            given[length] += k * times
            offset += length * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    keys = (places[:, 0] << 44) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            _, first, k, sequence, offset = places[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            nth = rank - first
            own = [b.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sequence + nth // k), pa.array(offset + nth % k * length)],
                                             ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def _pieces(tokenizer_path: str, end_id: int, capacity: int):
    names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        seen, part = Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at, texts in text_runs(batch.column(1)):
                rows, cols = [], []
                for row, text in enumerate(texts.to_pylist(), at):
                    ids = encode(text) + end
                    n, start = len(ids) // 4, 0
                    stop = n % capacity or capacity
                    for piece in range(-(-n // capacity)):
                        length = stop - start
                        rows.append(row)
                        cols.append((piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, seen[length]))
                        seen[length] += 1
                        start, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in zip(*cols, strict=True))], names)
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: (id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is the ids of its whole text and ``end_id``; a null or empty text has just that.
    Longer ones are cut into pieces of ``capacity`` ids, of which the first may be shorter.
    Pieces in a sequence follow each other without gaps. Repeated rows are packed each; other
    columns are ignored; an empty table gives no rows.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Written once, so that ranks and the plan are of the same pieces even if a task is run again.
    pieces = stored(source.mapInArrow(_pieces(tokenizer_path, end_id, capacity), f"id {kind}, piece long, start long, length long, "
                                      "ids_crc32 long, part long, nth long"), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = by_part.select("part", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.mapInArrow(_place(_places(plan_sequences(counts, capacity))),
                               f"id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
