"""Token ids of a corpus in compressed byte planes, readable without the tokenizer.

A written folder is a Parquet table of *segments*. A segment holds whole documents, in
ascending document id, as one stream of ids cut into blocks of a fixed size. The four bytes
of a block's ids are transposed into planes (all lowest bytes, then all second bytes, ...),
and each plane is compressed with zstandard: the high planes are nearly constant and all but
vanish. ``planes`` has them end to end and ``index`` the length of each, so a reader can seek
to any block. Spark writes the table, so a lost task leaves nothing half-written and any
store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import text_runs
from starmart.llm.tokens import word_encoder

BLOCK_IDS = 65_536
#: A segment is closed when it has so many ids; one document may be longer.
SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = ("part int, segment int, first_id long, n_ids long, block_ids int, doc_ids array<long>, "
                  "doc_lengths array<long>, index array<int>, planes binary")


def encode_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS, level: int = 1) -> tuple[list[int], bytes]:
    """Compressed byte planes of 32-bit ids, block after block, and the length of each plane."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=level).compress
    planes = [pack(np.ascontiguousarray(plane).tobytes())
              for at in range(0, len(ids), block_ids)
              for plane in ids[at:at + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def decode_planes(index: list[int], planes: bytes) -> np.ndarray:
    """The ids that :func:`encode_planes` was given."""
    import zstandard

    unpack, at, out = zstandard.ZstdDecompressor().decompress, 0, []
    for k in range(0, len(index), 4):
        block = []
        for size in index[k:k + 4]:
            block.append(np.frombuffer(unpack(planes[at:at + size]), np.uint8))
            at += size
        out.append(np.stack(block, axis=1).copy().view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def _segments(tokenizer_path: str, end_id: int, block_ids: int, segment_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        docs: list = []
        parts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            index, planes = encode_planes(np.frombuffer(b"".join(parts), "<u4"), block_ids)
            row = {"part": part, "segment": segment, "first_id": first, "n_ids": size // 4, "block_ids": block_ids,
                   "doc_ids": docs, "doc_lengths": [len(p) // 4 for p in parts], "index": index, "planes": planes}
            schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                                ("block_ids", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                                ("doc_lengths", pa.list_(pa.int64())), ("index", pa.list_(pa.int32())), ("planes", pa.binary())])
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for at, run_ in text_runs(batch.column(1)):
                for doc, text in zip(batch.column(0).slice(at, len(run_)).to_pylist(), run_.to_pylist(), strict=True):
                    ids = encode(text) + end
                    docs.append(doc)
                    parts.append(ids)
                    size += len(ids)
                    if size >= 4 * segment_ids:
                        yield close()
                        first, segment, docs, parts, size = first + size // 4, segment + 1, [], [], 0
        if docs:
            yield close()
    return run


def write_token_planes(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text", block_ids: int = BLOCK_IDS, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize every whole text and write the ids to ``path`` in ascending document id.

    A null or empty text has just the end id. Other columns are ignored. Rows that share an id
    are all kept, in any order among themselves; null ids come first. An empty table writes an
    empty dataset.
    """
    ordered = (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    rows = ordered.mapInArrow(_segments(tokenizer_path, end_id, block_ids, segment_ids), SEGMENT_SCHEMA)
    rows.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_planes(row["index"], row["planes"]).tobytes()
            ends = np.cumsum(row["doc_lengths"])
            starts = ends - row["doc_lengths"]
            crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_id"] + row["base"], pa.int64()),
                 pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a written folder, with ``base``: the ids of all partitions before the segment's.

    The sums run over one row for each written partition, never over documents.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return segments.join(F.broadcast(before), "part")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Decode every segment: (doc_id, start, n_tokens, ids_crc32) of each document in the files."""
    return read_token_planes(spark, path).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
