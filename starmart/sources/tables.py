"""Scans of the operational source tables.

Every source is read with its declared schema: a missing table, a missing
column or a column of another type fails before any work is done. Scans stay
lazy, so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import AGREEMENT_SCHEMAS, SOURCE_SCHEMAS

#: Sources that start so are databases of the session's catalog, not folders.
CATALOG = "catalog:"


class SchemaMismatch(ValueError):
    """A source table does not match its declared schema."""


def _check(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: found {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_source(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``{base_dir}/{name}.{fmt}``, or from a database named ``catalog:DATABASE``, and enforce its schema."""
    declared = (SOURCE_SCHEMAS | AGREEMENT_SCHEMAS)[name]
    in_catalog = base_dir.startswith(CATALOG)
    path = f"{base_dir[len(CATALOG):]}.{name}" if in_catalog else f"{base_dir.rstrip('/')}/{name}.{fmt}"
    try:
        df = spark.table(path) if in_catalog else spark.read.format(fmt).load(path)
    except Exception as exc:  # the table is missing or unreadable
        raise SchemaMismatch(f"{name}: cannot read {path}: {exc}") from exc
    _check(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class SourceTables:
    """Operational tables, by default all twelve, read lazily by name."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    @classmethod
    def from_path(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet",
                  names: list[str] | None = None) -> "SourceTables":
        names = names or list(SOURCE_SCHEMAS)
        return cls({n: read_source(spark, base_dir, n, fmt) for n in names})

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def names(self) -> list[str]:
        return list(self._frames)

    def replace(self, **frames: DataFrame) -> "SourceTables":
        """A copy with some tables swapped (for example a filtered or streamed slice)."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(merged)


def folder_signature(spark: SparkSession, source_dir: str) -> str:
    """A hash of the names, sizes and change times of all source files, in any store that Spark reads."""
    paths = [source_dir]
    if source_dir.startswith(CATALOG):
        paths = sorted({f.rsplit("/", 1)[0] for name in SOURCE_SCHEMAS for f in read_source(spark, source_dir, name).inputFiles()})
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.sum("h"), F.count("h")).first()
    return f"{row[1]}-{row[0]}"
