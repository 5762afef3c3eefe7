"""Bounded samples of labelled documents, for models that are fitted on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, rows_per_label: int, label_col: str = "quality",
                    id_col: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """Documents with ``_label`` 0 or 1, at most ``rows_per_label`` of each, and how many rows have each label.

    The sample is the rows with the smallest hashes of their ids, so it is the same in every run.
    Rows without an id or with another label are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    drawn = [known.where(F.col("_label") == v).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for v in (0, 1)]
    # At most twice rows_per_label pairs of numbers, whatever the size of the tables.
    return documents.join(F.broadcast(drawn[0].unionAll(drawn[1])), F.col(id_col) == F.col("_id")).drop("_id"), counts
