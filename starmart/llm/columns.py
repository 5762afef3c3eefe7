"""Costly columns that are computed once for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Replace or add ``columns`` and drop others, so that later steps read the values.

    A filter on an ordinary computed column is moved below it with the whole expression copied
    in, inside lambdas once for each element. It can't be moved below a generator, so the values
    come out of one, one row for each row.
    """
    others = [df[c] for c in df.columns if c not in columns and c not in drop]
    return df.select(*others, F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))
