"""Text cleaning rule applied to every text column of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder for missing text, also used for every text column of an unknown member.
NA_TEXT = "NO APLICA"

# Tokens that mean "missing" once stripped (matched case-sensitively).
MISSING_TOKENS = ["", "nan", "None", "NaT"]

# Unicode White_Space: tab, LF, VT, FF, CR, NEL and every space separator (category Z).
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (plain trim leaves tabs)."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """Strip white space; NULL, empty, 'nan', 'None' or 'NaT' become ``NA_TEXT``.

    Inner text, case and accents are kept. Applying it twice changes nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = strip_ws(c)
    return F.when(c.isNull() | stripped.isin(MISSING_TOKENS), F.lit(NA_TEXT)).otherwise(stripped)


def clean_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`clean_text` to the named columns, or to every string column.

    Columns that are absent are skipped; non-string columns are never touched.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in (columns if columns is not None else string_cols) if c in string_cols]
    return df.withColumns({c: clean_text(c) for c in targets}) if targets else df
