"""Column expressions shared by the warehouse jobs (all JVM-side, no Python UDFs)."""

from starmart.functions.text import NA_TEXT, clean_text, clean_text_columns
from starmart.functions.clock import (
    MICROS_PER_MINUTE, clock_hour, clock_timestamp, is_valid_clock, minutes_between, utc_date, utc_hour,
    utc_hour_start,
)

__all__ = [
    "NA_TEXT", "clean_text", "clean_text_columns", "MICROS_PER_MINUTE", "clock_hour", "clock_timestamp",
    "is_valid_clock", "minutes_between", "utc_date", "utc_hour", "utc_hour_start",
]
