"""Clock texts, timestamps and durations.

Clock texts are local wall-clock times ``HH:mm:ss`` with an optional
fraction of 1 to 6 digits. Anything else (padding, ``24:00:00``, ``sin hora``)
is not a time. Incident instants are UTC and are reduced to UTC date and hour
with integer arithmetic on epoch microseconds, so the session time zone never
matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Valid clock text: hours 00-23, minutes and seconds 00-59, optional 1-6 digit fraction, nothing else.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_clock(hora: Column | str) -> Column:
    """True when the text is a valid clock time; NULL text gives false."""
    h = _col(hora)
    return F.coalesce(h.rlike(CLOCK_PATTERN), F.lit(False))


def clock_timestamp(fecha: Column | str, hora: Column | str) -> Column:
    """Date plus clock text as ``timestamp_ntz``; NULL when either is missing or the text is invalid."""
    f, h = _col(fecha), _col(hora)
    text = F.concat(F.date_format(f, "yyyy-MM-dd"), F.lit(" "), h)
    return F.when(f.isNotNull() & is_valid_clock(h), text.cast("timestamp_ntz"))


def date_plus_interval(fecha: Column | str, elapsed: Column | str) -> Column:
    """Midnight of a date plus a day-time interval (a duration since midnight, may pass 24 hours)."""
    f, e = _col(fecha), _col(elapsed)
    return F.when(f.isNotNull() & e.isNotNull(), f.cast("timestamp_ntz") + e)


def combine_date_time(df: DataFrame, fecha: str, hora: str) -> Column:
    """Date plus a time of day held as clock text or as a day-time interval, by the column's type.

    Missing or unparseable input gives NULL.
    """
    dtype = df.schema[hora].dataType
    if isinstance(dtype, T.DayTimeIntervalType):
        return date_plus_interval(fecha, hora)
    return clock_timestamp(fecha, hora)


def clock_micros(fecha: Column | str, hora: Column | str) -> Column:
    """Date plus valid clock text as whole microseconds since 1970-01-01 00:00 (wall clock, no zone).

    Integer arithmetic on the text's fields: cheaper than parsing a timestamp,
    exact, and independent of the session time zone. NULL when either part is
    missing or the text is not a valid clock time.
    """
    f, h = _col(fecha), _col(hora)
    return F.when(f.isNotNull() & is_valid_clock(h), valid_clock_micros(f, h))


def valid_clock_micros(fecha: Column | str, hora: Column | str) -> Column:
    """:func:`clock_micros` of rows that are known to hold a date and a valid clock text, so that it isn't checked twice."""
    f, h = _col(fecha), _col(hora)
    hh, mm, ss = (F.substring(h, start, 2).try_cast("long") for start in (1, 4, 7))
    frac = F.when(F.length(h) > 8, F.rpad(F.substring(h, 10, 6), 6, "0").try_cast("long")).otherwise(F.lit(0))
    return (F.unix_date(f).cast("long") * F.lit(MICROS_PER_DAY) + hh * F.lit(MICROS_PER_HOUR)
            + mm * F.lit(MICROS_PER_MINUTE) + ss * F.lit(1_000_000) + frac)


def micros_to_timestamp(micros: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 back to a ``timestamp_ntz`` (zone-independent)."""
    m = _col(micros)
    days = F.floor(m / F.lit(MICROS_PER_DAY)).cast("int")
    rest = (m - days.cast("long") * F.lit(MICROS_PER_DAY)).cast("decimal(20,0)") / F.lit(1_000_000)
    base = F.date_from_unix_date(days).cast("timestamp_ntz")
    return F.when(m.isNotNull(), base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(18,6)")))


def minutes_between_micros(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes between two microsecond instants; NULL if either is NULL or end is before start."""
    s, e = _col(start), _col(end)
    return F.when(e >= s, (e - s) / F.lit(float(MICROS_PER_MINUTE)))


def clock_hour(hora: Column | str) -> Column:
    """Hour 0-23 of a valid clock text, else NULL."""
    h = _col(hora)
    return F.when(is_valid_clock(h), F.substring(h, 1, 2).cast("int"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end; NULL if either is NULL or end is before start (0 is kept)."""
    s, e = _col(start), _col(end)
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.when(e >= s, micros / F.lit(float(MICROS_PER_MINUTE)))


def _epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (``timestamp``), whatever the session time zone."""
    days = F.floor(_epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour 0-23 of an instant, whatever the session time zone."""
    micros = _epoch_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.floor((micros - days * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour, as a ``timestamp_ntz`` holding UTC wall-clock time."""
    d = utc_date(ts)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), utc_hour(ts), F.lit(0), F.lit(0))
