"""Calendar and time-of-day attributes, and the Colombian public-holiday calendar.

Holidays follow Colombia's Law 51 of 1983: some dates are fixed, some move to
the Monday on or after their date, and some hang off Easter Sunday. The
calendar is generated as a Spark job (one row per year, exploded into its
holidays), so it covers any year range without a per-row library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import NA_TEXT, clean_text

# Default calendar range of the warehouse (inclusive).
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)

# Holidays on a fixed date: (month, day, Spanish name).
FIXED_HOLIDAYS = [
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (7, 20, "Día de la Independencia"),
    (8, 7, "Batalla de Boyacá"),
    (12, 8, "La Inmaculada Concepción"),
    (12, 25, "Navidad"),
]

# Holidays moved to the Monday on or after their date: (month, day, Spanish name).
MONDAY_HOLIDAYS = [
    (1, 6, "Día de los Reyes Magos"),
    (3, 19, "Día de San José"),
    (6, 29, "San Pedro y San Pablo"),
    (8, 15, "La Asunción"),
    (10, 12, "Día de la Raza"),
    (11, 1, "Día de Todos los Santos"),
    (11, 11, "Independencia de Cartagena"),
]

# Holidays at a day offset from Easter Sunday: (offset, Spanish name).
EASTER_HOLIDAYS = [
    (-3, "Jueves Santo"),
    (-2, "Viernes Santo"),
    (43, "Ascensión del señor"),
    (64, "Corpus Christi"),
    (71, "Sagrado Corazón"),
]

# Two-hour band names by the band's first hour.
TWO_HOUR_BANDS = {
    0: "Medianoche", 2: "Madrugada", 4: "Amanecer", 6: "Mañana temprano", 8: "Mañana",
    10: "Media mañana", 12: "Mediodía", 14: "Tarde", 16: "Tarde", 18: "Atardecer",
    20: "Noche", 22: "Noche",
}

# Six-hour band labels: (first hour, last hour, label).
SIX_HOUR_BANDS = [
    (0, 5, "Madrugada (00-05)"),
    (6, 11, "Manana (06-11)"),
    (12, 17, "Tarde (12-17)"),
    (18, 23, "Noche (18-23)"),
]


def calendar_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of the inclusive range, column ``d`` (date)."""
    n_days = (end - start).days + 1
    return spark.range(max(n_days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)


def calendar_parts(d: Column) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0), quarter, day of year and the month's length."""
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": weekday_monday0(d),
        "quarter": F.quarter(d),
        "day_of_year": F.dayofyear(d),
        "day_of_month": F.dayofmonth(F.last_day(d)),
    }


def calendar_labels(d: Column) -> dict[str, Column]:
    """Full English month and day names, and ``dd/MM/yyyy`` text."""
    return {
        "month_str": F.date_format(d, "MMMM"),
        "day_str": F.date_format(d, "EEEE"),
        "date_str": F.date_format(d, "dd/MM/yyyy"),
    }


def with_easter_sunday(years: DataFrame, year_col: str = "y", out_col: str = "easter") -> DataFrame:
    """Add the Gregorian Easter Sunday of each year (Meeus/Jones/Butcher integer algorithm).

    Intermediate terms are separate columns, so the plan evaluates each once.
    """
    steps = [
        ("_a", f"{year_col} % 19"), ("_b", f"{year_col} div 100"), ("_c", f"{year_col} % 100"),
        ("_d", "_b div 4"), ("_e", "_b % 4"), ("_f", "(_b + 8) div 25"), ("_g", "(_b - _f + 1) div 3"),
        ("_h", "(19 * _a + _b - _d - _g + 15) % 30"), ("_i", "_c div 4"), ("_k", "_c % 4"),
        ("_l", "(32 + 2 * _e + 2 * _i - _h - _k) % 7"), ("_m", "(_a + 11 * _h + 22 * _l) div 451"),
        ("_n", "_h + _l - 7 * _m + 114"),
    ]
    out = years
    for name, expr in steps:
        out = out.withColumn(name, F.expr(expr))
    out = out.withColumn(out_col, F.make_date(F.col(year_col), F.expr("_n div 31").cast("int"),
                                              F.expr("_n % 31 + 1").cast("int")))
    return out.drop(*[n for n, _ in steps])


def easter_sunday(year: Column) -> Column:
    """Easter Sunday of a year column (see :func:`with_easter_sunday` for table use)."""
    y = year.cast("long")
    a, b, c = y % 19, F.floor(y / 100), y % 100
    d, e = F.floor(b / 4), b % 4
    g = F.floor((b - F.floor((b + 8) / 25) + 1) / 3)
    h = (a * 19 + b - d - g + 15) % 30
    ll = (F.floor(c / 4) * 2 + e * 2 + 32 - h - c % 4) % 7
    m = F.floor((a + h * 11 + ll * 22) / 451)
    n = h + ll - m * 7 + 114
    return F.make_date(y.cast("int"), F.floor(n / 31).cast("int"), (n % 31 + 1).cast("int"))


def _monday_on_or_after(d: Column) -> Column:
    return F.next_day(F.date_sub(d, 1), "Mon")


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Colombian public holidays of the year range: one row per date (``d``, ``holiday``).

    When two holidays fall on one date their names are joined by ``'; '`` in
    alphabetical order, so the result has one row per date.
    """
    years = with_easter_sunday(spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y")))
    entries = []
    for month, day, name in FIXED_HOLIDAYS:
        entries.append(F.struct(F.make_date("y", F.lit(month), F.lit(day)).alias("d"), F.lit(name).alias("name")))
    for month, day, name in MONDAY_HOLIDAYS:
        base = F.make_date("y", F.lit(month), F.lit(day))
        entries.append(F.struct(_monday_on_or_after(base).alias("d"), F.lit(name).alias("name")))
    easter = F.col("easter")
    for offset, name in EASTER_HOLIDAYS:
        entries.append(F.struct(F.date_add(easter, offset).alias("d"), F.lit(name).alias("name")))
    exploded = years.select(F.explode(F.array(*entries)).alias("h")).select("h.d", "h.name")
    return exploded.groupBy("d").agg(
        F.array_join(F.array_sort(F.collect_set("name")), "; ").alias("holiday"))


def named_holidays(holidays: DataFrame) -> DataFrame:
    """One row per date of a holiday table (``d``, ``holiday``): its distinct clean names joined by ``'; '``.

    A date without a usable name is a holiday too, named ``NA_TEXT``; rows without a date are ignored.
    """
    name = clean_text("holiday")
    names = F.array_join(F.array_sort(F.collect_set(F.when(name != NA_TEXT, name))), "; ")
    return holidays.where("d is not null").groupBy("d").agg(F.when(names == "", NA_TEXT).otherwise(names).alias("holiday"))


def two_hour_band(hora: Column) -> Column:
    """Label of the two-hour band of an hour, e.g. 'Mañana (08:00 - 09:59)'; NULL gives NA_TEXT."""
    start = (F.floor(hora / 2) * 2).cast("int")
    names = F.create_map(*[x for k, v in sorted(TWO_HOUR_BANDS.items()) for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(F.element_at(names, start), F.lit("Horario"))
    label = F.format_string("%s (%02d:00 - %02d:59)", name, start, start + 1)
    return F.when(hora.isNull(), F.lit(NA_TEXT)).otherwise(label)


def six_hour_band(hora: Column) -> Column:
    """Label of the six-hour business band of an hour."""
    expr = None
    for lo, hi, label in SIX_HOUR_BANDS:
        cond = (hora >= lo) & (hora <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(hora.isNull(), F.lit(NA_TEXT)).otherwise(expr.otherwise(F.lit(SIX_HOUR_BANDS[-1][2])))


def day_period(hora: Column) -> Column:
    """'AM' for hours 5-11, 'PM' for 12-18, else 'Nocturno'; NULL gives NA_TEXT."""
    return (F.when(hora.isNull(), F.lit(NA_TEXT))
            .when((hora >= 5) & (hora < 12), F.lit("AM"))
            .when((hora >= 12) & (hora < 19), F.lit("PM"))
            .otherwise(F.lit("Nocturno")))
