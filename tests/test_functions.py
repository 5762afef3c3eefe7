"""Golden cases of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.clock import clock_hour, clock_timestamp, is_valid_clock, minutes_between, utc_date, utc_hour
from starmart.functions.text import NA_TEXT, clean_text


def test_clean_text_missing_tokens(spark):
    values = [None, "", "   ", "\t", "nan", "  None ", "NaT", " nan　"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r[0] for r in df.select(clean_text("x")).collect()] == [NA_TEXT] * len(values)


def test_clean_text_keeps_inner_text(spark):
    df = spark.createDataFrame([("NaN",), ("null",), ("  Cali ",), ("\tBogotá D.C.\n",), ("Nan",)], "x string")
    assert [r[0] for r in df.select(clean_text("x")).collect()] == ["NaN", "null", "Cali", "Bogotá D.C.", "Nan"]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(" a ",), (None,), ("nan",), ("x ",)], "x string")
    once = df.select(clean_text("x").alias("x"))
    twice = once.select(clean_text("x").alias("x"))
    assert once.collect() == twice.collect()


def test_clock_validation(spark):
    cases = {"08:00:00": True, "23:59:59.123456": True, "10:00:01.5": True, "24:00:00": False, "99:99:99": False,
             "sin hora": False, " 08:00:00": False, "08:00:00 ": False, "08:00": False, "08:00:00.1234567": False,
             "": False, None: False, "08:00:00\n": False}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r[0]: r[1] for r in df.select("h", is_valid_clock("h")).collect()}
    assert got == cases


def test_clock_timestamp_and_hour(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), "10:00:01.5"), (dt.date(2024, 3, 1), ""),
                                (dt.date(2024, 3, 1), "xx"), (None, "10:00:00")], "f date, h string")
    rows = df.select(clock_timestamp("f", "h").alias("ts"), clock_hour("h").alias("hh")).collect()
    assert rows[0].ts == dt.datetime(2024, 3, 1, 10, 0, 1, 500000) and rows[0].hh == 10
    assert rows[1].ts is None and rows[2].ts is None and rows[3].ts is None


def test_minutes_between(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1, 8, 30, 30)),
                                (dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 8)),
                                (dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 9)),
                                (None, dt.datetime(2024, 3, 1, 9))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [30.5, None, 0.0, None]


def test_utc_date_hour_ignores_session_zone(spark):
    # 2024-03-01 21:30 at UTC-5 is 2024-03-02 02:30 UTC
    instant = dt.datetime(2024, 3, 2, 2, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Bogota", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "t timestamp")
            r = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
            assert (r.d, r.h) == (dt.date(2024, 3, 2), 2), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 3),)], "d date")
    d = F.col("d")
    r = df.select(*[v.alias(k) for k, v in {**cal.calendar_parts(d), **cal.calendar_labels(d)}.items()]).first()
    assert (r.weekday, r.day_of_month, r.month_str, r.day_str, r.date_str) == (5, 29, "February", "Saturday", "03/02/2024")
    assert (r.year, r.month, r.day, r.quarter, r.day_of_year) == (2024, 2, 3, 1, 34)


def test_holiday_calendar_dates(spark):
    expected = {
        2023: "01-01 01-09 03-20 04-06 04-07 05-01 05-22 06-12 06-19 07-03 07-20 08-07 08-21 10-16 11-06 11-13 12-08 12-25",
        2024: "01-01 01-08 03-25 03-28 03-29 05-01 05-13 06-03 06-10 07-01 07-20 08-07 08-19 10-14 11-04 11-11 12-08 12-25",
        2025: "01-01 01-06 03-24 04-17 04-18 05-01 06-02 06-23 06-30 07-20 08-07 08-18 10-13 11-03 11-17 12-08 12-25",
    }
    rows = cal.holiday_calendar(spark, 2023, 2025).collect()
    for year, days in expected.items():
        got = sorted(r.d.strftime("%m-%d") for r in rows if r.d.year == year)
        assert got == days.split()
    double = [r.holiday for r in rows if r.d == dt.date(2025, 6, 30)]
    assert double == ["Sagrado Corazón; San Pedro y San Pablo"]


def test_easter_known_years(spark):
    known = {2000: dt.date(2000, 4, 23), 2019: dt.date(2019, 4, 21), 2024: dt.date(2024, 3, 31),
             2025: dt.date(2025, 4, 20), 2038: dt.date(2038, 4, 25)}
    df = spark.createDataFrame([(y,) for y in known], "y int")
    got = {r.y: r.e for r in df.select("y", cal.easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == known


def test_time_bands_and_periods(spark):
    df = spark.createDataFrame([(h,) for h in (0, 9, 23, 4, 5, 11, 12, 18, 19)] + [(None,)], "h int")
    rows = df.select(cal.two_hour_band(F.col("h")).alias("b"), cal.day_period(F.col("h")).alias("p")).collect()
    assert [r.b for r in rows[:3]] == ["Medianoche (00:00 - 01:59)", "Mañana (08:00 - 09:59)", "Noche (22:00 - 23:59)"]
    assert [r.p for r in rows[3:9]] == ["Nocturno", "AM", "AM", "PM", "PM", "Nocturno"]
    assert rows[9].b == NA_TEXT and rows[9].p == NA_TEXT


def test_combine_date_time_text_and_interval(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), "10:00:01.5", dt.timedelta(hours=25)),
                                (dt.date(2024, 3, 1), "", None)], "f date, h string, i interval day to second")
    from starmart.functions.clock import combine_date_time
    rows = df.select(combine_date_time(df, "f", "h").alias("a"), combine_date_time(df, "f", "i").alias("b")).collect()
    assert rows[0].a == dt.datetime(2024, 3, 1, 10, 0, 1, 500000) and rows[0].b == dt.datetime(2024, 3, 2, 1, 0)
    assert rows[1].a is None and rows[1].b is None
