"""Date and interval expressions: ISO-8601 parsing, portal date text,
monthly data intervals and object-key dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.functions.cells import _col

# Accepted ISO-8601 shapes: a date (yyyy-MM-dd or yyyyMMdd), optionally a 'T'
# or one space and a time (HH, HH:mm, HH:mm:ss, HH:mm:ss.f{1,6}), optionally
# 'Z' or an offset +HH:MM / -HH:MM.
ISO_TIMESTAMP = (
    r"^([0-9]{4})-?([0-9]{2})-?([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(\.[0-9]{1,6})?)?)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_interval(c: Column | str) -> Column:
    """Parse ISO-8601 text as a wall-clock ``timestamp_ntz``.

    Any offset is dropped without shifting the clock, so
    ``2021-10-03T21:30:00-03:00`` gives 2021-10-03 21:30:00. Both separators
    of the date must agree: ``2021-10-03`` and ``20211003`` are accepted.
    Padded text, other layouts and invalid calendar values give NULL.
    """
    t = _col(c)
    ok = t.rlike(ISO_TIMESTAMP) & (
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") | t.rlike(r"^[0-9]{8}([T ]|\z|Z|[+-])")
    )

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_TIMESTAMP, i)

    hour = F.when(part(4) == "", "00").otherwise(part(4))
    minute = F.when(part(5) == "", "00").otherwise(part(5))
    second = F.when(part(6) == "", "00").otherwise(part(6))
    text = F.concat(
        part(1), F.lit("-"), part(2), F.lit("-"), part(3), F.lit(" "),
        hour, F.lit(":"), minute, F.lit(":"), second, part(7),
    )
    valid = (hour.cast("int") < 24) & (minute.cast("int") < 60) & (second.cast("int") < 60)
    return F.when(ok & valid & (part(1) != "0000"), text.try_cast("timestamp_ntz"))


def format_report_date(c: Column | str) -> Column:
    """The portal's day/month/year search date, zero padded: ``05/07/2025``."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def with_interval(df: DataFrame, ts: str, offset_days: int = 7) -> DataFrame:
    """Tag each row with the monthly data interval its timestamp falls in.

    Adds ``interval_start`` (first day of the month), ``interval_end`` (first
    day of the next month, exclusive), ``logical_date`` (the interval start),
    ``ds`` (the logical date as ``yyyy-MM-dd``) and ``ds_offset`` (that date
    shifted by ``offset_days``). Timestamps are read as wall-clock values.
    """
    start = month_start(F.col(ts).cast("timestamp_ntz"))
    return (
        df.withColumn("interval_start", start)
        .withColumn("interval_end", F.add_months(F.col("interval_start"), 1))
        .withColumn("logical_date", F.col("interval_start"))
        .withColumn("ds", F.date_format("logical_date", "yyyy-MM-dd"))
        .withColumn(
            "ds_offset", F.date_format(F.date_add("logical_date", offset_days), "yyyy-MM-dd")
        )
    )


def month_sequence(start: dt.date | str, as_of: dt.date | str) -> Column:
    """Array of the first days of the calendar months that begin on or after
    ``start`` and have ended (their exclusive end, the 1st of the next
    month) by ``as_of``; empty when there is none."""
    s, a = F.lit(str(start)).cast("date"), F.lit(str(as_of)).cast("date")
    first = F.when(F.trunc(s, "month") == s, s).otherwise(F.add_months(F.trunc(s, "month"), 1))
    last = F.add_months(F.trunc(a, "month"), -1)
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def monthly_intervals(
    spark: SparkSession,
    start: dt.date | str = "2015-01-01",
    as_of: dt.date | str = "2025-01-01",
    catchup: bool = True,
) -> DataFrame:
    """The calendar months that begin on or after ``start`` and have ended
    by ``as_of``, as ``interval_start``, ``interval_end`` (exclusive) and
    ``logical_date``.

    Without catch-up only the latest such month is returned, as a monthly
    schedule that does not backfill would run it. Reversed bounds give no
    rows.
    """
    months = month_sequence(start, as_of)
    if not catchup:
        months = F.slice(months, -1, 1)
    return (
        spark.range(1)
        .select(F.explode(months).alias("interval_start"))
        .withColumn("interval_end", F.add_months("interval_start", 1))
        .withColumn("logical_date", F.col("interval_start"))
    )


# Object keys name their interval as report_<start>_to_<end>; the dates are
# the yyyy-MM-dd text right after 'report_' and right after '_to_'.
KEY_START = r"report_([0-9]{4}-[0-9]{2}-[0-9]{2})"
KEY_END = r"_to_([0-9]{4}-[0-9]{2}-[0-9]{2})"
# A scheduled run's key carries midnight UTC times in both bounds.
SCHEDULED_KEY = (
    r"report_([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00\+00:00_to_"
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00\+00:00\.xlsx\z"
)


def key_interval_start(key: Column | str) -> Column:
    return F.regexp_extract(_col(key), KEY_START, 1).try_cast("date")


def key_interval_end(key: Column | str) -> Column:
    return F.regexp_extract(_col(key), KEY_END, 1).try_cast("date")


def is_scheduled_key(key: Column | str) -> Column:
    return F.regexp_extract(_col(key), SCHEDULED_KEY, 0) != ""


def scheduled_key_end(key: Column | str) -> Column:
    return F.when(
        is_scheduled_key(key), F.regexp_extract(_col(key), SCHEDULED_KEY, 2).try_cast("date")
    )
