"""Cleaning rules for decoded workbook cells.

Every decoded cell arrives as text. These expressions turn the text into
typed Silver values; anything that does not fit a rule becomes NULL. All of
them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet day 0 in the 1900 date system, as the portal's workbooks use it.
SERIAL_EPOCH = "1899-12-30"
NBSP = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def clean_record_id(c: Column | str) -> Column:
    """Digits, optionally followed by ``.0``, as a bigint."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint")
    )


def clean_basin_id(c: Column | str) -> Column:
    """An integer, optionally followed by ``.0``, as an int."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^-?[0-9]+(\.0)?\z"), F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("int")
    )


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A valid calendar date from text parts, else NULL."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "0000", text.try_cast("date"))


def clean_observed_on(c: Column | str) -> Column:
    """A valid ``d/M/yyyy`` date (one or two digit day and month), a valid
    ``yyyy-MM-dd`` date, or a spreadsheet serial day counted from 1899-12-30."""
    t = F.trim(_col(c))
    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    serial_day = F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))
    return (
        F.when(
            t.rlike(dmy),
            _ymd(F.regexp_extract(t, dmy, 3), F.regexp_extract(t, dmy, 2), F.regexp_extract(t, dmy, 1)),
        )
        .when(
            t.rlike(iso),
            _ymd(F.regexp_extract(t, iso, 1), F.regexp_extract(t, iso, 2), F.regexp_extract(t, iso, 3)),
        )
        .when(
            serial_day.isNotNull(),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial_day),
        )
    )


def species_text(c: Column | str) -> Column:
    """Species text with non-breaking spaces turned into spaces, runs of
    spaces collapsed and the ends trimmed; blank gives NULL."""
    t = F.regexp_replace(_col(c), NBSP, " ")
    t = F.trim(F.regexp_replace(t, " {2,}", " "))
    return blank_to_null(t)


def species_lookup_key(c: Column | str) -> Column:
    """Key for matching a raw spelling to a catalog name: non-breaking
    spaces become spaces, white space runs collapse, ends are trimmed and the
    case is folded."""
    t = F.regexp_replace(_col(c), NBSP, " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    return F.lower(blank_to_null(t))


def clean_occurrence(c: Column | str) -> Column:
    return blank_to_null(F.lower(F.trim(_col(c))))


def clean_project(c: Column | str) -> Column:
    return blank_to_null(F.trim(_col(c)))


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_text(c: Column | str) -> Column:
    """Trimmed coordinate text with a comma read as the decimal point, or
    NULL when it is not a plain decimal number."""
    t = F.regexp_replace(F.trim(_col(c)), ",", ".")
    return F.when(t.rlike(_DECIMAL), t)


def parse_coordinate(c: Column | str) -> Column:
    """A coordinate as a double; a comma counts as the decimal point."""
    return decimal_text(c).try_cast("double")


def node_of(object_key: Column | str) -> Column:
    """The portal node: the first path segment of an object key."""
    return F.split(_col(object_key), "/", 2).getItem(0)
