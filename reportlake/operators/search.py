"""Searches over Silver records, as the portal answers a report request.

A report request filters by form, an inclusive date range, a species list, a
basin list, an occurrence and a project. The single-request filters compile
to one ``where``; over stored Silver it reaches the Parquet scan, over decoded
rows it applies once the current records are known. ``match_requests``
answers a whole table of requests in one pass: a range join made an
equi-join on (node, form, month) so that no nested-loop join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.lists import int_items, is_unfiltered, list_items, parse_int_list, parse_list

RECORD_COLUMNS = [
    "node", "form", "record_id", "observed_on", "species",
    "basin_id", "occurrence", "project",
]


def form_predicate(form: str | None) -> Column:
    return F.col("form") == F.lit(form) if form is not None else F.lit(False)


def date_range_predicate(start: dt.date | str | None, end: dt.date | str | None) -> Column:
    s, e = F.lit(None if start is None else str(start)).cast("date"), F.lit(None if end is None else str(end)).cast("date")
    return F.coalesce(F.col("observed_on").between(s, e), F.lit(False))


def animals_predicate(animals: str | None) -> Column:
    items = parse_list(animals)
    return F.lit(True) if items is None else F.col("species").isin(*sorted(set(items)))


def basins_predicate(basins: str | None) -> Column:
    items = parse_int_list(basins)
    if items is None:
        return F.lit(True)
    if not items:
        return F.lit(False)
    return F.col("basin_id").isin(*sorted(set(items)))


def occurrence_project_predicate(occurrence: str | None, project: str | None) -> Column:
    cond = F.lit(True)
    occ = (occurrence or "").strip()
    prj = (project or "").strip()
    if occ:
        cond = cond & (F.lower("occurrence") == occ.lower())
    if prj:
        cond = cond & (F.col("project") == prj)
    return F.coalesce(cond, F.lit(False))


def filter_form(records: DataFrame, form: str = "RA") -> DataFrame:
    """Records of one form; codes compare exactly."""
    return records.where(form_predicate(form))


def filter_date_range(records: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Records observed on ``start`` through ``end``, both days included."""
    return records.where(date_range_predicate(start, end))


def filter_animals(records: DataFrame, animals: str | None = "all_records") -> DataFrame:
    """Records whose species is one of a comma-separated list (exact,
    case-sensitive). The sentinel, NULL or blank keeps every record."""
    return records.where(animals_predicate(animals))


def filter_basins(records: DataFrame, basins: str | None = "all_records") -> DataFrame:
    """Records whose basin id is one of a comma-separated list of integers;
    non-integer items are ignored. The sentinel, NULL or blank keeps all."""
    return records.where(basins_predicate(basins))


def filter_occurrence_project(
    records: DataFrame, occurrence: str | None = "", project: str | None = ""
) -> DataFrame:
    """Records of an occurrence (case ignored) and a project (exact); a blank
    parameter means no filter on its column."""
    return records.where(occurrence_project_predicate(occurrence, project))


def search_records(
    records: DataFrame,
    date_start: dt.date | str,
    date_end: dt.date | str,
    animals: str | None = "all_records",
    basins: str | None = "all_records",
    form: str = "RA",
    occurrence: str | None = "",
    project: str | None = "",
) -> DataFrame:
    """The records one portal report returns: every filter at once, as one
    predicate."""
    cond = (
        form_predicate(form)
        & date_range_predicate(date_start, date_end)
        & animals_predicate(animals)
        & basins_predicate(basins)
        & occurrence_project_predicate(occurrence, project)
    )
    return records.where(cond)


def request_predicates(requests: DataFrame) -> DataFrame:
    """Per-request filter values as columns: species and basin arrays (NULL
    when unfiltered), occurrence and project (NULL when blank)."""
    occ = F.trim("occurrence")
    prj = F.trim("project")
    return requests.select(
        "request_id", "node", "form", "date_start", "date_end",
        F.when(~is_unfiltered("animals"), F.array_distinct(list_items("animals"))).alias("q_animals"),
        F.when(~is_unfiltered("basins"), F.array_distinct(int_items("basins"))).alias("q_basins"),
        F.when(occ != "", F.lower(occ)).alias("q_occurrence"),
        F.when(prj != "", prj).alias("q_project"),
    )


def match_requests(records: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (request, record) where the record passes the request.

    A record matches when node and form are equal, ``date_start <=
    observed_on <= date_end`` (a NULL date matches nothing) and it passes the
    species, basin, occurrence and project filters as :func:`search_records`
    applies them. Each request is exploded to the months its range covers,
    which turns the range condition into an equi-join on (node, form, month)
    followed by an exact ``between``.
    """
    q = request_predicates(requests).where(
        F.col("date_start").isNotNull() & F.col("date_end").isNotNull()
        & (F.col("date_start") <= F.col("date_end"))
    )
    q = q.withColumn(
        "month",
        F.explode(F.sequence(F.trunc("date_start", "month"), F.trunc("date_end", "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    r = records.withColumn("month", F.trunc("observed_on", "month"))
    joined = r.join(q, ["node", "form", "month"], "inner")
    cond = (
        F.col("observed_on").between(F.col("date_start"), F.col("date_end"))
        & (F.col("q_animals").isNull() | F.coalesce(F.array_contains("q_animals", F.col("species")), F.lit(False)))
        & (F.col("q_basins").isNull() | F.coalesce(F.array_contains("q_basins", F.col("basin_id")), F.lit(False)))
        & (F.col("q_occurrence").isNull() | F.coalesce(F.lower("occurrence") == F.col("q_occurrence"), F.lit(False)))
        & (F.col("q_project").isNull() | F.coalesce(F.col("project") == F.col("q_project"), F.lit(False)))
    )
    return joined.where(cond).select("request_id", *[c for c in records.columns if c != "month"])


def preflight_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Each request with its number of matches and whether it has results,
    which separates the requests to export from those to skip."""
    counts = matches.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_matches"))
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            (F.coalesce("n_matches", F.lit(0)) > 0).alias("has_results"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        )
    )


def paginate(matches: DataFrame, per: Column | str | None = "per", page: int | None = None) -> DataFrame:
    """Number each request's matches from 1 by ``observed_on`` then
    ``record_id`` (``row_in_request``) and cut them into pages of ``per``
    rows; a missing or non-positive page size gives one page.

    The numbering is done in two levels so that a request matching most of
    the table is never sorted in a single task: per (request, day) counts
    give each day's offset, and rows are numbered within their day.
    """
    per_col = F.col(per) if isinstance(per, str) else (per if per is not None else F.lit(None))
    m = matches.withColumn("_per", per_col.cast("int"))
    day_counts = m.groupBy("request_id", "observed_on").agg(F.count(F.lit(1)).alias("_n_day"))
    day_offsets = day_counts.withColumn(
        "_offset",
        F.sum("_n_day").over(
            Window.partitionBy("request_id").orderBy("observed_on").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("request_id", "observed_on", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within_day = F.row_number().over(Window.partitionBy("request_id", "observed_on").orderBy("record_id"))
    numbered = (
        m.withColumn("_in_day", within_day)
        .join(day_offsets, ["request_id", "observed_on"])
        .withColumn("row_in_request", (F.col("_offset") + F.col("_in_day")).cast("bigint"))
    )
    page_col = F.when(
        F.col("_per") > 0, F.ceil(F.col("row_in_request") / F.col("_per"))
    ).otherwise(F.lit(1)).cast("int")
    out = numbered.withColumn("page", page_col)
    if page is not None:
        out = out.where(F.col("page") == page)
    return out.drop("_per", "_in_day", "_offset")


def _silver_sql() -> str:
    from reportlake.operators.silver import BUILD_SILVER_RECORDS_SQL

    return BUILD_SILVER_RECORDS_SQL


# DuckDB statement of the flagship search with the scheduled run's defaults:
# form RA, all of 2020, two species, basins 5 to 7, no occurrence or project
# filter.
SEARCH_RECORDS_SQL = f"""
SELECT node, form, record_id, observed_on, species, basin_id, occurrence, project
FROM ({_silver_sql()})
WHERE form = 'RA' AND observed_on BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  AND species IN ('Thalassops meridionalis', 'Glaucetus obscura') AND basin_id IN (5, 6, 7)
"""

_RECORDS = f"SELECT node, form, record_id, observed_on, species, basin_id, occurrence, project FROM ({_silver_sql()})"

# DuckDB statements of the single filters with the scheduled run's values.
FILTER_FORM_SQL = f"{_RECORDS} WHERE form = 'RA'"
FILTER_DATE_RANGE_SQL = f"{_RECORDS} WHERE observed_on BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"
FILTER_ANIMALS_SQL = f"{_RECORDS} WHERE species IN ('Thalassops meridionalis', 'Glaucetus obscura')"
FILTER_BASINS_SQL = f"{_RECORDS} WHERE basin_id IN (1, 2, 3)"
FILTER_OCCURRENCE_PROJECT_SQL = f"{_RECORDS} WHERE lower(occurrence) = 'stranded dead' AND project = 'PRJ-01'"
