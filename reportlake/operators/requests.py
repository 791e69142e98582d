"""Export requests: defaults, fingerprints, search payloads, object keys and
the monthly plan.

A request asks a portal node for the records of one form within a date
range, optionally limited by species, basins, occurrence and project. The
scheduler asks for every active form and every closed month; people ask by
hand, with loosely typed parameters. These operators bring both kinds into
one normalized shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.dates import (
    format_report_date,
    month_sequence,
    parse_interval,
    with_interval,
)
from reportlake.functions.lists import ALL_RECORDS, normalize_list

DEFAULT_FORM = "RA"
# Separator of the fingerprint's fields: the ASCII unit separator.
FINGERPRINT_SEPARATOR = "\u001f"
# The portal's form-encoding check mark and its two search actions.
UTF8_MARK = "✓"
SEARCH_ACTION = "Searchform"
EXPORT_ACTION = "Exportform"


def fingerprint(
    form: Column, date_start: Column, date_end: Column, animals: Column,
    basins: Column, occurrence: Column, project: Column, per: Column,
) -> Column:
    """Lower-case hex SHA-256 of a request's normalized content."""
    parts = [
        form,
        F.date_format(date_start, "yyyy-MM-dd"),
        F.date_format(date_end, "yyyy-MM-dd"),
        animals, basins, occurrence, project,
        per.cast("string"),
    ]
    text = F.concat_ws(FINGERPRINT_SEPARATOR, *[F.coalesce(p, F.lit("")) for p in parts])
    return F.sha2(text, 256)


def normalize_requests(requests: DataFrame, as_of: dt.date | str = "2025-01-01") -> DataFrame:
    """Fill each request's defaults, clean its parameters and fingerprint it.

    form is trimmed and upper-cased, blank gives ``RA``. The dates are the
    calendar days of the interval text read as ISO-8601 wall-clock time; a
    NULL text means "now" and takes ``as_of``, unparsable text gives NULL.
    Species and basin lists are cleaned item by item; occurrence and project
    are trimmed with NULL as ''. per keeps only plain digits.
    Other input columns pass through.
    """
    as_of_date = F.lit(str(as_of)).cast("date")

    def day(c: str) -> Column:
        return F.when(F.col(c).isNull(), as_of_date).otherwise(F.to_date(parse_interval(c)))

    form = F.upper(F.trim("form"))
    per = F.trim("per")
    out = (
        requests.withColumn("form", F.when((form == "") | form.isNull(), DEFAULT_FORM).otherwise(form))
        .withColumn("date_start", day("interval_start"))
        .withColumn("date_end", day("interval_end"))
        .withColumn("animals", normalize_list("animals"))
        .withColumn("basins", normalize_list("basins"))
        .withColumn("occurrence", F.coalesce(F.trim("occurrence"), F.lit("")))
        .withColumn("project", F.coalesce(F.trim("project"), F.lit("")))
        .withColumn("per", F.when(per.rlike(r"^[0-9]+\z"), per.try_cast("int")))
    )
    return out.withColumn(
        "fingerprint",
        fingerprint(*[F.col(c) for c in (
            "form", "date_start", "date_end", "animals", "basins", "occurrence", "project", "per",
        )]),
    )


def is_filtered() -> Column:
    """True for a request narrowed by species, basins, occurrence or project."""
    return (
        (F.col("animals") != ALL_RECORDS)
        | (F.col("basins") != ALL_RECORDS)
        | (F.col("occurrence") != "")
        | (F.col("project") != "")
    )


def search_payload_fields(token: Column, action: Column) -> Column:
    """The eleven (field, value) pairs of the portal's search form, in order,
    for a normalized request row."""
    def pair(field: str, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), value.alias("value"))

    return F.array(
        pair("utf8", F.lit(UTF8_MARK)),
        pair("authenticity_token", token),
        pair("search[form]", F.col("form")),
        pair("search[animal]", F.col("animals")),
        pair("search[basin]", F.col("basins")),
        pair("search[started]", F.coalesce(format_report_date("date_start"), F.lit(""))),
        pair("search[finished]", F.coalesce(format_report_date("date_end"), F.lit(""))),
        pair("search[occurrence]", F.col("occurrence")),
        pair("search[project]", F.col("project")),
        pair("search[per]", F.coalesce(F.col("per").cast("string"), F.lit(""))),
        pair("search[action]", action),
    )


def form_body(fields: Column) -> Column:
    """URL-encoded ``application/x-www-form-urlencoded`` body of the fields."""
    encoded = F.transform(
        fields,
        lambda f: F.concat(F.url_encode(f["field"]), F.lit("="), F.url_encode(f["value"])),
    )
    return F.array_join(encoded, "&")


def build_search_payload(
    normalized: DataFrame, token: str = "tok-0001", action: str = SEARCH_ACTION
) -> DataFrame:
    """One row per request and form field: ``(request_id, position, field,
    value)``, positions 1 to 11 in the portal's order."""
    fields = search_payload_fields(F.lit(token), F.lit(action))
    return normalized.select("request_id", F.posexplode(fields).alias("pos", "f")).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.field").alias("field"),
        F.col("f.value").alias("value"),
    )


def raw_object_keys(normalized: DataFrame, stem: str = "report") -> DataFrame:
    """Each request's raw-store object key in three styles.

    * ``key_safe``: ``<form>/<stem>_<start>_to_<end>.xlsx`` with plain dates;
      a filtered request adds ``_`` and the first 8 characters of its
      fingerprint, so that it never replaces the unfiltered export.
    * ``key_iso``: the scheduled runs' layout, with the parsed interval
      bounds as ``yyyy-MM-dd HH:mm:ss+00:00``.
    * ``key_snapshot``: ``<stem>_<yyyyMMdd_HHmmss>.xlsx`` of the request time.
    """
    f = F.lower("form")
    suffix = F.when(is_filtered(), F.concat(F.lit("_"), F.substring("fingerprint", 1, 8))).otherwise(
        F.lit("")
    )
    iso = "yyyy-MM-dd HH:mm:ss+00:00"
    return normalized.select(
        "request_id",
        F.concat(
            f, F.lit(f"/{stem}_"), F.date_format("date_start", "yyyy-MM-dd"), F.lit("_to_"),
            F.date_format("date_end", "yyyy-MM-dd"), suffix, F.lit(".xlsx"),
        ).alias("key_safe"),
        F.concat(
            f, F.lit(f"/{stem}_"), F.date_format(parse_interval("interval_start"), iso),
            F.lit("_to_"), F.date_format(parse_interval("interval_end"), iso), F.lit(".xlsx"),
        ).alias("key_iso"),
        F.concat(
            F.lit(f"{stem}_"), F.date_format(F.col("requested_at").cast("timestamp_ntz"), "yyyyMMdd_HHmmss"),
            F.lit(".xlsx"),
        ).alias("key_snapshot"),
    )


def parse_interval_text(requests: DataFrame) -> DataFrame:
    """The request's interval bounds as wall-clock timestamps."""
    return requests.select(
        "request_id",
        parse_interval("interval_start").alias("start_ts"),
        parse_interval("interval_end").alias("end_ts"),
    )


def format_report_dates(normalized: DataFrame) -> DataFrame:
    """The request's bounds as the portal's ``dd/MM/yyyy`` search dates."""
    return normalized.select(
        "request_id",
        format_report_date("date_start").alias("started"),
        format_report_date("date_end").alias("finished"),
    )


def tag_data_intervals(requests: DataFrame, offset_days: int = 7) -> DataFrame:
    """Each request tagged with the monthly data interval of its request time."""
    return with_interval(requests, "requested_at", offset_days).select(
        "request_id", "interval_start", "interval_end", "logical_date", "ds", "ds_offset"
    )


def plan_requests(
    forms: DataFrame,
    start: dt.date | str = "2015-01-01",
    as_of: dt.date | str = "2025-01-01",
) -> DataFrame:
    """One unfiltered request for every active form and every closed month.

    ``forms`` is a form catalog with ``form`` and ``active``. Months are those
    whose first day is on or after ``start`` and whose end is on or before
    ``as_of``; each request ends on the 1st of the next month, as the monthly
    schedule passes it.
    """
    planned = forms.where(F.col("active")).select(
        F.upper(F.trim("form")).alias("form"),
        F.explode(month_sequence(start, as_of)).alias("date_start"),
    )
    planned = planned.select(
        "form",
        "date_start",
        F.add_months("date_start", 1).alias("date_end"),
        F.lit(ALL_RECORDS).alias("animals"),
        F.lit(ALL_RECORDS).alias("basins"),
        F.lit("").alias("occurrence"),
        F.lit("").alias("project"),
        F.lit(None).cast("int").alias("per"),
    )
    return planned.withColumn(
        "fingerprint",
        fingerprint(*[F.col(c) for c in (
            "form", "date_start", "date_end", "animals", "basins", "occurrence", "project", "per",
        )]),
    )


def duplicate_request_groups(normalized: DataFrame) -> DataFrame:
    """Requests that repeat the same normalized parameters on one node.

    Requests group by node and fingerprint (the trigger is not part of it);
    each request of a group of two or more gets the group size and its
    position in time, by request time and then request id.
    """
    group = Window.partitionBy("node", "fingerprint")
    ordered = group.orderBy("requested_at", "request_id")
    return (
        normalized.select("request_id", "node", "fingerprint", "requested_at")
        .withColumn("group_size", F.count(F.lit(1)).over(group).cast("int"))
        .where(F.col("group_size") >= 2)
        .withColumn("position", F.row_number().over(ordered).cast("int"))
        .select("request_id", "node", "fingerprint", "group_size", "position")
    )
