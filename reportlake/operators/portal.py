"""Reports fetched from a recorded portal.

A session asks the portal for one report by up to three calls: the report page
(``token``), the preflight search (``search``) and the workbook (``export``).
The record holds what the portal answers to each attempt of a call, so a fetch
can be repeated without the portal: an attempt fails on an error status, a
broken connection or a late answer, and the next answer is taken, up to four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.html import input_value, page_has_results
from reportlake.functions.lists import is_unfiltered
from reportlake.operators.asof import with_version_before

MAX_ATTEMPTS = 4
TIMEOUT_MILLIS = 30_000
# What makes two sessions ask for the same report.
REPORT_KEY = ["node", "form", "date_start", "date_end", "animals", "basins"]
EXPORT_KEY = ["node", "form", "interval_start"]


def good_attempt(answers: Column) -> Column:
    """The number, from 1, of the attempt that ends a call: the first that
    doesn't fail of those that are made. 0 if they all fail."""

    def good(a: Column) -> Column:
        answered = a["status"].isNotNull() & ~a["status"].between(400, 599)
        return answered & (F.coalesce(a["millis"], F.lit(0)) <= TIMEOUT_MILLIS)

    tries = F.transform(F.slice(answers, 1, MAX_ATTEMPTS), good)
    return F.coalesce(F.array_position(tries, True), F.lit(0)).cast("int")


def is_monthly() -> Column:
    """Whether a session asks for all records of one calendar month, up to the
    first day of the next."""
    start = F.col("date_start")
    whole = (start == F.trunc(start, "month")) & (F.col("date_end") == F.add_months(start, 1))
    return whole & is_unfiltered("animals") & is_unfiltered("basins")


def _midnight(day: Column) -> Column:
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00+00:00"))


def report_object_key() -> Column:
    """Where a session's report is stored: monthly exports at the scheduled
    runs' key, others at plain dates, with a suffix that names their filters."""
    start, end = (F.date_format(c, "yyyy-MM-dd") for c in ("date_start", "date_end"))
    filters = F.concat(F.lit("_"), F.substring(F.sha2(F.to_json(F.array("animals", "basins")), 256), 1, 8))
    suffix = F.when(is_unfiltered("animals") & is_unfiltered("basins"), "").otherwise(filters)
    dates = F.when(is_monthly(), F.concat(_midnight(F.col("date_start")), F.lit("_to_"), _midnight(F.col("date_end")))).otherwise(
        F.concat(start, F.lit("_to_"), end, suffix)
    )
    return F.concat("node", F.lit("/"), F.lower("form"), F.lit("/report_"), dates, F.lit(".xlsx"))


def fetch_reports(sessions: DataFrame, exchange: DataFrame) -> DataFrame:
    """Every session as a landing: its own columns, ``landing_id``,
    ``object_key``, ``landed_at``, ``status``, ``attempts`` and ``content``.

    A session is ``failed`` when the report page or the search can't be had,
    the page holds no token, or the workbook can't be had; ``empty`` when the
    search finds nothing, in which case no workbook is asked for; else ``ok``.
    ``attempts`` counts all that were made. Only ``ok`` sessions have content.
    Of several records of a call the first, by id, is used.
    """
    calls = exchange.select("session_id", "exchange_id", "call", "answers", good_attempt(F.col("answers")).alias("attempt"))
    answered = F.col("attempt") > 0
    body = F.when(answered, F.coalesce(F.get("answers", F.col("attempt") - 1)["body"], F.lit(b"")))

    def page(call: str) -> Column:
        return F.when(F.col("call") == call, F.make_valid_utf8(body.cast("string")))

    def first(call: str, value: str) -> Column:
        return F.min_by(value, F.when(F.col("call") == call, F.col("exchange_id")))

    # Pages are reduced to flags before rows are shuffled; only workbooks travel,
    # and these only if they are asked for.
    per_session = (
        calls.select(
            "session_id", "exchange_id", "call", "attempt",
            input_value(page("token")).isNotNull().alias("has_token"),
            page_has_results(page("search")).alias("has_results"),
            F.when(F.col("call") == "export", body).alias("workbook"),
        )
        .groupBy("session_id")
        .agg(
            *[first(call, "attempt").alias(f"{call}_attempt") for call in ("token", "search", "export")],
            first("token", "has_token").alias("has_token"), first("search", "has_results").alias("has_results"),
            first("export", "workbook").alias("workbook"),
        )
    )

    def got(call: str) -> Column:
        return F.coalesce(F.col(f"{call}_attempt") > 0, F.lit(False))

    def tries(call: str) -> Column:
        return F.when(got(call), F.col(f"{call}_attempt")).otherwise(MAX_ATTEMPTS)

    searched = got("token") & F.coalesce("has_token", F.lit(False))
    exported = searched & got("search") & F.coalesce("has_results", F.lit(True))
    status = F.when(exported & got("export"), "ok").when(searched & got("search") & ~exported, "empty").otherwise("failed")
    attempts = tries("token") + F.when(searched, tries("search")).otherwise(0) + F.when(exported, tries("export")).otherwise(0)
    return (
        sessions.join(per_session, "session_id", "left")
        .withColumns({"status": status, "attempts": attempts})
        .select(
            F.col("session_id").alias("landing_id"), report_object_key().alias("object_key"),
            F.col("asked_at").alias("landed_at"), "status", "attempts",
            F.when(F.col("status") == "ok", F.col("workbook")).alias("content"),
            *sessions.columns,
        )
    )


def sessions_for(planned: DataFrame, sessions: DataFrame) -> DataFrame:
    """The sessions that asked for one of the planned monthly exports."""
    keys = planned.select("node", "form", F.col("interval_start").alias("date_start"))
    return sessions.where(is_monthly()).join(keys, ["node", "form", "date_start"], "left_semi")


def monthly_exports(planned: DataFrame, landed: DataFrame, first: bool = False) -> DataFrame:
    """The landing that answers each planned export, from landings with
    ``content_bytes`` and ``content_sha256``.

    Of several the latest report counts, or the ``first``; an empty month counts where there is
    no report, and a month that nothing answers has ``failed``.
    """
    worth = F.when(F.col("status") == "ok", 2).when(F.col("status") == "empty", 1).otherwise(0)
    if first:
        landed = landed.withColumn("turn", F.struct(-F.unix_micros(F.col("landed_at").cast("timestamp")), -F.col("landing_id")))
    else:
        landed = landed.withColumn("turn", F.struct("landed_at", "landing_id"))
    best = (
        landed.groupBy("node", "form", F.col("date_start").alias("interval_start"))
        .agg(
            F.max(
                F.struct(worth.alias("worth"), "turn", "landing_id", "status", "content_bytes", "content_sha256")
            ).alias("best")
        )
    )
    key = F.concat(
        "node", F.lit("/"), F.lower("form"), F.lit("/report_"),
        F.array_join(F.transform(F.array("interval_start", "interval_end"), _midnight), "_to_"), F.lit(".xlsx"),
    )
    return planned.join(best, EXPORT_KEY, "left").select(
        *EXPORT_KEY, "interval_end", F.coalesce("best.status", F.lit("failed")).alias("status"), key.alias("object_key"),
        F.col("best.content_bytes").alias("size_bytes"), F.col("best.content_sha256").alias("sha256"),
        F.col("best.landing_id").alias("landing_id"),
    )


def versions_at_request(sessions: DataFrame, landed: DataFrame) -> DataFrame:
    """For each session and calendar month that it asks for, the monthly report of
    the same node and form that was in force, if there was one.

    ``landed`` holds the fetched monthly sessions. A report is in force from its session
    until the next one that yields a report; a session never finds its own.
    """
    order = ["asked_at", "session_id"]
    versions = landed.where("status = 'ok'").select("node", "form", F.col("date_start").alias("month"), *order)
    months = F.sequence(F.trunc("date_start", "month"), F.trunc("date_end", "month"), F.expr("INTERVAL 1 MONTH"))
    asked = sessions.where("date_start <= date_end").select("node", "form", F.explode(months).alias("month"), *order)
    return with_version_before(asked, versions, ["node", "form", "month"], order).select(
        "session_id", "month", F.col("version.session_id").alias("version_id"), F.col("version.asked_at").alias("version_asked_at")
    )


def overdue_exports(planned: DataFrame, outcomes: DataFrame, grace_days: int = 8) -> DataFrame:
    """The planned monthly exports that no session had finished when they were due,
    ``grace_days`` after the month closed, with the sessions that had failed by then.

    ``outcomes`` holds ``asked_at`` and ``status`` of monthly sessions. What is asked
    later changes nothing.
    """
    due = planned.withColumn("due_at", F.date_add("interval_end", grace_days).cast("timestamp_ntz"))
    asked = outcomes.select("node", "form", F.col("date_start").alias("interval_start"), F.col("asked_at").cast("timestamp_ntz").alias("asked_at"), "status")
    in_time = F.col("asked_at") < F.col("due_at")
    return (
        due.join(asked, EXPORT_KEY, "left")
        .groupBy(*EXPORT_KEY, "due_at")
        .agg(
            F.count(F.when(in_time & F.col("status").isin("ok", "empty"), 1)).alias("n_done"),
            F.count(F.when(in_time & (F.col("status") == "failed"), 1)).alias("n_failed"),
        )
        .where("n_done = 0")
        .select("node", "form", F.col("interval_start").alias("month"), "due_at", "n_failed")
    )


def store_catalog(landed: DataFrame) -> DataFrame:
    """Each stored report with its current version, and how many landings and
    different contents it has had. Reads no report bytes."""
    ok = F.col("status") == "ok"
    return (
        landed.groupBy(*REPORT_KEY)
        .agg(
            F.max(F.when(ok, F.struct("landed_at", "landing_id", "content_bytes", "content_sha256"))).alias("now"),
            F.count(F.lit(1)).alias("n_landings"),
            F.countDistinct("content_sha256").alias("n_versions"),
            F.sum("content_bytes").alias("stored_bytes"),
        )
        .where("now IS NOT NULL")
        .select(
            *REPORT_KEY, F.col("now.landing_id").alias("session_id"), F.col("now.content_bytes").alias("size_bytes"),
            F.col("now.content_sha256").alias("sha256"), "n_landings", "n_versions", "stored_bytes",
        )
    )


def reconcile_exports(sessions: DataFrame, exported: DataFrame, expected: DataFrame) -> DataFrame:
    """Per session, how the record ids of its workbook (``exported``) compare
    with those that its search finds (``expected``); both hold (session_id,
    record_id)."""
    sides = exported.select("session_id", "record_id", F.lit(1).alias("out"), F.lit(0).alias("due")).unionByName(
        expected.select("session_id", "record_id", F.lit(0).alias("out"), F.lit(1).alias("due"))
    )
    ids = sides.groupBy("session_id", "record_id").agg(F.max("out").alias("out"), F.max("due").alias("due"))
    counts = ids.groupBy("session_id").agg(
        F.sum("out").alias("n_exported"), F.sum("due").alias("n_expected"),
        F.expr("count_if(out < due)").alias("n_missing"), F.expr("count_if(out > due)").alias("n_extra"),
    )
    return sessions.select("session_id").join(counts, "session_id", "left").na.fill(0)


def unreadable_reports(landed: DataFrame, errors: DataFrame) -> DataFrame:
    """The reports among ``landed`` that ``errors`` lists, and whether a later
    session for the same report had a readable one."""
    reports = landed.where("status = 'ok'").select(*REPORT_KEY, "landing_id", "landed_at")
    bad = errors.select("landing_id").distinct()
    when = F.struct("landed_at", "landing_id")
    repaired = reports.join(bad, "landing_id", "left_anti").groupBy(*REPORT_KEY).agg(F.max(when).alias("readable"))
    return (
        reports.join(bad, "landing_id", "left_semi")
        .join(repaired, REPORT_KEY, "left")
        .select(
            F.col("landing_id").alias("session_id"), "form", F.col("landed_at").alias("asked_at"),
            F.coalesce(F.col("readable") > when, F.lit(False)).alias("repaired"),
        )
    )
