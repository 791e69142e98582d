"""Reports of the recorded portal, against a plain reading of the record."""

import datetime as dt
import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reportlake.functions import html, xlsx
from reportlake.operators import portal, raw
from reportlake.plans import portal as jobs
from reportlake.session import read_table


def _outcomes(root):
    """(session, status, content) of every session, one call after another. The
    session gets its number of ``attempts``."""
    calls = {}
    for r in sorted(pq.read_table(f"{root}/portal_exchange.parquet").to_pylist(), key=lambda r: r["exchange_id"]):
        calls.setdefault((r["session_id"], r["call"]), r["answers"])

    def ask(session, call):
        answers = calls.get((session["session_id"], call)) or []
        for a in (answers + [None] * 4)[:4]:
            session["attempts"] += 1
            if a and a["status"] is not None and not 400 <= a["status"] <= 599 and (a["millis"] or 0) <= 30_000:
                return a["body"] or b""
        return None

    out = {}
    for s in pq.read_table(f"{root}/portal_sessions.parquet").to_pylist():
        s["attempts"] = 0
        token = ask(s, "token")
        search = None if token is None or html.first_input_value(token.decode()) is None else ask(s, "search")
        if search is None:
            out[s["session_id"]] = s, "failed", None
        elif html.has_marker(search.decode()):
            out[s["session_id"]] = s, "empty", None
        else:
            book = ask(s, "export")
            out[s["session_id"]] = s, "failed" if book is None else "ok", book
    return out


def _readable(content):
    try:
        list(xlsx.workbook_rows(content))
        return True
    except xlsx.WorkbookError:
        return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def record(request, sf001, odd):
    root = {"sf0.01": sf001, "odd": odd}[request.param]
    return root, _outcomes(root)


def test_fetched_reports(spark, record):
    root, expected = record
    got = {r["session_id"]: tuple(r)[1:] for r in jobs.fetch_reports(spark, root).collect()}
    assert got == {
        i: (st, s["attempts"], *((None, None) if c is None else (len(c), hashlib.sha256(c).hexdigest()))) for i, (s, st, c) in expected.items()
    }


def _next_month(day):
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _monthly(outcomes):
    """(session, status, content) by node, form and month, in order of time."""
    found = defaultdict(list)
    for s, status, content in sorted(outcomes.values(), key=lambda o: (o[0]["asked_at"], o[0]["session_id"])):
        whole = s["date_start"].day == 1 and s["date_end"] == _next_month(s["date_start"])
        if whole and (s["animals"], s["basins"]) == ("all_records", "all_records"):
            found[s["node"], s["form"], s["date_start"]].append((s, status, content))
    return found


def _planned(root, outcomes):
    forms = {r["form"] for r in pq.read_table(f"{root}/form_catalog.parquet").to_pylist() if r["active"]}
    nodes = {s["node"] for s, _, _ in outcomes.values()}
    return [(n, f, dt.date(y, m, 1)) for n in nodes for f in forms for y in range(2015, 2025) for m in range(1, 13)]


def test_monthly_exports(spark, record):
    root, outcomes = record
    monthly, expected = _monthly(outcomes), {}
    for node, form, month in _planned(root, outcomes):
        sessions = monthly[node, form, month]
        status = next((x for x in ("ok", "empty") if any(st == x for _, st, _ in sessions)), "failed")
        s, _, content = next((s for s in reversed(sessions) if s[1] == status), ({"session_id": None}, None, None))
        end = _next_month(month)
        key = f"{node}/{form.lower()}/report_{month} 00:00:00+00:00_to_{end} 00:00:00+00:00.xlsx"
        facts = (None, None) if content is None else (len(content), hashlib.sha256(content).hexdigest())
        expected[node, form, month] = end, status, key, s["session_id"], *facts
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.scheduled_monthly_export(spark, root).collect()}
    assert got == expected


def test_report_versions_at_request(spark, record):
    root, outcomes = record
    monthly, expected = _monthly(outcomes), {}
    for i, (s, _, _) in outcomes.items():
        month = s["date_start"].replace(day=1)
        while s["date_start"] <= s["date_end"] and month <= s["date_end"]:
            place = s["asked_at"], i
            before = [v for v, st, _ in monthly[s["node"], s["form"], month] if st == "ok" and (v["asked_at"], v["session_id"]) < place]
            expected[i, month] = (before[-1]["session_id"], before[-1]["asked_at"]) if before else (None, None)
            month = _next_month(month)
    rows = jobs.report_version_at_request(spark, root).collect()
    assert len(rows) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected


def test_catalog_of_stored_reports(spark, record):
    root, outcomes = record
    objects = defaultdict(list)
    for i, (s, status, content) in outcomes.items():
        objects[tuple(s[c] for c in portal.REPORT_KEY)].append((status == "ok", s["asked_at"], i, content))
    expected = {}
    for key, landings in objects.items():
        ok, _, session, content = max(landings, key=lambda x: x[:3])
        if ok:
            contents = [c for *_, c in landings if c is not None]
            expected[key] = session, len(content), len(landings), len(set(contents)), sum(map(len, contents))
    columns = ["session_id", "size_bytes", "n_landings", "n_versions", "stored_bytes"]
    got = {tuple(r[c] for c in portal.REPORT_KEY): tuple(r[c] for c in columns) for r in jobs.raw_store_catalog(spark, root).collect()}
    assert got == expected


def test_backfilled_months_are_no_longer_missing(spark, sf001):
    landed, forms = read_table(spark, sf001, "raw_objects"), read_table(spark, sf001, "form_catalog")
    gaps = raw.backfill_missing_months(landed, forms, "2020-01-01", "2021-01-01")
    exports, new = jobs.export_months(spark, sf001, gaps)
    status = {(r["node"], r["form"], r["interval_start"]): r["status"] for r in exports.collect()}
    assert len(status) == gaps.count() and "ok" in status.values()
    store = landed.select("object_key", "status").unionByName(new.select("object_key", "status"))
    left = raw.backfill_missing_months(store, forms, "2020-01-01", "2021-01-01").collect()
    assert {(r["node"], r["form"], r["interval_start"]) for r in left} == {k for k, v in status.items() if v == "failed"}


def test_layers_account_for_every_record(spark, sf001):
    rows = jobs.query_stored_layers(spark, sf001).collect()
    months = {(r["form"], r["month"]): r["gold_records"] for r in rows}
    assert sum(r["silver_records"] for r in rows) > 0
    assert all(r["bronze_rows"] >= r["rejected_rows"] + r["silver_records"] for r in rows)
    silver = spark.table("silver").groupBy("form", "month").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {(r["form"], r["month"]): r["n"] for r in silver if (r["form"], r["month"]) in months} == {k: n for k, n in months.items() if n}
