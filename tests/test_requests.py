"""Export requests: their normalized form, and the records that each one finds,
against plain loops."""

import datetime as dt
import hashlib
from collections import defaultdict

import pytest

from reportlake.functions.lists import parse_int_list, parse_list
from reportlake.operators import requests, search

SCHEMA = (
    "request_id long, node string, form string, interval_start string, interval_end string, animals string, "
    "basins string, occurrence string, project string, per string"
)
# Made up for the test: one request for each way to fill in or spoil a field.
ASKED = [
    (1, "n1", " ra ", "2021-03-01", "2021-05-31T23:59:59-03:00", None, None, None, None, " 2 "),
    (2, "n1", None, "20210301", "2021-04-02 10", " Ursa minor , ,Lupus", "all_records", "", " ", "2\n"),
    (3, "n1", "PLN", "2021-01-01", "2021-12-31", "all_records", " 1,x, 2", "Stranded Dead", "P1", "0"),
    (4, "n2", "RA", "01/03/2021", "2021-12-31", ",", ",,", None, "P1 ", "-3"),
    (5, "n2", "RA", "2021-12-31", "2021-01-01", "", "", "", "", "7"),
    (6, "n2", "", None, None, "lupus", "3", "alive", None, None),
    (7, "n1", "RA", "2021-02-30", " 2021-03-01", "Lupus", "x", None, None, "99999999999"),
    (8, "n2", "RA", "2020-12-31", "2022-01-01", None, "x", None, None, "3"),
]
NORMALIZED = {
    1: ("RA", dt.date(2021, 3, 1), dt.date(2021, 5, 31), "all_records", "all_records", "", "", 2),
    2: ("RA", dt.date(2021, 3, 1), dt.date(2021, 4, 2), "Ursa minor,Lupus", "all_records", "", "", None),
    3: ("PLN", dt.date(2021, 1, 1), dt.date(2021, 12, 31), "all_records", "1,x,2", "Stranded Dead", "P1", 0),
    4: ("RA", None, dt.date(2021, 12, 31), "all_records", "all_records", "", "P1", None),
    5: ("RA", dt.date(2021, 12, 31), dt.date(2021, 1, 1), "all_records", "all_records", "", "", 7),
    6: ("RA", dt.date(2021, 6, 15), dt.date(2021, 6, 15), "lupus", "3", "alive", "", None),
    7: ("RA", None, None, "Lupus", "x", "", "", None),
    8: ("RA", dt.date(2020, 12, 31), dt.date(2022, 1, 1), "all_records", "x", "", "", 3),
}
FIELDS = ["form", "date_start", "date_end", "animals", "basins", "occurrence", "project", "per"]


@pytest.fixture(scope="module")
def normalized(spark):
    return requests.normalize_requests(spark.createDataFrame(ASKED, SCHEMA), "2021-06-15")


@pytest.fixture(scope="module")
def records(spark):
    rows, n = [], 0
    for node in ("n1", "n2"):
        for form in ("RA", "PLN"):
            for day in range(0, 400, 9):
                n += 1
                rows.append((
                    node, form, 1000 - n, dt.date(2020, 12, 20) + dt.timedelta(day), ("Lupus", "Ursa minor", "lupus", None)[n % 4],
                    (1, 2, 3, None)[n % 3], ("stranded dead", "alive", None)[n % 3], ("P1", "p1", None)[n % 5 % 3],
                ))
    columns = "node string, form string, record_id long, observed_on date, species string, basin_id int, occurrence string, project string"
    return spark.createDataFrame(rows, columns)


def _found(records):
    """The records of each request, in order of day and id."""
    found = defaultdict(list)
    nodes = {r[0]: r[1] for r in ASKED}
    for request_id, (form, start, end, animals, basins, occurrence, project, _) in NORMALIZED.items():
        species, numbers = parse_list(animals), parse_int_list(basins)
        for r in records:
            if (
                (r["node"], r["form"]) == (nodes[request_id], form)
                and None not in (start, end) and start <= r["observed_on"] <= end
                and (species is None or r["species"] in species)
                and (numbers is None or r["basin_id"] in numbers)
                and (not occurrence or r["occurrence"] == occurrence.lower())
                and (not project or r["project"] == project)
            ):
                found[request_id].append((r["observed_on"], r["record_id"]))
    return {request_id: sorted(rows) for request_id, rows in found.items()}


def test_normalized_requests(normalized):
    got = {r["request_id"]: r for r in normalized.collect()}
    assert {i: tuple(r[f] for f in FIELDS) for i, r in got.items()} == NORMALIZED
    for i, values in NORMALIZED.items():
        text = "\x1f".join("" if v is None else str(v) for v in values)
        assert got[i]["fingerprint"] == hashlib.sha256(text.encode()).hexdigest()


def test_every_request_finds_its_records(normalized, records):
    expected = _found(records.collect())
    assert len(expected) >= 3
    matches = search.match_requests(records, normalized)
    got = defaultdict(list)
    for r in matches.collect():
        got[r["request_id"]].append((r["observed_on"], r["record_id"]))
    assert {i: sorted(rows) for i, rows in got.items()} == expected
    counts = {r["request_id"]: (r["has_results"], r["n_matches"]) for r in search.preflight_requests(normalized, matches).collect()}
    assert counts == {i: (i in expected, len(expected.get(i, []))) for i in NORMALIZED}


def test_pages_of_matches(normalized, records):
    matches = search.match_requests(records, normalized).join(normalized.select("request_id", "per"), "request_id")
    expected = set()
    for i, rows in _found(records.collect()).items():
        per = NORMALIZED[i][-1]
        expected |= {(i, r, n, -(-n // per) if per else 1) for n, (_, r) in enumerate(rows, 1)}
    columns = "request_id", "record_id", "row_in_request", "page"
    assert {tuple(r) for r in search.paginate(matches).select(*columns).collect()} == expected
    second = search.paginate(matches, page=2).select(*columns).collect()
    assert second and {tuple(r) for r in second} == {e for e in expected if e[3] == 2}


def test_payload_follows_the_form_of_the_portal(normalized):
    rows = requests.build_search_payload(normalized.where("request_id = 4"), "tok", "Searchform").orderBy("position").collect()
    assert [(r["position"], r["field"], r["value"]) for r in rows] == [
        (1, "utf8", "✓"), (2, "authenticity_token", "tok"), (3, "search[form]", "RA"), (4, "search[animal]", "all_records"),
        (5, "search[basin]", "all_records"), (6, "search[started]", ""), (7, "search[finished]", "31/12/2021"),
        (8, "search[occurrence]", ""), (9, "search[project]", "P1"), (10, "search[per]", ""), (11, "search[action]", "Searchform"),
    ]
