"""Searches over made-up records, with parameters that return rows."""

import datetime as dt

from reportlake.operators import search


def test_search_keeps_exactly_the_matching_records(spark):
    def record(i, **changes):
        base = dict(node="n00", form="RA", record_id=i, observed_on=dt.date(2020, 6, 1), species="A b", basin_id=5, occurrence="sighted", project="P1")
        return tuple((base | changes).values())

    rows = [
        record(1), record(2, observed_on=dt.date(2020, 1, 1)), record(3, observed_on=dt.date(2020, 12, 31)),
        record(4, observed_on=dt.date(2021, 1, 1)), record(5, observed_on=dt.date(2019, 12, 31)), record(6, form="FIC"),
        record(7, species="C d"), record(8, species="E f"), record(9, species=None), record(10, basin_id=6),
        record(11, basin_id=None), record(12, project="P2"), record(13, occurrence=None),
    ]
    schema = "node string, form string, record_id long, observed_on date, species string, basin_id int, occurrence string, project string"
    records = spark.createDataFrame(rows, schema)

    def found(**changes):
        asked = dict(form="RA", date_start="2020-01-01", date_end="2020-12-31", animals="A b, C d", basins="5", occurrence="", project="") | changes
        return sorted(r["record_id"] for r in search.search_records(records, **asked).collect())

    assert found() == [1, 2, 3, 7, 12, 13]
    assert found(animals="all_records", basins="all_records") == [1, 2, 3, 7, 8, 9, 10, 11, 12, 13]
    assert found(occurrence="Sighted", project="P1") == [1, 2, 3, 7]
    in_2020 = search.filter_date_range(records, "2020-01-01", "2020-12-31")
    assert {4, 5}.isdisjoint(r["record_id"] for r in in_2020.collect()) and in_2020.count() == 11
