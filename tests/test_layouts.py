"""Tables and files that the library lays out anew hold what they should, where
they should."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest

from reportlake.functions import xlsx
from reportlake.operators import gold, search
from reportlake.plans import jobs
from reportlake.plans import portal as portal_jobs
from reportlake.plans.lakehouse import layer_paths
from reportlake.session import read_table
from reportlake.sources.layers import read_layer, write_clustered


def test_clustered_table_is_skipped_by_every_column(spark, tmp_path):
    rng = random.Random(2)
    species = ["Ceteon vagans", None, *(f"{chr(65 + i % 26)}alaena {i}" for i in range(40))]
    rows = [("RA" if i % 3 else "FIC", dt.date(2015, 1, 1) + dt.timedelta(rng.randrange(3650)), rng.choice([0, 1, 2, 5, 9, None]), rng.choice(species)) for i in range(60_000)]
    df = spark.createDataFrame(rows, "form string, observed_on date, basin_id int, species string").coalesce(1)
    path = str(tmp_path / "table")
    write_clustered(df, path, ["form"], ["observed_on", "basin_id", "species"], block_bytes=8000)
    assert sorted(map(str, read_layer(spark, path).select(*df.columns).collect())) == sorted(map(str, df.collect()))

    groups = []
    for file in glob.glob(f"{path}/form=*/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            columns = [meta.row_group(g).column(c) for c in range(meta.num_columns)]
            groups.append((meta.row_group(g).num_rows, {c.path_in_schema: c.statistics for c in columns}))
    for column, value in (("observed_on", dt.date(2018, 5, 5)), ("basin_id", 5), ("species", "Ceteon vagans")):
        read = sum(n for n, s in groups if s[column].has_min_max and s[column].min <= value <= s[column].max)
        assert read < len(rows) * 0.45, column


def test_clustered_silver_holds_every_record(spark, odd):
    rows = [sorted(map(str, f(spark, odd).collect())) for f in (jobs.cluster_stored_silver, jobs.build_silver_records)]
    assert rows[0] == rows[1] and rows[0]


def test_changes_between_builds(spark, odd):
    builds = []
    for first in (True, False):
        lake, _ = portal_jobs.build_lake(spark, odd, first)
        builds.append(read_layer(spark, layer_paths(lake)["gold"]))
    before, after = ({tuple(r[c] for c in gold.GOLD_KEY): tuple(r[c] for c in gold.GOLD_COLUMNS[4:]) for r in b.collect()} for b in builds)
    expected = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "changed"
            expected[key] = change, old[0] if old else 0, new[0] if new else 0
    got = {tuple(r)[:4]: tuple(r)[4:] for r in gold.build_changes(*builds).collect()}
    assert got == expected and got
    assert gold.build_changes(builds[1], builds[1]).count() == 0


def test_every_search_of_the_portal_has_its_workbook(spark, odd):
    got = portal_jobs.export_search_workbooks(spark, odd).collect()
    lake, _ = portal_jobs.build_lake(spark, odd)
    silver, expected = read_layer(spark, layer_paths(lake)["silver"]).select(*search.RECORD_COLUMNS).collect(), []
    for s in read_table(spark, odd, "portal_sessions").collect():
        species, basins = (None if s[c] == "all_records" else s[c].split(",") for c in ("animals", "basins"))
        found = [
            r for r in silver
            if (r["node"], r["form"]) == (s["node"], s["form"]) and s["date_start"] <= r["observed_on"] <= s["date_end"]
            and (species is None or r["species"] in species) and (basins is None or str(r["basin_id"]) in basins)
        ]
        found.sort(key=lambda r: (r["observed_on"], r["record_id"]))
        expected += [(s["session_id"], i, *tuple(r)[2:]) for i, r in enumerate(found, 2)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str) and expected


@pytest.mark.parametrize(
    "code, date",
    [("h:mm", False), ("[h]:mm", False), ("hh:mm AM/PM", False), ("mm:ss", False), ("dd/mm/yyyy", True), ("mmm", True),
     ("yyyy-mm-dd hh:mm", True), ("General", False), ('0.00 "dmy"', False), ("[Red]0", False), ("[$-416]d mmm", True)],
)
def test_only_days_months_and_years_make_a_date(code, date):
    assert xlsx._is_date_format(code) is date


def test_one_report_on_demand(spark, sf001):
    row = portal_jobs.single_report_export(spark, sf001).first()
    assert row["form"] == "RA" and (row["sha256"] is not None) == (row["status"] == "ok")
    assert portal_jobs.single_report_export(spark, sf001, "1999-01-01", "1999-01-02").count() == 0
