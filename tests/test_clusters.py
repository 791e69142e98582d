"""Record clusters against brute force: every qualifying pair listed by a
DuckDB self-join, components found with a union-find in Python."""

import datetime as dt

import pytest

from reportlake.operators import silver as silver_ops
from reportlake.plans import jobs

from rowcompare import duckdb_rows


def _components(nodes_pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in nodes_pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


IDENTITY_PAIRS_SQL = f"""
WITH c AS (
  SELECT record_id, form, observed_on, species,
         round(TRY_CAST(replace(trim(latitude), ',', '.') AS DECIMAL(38,18)), 3) AS lat3,
         round(TRY_CAST(replace(trim(longitude), ',', '.') AS DECIMAL(38,18)), 3) AS lon3
  FROM ({silver_ops.CLEAN_ROWS_SQL})
  WHERE record_id IS NOT NULL AND observed_on IS NOT NULL AND species IS NOT NULL
    AND species <> 'Unidentified'
)
SELECT DISTINCT a.record_id, b.record_id
FROM c a JOIN c b USING (form, observed_on, species, lat3, lon3)
WHERE a.lat3 IS NOT NULL AND a.lon3 IS NOT NULL AND a.record_id < b.record_id
"""

EVENT_PAIRS_SQL = f"""
WITH r AS (
  SELECT form, record_id, observed_on,
         TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) AS lon
  FROM ({silver_ops.SILVER_RECORDS_SQL})
), g AS (
  SELECT * FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL AND abs(lat) <= 90
)
SELECT a.form, a.record_id, b.form, b.record_id
FROM g a JOIN g b ON abs(a.observed_on - b.observed_on) <= 1
  AND (a.record_id, a.form) < (b.record_id, b.form)
WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 2.0
"""


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_identity_clusters_match_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, pairs = duckdb_rows(root, IDENTITY_PAIRS_SQL)
    expected = _components(pairs)
    got = {r.record_id: (r.cluster_id, r.cluster_size) for r in jobs.record_identity_clusters(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_stranding_events_match_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, pairs = duckdb_rows(root, EVENT_PAIRS_SQL)
    comps = _components(((a, b), (c, d)) for a, b, c, d in pairs)
    # Nodes are (form, record_id); the event id is the smallest record id.
    groups = {}
    for node, (root_node, _) in comps.items():
        groups.setdefault(root_node, []).append(node)
    expected = {}
    for members in groups.values():
        low = min(rid for _, rid in members)
        for node in members:
            expected[node] = (low, len(members))
    got = {
        (r.form, r.record_id): (r.event_id, r.event_size)
        for r in jobs.stranding_event_clusters(spark, root).collect()
    }
    assert got == expected


def test_events_on_made_up_sites(spark):
    """Sites made up for the test: a chain over successive days in one cell,
    a pair just inside and a pair just outside 2 km across cells, and a
    record two days apart."""
    from reportlake.operators.clusters import haversine_km

    rows = [
        # form, record_id, observed, species, lat, lon
        ("RA", "1", "01/03/2021", "X", "10.0000", "20.0000"),
        ("RA", "2", "02/03/2021", "X", "10.0001", "20.0001"),
        ("RA", "3", "03/03/2021", "X", "10,0002", "20.0002"),
        ("RA", "4", "10/03/2021", "X", "0.0", "0.0"),
        ("FIC", "4", "10/03/2021", "X", "0.0179", "0.0"),
        ("RA", "6", "10/03/2021", "X", "0.0", "0.0181"),
        ("RA", "7", "12/03/2021", "X", "0.0", "0.0"),
    ]
    cols = ["form", "record_id", "observed", "species", "latitude", "longitude"]
    df = spark.createDataFrame(rows, cols)
    from pyspark.sql import functions as F

    sheet = df.select(
        F.concat(F.lit("n00/"), F.lower("form"), F.lit("/report_x.xlsx")).alias("object_key"),
        F.lit("Records").alias("sheet"), F.lit(2).cast("bigint").alias("row_number"),
        F.lit("2021-04-01 00:00:00").cast("timestamp_ntz").alias("landed_at"),
        "form", "record_id", "observed", "species", F.lit("1").alias("basin"),
        F.lit("stranded").alias("occurrence"), F.lit("P").alias("project"),
        "latitude", "longitude", F.lit("1").alias("individuals"), F.lit("").alias("notes"),
    )
    taxa = spark.createDataFrame([("X", False)], ["species", "protected"])
    from reportlake.operators.clusters import stranding_event_clusters

    got = {(r.form, r.record_id): (r.event_id, r.event_size) for r in stranding_event_clusters(sheet, taxa).collect()}
    d = spark.range(1).select(
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0179), F.lit(0.0)).alias("a"),
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0181)).alias("b"),
    ).first()
    assert d.a <= 2.0 < d.b
    assert got == {
        ("RA", 1): (1, 3), ("RA", 2): (1, 3), ("RA", 3): (1, 3),
        ("RA", 4): (4, 2), ("FIC", 4): (4, 2),
    }


def test_crowded_places_give_few_links(spark):
    """Sites made up for the test: a crowd on a grid over three days, each near dozens of others, and one far away."""
    from reportlake.operators.clusters import event_links
    from reportlake.operators.graph import connected_components

    day = dt.date(2021, 3, 1)
    rows = [(i, day + dt.timedelta(days=i % 3), i // 40 * 0.008, 20 + i % 40 * 0.008) for i in range(1600)]
    sites = spark.createDataFrame([*rows, (1600, day, 50.0, 20.0)], "site long, day date, lat double, lon double")
    links = event_links(sites, 2.0, 1).checkpoint()
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(1600)}
    assert links.count() < 2 * len(rows)
