"""Writers and readers: raw landings, report files, layer partitions and the
SQL views, checked by exact round trips."""

import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reportlake.operators.silver import BUILD_SILVER_RECORDS_SQL
from reportlake.plans import jobs, lakehouse
from reportlake.plans.sql_views import LAYER_COUNTS_SQL, query_lakehouse
from reportlake.session import new_work_dir, read_table
from reportlake.sources import raw_store
from reportlake.sources.layers import read_layer, write_layer

from rowcompare import assert_same_rows, duckdb_rows


def _raw_rows(root):
    table = pq.read_table(os.path.join(root, "raw_objects.parquet"))
    return table.to_pylist()


def test_land_raw_reports_round_trip(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_objects.parquet"))
    path = new_work_dir(spark, "raw-test")
    first = {r.landing_id: r for r in raw_store.land_raw_reports(spark, raw, path).collect()}
    second = raw_store.land_raw_reports(spark, raw, path).collect()
    rows = _raw_rows(odd)
    assert len(first) == len(rows) == len(second)
    for r in rows:
        m = first[r["landing_id"]]
        content = r["content"]
        assert (m.object_key, m.form, m.status) == (r["object_key"], r["form"], r["status"])
        assert m.size_bytes == (None if content is None else len(content))
        assert m.sha256 == (None if content is None else hashlib.sha256(content).hexdigest())
    back = raw_store.read_raw(spark, path).groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set(F.sha2("content", 256)).alias("digests")
    ).collect()
    by_id = {r["landing_id"]: r for r in rows}
    for b in back:
        assert b.copies == 2
        content = by_id[b.landing_id]["content"]
        assert b.digests == ([] if content is None else [hashlib.sha256(content).hexdigest()])


def test_layer_partitions_replace_and_clear(spark):
    # Made-up rows: three forms, then a rebuild in which form B loses its rows.
    path = new_work_dir(spark, "layer-test")
    first = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "form string, v int")
    write_layer(first, path, ["form"])
    rebuilt = spark.createDataFrame([("A",), ("B",)], "form string")
    second = spark.createDataFrame([("A", 10)], "form string, v int")
    write_layer(second, path, ["form"], rebuilt)
    got = sorted(tuple(r) for r in read_layer(spark, path).select("form", "v").collect())
    assert got == [("A", 10), ("C", 3)]


def test_write_layer_partitions_keeps_every_row(spark, sf001):
    got = jobs.write_layer_partitions(spark, sf001)
    _, expected = duckdb_rows(sf001, "SELECT form, count(*) FROM sheet_rows GROUP BY form")
    assert sorted((r.form, r["count"]) for r in got.groupBy("form").count().collect()) == sorted(expected)


def test_sql_over_stored_layers(spark, odd):
    raw, rows, taxa = (read_table(spark, odd, t) for t in ("raw_objects", "sheet_rows", "taxa"))
    lake = new_work_dir(spark, "lake-test")
    gold = lakehouse.refresh_batch(spark, rows, raw, taxa, lake).groupBy("form").agg(F.sum("n_records").alias("n")).collect()
    counts = {(r.form, r.layer): r.n_rows for r in query_lakehouse(spark, lake, raw, LAYER_COUNTS_SQL).collect()}
    assert {r.form: r.n for r in gold} == {f: n for (f, layer), n in counts.items() if layer == "silver"}
    assert {r.form: r["count"] for r in raw.groupBy("form").count().collect()} == {
        f: n for (f, layer), n in counts.items() if layer == "raw"
    }
    by_form = "SELECT count(*) AS n FROM records WHERE form = :form"
    assert query_lakehouse(spark, lake, raw, by_form, {"form": "RA"}).first().n == counts.get(("RA", "silver"), 0)


def test_search_reads_only_the_months_asked_for(spark, sf001):
    lake = new_work_dir(spark, "silver-test")
    lakehouse.store_silver(spark, read_table(spark, sf001, "sheet_rows"), read_table(spark, sf001, "taxa"), lake)
    got = lakehouse.search_stored(spark, lake, "2022-09-10", "2023-07-20", basins="1,2,3", form="RA")
    where = "form = 'RA' AND observed_on BETWEEN DATE '2022-09-10' AND DATE '2023-07-20' AND basin_id IN (1, 2, 3)"
    columns = "node, form, record_id, observed_on, species, basin_id, occurrence, project"
    assert got.count() > 0
    assert_same_rows(got, sf001, f"SELECT {columns} FROM ({BUILD_SILVER_RECORDS_SQL}) WHERE {where}")
    plan = got._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "month" in pruned and "form" in pruned
