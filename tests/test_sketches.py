"""Heavy hitters among very many spellings, and distinct records of spans of months."""

from collections import defaultdict

from pyspark.sql import functions as F

from reportlake.operators import silver, sketches
from reportlake.plans import jobs
from reportlake.session import read_table


def test_heavy_hitters_without_gathering_all_spellings(spark):
    name = F.when(F.col("id") % 10 == 0, "common").when(F.col("id") % 10 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(10_000).select(name.alias("species"))
    found = sketches.heavy_hitter_species(rows, share=0.1)
    assert [tuple(r) for r in found.collect()] == [("common", 1000.0)]
    assert sketches.heavy_hitter_species(rows.limit(0)).count() == 0
    # A window without partitions would put every spelling into one task.
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_records_of_spans_near_the_exact_count(spark, odd):
    rows = silver.valid_rows(silver.clean_rows(read_table(spark, odd, "sheet_rows"), read_table(spark, odd, "taxa")))
    ids, last = defaultdict(set), {}
    for r in rows.select("form", "record_id", "observed_on").collect():
        month = r["observed_on"].year * 12 + r["observed_on"].month - 1
        last[r["form"]] = max(last.get(r["form"], 0), month)
        for n_months in (3, 12):
            for later in range(n_months):
                ids[r["form"], month + later, n_months].add(r["record_id"])
    exact = {key: len(found) for key, found in ids.items() if key[1] <= last[key[0]]}
    got = {
        (r["form"], r["last_month"].year * 12 + r["last_month"].month - 1, r["n_months"]): r["approx_records"]
        for r in jobs.distinct_records_by_span(spark, odd).collect()
    }
    assert got.keys() == exact.keys() and got
    assert all(abs(got[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())
