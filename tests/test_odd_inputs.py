"""Damaged files, odd values and interrupted runs."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from reportlake.functions import cells, dates, xlsx
from reportlake.operators import analytics, bronze, orders
from reportlake.operators.clusters import event_links
from reportlake.operators.graph import connected_components
from reportlake.plans import lakehouse


def test_damaged_workbooks_give_errors_only(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_objects.parquet").where("content IS NOT NULL AND status = 'ok'")

    def outcome(data):
        try:
            return "rows" if list(xlsx.workbook_rows(data)) else "none"
        except xlsx.WorkbookError:
            return "error"

    contents = [bytes(r["content"]) for r in raw.select("content").orderBy(F.length("content")).limit(20).collect()]
    whole = next(c for c in contents if outcome(c) == "rows")
    # Damaged on purpose: one byte changed in each copy.
    rng = random.Random(2)
    damaged = []
    for _ in range(200):
        data = bytearray(whole)
        data[rng.randrange(len(data))] ^= 1 << rng.randrange(8)
        damaged.append(bytes(data))
    encrypted = bytearray(whole)
    for entry in re.finditer(rb"PK\x01\x02", whole):
        encrypted[entry.start() + 8] |= 1
    # Any other exception would end the test.
    assert "error" in {outcome(d) for d in damaged}
    assert {outcome(d) for d in (bytes(encrypted), whole[:-50], b"")} == {"error"}
    first = raw.orderBy("landing_id").limit(1)
    broken = first.withColumn("content", F.lit(bytes(encrypted)))
    assert bronze.decode_with_lineage(broken).where("error IS NOT NULL").count() == 1


def test_line_breaks_and_serial_days(spark):
    values = ["2020-01-01", "2020-01-01\n", "123\n", "0044197", "-1", "44197", "3000000"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    rows = frame.select(
        "v", dates.parse_interval("v").isNotNull().alias("interval"), cells.clean_record_id("v").alias("id"),
        cells.clean_observed_on("v").cast("string").alias("day"),
    ).collect()
    got = {r["v"]: (r["interval"], r["id"], r["day"]) for r in rows}
    assert got["2020-01-01"] == (True, None, "2020-01-01")
    assert got["2020-01-01\n"] == (False, None, None) and got["123\n"] == (False, None, None)
    assert got["0044197"][2] == got["44197"][2] == "2021-01-01" and got["-1"][2] == "1899-12-29"
    assert got["3000000"][2] == "+10113-09-25" or got["3000000"][2].lstrip("+").startswith("10113-")


def test_orders_without_amount_add_nothing(spark):
    payloads = ['{"a": 5.00, "b": null}', '{"a": 1, "a": 2, "b": 3}', "{}", None, "broken", '{"1001": 301.27, "1002": 433.21, "1003": 502.22}']
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "batch_id int, payload string")
    got = {r["batch_id"]: (str(r["total"]), r["n_orders"]) for r in orders.batch_totals(frame).collect()}
    assert got == {0: ("5.00", 2), 1: ("5.00", 2), 2: ("0.00", 0), 3: ("0.00", 0), 4: ("0.00", 0), 5: ("1236.70", 3)}


def test_forecasts_are_for_the_same_months(spark):
    # Made-up histories: one series ends a year before the other.
    rows = [(1, "RA", dt.date(2020 + m // 12, m % 12 + 1, 1), 10) for m in range(36)]
    rows += [(2, "RA", dt.date(2020 + m // 12, m % 12 + 1, 1), 10) for m in range(24)]
    gold = spark.createDataFrame(rows, "basin_id int, form string, month date, n_records long")
    got = analytics.monthly_count_forecast(gold, horizon=2).collect()
    assert {r["month"] for r in got} == {dt.date(2023, 1, 1), dt.date(2023, 2, 1)}
    flat = {r["basin_id"]: r["forecast_n"] for r in got if r["horizon"] == 1}
    assert flat[1] == pytest.approx(10) and flat[2] < 5
    assert {r["n_history"] for r in got} == {36}


def test_events_across_the_date_line_and_at_a_pole(spark):
    day = dt.date(2021, 3, 1)
    # Made-up sites, in near pairs: across longitude 180, round the pole, and with very large ids.
    sites = [
        (1, 10.0, 179.999), (2, 10.0, -179.999), (3, 89.995, 0.0), (4, 89.995, 180.0), (5, 0.0, 0.0), (6, 0.0, 0.1),
        (2**53 + 1, 50.0, 8.0), (2**53 + 2, 50.001, 8.001),
    ]
    frame = spark.createDataFrame([(i, day, a, o) for i, a, o in sites], "site long, day date, lat double, lon double")
    got = {r["node"]: r["component"] for r in connected_components(event_links(frame, 2.0, 1)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 2**53 + 1: 2**53 + 1, 2**53 + 2: 2**53 + 1}


def _one_record(spark, record_id, observed, landed):
    """A batch of one made-up record."""
    cells_ = {c: None for c in lakehouse.BRONZE_COLUMNS} | {
        "object_key": "n00/ra/report_x.xlsx", "sheet": "Records", "form": "RA", "record_id": record_id,
        "observed": observed, "species": "X", "basin": "1",
    }
    frame = spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in cells_.items()])
    return frame.withColumn("landed_at", F.lit(landed).cast("timestamp_ntz")).withColumn("row_number", F.lit(2).cast("long"))


def test_merge_stopped_while_replacing_months_loses_no_record(spark, tmp_path, monkeypatch):
    taxa = spark.createDataFrame([("X", False)], "species string, protected boolean")
    silver = str(tmp_path / "silver")
    first = _one_record(spark, "1", "05/01/2021", "2021-02-01 00:00:00")
    lakehouse.store_silver(spark, first, taxa, silver)
    write = lakehouse.write_layer

    def stops_with_partitions_gone(df, path, partition_by, rebuilt):
        write(df.limit(0), path, partition_by, rebuilt)
        raise RuntimeError("stopped")

    monkeypatch.setattr(lakehouse, "write_layer", stops_with_partitions_gone)
    second = _one_record(spark, "2", "06/01/2021", "2021-03-01 00:00:00")
    with pytest.raises(RuntimeError, match="stopped"):
        lakehouse.upsert_silver(spark, second, taxa, silver)
    monkeypatch.setattr(lakehouse, "write_layer", write)
    for _ in range(2):
        got = lakehouse.upsert_silver(spark, second, taxa, silver)
        assert sorted(r["record_id"] for r in got.collect()) == [1, 2]


def test_replayed_batch_after_a_stop_gives_the_batch_result(spark, tmp_path, monkeypatch):
    def batch(observed, landed):
        # The day of the record is corrected later.
        return _one_record(spark, "7", observed, landed)

    taxa = spark.createDataFrame([("X", False)], "species string, protected boolean")
    lake = str(tmp_path / "lake")
    lakehouse.apply_bronze_batch(spark, batch("05/01/2021", "2021-02-01 00:00:00"), 0, taxa, lake)
    moved = batch("05/02/2021", "2021-03-01 00:00:00")
    write = lakehouse.write_layer

    def stops_before_gold(df, path, *rest):
        if path.endswith("/gold"):
            raise RuntimeError("stopped")
        write(df, path, *rest)

    monkeypatch.setattr(lakehouse, "write_layer", stops_before_gold)
    with pytest.raises(RuntimeError, match="stopped"):
        lakehouse.apply_bronze_batch(spark, moved, 1, taxa, lake)
    monkeypatch.setattr(lakehouse, "write_layer", write)
    for _ in range(2):
        lakehouse.apply_bronze_batch(spark, moved, 1, taxa, lake)
        got = [(r["month"], r["n_records"]) for r in lakehouse.read_gold(spark, lake).collect()]
        assert got == [(dt.date(2021, 2, 1), 1)]


def test_incremental_refresh_keeps_a_trace_of_unreadable_files(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_objects.parquet")
    unreadable = {r["landing_id"] for r in bronze.decode_workbooks(raw).where("error IS NOT NULL").collect()}
    # Made up for the test: one more landing whose content is no workbook.
    broken = raw.limit(1).withColumns({"content": F.lit(b"not a workbook"), "landing_id": F.lit(-1).cast("long")})
    raw.unionByName(broken).write.parquet(str(tmp_path / "raw"))
    spark.read.parquet(f"{odd}/sheet_rows.parquet").write.parquet(str(tmp_path / "rows"))
    taxa, lake = spark.read.parquet(f"{odd}/taxa.parquet"), str(tmp_path / "lake")
    for checkpoint in ("first", "replayed"):
        lakehouse.refresh_incremental(
            spark, str(tmp_path / "rows"), str(tmp_path / "raw"), taxa, lake, str(tmp_path / checkpoint)
        ).awaitTermination()
        errors = [r["landing_id"] for r in spark.read.parquet(f"{lake}/bronze_errors").collect()]
        assert set(errors) == unreadable | {-1}
