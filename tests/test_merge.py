"""The months that a merge reads, and the types of stored partitions."""

from pyspark.sql import functions as F

from reportlake.plans import lakehouse
from reportlake.session import read_table
from reportlake.sources.layers import in_partitions, read_layer, write_layer


def _scans(df):
    return df._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")[1:]


def test_merge_reads_whole_records_of_touched_months_only(spark, sf001, tmp_path):
    path = str(tmp_path / "silver")
    lakehouse.store_silver(spark, read_table(spark, sf001, "sheet_rows"), read_table(spark, sf001, "taxa"), path)
    silver = read_layer(spark, path)
    one = silver.orderBy("record_id").limit(1).select("form", "record_id", "month").collect()[0]
    records = spark.createDataFrame([(one["form"], one["record_id"])], "form string, record_id long")

    months = lakehouse.months_of_records(silver, records)
    assert [tuple(r) for r in months.collect()] == [(one["form"], one["month"])]
    ids = _scans(months)
    assert ids and all(scan.split("ReadSchema: ")[1].startswith("struct<record_id:bigint>") for scan in ids)

    read = in_partitions(silver, months)
    whole = _scans(read)[0]
    filters = whole.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "form" in filters and "month" in filters
    folder = f"/form={one['form']}/month={one['month']}/"
    assert read.inputFiles() and read.count() == silver.where(F.input_file_name().contains(folder)).count()


def test_no_touched_months(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.sql("SELECT 'A' AS form, DATE'2021-01-01' AS month, 1 AS v"), path, ["form", "month"])
    layer = read_layer(spark, path)
    assert in_partitions(layer, layer.select("form", "month").limit(0)).count() == 0


def test_forms_made_of_digits_stay_text(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.sql("SELECT '007' AS form, DATE'2021-01-01' AS month, 1 AS v"), path, ["form", "month"])
    layer = read_layer(spark, path)
    assert [r["form"] for r in layer.collect()] == ["007"]
    assert [r["form"] for r in in_partitions(layer, layer).collect()] == ["007"]


def _counted(rows):
    """The rows, and a counter of how many of them have been read."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def test_a_batch_is_read_once(spark, sf001, tmp_path):
    """A merge needs the rows several times, but reading and cleaning them is costly."""
    rows = read_table(spark, sf001, "sheet_rows").select(*lakehouse.BRONZE_COLUMNS)
    batch, read = _counted(rows)
    lakehouse.apply_bronze_batch(spark, batch, 0, read_table(spark, sf001, "taxa"), str(tmp_path / "lake"))
    assert read.value == rows.count()


def test_a_merge_reads_its_rows_once(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "sheet_rows").select(*lakehouse.BRONZE_COLUMNS)
    batch, read = _counted(rows)
    lakehouse.upsert_silver(spark, batch, read_table(spark, sf001, "taxa"), str(tmp_path / "silver"))
    assert read.value == rows.count()
