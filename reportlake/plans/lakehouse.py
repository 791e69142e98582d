"""Building the lakehouse layers from the raw store and the decoded rows.

Layout below a lake root::

    bronze/            decoded rows, partitioned by batch_id and form
    bronze_errors/     one row per landed file that could not be decoded, partitioned by batch_id
    silver/            current records, partitioned by form and month
    quarantine/        rejected rows with their reason, partitioned by batch_id and form
    gold/              monthly summary, partitioned by form and month
    silver-rebuild/    the months that a merge is about to write, kept until it has
    touched_months/    per batch, the months that its records were or are in

The batch refresh rebuilds every layer from all its input; running it again
over the same input writes the same tables. The incremental refresh keeps
Silver and Gold current as landings arrive: each micro-batch stores its
Bronze rows under its own batch id, merges them into the stored Silver
records of the keys it touches (which equals recomputing those records from
every Bronze row landed so far), and rebuilds only the Silver and Gold
months those records were in before or are in now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.functions.cells import node_of
from reportlake.operators import bronze as bronze_ops
from reportlake.operators import gold as gold_ops
from reportlake.operators import search as search_ops
from reportlake.operators import silver as silver_ops
from reportlake.session import ensure_checkpoint_dir, stored
from reportlake.sources.layers import arranged, in_partitions, read_layer, with_month, write_layer

BATCH_REBUILD = -1
SILVER_PARTITIONS = ["form", "month"]
GOLD_PARTITIONS = ["form", "month"]
BRONZE_COLUMNS = silver_ops.LINEAGE + silver_ops.CELL_COLUMNS
ERROR_COLUMNS = ["landing_id", "object_key", "form", "landed_at", "error"]


def layer_paths(lake_root: str) -> dict[str, str]:
    root = lake_root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("bronze", "bronze_errors", "silver", "quarantine", "gold")}


def bronze_from_sources(sheet_rows: DataFrame | None, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze rows (the decoded-rows table, if there is one, plus every landed
    workbook decoded) and the error rows of files that could not be read."""
    ensure_checkpoint_dir(raw.sparkSession)
    # Stored, so that every workbook is decoded once for both tables.
    decoded = bronze_ops.decode_with_lineage(raw).checkpoint()
    bronze = bronze_ops.bronze_rows(decoded, silver_ops.CELL_COLUMNS).select(*BRONZE_COLUMNS)
    if sheet_rows is not None:
        bronze = sheet_rows.select(*BRONZE_COLUMNS).unionByName(bronze)
    errors = decoded.where(F.col("error").isNotNull()).select(*ERROR_COLUMNS)
    return bronze, errors


def refresh_batch(
    spark: SparkSession, sheet_rows: DataFrame | None, raw: DataFrame, taxa: DataFrame, lake_root: str
) -> DataFrame:
    """Rebuild Bronze, Silver, quarantine and Gold under ``lake_root`` from
    all input, and return Gold as stored.

    Each layer is written and read back before the next is built, so every
    stage starts from stored files rather than a long lineage, and a lost
    executor costs at most the stage it was running.
    """
    paths = layer_paths(lake_root)
    bronze, errors = bronze_from_sources(sheet_rows, raw)
    bronze = bronze.withColumn("batch_id", F.lit(BATCH_REBUILD))
    bronze.write.mode("overwrite").partitionBy("batch_id", "form").parquet(paths["bronze"])
    errors = errors.withColumn("batch_id", F.lit(BATCH_REBUILD))
    errors.write.mode("overwrite").partitionBy("batch_id").parquet(paths["bronze_errors"])

    stored = read_layer(spark, paths["bronze"]).drop("batch_id")
    clean = silver_ops.clean_rows(stored, taxa)
    silver_ops.silver_rejects(clean).withColumn("batch_id", F.lit(BATCH_REBUILD)).write.mode(
        "overwrite"
    ).partitionBy("batch_id", "form").parquet(paths["quarantine"])
    silver = with_month(silver_ops.build_silver(clean, lineage=True))
    arranged(silver, SILVER_PARTITIONS).write.mode("overwrite").partitionBy(*SILVER_PARTITIONS).parquet(paths["silver"])

    records = read_layer(spark, paths["silver"])
    gold = gold_ops.gold_monthly_summary(records.drop("month", "object_key", "row_number"))
    arranged(gold, GOLD_PARTITIONS).write.mode("overwrite").partitionBy(*GOLD_PARTITIONS).parquet(paths["gold"])
    return read_layer(spark, paths["gold"]).select(*gold_ops.GOLD_COLUMNS)


def search_stored(
    spark: SparkSession, silver_path: str, date_start: dt.date | str, date_end: dt.date | str, **filters: str
) -> DataFrame:
    """Answer a report search (see :func:`search.search_records`) from the
    stored Silver table. Only the partitions of the form and of the months
    between the two dates are read."""
    first, last = (F.lit(str(d)).cast("date") for d in (date_start, date_end))
    months = read_layer(spark, silver_path).where(F.col("month").between(F.trunc(first, "month"), last))
    found = search_ops.search_records(months, date_start, date_end, **filters)
    return found.select(*search_ops.RECORD_COLUMNS)


# Incremental refresh ------------------------------------------------------

def _bronze_stream_from_raw(raw_stream: DataFrame) -> DataFrame:
    """Decoded rows, and the error rows of files that could not be read."""
    decoded = bronze_ops.decode_with_lineage(raw_stream)
    cells = [F.col("cells").getItem(c).alias(c) for c in silver_ops.CELL_COLUMNS]
    return decoded.select(*silver_ops.LINEAGE, *cells, "landing_id", "error")


def apply_bronze_batch(spark: SparkSession, batch: DataFrame, batch_id: int, taxa: DataFrame, lake_root: str) -> None:
    """Fold one micro-batch of Bronze rows into the lake. Rows with an
    ``error`` stand for files that could not be read and are stored apart.

    1. Store the rows and their rejects under ``batch_id``, replacing that
       batch's partitions, so a replayed batch writes the same files again.
    2. Merge the batch's valid rows into the stored Silver records of the
       keys it touches (:func:`merge_into_silver`); no older Bronze row is
       read.
    3. The months to rebuild are those the touched records were in before
       and are in now. Rebuild those Silver months (untouched records kept,
       touched ones replaced) and the Gold months from them.
    """
    paths = layer_paths(lake_root)
    batch_label = F.lit(int(batch_id)).alias("batch_id")

    def store(rows: DataFrame, layer: str, *partition_by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(
            paths[layer]
        )

    # Read, decoded and cleaned once; every layer below is made from these rows.
    clean = stored(silver_ops.clean_rows(batch, taxa), "clean-batch")
    if clean.isEmpty():
        return
    if "error" in clean.columns:
        store(clean.where("error IS NOT NULL").select(*ERROR_COLUMNS, batch_label), "bronze_errors", "batch_id")
        clean = clean.where("error IS NULL")
    cells = [F.col(f"raw_{c}").alias(c) if f"raw_{c}" in clean.columns else F.col(c) for c in BRONZE_COLUMNS]
    store(clean.select(*cells, batch_label), "bronze", "batch_id", "form")
    store(silver_ops.silver_rejects(clean).select("*", batch_label), "quarantine", "batch_id", "form")

    touched = f"{lake_root.rstrip('/')}/touched_months/{int(batch_id)}"
    months = merge_into_silver(spark, silver_ops.valid_rows(clean), paths["silver"], touched)
    rebuilt = in_partitions(read_layer(spark, paths["silver"]), months)
    gold = stored(gold_ops.gold_monthly_summary(rebuilt.drop("month")).select(*gold_ops.GOLD_COLUMNS), "gold-months")
    write_layer(arranged(gold, GOLD_PARTITIONS), paths["gold"], GOLD_PARTITIONS, months)


SILVER_STORED_COLUMNS = silver_ops.SILVER_COLUMNS + ["object_key", "row_number", "month"]


def merge_into_silver(
    spark: SparkSession, candidates: DataFrame, silver_path: str, touched_path: str | None = None
) -> DataFrame:
    """Merge valid cleaned rows into the Silver table stored at
    ``silver_path`` (partitioned by form and month), in place, and return
    the months rebuilt (stored, one row per form and month).

    A candidate replaces the stored record of its key only when it is later
    in the Silver order, new keys are inserted and no record is deleted
    (:func:`silver.latest_per_record`). Only the months the touched records were
    in before or have in the candidates are read and rewritten, each row once; of every other partition
    only the record ids are read, to find those months
    (:func:`months_of_records`).

    The months are added to the list at ``touched_path`` before Silver
    changes. A batch that is replayed after a stop reads that list too, so it
    still knows the months its records have already left.

    The rebuilt months are stored whole beside the table before they replace
    its partitions. A merge that stops in between is finished by the next one,
    so no record is lost. A table has one writer at a time.
    """
    finish_rebuild(spark, silver_path)
    fresh = stored(_stored_form(silver_ops.latest_per_record(candidates)), "newest-records")
    current = _stored_or_empty(spark, silver_path)
    months = fresh.select(*SILVER_PARTITIONS)
    if current is not None:
        months = months.union(months_of_records(current, fresh.select("form", "record_id")))
    listed = _stored_or_empty(spark, touched_path) if touched_path else None
    if listed is not None:
        months = months.union(listed.select(*SILVER_PARTITIONS))
    months = stored(months.distinct(), "touched-months")
    if touched_path:
        months.write.mode("append").parquet(touched_path)
    records = fresh
    if current is not None:
        # The months hold the stored record of every candidate, so the latest of both is right.
        both = in_partitions(current.select(*SILVER_STORED_COLUMNS), months).unionByName(fresh)
        records = _stored_form(silver_ops.latest_per_record(both))
    rebuild = _rebuild_path(silver_path)
    months.write.mode("overwrite").parquet(f"{rebuild}/months")
    arranged(records, SILVER_PARTITIONS).write.mode("overwrite").parquet(f"{rebuild}/records")
    finish_rebuild(spark, silver_path)
    return months


def _stored_form(latest: DataFrame) -> DataFrame:
    """Latest rows per record with the columns of the stored Silver table."""
    return with_month(latest.withColumn("node", node_of("object_key"))).select(*SILVER_STORED_COLUMNS)


def months_of_records(silver: DataFrame, records: DataFrame) -> DataFrame:
    """The partitions of Silver that hold any of the given records. Reads one
    column of the table, the record ids."""
    held = silver.select("form", "record_id", "month").join(records, ["form", "record_id"], "left_semi")
    return held.select(*SILVER_PARTITIONS).distinct()


def _rebuild_path(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}-rebuild"


def finish_rebuild(spark: SparkSession, silver_path: str) -> None:
    """Put the months that a merge has stored beside the Silver table in place,
    unless that has been done."""
    rebuild = _rebuild_path(silver_path)
    applied = f"{rebuild}/records/_APPLIED"
    if not _exists(spark, f"{rebuild}/records/_SUCCESS") or _exists(spark, applied):
        return
    months = spark.read.parquet(f"{rebuild}/months")
    write_layer(spark.read.parquet(f"{rebuild}/records"), silver_path, SILVER_PARTITIONS, months)
    # The mark goes with the folder when the next merge replaces it.
    path, fs = _hadoop_path(spark, applied)
    fs.createNewFile(path)


def _stored_or_empty(spark: SparkSession, path: str) -> DataFrame | None:
    """The layer stored at ``path``, or None when nothing holding rows has
    been stored there yet (no folder, or a folder of an empty write)."""
    if not _exists(spark, path):
        return None
    try:
        return read_layer(spark, path)
    except AnalysisException:
        return None


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def refresh_incremental(
    spark: SparkSession,
    sheet_rows_dir: str,
    raw_dir: str,
    taxa: DataFrame,
    lake_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the incremental refresh over two folders that landings arrive
    in: Parquet files of decoded rows (``sheet_rows_dir``) and of raw
    landings (``raw_dir``). Runs until every file present is processed
    (``availableNow``) and returns the streaming query; call
    ``awaitTermination()`` on it. Progress is kept in ``checkpoint``, so a
    restart resumes after the last finished batch.
    """
    rows_schema = spark.read.parquet(sheet_rows_dir).schema
    raw_schema = spark.read.parquet(raw_dir).schema
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    rows = spark.readStream.schema(rows_schema).options(**opts).parquet(sheet_rows_dir).select(*BRONZE_COLUMNS)
    raw = spark.readStream.schema(raw_schema).options(**opts).parquet(raw_dir)
    stream = rows.unionByName(_bronze_stream_from_raw(raw), allowMissingColumns=True)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: apply_bronze_batch(spark, df, bid, taxa, lake_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    return read_layer(spark, layer_paths(lake_root)["gold"]).select(*gold_ops.GOLD_COLUMNS)


def store_silver(spark: SparkSession, rows: DataFrame, taxa: DataFrame, silver_path: str) -> None:
    """Build Silver (with lineage) from Bronze rows and store it at
    ``silver_path``, partitioned by form and month, replacing what is there."""
    silver = with_month(silver_ops.build_silver(silver_ops.clean_rows(rows, taxa), lineage=True))
    arranged(silver, SILVER_PARTITIONS).write.mode("overwrite").partitionBy(*SILVER_PARTITIONS).parquet(silver_path)


def upsert_silver(spark: SparkSession, rows: DataFrame, taxa: DataFrame, silver_path: str) -> DataFrame:
    """Merge newly landed Bronze rows into the stored Silver table in place
    (see :func:`merge_into_silver`) and return the whole table after the
    merge."""
    merge_into_silver(spark, silver_ops.valid_rows(silver_ops.clean_rows(rows, taxa)), silver_path)
    return read_layer(spark, silver_path).select(*silver_ops.SILVER_COLUMNS)
