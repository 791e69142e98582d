"""Jobs over a recorded portal: export, land, decode and check reports.

Each takes ``(spark, folder)``, where ``folder`` holds the tables
``portal_sessions`` (the reports asked for) and ``portal_exchange`` (what the
portal answered) beside the catalogs. What a job stores lies in a new folder
below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.operators import bronze, gold, portal, raw, search, silver
from reportlake.plans.jobs import AS_OF, CALENDAR_START
from reportlake.plans.lakehouse import layer_paths, refresh_batch
from reportlake.plans.sql_views import REPORT_ROWS_SQL, query_lakehouse
from reportlake.session import new_work_dir, read_table, stored
from reportlake.sources.layers import read_layer
from reportlake.sources.raw_store import land_raw_reports, read_raw, write_raw
from reportlake.sources.report_files import read_search_workbooks, write_search_workbooks


def _fetched(spark: SparkSession, root: str) -> DataFrame:
    return portal.fetch_reports(read_table(spark, root, "portal_sessions"), read_table(spark, root, "portal_exchange"))


def _landed(spark: SparkSession, fetched: DataFrame) -> DataFrame:
    """Fetched reports as a new raw store holds them."""
    path = new_work_dir(spark, "raw")
    write_raw(fetched, path)
    return read_raw(spark, path)


def export_months(spark: SparkSession, root: str, planned: DataFrame, first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fetch and land what the portal has of the planned monthly exports.
    Returns one row per planned export, and the landings that answer them: the
    latest reports, or the ``first``."""
    sessions = portal.sessions_for(planned, read_table(spark, root, "portal_sessions"))
    landed = _landed(spark, portal.fetch_reports(sessions, read_table(spark, root, "portal_exchange")))
    exports = portal.monthly_exports(planned, landed, first)
    return exports, landed.join(exports.select("landing_id"), "landing_id", "left_semi")


def _closed_months(spark: SparkSession, root: str) -> DataFrame:
    nodes, forms = read_table(spark, root, "portal_sessions"), read_table(spark, root, "form_catalog")
    return raw.planned_months(nodes, forms, CALENDAR_START, AS_OF)


def build_lake(spark: SparkSession, root: str, first: bool = False) -> tuple[str, DataFrame]:
    """Export every closed month and build all layers from the workbooks, as they
    stand or as they were ``first`` reported. Returns the lake's folder and its landings."""
    _, landed = export_months(spark, root, _closed_months(spark, root), first)
    lake = new_work_dir(spark, "lake")
    refresh_batch(spark, None, landed, read_table(spark, root, "taxa"), lake)
    return lake, landed


def fetch_reports(spark: SparkSession, root: str) -> DataFrame:
    """How every session ended, after how many attempts, with size and digest of
    its report."""
    return raw.content_digest(_fetched(spark, root)).select("session_id", "status", "attempts", "size_bytes", "sha256")


def scheduled_monthly_export(spark: SparkSession, root: str) -> DataFrame:
    """The export of every active form and closed month, as landed."""
    return export_months(spark, root, _closed_months(spark, root))[0].select(
        *portal.EXPORT_KEY, "interval_end", "status", "object_key", F.col("landing_id").alias("session_id"), "size_bytes", "sha256"
    )


def report_version_at_request(spark: SparkSession, root: str) -> DataFrame:
    """The stored monthly reports that were in force when each session asked."""
    sessions, exchange = read_table(spark, root, "portal_sessions"), read_table(spark, root, "portal_exchange")
    return portal.versions_at_request(sessions, portal.fetch_reports(sessions.where(portal.is_monthly()), exchange))


def portal_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold built from the monthly exports alone."""
    lake, _ = build_lake(spark, root)
    return read_layer(spark, layer_paths(lake)["gold"]).select(
        "form", "month", "species", "basin_id", "n_records", "n_projects", "first_seen", "last_seen"
    )


def gold_build_changes(spark: SparkSession, root: str) -> DataFrame:
    """What repeated exports have changed in Gold since it was first published."""
    before, after = (read_layer(spark, layer_paths(build_lake(spark, root, first)[0])["gold"]) for first in (True, False))
    return gold.build_changes(before, after)


def query_stored_layers(spark: SparkSession, root: str) -> DataFrame:
    """What became of the rows of each monthly report, asked in SQL."""
    lake, landed = build_lake(spark, root)
    return query_lakehouse(spark, lake, landed, REPORT_ROWS_SQL)


def raw_store_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The reports of a raw store that every session has landed in."""
    return portal.store_catalog(_landed(spark, _fetched(spark, root)))


def _valid_ids(decoded: DataFrame, taxa: DataFrame, key: str) -> DataFrame:
    """(``key``, ``record_id``) of the decoded rows that may enter Silver."""
    cells = [F.col("cells").getItem(c).alias(c) for c in silver.CELL_COLUMNS]
    rows = decoded.where("error IS NULL").select(F.col("landing_id").alias(key), *cells)
    return silver.valid_rows(silver.clean_rows(rows, taxa)).select(key, "record_id").distinct()


def backfill_from_portal(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly export that the raw store lacks, fetched and landed, with
    the number of records it holds."""
    gaps = raw.backfill_missing_months(
        read_table(spark, root, "raw_objects"), read_table(spark, root, "form_catalog"), CALENDAR_START, AS_OF
    )
    exports, landed = export_months(spark, root, gaps)
    ids = _valid_ids(bronze.decode_with_lineage(landed), read_table(spark, root, "taxa"), "landing_id")
    found = ids.groupBy("landing_id").agg(F.count(F.lit(1)).alias("n"))
    n_records = F.when(F.col("status") == "ok", F.coalesce("n", F.lit(0)))
    return exports.join(found, "landing_id", "left").select(
        "node", "form", "interval_start", "interval_end", "status", "object_key", "size_bytes", "sha256",
        n_records.alias("n_records"),
    )


def _found(spark: SparkSession, lake: str, sessions: DataFrame) -> DataFrame:
    """The stored Silver records that each session's search finds."""
    asked = sessions.select(
        F.col("session_id").alias("request_id"), *portal.REPORT_KEY, F.lit("").alias("occurrence"), F.lit("").alias("project")
    )
    return search.match_requests(read_layer(spark, layer_paths(lake)["silver"]).select(*search.RECORD_COLUMNS), asked)


def export_search_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every search of the portal answered from the lakehouse by a workbook file.
    Returns what the files hold."""
    lake, _ = build_lake(spark, root)
    files = new_work_dir(spark, "workbooks")
    written = write_search_workbooks(_found(spark, lake, read_table(spark, root, "portal_sessions")), files)
    if not stored(written, "workbook-list").count():
        spark.createDataFrame([], "none int").write.parquet(files)
    return read_search_workbooks(spark, files)


def single_report_export(
    spark: SparkSession, root: str, date_start: str | None = None, date_end: str | None = None,
    form: str = "RA", animals: str = "all_records", basins: str = "all_records",
) -> DataFrame:
    """One export on demand, landed in a raw store of its own: one row with its
    outcome, or none if the record has no such session. Without dates, those of the
    latest session that asked for the rest."""
    sessions = read_table(spark, root, "portal_sessions").where(
        (F.col("form") == form) & (F.col("animals") == animals) & (F.col("basins") == basins)
    )
    for column, day in (("date_start", date_start), ("date_end", date_end)):
        if day is not None:
            sessions = sessions.where(F.col(column) == F.lit(day).cast("date"))
    latest = sessions.orderBy(F.desc("asked_at"), F.desc("session_id")).limit(1)
    fetched = portal.fetch_reports(latest, read_table(spark, root, "portal_exchange"))
    return land_raw_reports(spark, fetched, new_work_dir(spark, "raw"))


def reconcile_portal_exports(spark: SparkSession, root: str) -> DataFrame:
    """Whether each readable report holds the records that its search finds in
    the Silver built from the monthly exports."""
    lake, _ = build_lake(spark, root)
    reports = _landed(spark, _fetched(spark, root)).where("status = 'ok'")
    decoded = bronze.decode_with_lineage(reports)
    path = new_work_dir(spark, "decoded")
    decoded.write.parquet(path)
    decoded = spark.read.schema(decoded.schema).parquet(path)
    unreadable = decoded.where("error IS NOT NULL").select("landing_id")
    readable = reports.drop("content").join(unreadable, "landing_id", "left_anti")
    expected = _found(spark, lake, readable).select(F.col("request_id").alias("session_id"), "record_id")
    return portal.reconcile_exports(readable, _valid_ids(decoded, read_table(spark, root, "taxa"), "session_id"), expected)
