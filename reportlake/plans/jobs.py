"""Jobs over a folder of lakehouse tables.

Each job takes a ``SparkSession`` and the folder that holds the Parquet
tables (``sheet_rows``, ``raw_objects``, ``export_requests``,
``portal_responses``, ``order_batches`` and the ``form_catalog``,
``basin_catalog`` and ``taxa`` catalogs), reads what it needs and returns the
result as a DataFrame, with the parameters a scheduled run uses by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.operators import (
    analytics,
    fetchlog,
    gold,
    orders,
    quality,
    raw,
    requests,
    search,
    silver,
    sketches,
)
from reportlake.session import new_work_dir, read_table
from reportlake.sources.layers import arranged, read_layer, with_month, write_clustered

SEARCH_DEFAULTS = dict(
    form="RA",
    date_start="2020-01-01",
    date_end="2020-12-31",
    animals="Thalassops meridionalis,Glaucetus obscura",
    basins="5,6,7",
    occurrence="",
    project="",
)
AS_OF = "2025-01-01"
CALENDAR_START = "2015-01-01"


def _silver(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    rows = read_table(spark, root, "sheet_rows")
    taxa = read_table(spark, root, "taxa")
    return silver.silver_records(rows, taxa, extra)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root).select(*search.RECORD_COLUMNS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_rows(read_table(spark, root, "sheet_rows"), read_table(spark, root, "taxa"))


def _normalized_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.normalize_requests(read_table(spark, root, "export_requests"), AS_OF)


def _written(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Store a table in a new folder below the shared folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    arranged(df, list(partitions)).write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Silver and its searches -------------------------------------------------

def build_silver_records(spark: SparkSession, root: str) -> DataFrame:
    """Current Silver records, one per (form, record_id), as stored by form
    and month; rejected rows are stored in a quarantine table."""
    _written(silver.silver_rejects(_clean(spark, root)), "quarantine", "form")
    records = with_month(_silver(spark, root).select(*silver.SILVER_COLUMNS))
    return _written(records, "silver", "form", "month").select(*silver.SILVER_COLUMNS)


def cluster_stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """The stored Silver table, rewritten so that a search by date, basin or species
    reads little more than what it finds. Returned as stored."""
    path = new_work_dir(spark, "silver-clustered")
    write_clustered(build_silver_records(spark, root), path, ["form"], ["observed_on", "basin_id", "species"])
    return read_layer(spark, path).select(*silver.SILVER_COLUMNS)


def search_records(spark: SparkSession, root: str, **parameters: str) -> DataFrame:
    """The records of one portal report: the default search, but for the given
    parameters (see :func:`search.search_records`)."""
    return search.search_records(_records(spark, root), **{**SEARCH_DEFAULTS, **parameters})


def filter_form(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_form(_records(spark, root), "RA")


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_date_range(_records(spark, root), "2020-01-01", "2020-12-31")


def filter_animals(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_animals(_records(spark, root), "Thalassops meridionalis, Glaucetus obscura")


def filter_basins(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_basins(_records(spark, root), "1, 2,3")


def filter_occurrence_project(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_occurrence_project(_records(spark, root), "stranded dead", "PRJ-01")


def match_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every export request answered in one pass over Silver."""
    matches = search.match_requests(_records(spark, root), _normalized_requests(spark, root))
    return matches.select("request_id", "form", "record_id", "observed_on")


def preflight_requests(spark: SparkSession, root: str) -> DataFrame:
    reqs = _normalized_requests(spark, root)
    matches = search.match_requests(_records(spark, root), reqs)
    return search.preflight_requests(reqs, matches)


def paginate_matches(spark: SparkSession, root: str) -> DataFrame:
    reqs = _normalized_requests(spark, root)
    matches = search.match_requests(_records(spark, root), reqs)
    with_per = matches.join(reqs.select("request_id", "per"), "request_id")
    return search.paginate(with_per, "per").select("request_id", "record_id", "row_in_request", "page")


# Gold and reports ---------------------------------------------------------

def build_gold_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary, as stored by form and month."""
    return _written(gold.gold_monthly_summary(_records(spark, root)).select(*gold.GOLD_COLUMNS), "gold", "form", "month")


def totals_at_every_level(spark: SparkSession, root: str) -> DataFrame:
    """Record totals of every form, basin and species, up to the grand total."""
    return gold.totals_at_every_level(_records(spark, root))


def monthly_counts_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Monthly record counts as each landing changed them."""
    return gold.monthly_counts_as_known(silver.valid_rows(_clean(spark, root)))


def gold_with_names(spark: SparkSession, root: str) -> DataFrame:
    g = gold.gold_monthly_summary(_records(spark, root))
    return gold.gold_with_names(g, read_table(spark, root, "basin_catalog"), read_table(spark, root, "taxa"))


def top_species_per_basin(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_species_per_basin(_records(spark, root))


def species_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.species_first_last_seen(_records(spark, root))


def basin_species_richness(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basin_species_richness(_records(spark, root))


def rolling_strandings_7d(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_strandings_7d(_records(spark, root))


def year_over_year_basin_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.year_over_year_basin_change(_records(spark, root))


def occurrence_mix_by_form(spark: SparkSession, root: str) -> DataFrame:
    return analytics.occurrence_mix_by_form(_records(spark, root))


def project_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.project_activity_monthly(_records(spark, root))


def protected_species_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.protected_species_monthly(_records(spark, root), read_table(spark, root, "taxa"))


def basin_month_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basin_month_anomalies(_records(spark, root))


def monthly_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_count_forecast(gold.gold_monthly_summary(_records(spark, root)))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that fail validation with their reasons, as stored."""
    rows = silver.quarantine_bad_rows(
        _clean(spark, root), read_table(spark, root, "taxa"), read_table(spark, root, "basin_catalog")
    )
    return _written(rows, "bad-rows")


# Requests -----------------------------------------------------------------

def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    return _normalized_requests(spark, root).select(
        "request_id", "form", "date_start", "date_end", "animals", "basins",
        "occurrence", "project", "per", "fingerprint",
    )


def parse_interval_text(spark: SparkSession, root: str) -> DataFrame:
    return requests.parse_interval_text(read_table(spark, root, "export_requests"))


def format_report_dates(spark: SparkSession, root: str) -> DataFrame:
    return requests.format_report_dates(_normalized_requests(spark, root))


def tag_data_intervals(spark: SparkSession, root: str) -> DataFrame:
    return requests.tag_data_intervals(read_table(spark, root, "export_requests"), 7)


def raw_object_keys(spark: SparkSession, root: str) -> DataFrame:
    return requests.raw_object_keys(_normalized_requests(spark, root))


def build_search_payload(spark: SparkSession, root: str) -> DataFrame:
    return requests.build_search_payload(_normalized_requests(spark, root), "tok-0001", "Searchform")


def plan_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.plan_requests(read_table(spark, root, "form_catalog"), CALENDAR_START, AS_OF)


def duplicate_request_groups(spark: SparkSession, root: str) -> DataFrame:
    return requests.duplicate_request_groups(_normalized_requests(spark, root))



# Raw store ----------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_objects")


def drop_empty_reports(spark: SparkSession, root: str) -> DataFrame:
    kept = raw.drop_empty_reports(_raw(spark, root))
    return kept.select(
        "landing_id", "object_key", "status", F.octet_length("content").cast("bigint").alias("size_bytes")
    )


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    return raw.latest_reports(_raw(spark, root))


def landing_history(spark: SparkSession, root: str) -> DataFrame:
    return raw.landing_history(_raw(spark, root))


def raw_inventory_by_node(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_inventory_by_node(_raw(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return raw.late_landings(_raw(spark, root), 7)


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return raw.approx_lag_quantiles(_raw(spark, root))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return raw.fetch_failure_summary(_raw(spark, root))


def export_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return raw.export_size_stats(_raw(spark, root))


def backfill_missing_months(spark: SparkSession, root: str) -> DataFrame:
    return raw.backfill_missing_months(
        _raw(spark, root), read_table(spark, root, "form_catalog"), CALENDAR_START, AS_OF
    )


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return raw.coverage_matrix(
        _raw(spark, root), read_table(spark, root, "form_catalog"), CALENDAR_START, AS_OF
    )


def read_raw_reports(spark: SparkSession, root: str) -> DataFrame:
    from reportlake.sources.raw_store import select_reports

    picked = select_reports(_raw(spark, root), forms=["RA", "FIC"], keys=None)
    return raw.content_digest(picked).select(
        "landing_id", "object_key", "form", "status", "landed_at", "size_bytes", "sha256"
    )


# Fetch log ------------------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portal_responses")


def retry_wait_schedule(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.retry_wait_schedule(_responses(spark, root))


def rate_limit_summary(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.rate_limit_summary(_responses(spark, root))


def replay_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.replay_fetch_outcomes(read_table(spark, root, "export_requests"), _responses(spark, root))


def request_outcome_by_trigger(spark: SparkSession, root: str) -> DataFrame:
    reqs = read_table(spark, root, "export_requests")
    return fetchlog.request_outcome_by_trigger(reqs, fetchlog.replay_fetch_outcomes(reqs, _responses(spark, root)))


def extract_authenticity_token(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.extract_authenticity_token(_responses(spark, root))


def detect_no_results_page(spark: SparkSession, root: str) -> DataFrame:
    return fetchlog.detect_no_results_page(_responses(spark, root))


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    from reportlake.functions.urls import resolve_url, url_path

    responses = _responses(spark, root).select("response_id", url_path("url").alias("path"))
    return responses.withColumn("resolved", resolve_url(F.lit("https://mirror.portal.test"), F.col("path")))


# Orders ---------------------------------------------------------------------

def _batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_batches")


def explode_order_json(spark: SparkSession, root: str) -> DataFrame:
    return orders.explode_order_json(_batches(spark, root).select("batch_id", "payload"))


def format_order_total(spark: SparkSession, root: str) -> DataFrame:
    totals = orders.batch_totals(_batches(spark, root))
    return totals.select("batch_id", orders.format_total("total").alias("line"))


def total_order_value(spark: SparkSession, root: str) -> DataFrame:
    out = orders.total_order_value(_batches(spark, root), [F.year("extracted_at").alias("year")])
    return out.select(F.col("year").cast("int").alias("year"), "total_order_value", "n_orders")


def order_total_report(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_total_report(_batches(spark, root))


# Data quality and sketches ----------------------------------------------------

def cross_object_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_object_duplicates(_clean(spark, root))


def out_of_interval_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_interval_rows(_clean(spark, root))


def records_outside_basin(spark: SparkSession, root: str) -> DataFrame:
    return quality.records_outside_basin(_clean(spark, root), read_table(spark, root, "basin_catalog"))


def species_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    return quality.species_name_normalization(read_table(spark, root, "sheet_rows"), read_table(spark, root, "taxa"))


def notes_keyword_index(spark: SparkSession, root: str) -> DataFrame:
    return quality.notes_keyword_index(_clean(spark, root))


def record_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_revisions(_clean(spark, root))


def record_history_scd(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_history_scd(_clean(spark, root))


def union_forms(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "sheet_rows")
    stacked = quality.stack_form_extracts(rows, read_table(spark, root, "form_catalog"), silver.CELL_COLUMNS)
    return stacked.select("form", "object_key", "row_number", "landed_at", *silver.CELL_COLUMNS)


def approx_distinct_records_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_records_monthly(_clean(spark, root))


def distinct_records_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records of each quarter and year up to every month, from sketches
    stored by form and month."""
    stored = _written(sketches.monthly_record_sketches(_clean(spark, root)), "record-sketches", "form")
    return sketches.distinct_records_by_span(stored)


def heavy_hitter_species(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_species(_clean(spark, root))




# Lakehouse layers -------------------------------------------------------------

def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw to Bronze over every landed workbook, one error row per
    unreadable file."""
    from reportlake.operators.bronze import decode_workbooks as decode

    rows = decode(_raw(spark, root))
    return _written(rows, "bronze", *[c for c in rows.columns if c == "form"])


def batch_lakehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Bronze, Silver and Gold in a fresh lake folder below the
    shared folder and return the stored Gold."""
    from reportlake.plans.lakehouse import refresh_batch
    from reportlake.session import new_work_dir

    return refresh_batch(
        spark, read_table(spark, root, "sheet_rows"), _raw(spark, root),
        read_table(spark, root, "taxa"), new_work_dir(spark, "lake"),
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Header of every readable landed workbook against its form's
    expected columns."""
    from reportlake.operators.bronze import schema_drift_report as drift

    return drift(_raw(spark, root), read_table(spark, root, "form_catalog"))


def write_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the newest workbook of every object key as a file below a
    fresh folder in the shared folder; return the manifest."""
    from reportlake.session import new_work_dir
    from reportlake.sources.report_files import write_report_files as write_files

    return write_files(spark, _raw(spark, root), new_work_dir(spark, "files"))


def land_raw_reports(spark: SparkSession, root: str) -> DataFrame:
    """Land every fetch result in a fresh raw table below the shared folder
    and return this call's manifest."""
    from reportlake.session import new_work_dir
    from reportlake.sources.raw_store import land_raw_reports as land

    return land(spark, _raw(spark, root), new_work_dir(spark, "raw"))


def write_layer_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Store the decoded rows as a Bronze layer partitioned by form, rebuilding
    every catalog form (a form without rows has its partition cleared), and
    return the stored layer."""
    from reportlake.operators.silver import CELL_COLUMNS, LINEAGE
    from reportlake.session import new_work_dir
    from reportlake.sources.layers import read_layer, write_layer

    path = new_work_dir(spark, "bronze")
    rows = read_table(spark, root, "sheet_rows").select(*LINEAGE, *CELL_COLUMNS)
    forms = read_table(spark, root, "form_catalog").select("form")
    write_layer(rows, path, ["form"], forms)
    return read_layer(spark, path)


def query_lakehouse_sql(spark: SparkSession, root: str) -> DataFrame:
    """Rows per form in each stored layer, asked in SQL."""
    from reportlake.plans.lakehouse import refresh_batch
    from reportlake.plans.sql_views import LAYER_COUNTS_SQL, query_lakehouse

    lake, raw_objects = new_work_dir(spark, "lake"), _raw(spark, root)
    refresh_batch(spark, read_table(spark, root, "sheet_rows"), raw_objects, read_table(spark, root, "taxa"), lake)
    return query_lakehouse(spark, lake, raw_objects, LAYER_COUNTS_SQL)


def search_stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """A search answered from the Silver table that a refresh has stored."""
    from reportlake.plans.lakehouse import layer_paths, refresh_batch, search_stored

    lake = new_work_dir(spark, "lake")
    refresh_batch(spark, read_table(spark, root, "sheet_rows"), _raw(spark, root), read_table(spark, root, "taxa"), lake)
    return search_stored(spark, layer_paths(lake)["silver"], "2024-01-01", "2024-12-31", basins="5,6,7", form="RA")


def record_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    from reportlake.operators.clusters import record_identity_clusters as clusters

    return clusters(read_table(spark, root, "sheet_rows"), read_table(spark, root, "taxa"))


def stranding_event_clusters(spark: SparkSession, root: str) -> DataFrame:
    from reportlake.operators.clusters import stranding_event_clusters as events

    return events(read_table(spark, root, "sheet_rows"), read_table(spark, root, "taxa"))


def unidentified_species_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Species suggestions for the Silver records marked Unidentified, from a
    model trained on the identified ones."""
    from reportlake.operators.classifier import unidentified_species_suggestions

    return unidentified_species_suggestions(_silver(spark, root, ["notes"]))
