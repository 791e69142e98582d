"""The raw store: landings of fetched reports, their history and coverage.

``raw`` holds one row per landing: the object key it was stored under, its
form, status (``ok``, ``empty`` or ``failed``), landing time and the report
bytes. A key landed again later replaces the earlier report, except that an
empty or failed fetch writes nothing. Every operator here works on the
metadata columns; the blobs are read only where their bytes are the answer,
so windows and joins never move report bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.cells import node_of
from reportlake.functions.dates import is_scheduled_key, month_sequence, scheduled_key_end

HOUR_MICROS = 3_600_000_000.0


def drop_empty_reports(raw: DataFrame) -> DataFrame:
    """Only the landings that carry report bytes, whatever their status."""
    return raw.where(F.col("content").isNotNull())


def latest_reports(raw: DataFrame) -> DataFrame:
    """Last write wins: per object key, the newest ``ok`` landing (greatest
    landing time, then landing id). Later empty or failed fetches leave it in
    place; keys without an ok landing are absent."""
    meta = raw.where(F.col("status") == "ok").select(
        "object_key",
        F.struct(
            "landed_at", "landing_id", "form", F.col("content").isNotNull().alias("has_content")
        ).alias("m"),
    )
    best = meta.groupBy("object_key").agg(F.max("m").alias("m"))
    return best.select(
        "object_key", "m.landing_id", "m.form", "m.landed_at", "m.has_content"
    )


def latest_content_landings(raw: DataFrame) -> DataFrame:
    """Per object key, the landing id of the newest landing that holds
    bytes (greatest landing time, then landing id)."""
    meta = raw.where(F.col("content").isNotNull()).select(
        "object_key", F.struct("landed_at", "landing_id").alias("m")
    )
    return meta.groupBy("object_key").agg(F.max("m").alias("m")).select(
        "object_key", F.col("m.landing_id").alias("landing_id")
    )


def landing_history(raw: DataFrame) -> DataFrame:
    """Version history of each object key.

    ``version`` numbers the key's landings by landing time then id;
    ``n_versions`` counts them; ``replaced_landing_id`` is, for an ok
    landing, the latest earlier ok landing of the key, i.e. the report it
    overwrote. Empty and failed landings replace nothing.
    """
    meta = raw.select("landing_id", "object_key", "status", "landed_at")
    by_key = Window.partitionBy("object_key")
    ordered = by_key.orderBy("landed_at", "landing_id")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prior_ok = F.last(F.when(F.col("status") == "ok", F.col("landing_id")), ignorenulls=True).over(earlier)
    return meta.select(
        "landing_id", "object_key", "status", "landed_at",
        F.row_number().over(ordered).cast("int").alias("version"),
        F.count(F.lit(1)).over(by_key).cast("int").alias("n_versions"),
        F.when(F.col("status") == "ok", prior_ok).alias("replaced_landing_id"),
    )


def raw_inventory_by_node(raw: DataFrame) -> DataFrame:
    """Keys, landings, stored bytes and latest landing per node and form."""
    return raw.groupBy(node_of("object_key").alias("node"), "form").agg(
        F.countDistinct("object_key").alias("n_keys"),
        F.count(F.lit(1)).alias("n_landings"),
        F.count("content").alias("n_with_content"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("stored_bytes"),
        F.max("landed_at").alias("latest_landed_at"),
    )


def late_landings(raw: DataFrame, days: int = 7) -> DataFrame:
    """Scheduled monthly landings that arrived more than ``days`` calendar
    days after their interval closed."""
    end = scheduled_key_end("object_key")
    return (
        raw.select("landing_id", "object_key", "status", "landed_at", end.alias("interval_end"))
        .where(F.col("interval_end").isNotNull())
        .withColumn("lag_days", F.datediff(F.to_date("landed_at"), "interval_end").cast("int"))
        .where(F.col("lag_days") > days)
        .select("landing_id", "object_key", "status", "interval_end", "landed_at", "lag_days")
    )


def landing_lag_hours(raw: DataFrame) -> DataFrame:
    """Scheduled landings with their delay in hours after the interval end."""
    end = scheduled_key_end("object_key")
    lag = (F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(end.cast("timestamp"))) / HOUR_MICROS
    return raw.where(is_scheduled_key("object_key")).select("form", lag.alias("lag_hours"))


def approx_lag_quantiles(raw: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing delay per form
    (Greenwald-Khanna summaries merged across partitions), with the exact
    landing count."""
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        landing_lag_hours(raw)
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "form", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def fetch_failure_summary(raw: DataFrame) -> DataFrame:
    """Landing outcomes per form and landing year, with the failure share."""
    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")

    return (
        raw.groupBy("form", F.year("landed_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_landings"), n("ok"), n("empty"), n("failed"))
        .withColumn("failure_rate", (F.col("n_failed") / F.col("n_landings")).cast("double"))
    )


def export_size_stats(raw: DataFrame) -> DataFrame:
    """Size statistics of exported report bodies per form."""
    return (
        raw.where((F.col("status") == "ok") & F.col("size_bytes").isNotNull())
        .groupBy("form")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("size_bytes").alias("min_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .withColumn("avg_bytes", (F.col("total_bytes") / F.col("n")).cast("double"))
    )


def monthly_keys(planned: DataFrame) -> DataFrame:
    """The two object keys a monthly export of (node, form, interval) may be
    stored under: the scheduled runs' key with midnight UTC times, and the
    plain-date key."""
    s = F.date_format("interval_start", "yyyy-MM-dd")
    e = F.date_format("interval_end", "yyyy-MM-dd")
    prefix = F.concat(F.col("node"), F.lit("/"), F.lower("form"), F.lit("/report_"))
    scheduled = F.concat(prefix, s, F.lit(" 00:00:00+00:00_to_"), e, F.lit(" 00:00:00+00:00.xlsx"))
    plain = F.concat(prefix, s, F.lit("_to_"), e, F.lit(".xlsx"))
    return planned.withColumn("object_key", F.explode(F.array(scheduled, plain)))


def planned_exports(raw: DataFrame, forms: DataFrame, start: str, as_of: str) -> DataFrame:
    """Every (node, active form, closed month) a complete raw store holds.
    Nodes are the first path segments of the landed keys."""
    return planned_months(raw.select(node_of("object_key").alias("node")), forms, start, as_of)


def planned_months(nodes: DataFrame, forms: DataFrame, start: str, as_of: str) -> DataFrame:
    """Every (node, active form, closed month) of the given nodes.

    The active forms come from the catalog as one scalar array, so no join is
    needed to pair them with the nodes.
    """
    active = forms.where(F.col("active")).select(F.collect_set(F.upper(F.trim("form")))).scalar()
    return (
        nodes.select("node").distinct()
        .select("node", F.explode(active).alias("form"))
        .select("node", "form", F.explode(month_sequence(start, as_of)).alias("interval_start"))
        .withColumn("interval_end", F.add_months("interval_start", 1))
    )


def backfill_missing_months(raw: DataFrame, forms: DataFrame, start: str, as_of: str) -> DataFrame:
    """Planned monthly exports with no finished (ok or empty) landing at their
    monthly key. Failed landings and filtered keys do not count, so those
    months come back for another try."""
    planned = planned_exports(raw, forms, start, as_of)
    done = raw.where(F.col("status").isin("ok", "empty")).select("object_key").distinct()
    finished = monthly_keys(planned).join(done, "object_key", "left_semi").select(
        "node", "form", "interval_start"
    )
    return planned.join(finished, ["node", "form", "interval_start"], "left_anti").select(
        "node", "form", "interval_start", "interval_end"
    )


def coverage_matrix(raw: DataFrame, forms: DataFrame, start: str, as_of: str) -> DataFrame:
    """Per node, active form and month: whether the monthly export landed
    (``ok``), came back empty, failed, or is missing, and how many landings
    its monthly key has."""
    planned = planned_exports(raw, forms, start, as_of)
    landings = raw.select("object_key", "status")
    keyed = monthly_keys(planned).join(landings, "object_key", "left")

    def has(status: str) -> Column:
        return F.max(F.when(F.col("status") == status, 1).otherwise(0)) == 1

    agg = keyed.groupBy("node", "form", "interval_start").agg(
        F.count("status").cast("int").alias("n_landings"),
        has("ok").alias("_ok"), has("empty").alias("_empty"), has("failed").alias("_failed"),
    )
    status = (
        F.when(F.col("_ok"), "ok").when(F.col("_empty"), "empty").when(F.col("_failed"), "failed")
        .otherwise("missing")
    )
    return agg.select(
        "node", "form", F.col("interval_start").alias("month"), status.alias("status"), "n_landings"
    )


def content_digest(raw: DataFrame) -> DataFrame:
    """Landings with their content reduced to byte length and SHA-256."""
    return raw.withColumn("size_bytes", F.octet_length("content").cast("bigint")).withColumn(
        "sha256", F.sha2(F.col("content"), 256)
    )



# DuckDB statements of the raw-store summaries, over a view named like the
# table.
FETCH_FAILURE_SUMMARY_SQL = """
SELECT form, CAST(year(landed_at) AS INTEGER) AS year, count(*) AS n_landings,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       (count(*) FILTER (WHERE status = 'failed'))::DOUBLE / count(*) AS failure_rate
FROM raw_objects GROUP BY ALL
"""

RAW_INVENTORY_BY_NODE_SQL = """
SELECT split_part(object_key, '/', 1) AS node, form, count(DISTINCT object_key) AS n_keys,
       count(*) AS n_landings, count(content) AS n_with_content,
       coalesce(sum(octet_length(content)), 0) AS stored_bytes, max(landed_at) AS latest_landed_at
FROM raw_objects GROUP BY ALL
"""

LATE_LANDINGS_SQL = """
WITH k AS (
  SELECT landing_id, object_key, status, landed_at,
         TRY_CAST(regexp_extract(object_key,
           'report_[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\\+00:00_to_([0-9]{4}-[0-9]{2}-[0-9]{2}) 00:00:00\\+00:00\\.xlsx$', 1)
           AS DATE) AS interval_end
  FROM raw_objects
)
SELECT landing_id, object_key, status, interval_end, landed_at,
       CAST(CAST(landed_at AS DATE) - interval_end AS INTEGER) AS lag_days
FROM k WHERE interval_end IS NOT NULL AND CAST(landed_at AS DATE) - interval_end > 7
"""

LATEST_REPORTS_SQL = """
SELECT object_key, landing_id, form, landed_at, content IS NOT NULL AS has_content
FROM raw_objects WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) = 1
"""

LANDING_HISTORY_SQL = """
SELECT landing_id, object_key, status, landed_at, row_number() OVER landings AS version,
       count(*) OVER (PARTITION BY object_key) AS n_versions,
       CASE WHEN status = 'ok' THEN last_value(CASE WHEN status = 'ok' THEN landing_id END IGNORE NULLS) OVER (
         PARTITION BY object_key ORDER BY landed_at, landing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) END AS replaced_landing_id
FROM raw_objects WINDOW landings AS (PARTITION BY object_key ORDER BY landed_at, landing_id)
"""
