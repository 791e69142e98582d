"""Reports over Silver records: species, basins, projects and time series.

Each report aggregates first (map-side partial aggregation), and only then
applies windows, so that a window never sees more than one row per group and
period, however many records a species or basin holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


UNIDENTIFIED = "Unidentified"
STRANDED = ["stranded dead", "stranded alive"]
ALIVE = ["stranded alive", "rehabilitation"]


def identified(records: DataFrame) -> DataFrame:
    return records.where(F.col("species").isNotNull() & (F.col("species") != UNIDENTIFIED))


def top_species_per_basin(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recorded identified species per basin and year, ties
    broken by species name in binary order."""
    counts = (
        identified(records).where(F.col("basin_id").isNotNull())
        .groupBy("basin_id", F.year("observed_on").alias("year"), "species")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    w = Window.partitionBy("basin_id", "year").orderBy(F.col("n_records").desc(), F.col("species"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("basin_id", "year", "rank", "species", "n_records")
    )


def species_first_last_seen(records: DataFrame) -> DataFrame:
    """First and last observation of each species, with its record count and
    how many basins and portal nodes report it."""
    return (
        records.where(F.col("species").isNotNull())
        .groupBy("species")
        .agg(
            F.min("observed_on").alias("first_seen"),
            F.max("observed_on").alias("last_seen"),
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("basin_id").alias("n_basins"),
            F.countDistinct("node").alias("n_nodes"),
        )
    )


def basin_species_richness(records: DataFrame) -> DataFrame:
    """Records and distinct identified species per basin and year."""
    species = F.when(F.col("species") != UNIDENTIFIED, F.col("species"))
    return (
        records.where(F.col("basin_id").isNotNull())
        .groupBy("basin_id", F.year("observed_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct(species).alias("n_species"))
    )


def _filled_days(counts: DataFrame, key: str, day: str) -> DataFrame:
    """Every day from each key's first to last day, with the known counts."""
    span = counts.groupBy(key).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = span.select(key, F.explode(F.sequence("_lo", "_hi")).alias(day))
    return days.join(counts, [key, day], "left")


def rolling_strandings_7d(records: DataFrame) -> DataFrame:
    """Daily strandings per basin with a trailing seven-day total; every day
    between a basin's first and last stranding is present."""
    daily = (
        records.where(F.col("occurrence").isin(*STRANDED) & F.col("basin_id").isNotNull())
        .groupBy("basin_id", F.col("observed_on").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_day"))
    )
    filled = _filled_days(daily, "basin_id", "day").withColumn("n_day", F.coalesce("n_day", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("basin_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.withColumn("n_7d", F.sum("n_day").over(w).cast("bigint")).select(
        "basin_id", "day", "n_day", "n_7d"
    )


def year_over_year_basin_change(records: DataFrame) -> DataFrame:
    """Yearly record counts per basin, every year from the first to the last
    present, with the change from the year before."""
    yearly = (
        records.where(F.col("basin_id").isNotNull())
        .groupBy("basin_id", F.year("observed_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    span = yearly.groupBy("basin_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    years = span.select("basin_id", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    filled = years.join(yearly, ["basin_id", "year"], "left").withColumn(
        "n_records", F.coalesce("n_records", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("basin_id").orderBy("year")
    prev = F.lag("n_records").over(w)
    return (
        filled.withColumn("prev_n", prev)
        .withColumn(
            "pct_change",
            F.when(F.col("prev_n") != 0, (F.col("n_records") - F.col("prev_n")) / F.col("prev_n")).cast("double"),
        )
        .select("basin_id", F.col("year").cast("int").alias("year"), "n_records", "prev_n", "pct_change")
    )


def occurrence_mix_by_form(records: DataFrame) -> DataFrame:
    """Share of each occurrence kind (NULL its own kind) within each form."""
    counts = records.groupBy("form", "occurrence").agg(F.count(F.lit(1)).alias("n_records"))
    totals = counts.groupBy("form").agg(F.sum("n_records").alias("_total"))
    return counts.join(totals, "form").select(
        "form", "occurrence", "n_records", (F.col("n_records") / F.col("_total")).cast("double").alias("share")
    )


def project_activity_monthly(records: DataFrame) -> DataFrame:
    """Records, distinct species and distinct basins per project and month."""
    return (
        records.where(F.col("project").isNotNull())
        .groupBy("project", F.trunc("observed_on", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("species").alias("n_species"),
            F.countDistinct("basin_id").alias("n_basins"),
        )
    )


def protected_species_monthly(records: DataFrame, taxa: DataFrame) -> DataFrame:
    """Monthly records of protected species per basin, and how many of them
    were found alive (stranded alive or in rehabilitation)."""
    protected = taxa.where(F.col("protected")).select(F.col("species").alias("_sp")).dropDuplicates()
    kept = records.join(protected, F.col("species") == F.col("_sp"), "left_semi")
    return kept.groupBy("basin_id", F.trunc("observed_on", "month").alias("month"), "species").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("occurrence").isin(*ALIVE), 1)).alias("n_alive"),
    )


def monthly_basin_counts(records: DataFrame) -> DataFrame:
    """Records per basin and month, every month from each basin's first to
    its last month present, empty months counting 0."""
    monthly = (
        records.where(F.col("basin_id").isNotNull())
        .groupBy("basin_id", F.trunc("observed_on", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    span = monthly.groupBy("basin_id").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = span.select(
        "basin_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(monthly, ["basin_id", "month"], "left").withColumn(
        "n_records", F.coalesce("n_records", F.lit(0)).cast("bigint")
    )


def basin_month_anomalies(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Months whose record count in a basin is above that basin's mean
    monthly count by more than ``sigmas`` population standard deviations."""
    filled = monthly_basin_counts(records)
    stats = filled.groupBy("basin_id").agg(
        F.avg("n_records").alias("mean_n"), F.stddev_pop("n_records").alias("sd_n")
    )
    return (
        filled.join(stats, "basin_id")
        .where(F.col("n_records") > F.col("mean_n") + sigmas * F.col("sd_n"))
        .select("basin_id", "month", "n_records", "mean_n", "sd_n")
    )


def monthly_count_forecast(gold: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of record counts per basin and
    form from the Gold monthly history.

    All series end in the last month that any of them has, so every forecast
    is for the same months. A (basin, form) series is filled with zero months
    from its first month on. A least-squares line over its whole history
    (``regr_slope``/``regr_intercept``, computed as aggregates) gives the
    trend, and each calendar month's mean ratio to the series mean gives a
    seasonal factor. Forecasts are never negative.
    """
    monthly = (
        gold.where(F.col("basin_id").isNotNull())
        .groupBy("basin_id", "form", "month")
        .agg(F.sum("n_records").alias("n"))
    )
    last = monthly.agg(F.max("month").alias("_hi"))
    span = monthly.groupBy("basin_id", "form").agg(F.min("month").alias("_lo")).join(last, how="cross")
    months = span.select(
        "basin_id", "form", "_hi",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    series = months.join(monthly, ["basin_id", "form", "month"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("double")
    ).withColumn("t", F.months_between("month", "_hi").cast("double"))
    trend = series.groupBy("basin_id", "form", "_hi").agg(
        F.coalesce(F.regr_slope("n", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("n", "t"), F.avg("n")).alias("intercept"),
        F.avg("n").alias("level"),
        F.count(F.lit(1)).alias("n_history"),
    )
    seasonal = (
        series.groupBy("basin_id", "form", F.month("month").alias("moy"))
        .agg(F.avg("n").alias("moy_mean"))
        .join(series.groupBy("basin_id", "form").agg(F.avg("n").alias("all_mean")), ["basin_id", "form"])
        .select(
            "basin_id", "form", "moy",
            F.when(F.col("all_mean") > 0, F.col("moy_mean") / F.col("all_mean")).otherwise(1.0).alias("season"),
        )
    )
    ahead = trend.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("month", F.add_months("_hi", F.col("h")))
    return (
        ahead.join(seasonal, (ahead.basin_id == seasonal.basin_id) & (ahead.form == seasonal.form)
                   & (F.month(ahead.month) == seasonal.moy), "left")
        .select(
            ahead.basin_id, ahead.form, ahead.month, F.col("h").cast("int").alias("horizon"),
            F.greatest(
                F.lit(0.0),
                (F.col("intercept") + F.col("slope") * F.col("h")) * F.coalesce("season", F.lit(1.0)),
            ).alias("forecast_n"),
            F.col("n_history").cast("int").alias("n_history"),
        )
    )


def _silver_sql() -> str:
    from reportlake.operators.silver import BUILD_SILVER_RECORDS_SQL

    return BUILD_SILVER_RECORDS_SQL


# DuckDB statements of the analytics over the Silver records, over views
# named like the tables.
BASIN_SPECIES_RICHNESS_SQL = f"""
SELECT basin_id, CAST(year(observed_on) AS INTEGER) AS year, count(*) AS n_records,
       count(DISTINCT species) FILTER (WHERE species <> 'Unidentified') AS n_species
FROM ({_silver_sql()}) WHERE basin_id IS NOT NULL GROUP BY ALL
"""

SPECIES_FIRST_LAST_SEEN_SQL = f"""
SELECT species, min(observed_on) AS first_seen, max(observed_on) AS last_seen, count(*) AS n_records,
       count(DISTINCT basin_id) AS n_basins, count(DISTINCT node) AS n_nodes
FROM ({_silver_sql()}) WHERE species IS NOT NULL GROUP BY species
"""

YEAR_OVER_YEAR_BASIN_CHANGE_SQL = f"""
WITH counts AS (
  SELECT basin_id, CAST(year(observed_on) AS INTEGER) AS year, count(*) AS n
  FROM ({_silver_sql()}) WHERE basin_id IS NOT NULL GROUP BY ALL
), span AS (
  SELECT basin_id, min(year) AS y0, max(year) AS y1 FROM counts GROUP BY basin_id
), years AS (
  SELECT basin_id, CAST(unnest(range(y0, y1 + 1)) AS INTEGER) AS year FROM span
), filled AS (
  SELECT y.basin_id, y.year, coalesce(c.n, 0) AS n_records
  FROM years y LEFT JOIN counts c USING (basin_id, year)
)
SELECT basin_id, year, n_records,
       lag(n_records) OVER (PARTITION BY basin_id ORDER BY year) AS prev_n,
       CASE WHEN lag(n_records) OVER (PARTITION BY basin_id ORDER BY year) > 0
            THEN (n_records - lag(n_records) OVER (PARTITION BY basin_id ORDER BY year))::DOUBLE
                 / lag(n_records) OVER (PARTITION BY basin_id ORDER BY year) END AS pct_change
FROM filled
"""

OCCURRENCE_MIX_BY_FORM_SQL = f"""
SELECT form, occurrence, count(*) AS n_records,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY form) AS share
FROM ({_silver_sql()}) GROUP BY form, occurrence
"""

PROJECT_ACTIVITY_MONTHLY_SQL = f"""
SELECT project, CAST(date_trunc('month', observed_on) AS DATE) AS month, count(*) AS n_records,
       count(DISTINCT species) AS n_species, count(DISTINCT basin_id) AS n_basins
FROM ({_silver_sql()}) WHERE project IS NOT NULL GROUP BY ALL
"""

PROTECTED_SPECIES_MONTHLY_SQL = f"""
SELECT s.basin_id, CAST(date_trunc('month', s.observed_on) AS DATE) AS month, s.species,
       count(*) AS n_records,
       count(*) FILTER (WHERE s.occurrence IN ('stranded alive', 'rehabilitation')) AS n_alive
FROM ({_silver_sql()}) s
WHERE s.species IN (SELECT species FROM taxa WHERE protected)
GROUP BY ALL
"""

TOP_SPECIES_PER_BASIN_SQL = f"""
SELECT basin_id, year(observed_on) AS year, species, count(*) AS n_records,
       row_number() OVER (PARTITION BY basin_id, year(observed_on) ORDER BY count(*) DESC, species) AS rank
FROM ({_silver_sql()}) WHERE basin_id IS NOT NULL AND species <> 'Unidentified'
GROUP BY basin_id, year(observed_on), species QUALIFY rank <= 3
"""

ROLLING_STRANDINGS_7D_SQL = f"""
WITH counted AS (
  SELECT basin_id, observed_on AS day, count(*) AS n FROM ({_silver_sql()})
  WHERE occurrence IN ('stranded dead', 'stranded alive') AND basin_id IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT basin_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted GROUP BY basin_id
)
SELECT basin_id, day, coalesce(n, 0) AS n_day,
       sum(coalesce(n, 0)) OVER (PARTITION BY basin_id ORDER BY day ROWS 6 PRECEDING)::BIGINT AS n_7d
FROM days LEFT JOIN counted USING (basin_id, day)
"""
