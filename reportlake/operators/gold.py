"""Silver to Gold: the monthly summary that the query layer reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


GOLD_KEY = ["form", "month", "species", "basin_id"]
GOLD_COLUMNS = GOLD_KEY + ["n_records", "n_projects", "first_seen", "last_seen"]


def gold_monthly_summary(records: DataFrame) -> DataFrame:
    """One row per (form, month, species, basin_id), where month is the first
    day of the observation month and NULL species or basins form their own
    groups: record count, distinct non-NULL projects, and the first and last
    observation day. The counts add up to the number of Silver records."""
    return (
        records.withColumn("month", F.trunc("observed_on", "month"))
        .groupBy(*GOLD_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("project").alias("n_projects"),
            F.min("observed_on").alias("first_seen"),
            F.max("observed_on").alias("last_seen"),
        )
    )


def totals_at_every_level(records: DataFrame) -> DataFrame:
    """Records and distinct projects for every combination of form, basin and
    species, and in total over any of these.

    ``all_forms``, ``all_basins`` and ``all_species`` tell a total from the group of
    records whose value is NULL.
    """
    levels = {"form": "all_forms", "basin_id": "all_basins", "species": "all_species"}
    # One row per project instead of each record is multiplied by the levels.
    counts = records.groupBy(*levels, "project").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.cube(*levels)
        .agg(
            *[(F.grouping(c) == 1).alias(name) for c, name in levels.items()],
            F.sum("n").alias("n_records"), F.countDistinct("project").alias("n_projects"),
        )
        .select(*levels, *levels.values(), F.coalesce("n_records", F.lit(0)).alias("n_records"), "n_projects")
    )


def monthly_counts_as_known(clean: DataFrame) -> DataFrame:
    """How many records each form and month had after each landing that changed
    the number, from cleaned Bronze rows.

    A record stands in the month of its latest row so far. A revised date takes it from
    one month to another, so counts may fall.
    """
    order = F.struct("object_key", -F.col("row_number"), F.trunc("observed_on", "month").alias("month"))
    states = clean.groupBy("form", "record_id", "landed_at").agg(F.max(order)["month"].alias("month"))
    earlier = F.lag("month").over(Window.partitionBy("form", "record_id").orderBy("landed_at"))
    moves = states.withColumn("earlier", earlier).where("earlier IS NULL OR earlier != month")
    steps = F.array(F.struct("month", F.lit(1).alias("step")), F.struct(F.col("earlier").alias("month"), F.lit(-1).alias("step")))
    changes = (
        moves.select("form", F.col("landed_at").alias("known_at"), F.inline(steps))
        .where("month IS NOT NULL")
        .groupBy("form", "month", "known_at")
        .agg(F.sum("step").alias("change"))
        .where("change != 0")
    )
    so_far = Window.partitionBy("form", "month").orderBy("known_at")
    return changes.select("form", "month", "known_at", F.sum("change").over(so_far).alias("n_records"), "change")


def build_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The groups of Gold that only one of two builds has (``added``, ``removed``), or
    whose figures differ (``changed``), with their records in both.

    Months are compared by a digest of their rows first, so only months that differ
    are matched group by group.
    """
    figures = F.struct(*GOLD_COLUMNS[len(GOLD_KEY):])
    sides = before.select(*GOLD_KEY, figures.alias("old")).unionByName(after.select(*GOLD_KEY, figures.alias("new")), True)
    # Decimals, as a sum of hashes may pass a long. The order of rows doesn't matter.
    digest = F.xxhash64("species", "basin_id", F.col("species").isNull(), F.coalesce("old", "new")).cast("decimal(38,0)")
    differs = F.coalesce(F.sum(F.when(F.col("old").isNotNull(), digest)), F.lit(0)) != F.coalesce(
        F.sum(F.when(F.col("new").isNotNull(), digest)), F.lit(0)
    )
    months = sides.groupBy("form", "month").agg(differs.alias("differs")).where("differs").select("form", "month")
    groups = sides.join(months, ["form", "month"], "left_semi").groupBy(*GOLD_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return groups.where("NOT (old <=> new)").select(
        *GOLD_KEY, change.alias("change"), *(F.coalesce(f"{side}.n_records", F.lit(0)).alias(n) for side, n in (("old", "n_before"), ("new", "n_after")))
    )


def gold_with_names(gold: DataFrame, basins: DataFrame, taxa: DataFrame) -> DataFrame:
    """Gold rows with the basin name and the species' common name and taxon
    group; unmatched keys keep NULL and no row is added or dropped."""
    b = basins.select("basin_id", "basin_name").dropDuplicates(["basin_id"])
    t = taxa.select(F.col("species").alias("_sp"), "common_name", "taxon_group").dropDuplicates(["_sp"])
    return (
        gold.join(b, "basin_id", "left")
        .join(t, F.col("species") == F.col("_sp"), "left")
        .select(*GOLD_KEY, "n_records", "basin_name", "common_name", "taxon_group")
    )


def _silver_sql() -> str:
    from reportlake.operators.silver import BUILD_SILVER_RECORDS_SQL

    return BUILD_SILVER_RECORDS_SQL


# DuckDB statement of the monthly summary over the Silver records, over views
# named like the tables.
BUILD_GOLD_MONTHLY_SQL = f"""
SELECT form, CAST(date_trunc('month', observed_on) AS DATE) AS month, species, basin_id,
       count(*) AS n_records, count(DISTINCT project) AS n_projects,
       min(observed_on) AS first_seen, max(observed_on) AS last_seen
FROM ({_silver_sql()}) GROUP BY ALL
"""
