"""Bronze to Silver: typed, validated and deduplicated records.

Bronze rows are the decoded workbook rows, every cell as text, with the
lineage of the landing they came from (object key, sheet, row number,
landing time and form). Silver keeps one current record per form and record
id. Rows that cannot be typed are quarantined with their reasons instead.

The dedup is an aggregation (``max`` of a struct that orders the candidates)
rather than a window, so that a record repeated in many landings is first
reduced on the map side and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.functions.cells import (
    clean_basin_id,
    clean_observed_on,
    clean_occurrence,
    clean_project,
    clean_record_id,
    decimal_text,
    node_of,
    species_text,
)

LINEAGE = ["object_key", "sheet", "row_number", "landed_at", "form"]
CELL_COLUMNS = [
    "record_id", "observed", "species", "basin", "occurrence",
    "project", "latitude", "longitude", "individuals", "notes",
]
SILVER_COLUMNS = [
    "node", "form", "record_id", "observed_on", "species",
    "basin_id", "occurrence", "project", "landed_at",
]
VALUE_COLUMNS = ["observed_on", "species", "basin_id", "occurrence", "project"]


def canonical_species(rows: DataFrame, taxa: DataFrame, column: str = "species") -> DataFrame:
    """Replace cleaned species text by the catalog spelling it equals when
    case is ignored; other text stays as cleaned."""
    # Spellings that differ only in case resolve to the smallest one, so the
    # result does not depend on row order.
    names = taxa.groupBy(F.lower("species").alias("_species_key")).agg(
        F.min("species").alias("_canonical")
    )
    joined = rows.join(
        names, F.lower(F.col(column)) == F.col("_species_key"), "left"
    )
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop(
        "_species_key", "_canonical"
    )


def clean_rows(rows: DataFrame, taxa: DataFrame) -> DataFrame:
    """Type the cells of Bronze rows.

    Adds the cleaned ``record_id`` (bigint), ``observed_on`` (date),
    ``species``, ``basin_id`` (int), ``occurrence`` and ``project``; the raw
    texts stay available as ``raw_<name>``. Latitude, longitude, individuals
    and notes stay as text.
    """
    raw = {c: F.col(c) for c in ("record_id", "observed", "species", "basin", "occurrence", "project")}
    typed = rows.select(
        *[c for c in rows.columns if c not in raw],
        *[raw[c].alias(f"raw_{c}") for c in raw],
        clean_record_id(raw["record_id"]).alias("record_id"),
        clean_observed_on(raw["observed"]).alias("observed_on"),
        species_text(raw["species"]).alias("species"),
        clean_basin_id(raw["basin"]).alias("basin_id"),
        clean_occurrence(raw["occurrence"]).alias("occurrence"),
        clean_project(raw["project"]).alias("project"),
    )
    return canonical_species(typed, taxa)


def latest_per_record(clean: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (form, record_id): the one with the latest landing time,
    then the greatest object key, then the lowest row number.

    ``payload`` lists the columns carried along from the winning row.
    """
    payload = payload or VALUE_COLUMNS
    order = F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("object_key").alias("object_key"),
        (-F.col("row_number")).alias("neg_row"),
        *[F.col(c).alias(c) for c in payload if c not in ("landed_at", "object_key")],
    )
    best = clean.groupBy("form", "record_id").agg(F.max(order).alias("w"))
    return best.select(
        "form",
        "record_id",
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.object_key").alias("object_key"),
        (-F.col("w.neg_row")).alias("row_number"),
        *[F.col(f"w.{c}").alias(c) for c in payload if c not in ("landed_at", "object_key")],
    )


def valid_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows that may enter Silver: those with a record id and an
    observation date."""
    return clean.where(F.col("record_id").isNotNull() & F.col("observed_on").isNotNull())


def build_silver(clean: DataFrame, extra: list[str] | None = None, lineage: bool = False) -> DataFrame:
    """Silver records from cleaned Bronze rows.

    Rows without a record id or an observation date are rejects and never
    reach Silver. Among the rest, one row per (form, record_id) wins as
    :func:`latest_per_record` orders them; a later landing therefore updates
    a record but never deletes it. ``node`` is the first path segment of the
    winning row's object key. ``extra`` columns of the winning row are kept,
    and with ``lineage`` its ``object_key`` and ``row_number`` too, which
    lets a later batch be merged by the same order.
    """
    extra = extra or []
    latest = latest_per_record(valid_rows(clean), VALUE_COLUMNS + extra)
    return latest.select(
        node_of("object_key").alias("node"),
        "form", "record_id", "observed_on", "species", "basin_id",
        "occurrence", "project", "landed_at", *extra,
        *(["object_key", "row_number"] if lineage else []),
    )


def silver_records(rows: DataFrame, taxa: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Shortcut: :func:`clean_rows` then :func:`build_silver`."""
    return build_silver(clean_rows(rows, taxa), extra)


def silver_rejects(clean: DataFrame) -> DataFrame:
    """The cleaned rows that cannot enter Silver, with the reason."""
    reason = F.when(F.col("record_id").isNull(), F.lit("bad_record_id")).otherwise(F.lit("bad_date"))
    return clean.where(F.col("record_id").isNull() | F.col("observed_on").isNull()).select(
        *LINEAGE, "raw_record_id", "raw_observed", reason.alias("reason")
    )


def quarantine_bad_rows(clean: DataFrame, taxa: DataFrame, basins: DataFrame) -> DataFrame:
    """Every cleaned Bronze row with at least one problem, and all its reasons.

    Reasons, in this order: ``bad_record_id``, ``bad_date``,
    ``unknown_species`` (not a catalog species, case ignored),
    ``bad_basin`` (a non-blank basin that is not an integer in the basin
    catalog) and ``bad_coordinates`` (a present latitude or longitude that is
    not a decimal number, or lies outside -90..90 / -180..180). Repeated
    input rows are listed as often as they occur.
    """
    known_species = taxa.select(F.col("species").alias("_known")).dropDuplicates()
    known_basins = basins.select(F.col("basin_id").alias("_basin")).dropDuplicates()
    flagged = (
        clean.join(known_species, F.col("species") == F.col("_known"), "left")
        .join(known_basins, F.col("basin_id") == F.col("_basin"), "left")
    )

    def bad_coordinate(c: str, limit: float) -> F.Column:
        text = F.trim(F.col(c))
        value = decimal_text(c).try_cast("double")
        present = text.isNotNull() & (text != "")
        return present & (value.isNull() | (F.abs(value) > limit))

    basin_text = F.trim("raw_basin")
    checks = [
        (F.col("record_id").isNull(), "bad_record_id"),
        (F.col("observed_on").isNull(), "bad_date"),
        (F.col("species").isNotNull() & F.col("_known").isNull(), "unknown_species"),
        (
            basin_text.isNotNull() & (basin_text != "")
            & (F.col("basin_id").isNull() | F.col("_basin").isNull()),
            "bad_basin",
        ),
        (bad_coordinate("latitude", 90.0) | bad_coordinate("longitude", 180.0), "bad_coordinates"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda r: r.isNotNull()
    )
    return (
        flagged.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("object_key", "row_number", "landed_at", "form", "reasons")
    )


# DuckDB statement of the same cleaning rules, over views named like the
# tables; it states what the Silver records are and serves as their oracle.
CLEAN_ROWS_SQL = r"""
SELECT r.object_key, r.sheet, r.row_number, r.landed_at, r.form,
       r.latitude, r.longitude, r.individuals, r.notes, r.basin AS raw_basin,
       CASE WHEN regexp_matches(trim(r.record_id), '^[0-9]+(\.0)?$')
            THEN TRY_CAST(regexp_extract(trim(r.record_id), '^([0-9]+)', 1) AS BIGINT) END AS record_id,
       CASE
         WHEN regexp_matches(trim(r.observed), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              AND regexp_extract(trim(r.observed), '([0-9]{4})$', 1) <> '0000'
           THEN TRY_CAST(regexp_extract(trim(r.observed), '([0-9]{4})$', 1) || '-' ||
                         lpad(regexp_extract(trim(r.observed), '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') || '-' ||
                         lpad(regexp_extract(trim(r.observed), '^([0-9]{1,2})/', 1), 2, '0') AS DATE)
         WHEN regexp_matches(trim(r.observed), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND substr(trim(r.observed), 1, 4) <> '0000'
           THEN TRY_CAST(trim(r.observed) AS DATE)
         WHEN regexp_matches(trim(r.observed), '^-?[0-9]+$')
           THEN CAST(DATE '1899-12-30' + CAST(trim(r.observed) AS INTEGER) AS DATE)
       END AS observed_on,
       coalesce(t.species, s.species_text) AS species,
       CASE WHEN regexp_matches(trim(r.basin), '^-?[0-9]+(\.0)?$')
            THEN TRY_CAST(regexp_extract(trim(r.basin), '^(-?[0-9]+)', 1) AS INTEGER) END AS basin_id,
       nullif(lower(trim(r.occurrence)), '') AS occurrence,
       nullif(trim(r.project), '') AS project
FROM sheet_rows r
CROSS JOIN LATERAL (
  SELECT nullif(trim(regexp_replace(regexp_replace(r.species, chr(160), ' ', 'g'), ' {2,}', ' ', 'g')), '') AS species_text
) s
LEFT JOIN (SELECT DISTINCT species, lower(species) AS k FROM taxa) t ON t.k = lower(s.species_text)
"""

SILVER_RECORDS_SQL = f"""
SELECT split_part(object_key, '/', 1) AS node, form, record_id, observed_on, species, basin_id,
       occurrence, project, landed_at, latitude, longitude, notes
FROM (
  SELECT *, row_number() OVER (PARTITION BY form, record_id
                               ORDER BY landed_at DESC, object_key DESC, row_number ASC) AS rn
  FROM ({CLEAN_ROWS_SQL}) c
  WHERE record_id IS NOT NULL AND observed_on IS NOT NULL
) WHERE rn = 1
"""

BUILD_SILVER_RECORDS_SQL = f"""
SELECT node, form, record_id, observed_on, species, basin_id, occurrence, project, landed_at
FROM ({SILVER_RECORDS_SQL})
"""
