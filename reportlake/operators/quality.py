"""Data-quality reports over decoded rows: duplicates across exports,
dates outside their export, points outside their basin, species spellings,
the notes word index and each record's revision history.

Decoded rows repeat exactly when a workbook was decoded twice; rows equal in
(object_key, sheet, row_number, landed_at) are such copies, so that key is
used wherever a report lists each distinct row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.cells import parse_coordinate, species_lookup_key
from reportlake.functions.dates import key_interval_end, key_interval_start
from reportlake.operators.silver import VALUE_COLUMNS

ROW_IDENTITY = ["object_key", "sheet", "row_number", "landed_at"]
WORD = r"\p{L}+"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each decoded row once, exact copies dropped."""
    return rows.dropDuplicates(ROW_IDENTITY)


def cross_object_duplicates(clean: DataFrame) -> DataFrame:
    """Records exported under two or more object keys, such as those on the
    day that adjacent monthly exports share; relandings of one key count
    once."""
    return (
        clean.where(F.col("record_id").isNotNull())
        .groupBy("form", "record_id")
        .agg(
            F.countDistinct("object_key").cast("int").alias("n_objects"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
        .where(F.col("n_objects") >= 2)
    )


def out_of_interval_rows(clean: DataFrame) -> DataFrame:
    """Distinct decoded rows whose observation day lies outside the interval
    named by their object key (both ends inside), with the signed distance
    in days from the nearer end."""
    s, e = key_interval_start("object_key"), key_interval_end("object_key")
    rows = clean.withColumns({"interval_start": s, "interval_end": e})
    days = (
        F.when(F.col("observed_on") > F.col("interval_end"), F.datediff("observed_on", "interval_end"))
        .when(F.col("observed_on") < F.col("interval_start"), F.datediff("observed_on", "interval_start"))
    )
    outside = rows.withColumn("days_outside", days.cast("int")).where(F.col("days_outside").isNotNull())
    return distinct_rows(outside).select(
        "object_key", "row_number", "landed_at", "observed_on", "interval_start", "interval_end", "days_outside"
    )


def records_outside_basin(clean: DataFrame, basins: DataFrame) -> DataFrame:
    """Distinct decoded rows whose point lies outside the box of the catalog
    basin they name (box edges are inside)."""
    rows = clean.withColumns(
        {"latitude": parse_coordinate("latitude"), "longitude": parse_coordinate("longitude")}
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    boxes = basins.select("basin_id", "lat_min", "lat_max", "lon_min", "lon_max").dropDuplicates(["basin_id"])
    joined = rows.join(boxes, "basin_id")
    outside = (
        (F.col("latitude") < F.col("lat_min")) | (F.col("latitude") > F.col("lat_max"))
        | (F.col("longitude") < F.col("lon_min")) | (F.col("longitude") > F.col("lon_max"))
    )
    return distinct_rows(joined.where(outside)).select(
        "object_key", "row_number", "landed_at", "basin_id", "latitude", "longitude"
    )


def species_name_normalization(rows: DataFrame, taxa: DataFrame, column: str = "species") -> DataFrame:
    """Every distinct raw species text with its row count and the catalog
    name it denotes once spacing and case are normalized (NULL if none)."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_species")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    names = taxa.select(F.lower("species").alias("_k"), F.col("species").alias("canonical")).dropDuplicates(["_k"])
    return counts.join(
        names, species_lookup_key("raw_species") == F.col("_k"), "left"
    ).select("raw_species", "canonical", "n_rows")


def notes_keyword_index(clean: DataFrame, notes: str = "notes") -> DataFrame:
    """For each word of the notes (maximal runs of Unicode letters, lower
    case): how many rows mention it, repeats included, and how many distinct
    records. Each row contributes each of its words once."""
    words = clean.where(F.col(notes).isNotNull()).select(
        "record_id",
        F.explode(F.array_distinct(F.transform(F.regexp_extract_all(notes, F.lit(WORD), 0), F.lower))).alias("word"),
    )
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("record_id").alias("n_records")
    )


def record_versions(clean: DataFrame) -> DataFrame:
    """One version per (form, record_id, landed_at) of rows with a record id
    and date: the row with the greatest object key, then lowest row number."""
    valid = clean.where(F.col("record_id").isNotNull() & F.col("observed_on").isNotNull())
    pick = F.max(
        F.struct(F.col("object_key"), (-F.col("row_number")).alias("neg_row"), *[F.col(c) for c in VALUE_COLUMNS])
    )
    return valid.groupBy("form", "record_id", "landed_at").agg(pick.alias("v")).select(
        "form", "record_id", "landed_at", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS]
    )


def _changed(prev: dict[str, Column]) -> Column:
    names = [F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in VALUE_COLUMNS]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def record_revisions(clean: DataFrame) -> DataFrame:
    """Each change in a record's values between successive landings, naming
    the changed columns in a fixed order."""
    versions = record_versions(clean)
    w = Window.partitionBy("form", "record_id").orderBy("landed_at")
    prev = {c: F.col(f"_prev_{c}") for c in VALUE_COLUMNS}
    with_prev = versions.select(
        "*", F.lag("landed_at").over(w).alias("prev_landed_at"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in VALUE_COLUMNS],
    )
    return (
        with_prev.where(F.col("prev_landed_at").isNotNull())
        .withColumn("changed", _changed(prev))
        .where(F.size("changed") > 0)
        .select("form", "record_id", "landed_at", "prev_landed_at", "changed")
    )


def record_history_scd(clean: DataFrame) -> DataFrame:
    """A slowly changing history of each record: one row per span of
    successive landings with equal values, with ``valid_from``, ``valid_to``
    (the next span's start, NULL for the current span) and ``is_current``."""
    versions = record_versions(clean)
    w = Window.partitionBy("form", "record_id").orderBy("landed_at")
    prev = {c: F.col(f"_prev_{c}") for c in VALUE_COLUMNS}
    marked = versions.select(
        "*", F.lag("landed_at").over(w).alias("_prev_at"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in VALUE_COLUMNS],
    ).withColumn(
        "_starts", F.col("_prev_at").isNull() | (F.size(_changed(prev)) > 0)
    )
    starts = marked.where("_starts").select("form", "record_id", F.col("landed_at").alias("valid_from"), *VALUE_COLUMNS)
    return (
        starts.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("form", "record_id").orderBy("valid_from")))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select("form", "record_id", "valid_from", "valid_to", "is_current", *VALUE_COLUMNS)
    )


def union_forms(frames_by_form: dict[str, DataFrame]) -> DataFrame:
    """Stack per-form tables by column name, tagged with their form; columns
    missing from a part become NULL and duplicates stay."""
    parts = [df.withColumn("form", F.lit(form)) for form, df in frames_by_form.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def stack_form_extracts(rows: DataFrame, forms: DataFrame, cells: list[str]) -> DataFrame:
    """The rows of each catalog form with every cell column outside that
    form's workbook columns set to NULL; rows of unknown forms are dropped.

    The per-form column lists come from the catalog and are applied with one
    broadcast join, so the table is scanned once for all forms.
    """
    catalog = forms.select(F.col("form").alias("_form"), F.col("columns").alias("_columns"))
    joined = rows.join(catalog, F.col("form") == F.col("_form"))
    keep = [F.when(F.array_contains("_columns", F.lit(c)), F.col(c)).alias(c) for c in cells]
    return joined.select(*[c for c in rows.columns if c not in cells], *keep)


def _clean_sql() -> str:
    from reportlake.operators.silver import CLEAN_ROWS_SQL

    return CLEAN_ROWS_SQL


# DuckDB statements of the row checks over the cleaned rows, over views named
# like the tables.
RECORDS_OUTSIDE_BASIN_SQL = f"""
SELECT DISTINCT c.object_key, c.row_number, c.landed_at, c.basin_id,
       TRY_CAST(replace(trim(c.latitude), ',', '.') AS DOUBLE) AS latitude,
       TRY_CAST(replace(trim(c.longitude), ',', '.') AS DOUBLE) AS longitude
FROM ({_clean_sql()}) c JOIN basin_catalog b ON b.basin_id = c.basin_id
WHERE regexp_matches(replace(trim(c.latitude), ',', '.'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
  AND regexp_matches(replace(trim(c.longitude), ',', '.'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
  AND (TRY_CAST(replace(trim(c.latitude), ',', '.') AS DOUBLE) < b.lat_min
    OR TRY_CAST(replace(trim(c.latitude), ',', '.') AS DOUBLE) > b.lat_max
    OR TRY_CAST(replace(trim(c.longitude), ',', '.') AS DOUBLE) < b.lon_min
    OR TRY_CAST(replace(trim(c.longitude), ',', '.') AS DOUBLE) > b.lon_max)
"""

OUT_OF_INTERVAL_ROWS_SQL = f"""
WITH c AS (
  SELECT DISTINCT object_key, row_number, landed_at, observed_on,
         TRY_CAST(regexp_extract(object_key, 'report_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS interval_start,
         TRY_CAST(regexp_extract(object_key, '_to_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS interval_end
  FROM ({_clean_sql()}) WHERE observed_on IS NOT NULL
)
SELECT object_key, row_number, landed_at, observed_on, interval_start, interval_end,
       CAST(CASE WHEN observed_on > interval_end THEN observed_on - interval_end
                 ELSE observed_on - interval_start END AS INTEGER) AS days_outside
FROM c WHERE observed_on < interval_start OR observed_on > interval_end
"""

CROSS_OBJECT_DUPLICATES_SQL = f"""
SELECT form, record_id, count(DISTINCT object_key) AS n_objects, min(object_key) AS first_key, max(object_key) AS last_key
FROM ({_clean_sql()}) WHERE record_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT object_key) > 1
"""

SPECIES_NAME_NORMALIZATION_SQL = r"""
SELECT r.species AS raw_species, min(t.species) AS canonical, any_value(n) AS n_rows
FROM (SELECT species, count(*) AS n FROM sheet_rows WHERE species IS NOT NULL GROUP BY species) r
LEFT JOIN taxa t ON lower(t.species) = lower(trim(regexp_replace(replace(r.species, chr(160), ' '), '\s+', ' ', 'g')))
GROUP BY r.species
"""

NOTES_KEYWORD_INDEX_SQL = rf"""
SELECT word, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM (SELECT record_id, unnest(list_distinct(regexp_extract_all(lower(notes), '\p{{L}}+'))) AS word FROM ({_clean_sql()}))
GROUP BY word
"""

RECORD_VERSIONS_SQL = f"""
SELECT form, record_id, landed_at, observed_on, species, basin_id, occurrence, project
FROM ({_clean_sql()}) WHERE record_id IS NOT NULL AND observed_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY form, record_id, landed_at ORDER BY object_key DESC, row_number) = 1
"""

RECORD_REVISIONS_SQL = f"""
SELECT form, record_id, landed_at, prev_landed_at, string_split(names, ',') AS changed
FROM (
  SELECT form, record_id, landed_at, lag(landed_at) OVER versions AS prev_landed_at, concat_ws(
    ',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER versions THEN '{c}' END" for c in VALUE_COLUMNS)}
  ) AS names
  FROM ({RECORD_VERSIONS_SQL}) WINDOW versions AS (PARTITION BY form, record_id ORDER BY landed_at)
) WHERE prev_landed_at IS NOT NULL AND names <> ''
"""

RECORD_HISTORY_SQL = f"""
WITH compared AS (
  SELECT *, row(observed_on, species, basin_id, occurrence, project) AS held FROM ({RECORD_VERSIONS_SQL})
), spans AS (
  SELECT * FROM compared
  QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY form, record_id ORDER BY landed_at)
)
SELECT form, record_id, landed_at AS valid_from, lead(landed_at) OVER later AS valid_to,
       lead(landed_at) OVER later IS NULL AS is_current, observed_on, species, basin_id, occurrence, project
FROM spans WINDOW later AS (PARTITION BY form, record_id ORDER BY landed_at)
"""
