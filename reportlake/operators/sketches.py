"""Approximate summaries that stay small however large the data grows:
distinct counts, also over spans of months, and heavy-hitter species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1%, so that
# estimates stay well within 5% of the exact count.
DISTINCT_RSD = 0.01


def approx_distinct_records_monthly(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct record ids per form and observation month, over
    every decoded row with a record id and a date."""
    return (
        clean.where(F.col("record_id").isNotNull() & F.col("observed_on").isNotNull())
        .groupBy("form", F.trunc("observed_on", "month").alias("month"))
        .agg(F.approx_count_distinct("record_id", rsd).cast("double").alias("approx_records"))
    )


def heavy_hitter_species(clean: DataFrame, share: float = 0.05) -> DataFrame:
    """Species that each make up at least ``share`` of the decoded rows with
    a species, repeats included, with their row counts.

    Per-species counts are combined on the map side before the shuffle, so a
    species holding a large part of all rows costs one partial count per
    partition. The total is an aggregate of those counts, one row that is joined
    back to them, so free-text spellings never gather in one task.
    """
    counts = clean.where(F.col("species").isNotNull()).groupBy("species").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.lit(share) * F.col("_total"))
        .select("species", F.col("n").cast("double").alias("approx_rows"))
    )


# Size of a stored sketch: 2^14 registers, within about 1% of the exact count.
SKETCH_LOG_SIZE = 14


def monthly_record_sketches(clean: DataFrame) -> DataFrame:
    """Per form and observation month, a sketch of the record ids of all valid rows.

    Sketches of several months unite into that of the whole span, which counts a
    record once however often it was reported or moved to another month. Counts of
    months could not be added up so.
    """
    return (
        clean.where(F.col("record_id").isNotNull() & F.col("observed_on").isNotNull())
        .groupBy("form", F.trunc("observed_on", "month").alias("month"))
        .agg(F.hll_sketch_agg("record_id", F.lit(SKETCH_LOG_SIZE)).alias("records"))
    )


def distinct_records_by_span(sketches: DataFrame, spans: tuple[int, ...] = (3, 12)) -> DataFrame:
    """About how many distinct records each form has in the ``n_months`` months that
    end with ``last_month``, for every such span that holds records and ends no
    later than the form's last month with records.

    Only the stored sketches are read, one small value per form and month.
    """
    last = sketches.groupBy("form").agg(F.max("month").alias("_last"))
    covering = sketches.select(
        "form", "month", "records", F.explode(F.array(*map(F.lit, spans))).alias("n_months")
    ).select(
        "form", "records", "n_months",
        F.explode(F.sequence("month", F.expr("add_months(month, n_months - 1)"), F.expr("INTERVAL 1 MONTH"))).alias("last_month"),
    )
    return (
        covering.join(last, "form").where("last_month <= _last")
        .groupBy("form", "last_month", "n_months")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("records")).alias("approx_records"))
    )
