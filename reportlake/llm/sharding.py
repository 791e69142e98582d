"""Proportional stratified interleaving of rows into training shards.

The rows of each source are shuffled by a seeded hash and ranked. A rank
divided by the size of its source says how far down the source a row stands;
in the order of these fractions every stretch holds the sources in the
proportions of the whole. Cutting that order evenly gives shards whose counts
differ by at most one and whose mixture is that of all rows.

No source is ranked in one task: ranks are counted within slices of the hash
range and shifted by the sizes of the slices before.

Odd rows: a NULL source counts as an empty name. Rows without id or with a
repeated one are placed like any other, and equal rows are interchangeable.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportlake.llm.storage import stored

SLICE_BITS = 12


def _global_rank(rows: DataFrame, group: list[str], slice_: Column, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) in the given order within each group and
    ``total``, the size of the group. ``slice_`` must rise with the order."""
    rows = rows.withColumn("slice", slice_)
    keys = [*group, "slice"]
    inside = Window.partitionBy(*group)
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(inside))
        .withColumn("before", F.sum("n").over(inside.orderBy("slice")) - F.col("n"))
        .drop("n")
    )
    return (
        rows.join(sizes, keys)
        .withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
        .drop("slice", "before")
    )


def interleave_shards(
    rows: DataFrame, n_shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 17
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard),
    in place of columns of those names.

    ``rows`` should be narrow: keep an id and what is needed of each row, and
    join the texts when the shards are written.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    placed = rows.select(
        kept.alias("row"),
        F.coalesce(rows[source_col].cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), rows[id_col]).alias("shuffled"),
    )
    # Hashes run from negative to positive; their upper bits, counted from the lowest.
    of_hash = F.shiftright("shuffled", 64 - SLICE_BITS)
    ranked = _global_rank(placed, ["source"], of_hash, ["shuffled", "row"])
    far = stored(
        ranked.select("row", "shuffled", ((F.col("rank") + 0.5) / F.col("total")).alias("fraction")), "fractions"
    )
    of_fraction = F.floor(F.col("fraction") * (1 << SLICE_BITS))
    order = _global_rank(far, [], of_fraction, ["fraction", "shuffled", "row"])
    shard = F.expr(f"rank * {n_shards} div total")
    return (
        order.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}"))
        .select("row.*", "shard", "slot")
    )
