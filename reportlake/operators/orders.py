"""Order batches: the extract, transform and load example of the scheduler.

A batch's payload is a JSON object of order id to amount. Amounts are read
as exact ``decimal(18,2)`` values, so totals do not depend on the order of
summation. NULL, malformed and empty payloads hold no orders, and a key
repeated inside one payload counts once with its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_PREFIX = "Total order value is: "


def order_entries(payload: Column | str) -> Column:
    """The payload's (key, value) entries with repeated keys reduced to their
    last entry by position, in key order.

    ``from_json`` keeps every entry of a repeated key in document order;
    sorting by key and then by descending position puts each key's last
    entry first, and entries equal in key to their predecessor, which the
    shifted array puts beside them, are dropped. No shuffle is needed.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    entries = F.map_entries(F.from_json(c, f"map<string,{AMOUNT_TYPE}>"))
    indexed = F.transform(
        entries, lambda e, i: F.struct(e["key"].alias("key"), (-i).alias("neg_pos"), e["value"].alias("value"))
    )
    ordered = F.array_sort(indexed)
    before = F.concat(F.array(F.lit(None)), ordered)
    firsts = F.zip_with(ordered, before, lambda e, b: F.when(b.isNull() | (b["key"] != e["key"]), e))
    return F.filter(firsts, lambda e: e.isNotNull())


def explode_order_json(batches: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per batch and distinct order id: ``(order_id, amount)``."""
    return batches.select(
        *[c for c in batches.columns if c != payload], F.explode(order_entries(payload)).alias("e")
    ).select(
        *[c for c in batches.columns if c != payload],
        F.col("e.key").alias("order_id"),
        F.col("e.value").cast(AMOUNT_TYPE).alias("amount"),
    )


def batch_totals(batches: DataFrame, payload: str = "payload") -> DataFrame:
    """Per batch row, the sum of its orders (0.00 when none) and their count.
    An order without an amount counts, and adds nothing.

    The sum is taken inside each row's entry array, so no shuffle is needed.
    """
    entries = order_entries(payload)
    total = F.aggregate(
        entries, F.lit(0).cast(AMOUNT_TYPE), lambda acc, e: (acc + F.coalesce(e["value"], F.lit(0))).cast(AMOUNT_TYPE)
    )
    return batches.withColumn("total", F.coalesce(total, F.lit(0).cast(AMOUNT_TYPE))).withColumn(
        "n_orders", F.coalesce(F.size(entries), F.lit(0)).cast("bigint")
    )


def format_total(total: Column | str) -> Column:
    """``Total order value is: <total>`` with exactly two decimals, no
    thousands separator and a leading '-' when negative."""
    c = F.col(total) if isinstance(total, str) else total
    return F.concat(F.lit(TOTAL_PREFIX), c.cast(AMOUNT_TYPE).cast("string"))


def total_order_value(batches: DataFrame, by: list[Column] | None = None) -> DataFrame:
    """Sum of order amounts (``total_order_value``, 0.00 when no orders) and
    order count, grouped by ``by`` (one row overall when empty)."""
    totals = batch_totals(batches)
    grouped = totals.groupBy(*(by or []))
    return grouped.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(AMOUNT_TYPE).alias("total_order_value"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


def order_total_report(batches: DataFrame) -> DataFrame:
    """One row: the grand total of every counted order and its printed line."""
    return total_order_value(batches).select(
        "total_order_value", format_total("total_order_value").alias("line")
    )
