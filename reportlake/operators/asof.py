"""The latest earlier version for each row, however long a key's history is.

A window over each key would bring its whole history to one task. Here rows and
versions are sorted together across tasks. Each task looks back over what it
holds of a key, and takes what came before from one small row for every key and
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportlake.session import stored


def with_version_before(rows: DataFrame, versions: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``version``, a struct of the row of ``versions`` with the same ``keys``
    that comes last before the row in ``order``, or NULL.

    Both tables hold the columns of ``keys`` and ``order``. A version at the very
    place of a row isn't before it. A NULL key has no versions.
    """
    columns = [*keys, *order]
    row, version = F.struct(*rows.columns), F.struct(*versions.columns)
    # Rows stand before versions of the same place, and so don't see them.
    events = rows.select(*columns, F.lit(0).alias("kind"), row.alias("row")).unionByName(
        versions.dropna(subset=keys).select(*columns, F.lit(1).alias("kind"), version.alias("version")), allowMissingColumns=True
    )
    placed = stored(
        events.repartitionByRange(*keys, *order, "kind").withColumn("task", F.spark_partition_id()), "versions"
    )
    here = Window.partitionBy(*keys, "task")
    before = Window.partitionBy(*keys).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.groupBy(*keys, "task")
        .agg(F.max_by("version", F.when(F.col("kind") == 1, F.struct(*order))).alias("last"))
        .withColumn("carried", F.last("last", ignorenulls=True).over(before))
        .where("carried IS NOT NULL")
        .select(*keys, "task", "carried")
    )
    seen = F.last("version", ignorenulls=True).over(here.orderBy(*order, "kind"))
    return (
        placed.withColumn("seen", seen).where("kind = 0").join(ends, [*keys, "task"], "left")
        .select("row.*", F.coalesce("seen", "carried").alias("version"))
    )
