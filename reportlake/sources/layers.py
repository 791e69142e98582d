"""Bronze, Silver and Gold tables stored as partitioned Parquet.

A layer is rebuilt partition by partition: dynamic partition overwrite
replaces exactly the partitions that receive rows and leaves every other
partition alone. A rebuilt partition that has become empty receives no
rows, so dynamic overwrite would leave its old files in place; those are
cleared with Spark's static-partition ``INSERT OVERWRITE`` of no rows, which
is Spark's own overwrite of that one partition.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_layer(
    df: DataFrame, path: str, partition_by: list[str], rebuilt: DataFrame | None = None
) -> None:
    """Store ``df`` at ``path``, partitioned by ``partition_by``, replacing
    only the partitions that ``df`` has rows for.

    ``rebuilt`` lists the partitions (one column per partition column) that
    this write rebuilds. Those among them that ``df`` has no rows for are
    cleared, so a partition whose last rows went away does not keep stale
    files. The list of such partitions is bounded by the number of
    partitions being rebuilt, never by the data.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
    if rebuilt is None:
        return
    present = df.select(*partition_by).distinct()
    cond = [rebuilt[c].eqNullSafe(present[c]) for c in partition_by]
    emptied = rebuilt.select(*partition_by).distinct().join(present, cond, "left_anti").collect()
    if emptied:
        clear_partitions(spark, path, df.columns, partition_by, [tuple(r) for r in emptied])


def clear_partitions(
    spark: SparkSession, path: str, columns: list[str], partition_by: list[str], values: list[tuple]
) -> None:
    """Empty the named partitions of the Parquet table at ``path``."""
    table = f"reportlake_layer_{uuid.uuid4().hex}"
    empty = f"reportlake_empty_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    try:
        # In the order of the stored files, which rows are inserted by.
        data_columns = [c for c in spark.table(table).columns if c in columns and c not in partition_by]
        schema = spark.table(table).select(*data_columns).schema
        spark.createDataFrame([], schema).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{c}`" for c in data_columns)
        for vals in values:
            spec = ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(partition_by, vals))
            spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {cols} FROM {empty}")
    finally:
        spark.catalog.dropTempView(empty)
        # The table is external: dropping it leaves the files in place.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def arranged(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows gathered by partition, so that each gets few files; Spark
    splits the large ones."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def _as_number(df: DataFrame, column: str) -> Column:
    """Values as numbers in the same order: days, numbers, or the first bytes of a text."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, T.StringType):
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    return F.col(column).cast("double")


def curve_position(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """The place of a row on a Z-order curve through ``columns``.

    Each column is cut into 2^``bits`` parts of about equal rows, and the bits of the parts
    are interleaved, so rows near each other on the curve are near in every column.
    """
    parts = 1 << bits
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    numbers = {c: _as_number(df, c) for c in columns}
    cuts = df.agg(*[F.percentile_approx(n, shares).alias(c) for c, n in numbers.items()]).first()

    def part_of(column: str) -> Column:
        """The number of cuts below a value, spread over all bits so that a column of
        few values counts as much as the others. None are below NULL."""
        bounds = sorted(set(cuts[column] or []))
        below = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound < numbers[column])
        return F.floor(F.size(below) * parts / (len(bounds) + 1)).cast("int")

    place = F.lit(0)
    for i, column in enumerate(columns):
        part = part_of(column)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(columns) + i)
    return place


def write_clustered(
    df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str], page_rows: int = 2000, block_bytes: int = 64 << 20
) -> None:
    """Store ``df`` so that a filter on any of ``cluster_by`` skips most of it.

    Rows lie along a space-filling curve, so the files, row groups and pages of the
    table each hold a narrow range of every column, and Spark's scan skips those whose
    range a filter excludes. ``page_rows`` and ``block_bytes`` set how fine they are.
    """
    placed = df.withColumn("curve", curve_position(df, cluster_by))
    order = [*partition_by, "curve"]
    (
        placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("curve").write.mode("overwrite")
        .option("parquet.page.row.count.limit", page_rows).option("parquet.block.size", block_bytes)
        .partitionBy(*partition_by).parquet(path)
    )


# Folder names are text; left to guess, Spark reads a form such as 007 as a number.
PARTITION_TYPES = {"form": T.StringType(), "month": T.DateType()}


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer; partition columns come back from the folder
    names, so filters on them prune whole partitions."""
    reader = spark.read.option("basePath", path)
    layer = reader.parquet(path)
    typed = T.StructType([T.StructField(f.name, PARTITION_TYPES.get(f.name, f.dataType)) for f in layer.schema])
    if [f.dataType for f in typed] == [f.dataType for f in layer.schema]:
        return layer
    return reader.schema(typed).parquet(path)


def in_partitions(layer: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of a layer stored by form and month that lie in the given months.

    The names of the months, never more than the layer has partitions, become a
    filter on its folders, so Spark opens no other file.
    """
    named = F.lit(False)
    for row in months.groupBy("form").agg(F.collect_set("month").alias("months")).collect():
        named = named | ((F.col("form") == row["form"]) & F.col("month").isin(row["months"]))
    return layer.where(named)


def with_month(df: DataFrame, date_column: str = "observed_on") -> DataFrame:
    """Add the ``month`` partition column (first day of the month)."""
    return df.withColumn("month", F.trunc(date_column, "month"))
