"""Intermediate tables that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reportlake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back,
    which ends its lineage and tells Spark its size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
