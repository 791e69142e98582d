"""The raw store: an append-only Parquet table of fetched reports,
partitioned by form, and the folder of report files beside it.

Report bytes are landed unchanged. Empty and failed fetches are stored too,
with NULL content, so that the store is also the record of finished
requests. Readers prune by form (a partition column) and object key (a
pushed-down filter), and select only the columns they need, so listing
landings never reads report bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_PARTITION = "form"


def select_reports(raw: DataFrame, forms: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Landings limited to chosen forms and object keys; None means no limit
    on that side. Both compare exactly."""
    out = raw
    if forms is not None:
        out = out.where(F.col("form").isin(*forms)) if forms else out.where(F.lit(False))
    if keys is not None:
        out = out.where(F.col("object_key").isin(*keys)) if keys else out.where(F.lit(False))
    return out


def write_raw(reports: DataFrame, root: str) -> str:
    """Append fetched reports to the raw table at ``root``, partitioned by
    form, and return the id of this landing batch.

    Every row is stored, empty and failed fetches included. The batch id
    column lets a caller read back exactly what one call wrote; a second call
    appends another copy under a new batch id. Length and digest of the
    content are stored beside it, so that listings need not read it.
    """
    batch = uuid.uuid4().hex
    with_facts(reports).withColumn("landing_batch", F.lit(batch)).write.mode("append").partitionBy(
        RAW_PARTITION
    ).parquet(root)
    return batch


def with_facts(reports: DataFrame) -> DataFrame:
    """Add ``has_content``, ``content_bytes`` and ``content_sha256``."""
    content = F.col("content")
    return reports.withColumns(
        {
            "has_content": content.isNotNull(),
            "content_bytes": F.octet_length(content).cast("bigint"),
            "content_sha256": F.sha2(content, 256),
        }
    )


def read_raw(
    spark: SparkSession, root: str, forms: list[str] | None = None, keys: list[str] | None = None
) -> DataFrame:
    """Read landed reports back, limited to chosen forms and object keys."""
    return select_reports(spark.read.parquet(root), forms, keys)


def land_raw_reports(spark: SparkSession, reports: DataFrame, root: str) -> DataFrame:
    """Land reports in the raw table and return the manifest of this call,
    read back from the table: one row per landing with its key, form, status,
    byte length and SHA-256 (NULL for NULL content)."""
    batch = write_raw(reports, root)
    schema = with_facts(reports).withColumn("landing_batch", F.lit(batch)).schema
    landed = spark.read.schema(schema).parquet(root).where(F.col("landing_batch") == batch)
    return landed.select(
        "landing_id", "object_key", "form", "status",
        F.col("content_bytes").alias("size_bytes"),
        F.col("content_sha256").alias("sha256"),
    )
