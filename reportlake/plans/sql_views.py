"""The lakehouse as SQL: the raw store and the stored Bronze, quarantine,
Silver and Gold tables registered as temporary views, so analysts can query
every layer with Spark SQL. No question decodes or cleans anything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportlake.plans.lakehouse import layer_paths
from reportlake.sources.layers import read_layer

STORED_VIEWS = ("bronze", "quarantine", "silver", "gold")
# Other names the same views answer to.
VIEW_ALIASES = {"records": "silver", "gold_monthly": "gold"}

# Row counts of every layer per form: a reconciliation of the lakehouse.
LAYER_COUNTS_SQL = """
WITH per_layer AS (
  SELECT form, 'raw' AS layer, count(*) AS n_rows FROM raw GROUP BY form
  UNION ALL
  SELECT form, 'bronze', count(*) FROM bronze GROUP BY form
  UNION ALL
  SELECT form, 'silver', count(*) FROM silver GROUP BY form
  UNION ALL
  SELECT form, 'gold', count(*) FROM gold GROUP BY form
)
SELECT form, layer, n_rows FROM per_layer
"""


# What became of the rows of each landed monthly report.
REPORT_ROWS_SQL = """
WITH report AS (
  SELECT DISTINCT node, form, date_start AS month, object_key FROM raw WHERE status = 'ok'
), decoded AS (
  SELECT object_key, count(*) AS n FROM bronze GROUP BY object_key
), rejected AS (
  SELECT object_key, count(*) AS n FROM quarantine GROUP BY object_key
), kept AS (
  SELECT object_key, count(*) AS n FROM silver GROUP BY object_key
), summed AS (
  SELECT form, month, sum(n_records) AS n FROM gold GROUP BY form, month
)
SELECT r.node, r.form, r.month, coalesce(d.n, 0) AS bronze_rows, coalesce(q.n, 0) AS rejected_rows,
       coalesce(k.n, 0) AS silver_records, coalesce(g.n, 0) AS gold_records
FROM report r
LEFT JOIN decoded d USING (object_key)
LEFT JOIN rejected q USING (object_key)
LEFT JOIN kept k USING (object_key)
LEFT JOIN summed g ON g.form = r.form AND g.month = r.month
"""


def register_lakehouse_views(spark: SparkSession, lake_root: str, raw: DataFrame) -> None:
    """Register the raw store as ``raw`` and the layers stored below
    ``lake_root`` as ``bronze``, ``quarantine``, ``silver`` (also ``records``)
    and ``gold`` (also ``gold_monthly``)."""
    views = {"raw": raw} | {name: read_layer(spark, layer_paths(lake_root)[name]) for name in STORED_VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for alias, name in VIEW_ALIASES.items():
        views[name].createOrReplaceTempView(alias)


def query_lakehouse(
    spark: SparkSession, lake_root: str, raw: DataFrame, sql: str, args: dict | list | None = None
) -> DataFrame:
    """Answer caller SQL over the stored layers; ``args`` binds the
    statement's parameter markers (``:name`` or ``?``)."""
    register_lakehouse_views(spark, lake_root, raw)
    return spark.sql(sql, args=args)
