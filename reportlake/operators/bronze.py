"""Raw to Bronze: decoded workbook rows with their lineage.

Every landed workbook is decoded into one row per sheet row, its cells a
map from header text to cell text. A ZIP archive cannot be split, so the
unit of parallelism is the file: the Parquet scan of the raw store already
spreads landings over tasks by file split, and the decoder runs as a
``mapInArrow`` table function over them, so report bytes are never
shuffled. A file that cannot be read gives one row with an ``error`` and the
job carries on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportlake.functions.xlsx import WorkbookError, workbook_rows

DECODED_COLUMNS = ["landing_id", "object_key", "form", "sheet", "row_number", "cells", "error"]
# Rows handed back to Spark per Arrow batch.
OUTPUT_BATCH_ROWS = 4096

_DECODED_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("cell_keys", T.ArrayType(T.StringType())),
        T.StructField("cell_values", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("landing_id", pa.int64()),
        ("object_key", pa.string()),
        ("form", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("sheet", pa.string()),
        ("row_number", pa.int64()),
        ("cell_keys", pa.list_(pa.string())),
        ("cell_values", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)


def _decode_batches(batches: Iterator[pa.RecordBatch], header_row: int) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in _ARROW_SCHEMA]
    out: dict[str, list] = {n: [] for n in names}

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        for n in names:
            out[n].clear()
        return batch

    for batch in batches:
        cols = batch.to_pydict()
        for lid, key, form, landed, content in zip(
            cols["landing_id"], cols["object_key"], cols["form"], cols["landed_at"], cols["content"]
        ):
            lineage = (lid, key, form, landed)
            try:
                # One file is decoded whole before its rows are emitted, so
                # a file that fails half-way gives only its error row.
                rows = [(s, r, k, v, None) for s, r, k, v in workbook_rows(content, header_row)]
            except WorkbookError as e:
                rows = [(None, None, None, None, str(e) or "unreadable workbook")]
            for sheet, row_number, keys, values, error in rows:
                for n, v in zip(names, (*lineage, sheet, row_number, keys, values, error)):
                    out[n].append(v)
                if len(out["landing_id"]) >= OUTPUT_BATCH_ROWS:
                    yield flush()
    if out["landing_id"]:
        yield flush()


def decode_with_lineage(raw: DataFrame, header_row: int = 1) -> DataFrame:
    """Decode the landings that carry content. Keeps ``landed_at`` as well
    as the decoded columns (see :data:`DECODED_COLUMNS`)."""
    landed = raw.where(F.col("content").isNotNull()).select(
        F.col("landing_id").cast("bigint"), "object_key", "form",
        F.col("landed_at").cast("timestamp_ntz"), "content",
    )
    decoded = landed.mapInArrow(lambda it: _decode_batches(it, header_row), _DECODED_SCHEMA)
    return decoded.select(
        "landing_id", "object_key", "form", "landed_at", "sheet", "row_number",
        F.when(F.col("error").isNull(), F.map_from_arrays("cell_keys", "cell_values")).alias("cells"),
        "error",
    )


def decode_workbooks(raw: DataFrame, header_row: int = 1) -> DataFrame:
    """Raw to Bronze: one row per landing, sheet and data row, with the
    header-to-text map of its cells; one error row per unreadable file."""
    return decode_with_lineage(raw, header_row).select(*DECODED_COLUMNS)


def bronze_rows(decoded: DataFrame, cell_columns: list[str]) -> DataFrame:
    """Decoded rows in the shape of the decoded-rows table: lineage plus one
    text column per named cell (NULL when the row has no such cell).
    Unreadable files give no rows."""
    return decoded.where(F.col("error").isNull()).select(
        "object_key", "sheet", "row_number", "landed_at", "form",
        *[F.col("cells").getItem(c).alias(c) for c in cell_columns],
    )


_HEADER_SCHEMA = T.StructType(
    [T.StructField("readable", T.BooleanType()), T.StructField("header", T.ArrayType(T.StringType()))]
)


def _header_udf(header_row: int):
    import pandas as pd

    from reportlake.functions.xlsx import sheet_header

    def header_of(content, sheet):
        readable, headers = [], []
        for data, name in zip(content, sheet):
            try:
                headers.append(None if name is None else sheet_header(data, name, header_row))
                readable.append(True)
            except WorkbookError:
                headers.append(None)
                readable.append(False)
        return pd.DataFrame({"readable": readable, "header": headers})

    # Real classes, not postponed strings, so Spark can read the UDF's type.
    header_of.__annotations__ = {"content": pd.Series, "sheet": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(header_of, _HEADER_SCHEMA)


def schema_drift_report(raw: DataFrame, forms: DataFrame, header_row: int = 1) -> DataFrame:
    """Compare each readable landed workbook's header with its form's
    expected columns.

    The sheet checked is the one named like the form's ``sheet_name``. Per
    landing: ``missing`` lists catalog columns absent from the header (catalog
    order), ``extra`` the header texts that are not catalog columns (sheet
    order), ``matches`` is true when both are empty. Without such a sheet,
    ``header_found`` is false and the three are NULL. Unreadable files are
    left to :func:`decode_workbooks`, which reports them.
    """

    catalog = forms.select("form", "sheet_name", F.col("columns").alias("_expected"))
    landed = raw.where(F.col("content").isNotNull()).select(
        F.col("landing_id").cast("bigint"), "form", "content"
    )
    probed = landed.join(catalog, "form", "left").select(
        "landing_id", "form", "_expected",
        _header_udf(header_row)(F.col("content"), F.col("sheet_name")).alias("h"),
    )
    header = F.col("h.header")
    expected = F.coalesce(F.col("_expected"), F.array().cast("array<string>"))
    found = header.isNotNull()
    missing = F.filter(expected, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda h: ~F.array_contains(expected, h))
    return probed.where(F.col("h.readable")).select(
        "landing_id", "form",
        found.alias("header_found"),
        F.when(found, missing).alias("missing"),
        F.when(found, extra).alias("extra"),
        F.when(found, (F.size(missing) == 0) & (F.size(extra) == 0)).alias("matches"),
    )
