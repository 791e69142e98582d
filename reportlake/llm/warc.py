"""WARC archives of web pages, written and read back by Spark alone.

Pages with equal payloads are stored once: the one with the smallest id is a
``response`` record and the others are ``revisit`` records that refer to it.

Reading finds records by boundary chains. Tasks split the archives at every
``WARC/1.0`` line, which also occurs inside payloads, and note for each such
place where its record would end. A place whose record ends at the next one
continues that one's run; pointer jumping from the start of each file, over
runs and with doubled steps, then finds the places that the chain of records
reaches. All others are text inside a payload.

Odd rows: a NULL page is an empty payload. A NULL or odd URL is written
without line breaks. Rows that repeat an id are archived each on its own, and
so are rows without an id, which never serve as the record others refer to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportlake.llm.storage import stored
from reportlake.session import new_work_dir

VERSION = "WARC/1.0\r\n"
LINE = "\r\n"
BLANK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: 20 bits, or four letters, at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    """A record id that follows from the page id."""
    digits = F.regexp_replace(F.md5(page_id.cast("string")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), F.coalesce(digits, F.uuid()), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to uncompressed archives, one per task."""
    payload = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    # Only payloads that occur again are looked up. Stored, the list has a known size.
    repeated = stored(
        rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    http = F.concat(
        F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
        F.octet_length("payload").cast("string"),
        F.lit(BLANK),
    )
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", revisit)
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("id")),
        "WARC-Date": F.lit(now),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(F.col("revisit"), REVISIT_PROFILE),
        "WARC-Refers-To": F.when(F.col("revisit"), _record_id(F.col("first"))),
        "Page-ID": F.col("id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header = F.concat_ws(LINE, *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    record = F.concat(F.lit(VERSION), header, F.lit(BLANK), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every version line, with the place of each piece.

    Places depend on how Spark splits the files, so they hold for one read only. The
    ``piece`` digest finds a text again in another.
    """
    return (
        spark.read.option("lineSep", VERSION)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("number"),
            F.md5("value").alias("piece"),
            F.col("value"),
        )
    )


def _record_fields(value: Column) -> list[Column]:
    """What a record's text says: header fields, its length by the header, and
    size and digest of the payload that follows the HTTP header."""
    head = F.substring_index(value, BLANK, 1)

    def field(name: str) -> Column:
        found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    size = field("Content-Length").try_cast("long")
    before = F.octet_length(F.substring_index(value, BLANK, 2)) + len(BLANK)
    whole = F.octet_length(head) + len(BLANK) + size
    payload = F.substring(value.cast("binary"), before + 1, F.greatest(whole - before, F.lit(0)).cast("int"))
    return [
        field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Payload-Digest").alias("stated_digest"),
        field("Page-ID").alias("page_id"),
        (whole + len(BLANK)).alias("record_bytes"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    ]


def _reached_runs(places: DataFrame) -> DataFrame:
    """(file, run, entry) of the runs that the chain from offset 0 reaches, and
    the offset at which it enters each."""
    last = places.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("offset"))
    jumps = stored(
        last.join(places.select("file", "offset", F.col("run").alias("to")), ["file", "offset"]).select(
            "file", "run", "to", F.col("offset").alias("entry")
        ),
        "record-jumps",
    )
    reached = places.where("offset = 0").select("file", "run", F.col("offset").alias("entry"))
    while True:
        step = jumps.select("file", "run", "to", F.col("entry").alias("at"))
        new = stored(reached.join(step, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("entry")), "record-runs")
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("next"), F.col("entry").alias("at"))
        jumps = stored(
            jumps.join(onward, ["file", "to"]).select("file", "run", F.col("next").alias("to"), F.col("at").alias("entry")),
            "record-jumps",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``: ``file``, ``offset``,
    ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``page_id``,
    ``stated_digest``, and ``payload_bytes`` and ``payload_digest`` as read."""
    pieces = _pieces(spark, path)
    fields = _record_fields(F.col("value"))
    found = stored(
        pieces.select("file", "part", "number", "piece", F.octet_length("value").cast("long").alias("size"), *fields), "record-places"
    )
    order = Window.partitionBy("file").orderBy("part", "number")
    cut = len(VERSION)
    # What stands before a file's first version line is no record.
    placed = (
        found.withColumn("offset", F.sum(F.col("size") + cut).over(order) - F.col("size") - 2 * cut)
        .where("offset >= 0")
        .withColumn("successor", F.col("offset") + cut + F.col("record_bytes"))
        .withColumn("breaks", F.coalesce(F.lag("successor").over(order) != F.col("offset"), F.lit(True)).cast("long"))
        .withColumn("run", F.sum("breaks").over(order))
    )
    places = stored(placed.select("file", "part", "number", "offset", "successor", "run", "piece", "size", "record_bytes"), "record-chains")
    true = (
        places.join(_reached_runs(places), ["file", "run"], "left")
        .withColumn("record", F.when(F.col("offset") >= F.col("entry"), F.col("offset")))
        .withColumn("record", F.last("record", ignorenulls=True).over(order))
        .where("record IS NOT NULL")
    )
    keys = ["file", "part", "number"]
    columns = [c for c in found.columns if c not in (*keys, "piece", "size", "record_bytes")]
    intact = F.coalesce((F.col("record") == F.col("offset")) & (F.col("size") == F.col("record_bytes")), F.lit(False))
    simple = true.where(intact).select(*keys, "offset").join(found, keys).select("file", "offset", *columns)
    # Records whose payload holds a version line are put together again.
    cut_up = stored(true.where(~intact).select(*keys, "piece", "record"), "records-cut-up")
    texts = pieces.join(cut_up.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.first("value").alias("value"))
    parts = F.array_sort(F.collect_list(F.struct("part", "number", "value")))
    joined = (
        cut_up.join(texts, "piece")
        .groupBy("file", F.col("record").alias("offset"))
        .agg(F.array_join(F.transform(parts, lambda p: p["value"]), VERSION).alias("value"))
        .select("file", "offset", *fields)
        .drop("record_bytes")
    )
    return simple.unionByName(joined)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive the pages below the shared folder and read them back: id,
    ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, and ``refers_to``, the page a revisit repeats."""
    path = new_work_dir(pages.sparkSession, "warc")
    write_archives(pages, path, id_col, url_col, html_col)
    records = read_records(pages.sparkSession, path)
    kind = pages.schema[id_col].dataType
    own = records.select(F.col("page_id").cast(kind).alias(id_col), "record_type", "refers_to", "payload_bytes", "payload_digest")
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min(F.col("page_id").cast(kind)).alias("page"),
            F.min("payload_bytes").alias("full_bytes"),
            F.min("payload_digest").alias("full_digest"),
        )
    )
    revisits = own.where("record_type = 'revisit'").join(responses, "refers_to")
    return (
        own.where("record_type = 'response'")
        .select(id_col, "payload_bytes", "payload_digest", "record_type", F.lit(None).cast(kind).alias("refers_to"))
        .unionByName(
            revisits.select(
                id_col,
                F.col("full_bytes").alias("payload_bytes"),
                F.col("full_digest").alias("payload_digest"),
                "record_type",
                F.col("page").alias("refers_to"),
            )
        )
    )
