"""The corpus operators applied to a folder of tables: ``documents``,
``pages``, ``embeddings``, ``labels`` and ``benchmark``.

Every job takes ``(spark, folder)``, works on whole tables and returns one
DataFrame. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.llm import (
    best_fit, collocations, decontamination, licenses, manifest, packing, repeats, sharding, simhash, tokens, toxicity, vectors, warc,
)
from reportlake.session import ensure_checkpoint_dir, read_table

TOKEN_LIMIT = 2048
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their ids, tests the score."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token pieces laid out in training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out())
    score = toxicity.toxicity_score(docs, labels, F.col("text"))
    return docs.select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    hits = decontamination.benchmark_hits(read_table(spark, folder, "benchmark"), F.col("text"))
    found = read_table(spark, folder, "documents").select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences and notices that each document holds."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into shards of equal counts and equal mixture of sources."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.interleave_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return vectors.nearest_neighbours(read_table(spark, folder, "embeddings"), "id % 20 = 0", k=20)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicate_components(read_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    n = tokens.token_count(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens")
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"), length=200)
    return cut.select(
        "row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one training sequence, if it fits."""
    pieces = best_fit.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.mine_phrases(read_table(spark, folder, "documents"), least=100, top=2000)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest digests of every document, and whether its proof still holds after
    the texts of a third of them were changed to lower case."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "lang", manifest.row_digest(*others, F.col("text")).alias("digest"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.row_digest(*others, text)).alias("changed"),
    )
    proved = manifest.build_manifest(leaves, "lang", ["doc_id"])
    folded = manifest.folded_root(F.coalesce("changed", "digest"), F.col("path"))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
