"""Prepares the ``documents`` table for training, stage by stage.

Toxic documents go, one document of every group of near-duplicates stays,
passages that repeat are cut out but for their first copy, documents that hold passages of the benchmark
go, and the rest is packed into token sequences. Every stage works on all that
the one before it kept. Each but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportlake.llm import decontamination, packing, repeats, simhash, toxicity
from reportlake.llm.jobs import tokenizer_file
from reportlake.llm.storage import stored
from reportlake.session import ensure_checkpoint_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    score = toxicity.toxicity_score(docs, read_table(spark, sf_dir, "labels"), F.col("text"))
    return docs.select(F.struct("*").alias("row"), score.alias("score")).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that stand in a document before, or further up;
    documents made of nothing else go."""
    cut = repeats.cut_repeats(docs, length=200, keep_first=True).where("cut.n_removed = 0 OR cut.n_removed < cut.n_bytes")
    changed = F.col("cut.n_removed") > 0
    # A cut may split a character; what is left of it can't be read and goes too.
    text = F.replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    new = {"text": text, "n_chars": F.length(text)}
    columns = [
        F.when(changed, new[f.name]).otherwise(F.col("row")[f.name]).cast(f.dataType).alias(f.name)
        if f.name in new
        else F.col("row")[f.name].alias(f.name)
        for f in docs.schema
    ]
    return cut.select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    hits = decontamination.benchmark_hits(read_table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.select(F.struct("*").alias("row"), hits.alias("hits")).where("hits.n_hit = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass; every stage is stored
    below the shared folder before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
