"""Suggest a species for records marked Unidentified.

A naive Bayes model over a record's basin, observation month, occurrence
and the words of its notes, trained and applied with Spark aggregations and
joins:

* training counts, per species, its records (``n_c``), its records holding
  each feature (``n_fc``) and their sum (``t_c``); all are partial
  aggregations, so a hot species or feature costs no more than its rows;
* a record's score for a species is the multinomial, add-one smoothed log
  likelihood ``log prior_c + sum_f log((n_fc + 1) / (t_c + V))`` over its
  features, V being the number of distinct features.
  Only species that share at least one feature with the record are scored
  (a feature-to-species join, no record-by-species product); a record that
  shares none gets the most frequent species.

The suggestion carries the posterior probability among the scored species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.session import ensure_checkpoint_dir, stored

UNIDENTIFIED = "Unidentified"


def record_features(records: DataFrame) -> DataFrame:
    """(form, record_id, species, n_feat, feature) for every distinct feature of
    a record: basin, observation month, occurrence and each notes word, lower
    case; ``n_feat`` is their number."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("notes"), F.lit(""))), r"[^\p{L}]+"), "")
    # Words are letters only, so none equals one of the named features.
    feats = F.array_distinct(F.concat(
        F.array(
            F.concat(F.lit("basin="), F.coalesce(F.col("basin_id").cast("string"), F.lit("?"))),
            F.concat(F.lit("month="), F.month("observed_on").cast("string")),
            F.concat(F.lit("occurrence="), F.coalesce(F.col("occurrence"), F.lit("?"))),
        ),
        words,
    ))
    return records.select("form", "record_id", "species", feats.alias("features")).select(
        "form", "record_id", "species", F.size("features").alias("n_feat"), F.explode("features").alias("feature")
    )


def train_species_model(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on identified records (species set and not Unidentified). Returns
    the class table (species, n_c, log_prior, log_denominator) and the
    feature table (feature, species, log_count); the feature counts are
    checkpointed, as both tables and every later scoring read them."""
    ensure_checkpoint_dir(records.sparkSession)
    labelled = records.where(F.col("species").isNotNull() & (F.col("species") != UNIDENTIFIED))
    pairs = record_features(labelled).groupBy("feature", "species").agg(F.count(F.lit(1)).alias("n_fc")).checkpoint()
    per_class = pairs.groupBy("species").agg(F.sum("n_fc").alias("t_c"))
    classes = labelled.groupBy("species").agg(F.count(F.lit(1)).alias("n_c")).join(per_class, "species")
    # One row of totals: labelled records, species and distinct features.
    n, k = classes.agg(F.sum("n_c"), F.count(F.lit(1))).first()
    vocabulary = pairs.select("feature").distinct().count()
    classes = classes.select(
        "species", "n_c",
        F.log((F.col("n_c") + 1) / F.lit((n or 0) + k)).alias("log_prior"),
        F.log(F.col("t_c") + F.lit(vocabulary)).alias("log_denominator"),
    )
    features = pairs.select("feature", "species", F.log(F.col("n_fc") + 1).alias("log_count"))
    return classes, features


def suggest_species(model: tuple[DataFrame, DataFrame], records: DataFrame) -> DataFrame:
    """One suggestion per (form, record_id) of ``records``: the species with
    the highest score, its score and its posterior probability."""
    classes, features = model
    matched = record_features(records).drop("species").join(features, "feature").groupBy("form", "record_id", "species").agg(
        F.sum("log_count").alias("evidence"), F.max("n_feat").alias("n_feat")
    )
    scored = matched.join(classes, "species").select(
        "form", "record_id", "species",
        (F.col("log_prior") - F.col("n_feat") * F.col("log_denominator") + F.col("evidence")).alias("score"),
    )
    best = scored.groupBy("form", "record_id").agg(
        F.max_by(F.struct("species", "score"), F.struct("score", F.col("species"))).alias("b"),
        F.max("score").alias("top"),
        F.collect_list("score").alias("scores"),
    ).select(
        "form", "record_id", F.col("b.species").alias("suggested_species"), F.col("b.score").alias("score"),
        (F.lit(1.0) / F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("top")))).alias(
            "probability"
        ),
    )
    # Records sharing no feature with any species get the most frequent one.
    top = classes.orderBy(F.desc("n_c"), "species").select("species", "log_prior").first()
    fallback, fallback_score = (top.species, top.log_prior) if top else (None, None)
    ids = records.select("form", "record_id")
    return ids.join(best, ["form", "record_id"], "left").select(
        "form", "record_id",
        F.coalesce("suggested_species", F.lit(fallback).cast("string")).alias("suggested_species"),
        F.coalesce("score", F.lit(fallback_score).cast("double")).alias("score"),
        "probability",
    )


def unidentified_species_suggestions(records: DataFrame) -> DataFrame:
    """Train on the identified records and suggest a species for every
    record marked Unidentified."""
    # Stored, since training and scoring read the records several times.
    records = stored(
        records.select("form", "record_id", "observed_on", "species", "basin_id", "occurrence", "notes"), "species-records"
    )
    model = train_species_model(records)
    return suggest_species(model, records.where(F.col("species") == UNIDENTIFIED))
