"""The species classifier: held-out accuracy on records with a planted
signal, and one suggestion per Unidentified record of the tables."""

import random

from pyspark.sql import functions as F

from reportlake.operators import classifier
from reportlake.plans import jobs
from rowcompare import duckdb_rows


def test_held_out_accuracy_on_planted_signal(spark):
    # Made-up records: the species follows from the basin and a notes word,
    # with 10% label noise in training.
    rng = random.Random(7)
    species = ["Alpha one", "Beta two", "Gamma three"]
    rows = []
    for i in range(3000):
        s = rng.randrange(3)
        label = species[s] if rng.random() > 0.1 else species[rng.randrange(3)]
        notes = f"seen near {['reef', 'bay', 'cape'][s]} at dawn"
        rows.append(("RA", i, f"2021-0{1 + i % 9}-1{i % 9}", label, s, "stranded", notes, species[s]))
    df = spark.createDataFrame(
        rows, "form string, record_id long, observed string, species string, basin_id int, "
        "occurrence string, notes string, truth string",
    ).withColumn("observed_on", F.to_date("observed"))
    held = F.col("record_id") % 4 == 0
    model = classifier.train_species_model(df.where(~held))
    test = df.where(held).withColumn("species", F.lit(classifier.UNIDENTIFIED))
    pred = classifier.suggest_species(model, test).join(test.select("form", "record_id", "truth"), ["form", "record_id"])
    acc = pred.select(F.avg((F.col("suggested_species") == F.col("truth")).cast("double"))).first()[0]
    assert pred.count() == test.count()
    assert acc >= 0.95
    probs = [r.probability for r in pred.select("probability").collect()]
    assert all(0 < p <= 1 for p in probs)


def test_one_suggestion_per_unidentified_record(spark, odd):
    from reportlake.operators import silver as silver_ops

    _, expected = duckdb_rows(
        odd, f"SELECT form, record_id FROM ({silver_ops.BUILD_SILVER_RECORDS_SQL}) WHERE species = 'Unidentified'"
    )
    got = jobs.unidentified_species_classifier(spark, odd).collect()
    assert sorted((r.form, r.record_id) for r in got) == sorted(expected)
    assert all(r.suggested_species not in (None, classifier.UNIDENTIFIED) for r in got)


def test_records_are_built_once(spark):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def notes(i):
        built.add(1)
        return f"reef {i % 5}"

    records = spark.range(200).select(
        F.lit("RA").alias("form"), F.col("id").alias("record_id"), F.lit("2021-03-01").cast("date").alias("observed_on"),
        F.when(F.col("id") % 4 == 0, classifier.UNIDENTIFIED).otherwise("Alpha one").alias("species"),
        F.lit(1).alias("basin_id"), F.lit("stranded").alias("occurrence"), notes("id").alias("notes"),
    )
    assert len(classifier.unidentified_species_suggestions(records).collect()) == 50
    assert built.value == 200
