"""Earlier versions of rows, against a plain search."""

import random

from pyspark.sql import functions as F

from reportlake.operators.asof import with_version_before


def test_last_version_before_each_row(spark):
    rng = random.Random(4)
    # One key holds most rows, and many share a time.
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(rng.choice(keys), rng.randrange(300), i) for i in range(3000)]
    versions = [(rng.choice(keys), rng.randrange(300), rng.randrange(3000)) for _ in range(400)]
    left = spark.createDataFrame(rows, "k string, at int, id int").withColumn("task", F.lit("x"))
    right = spark.createDataFrame(versions, "k string, at int, id int").repartition(3)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small tables on many tasks
    try:
        got = with_version_before(left, right, ["k"], ["at", "id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(got) == len(rows)
    for r in got:
        earlier = [v for v in versions if r["k"] is not None and v[0] == r["k"] and v[1:] < (r["at"], r["id"])]
        expected = max(earlier, key=lambda v: v[1:], default=None)
        assert (r["version"] and tuple(r["version"])) == expected


def test_no_versions(spark):
    left = spark.createDataFrame([("a", 1)], "k string, at int")
    assert with_version_before(left, left.limit(0), ["k"], ["at"]).first()["version"] is None
    assert with_version_before(left.limit(0), left, ["k"], ["at"]).count() == 0
