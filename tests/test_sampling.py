"""The seeded split hash and the samples built on it."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from labelgauge.functions.hashing import unit_hash
from labelgauge.operators import sampling


def _u(salt, i, seed=123456789):
    return int(hashlib.md5(f"{seed}:{salt}:{i}".encode()).hexdigest()[:8], 16) / 2**32


def test_unit_hash_is_the_md5_rule(spark):
    ids = [0, 1, 7, 123456789, -5, 2**62 + 11]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r["id"]: r["u"] for r in df.select("id", unit_hash("split", "id").alias("u")).collect()}
    assert got == {i: _u("split", i) for i in ids}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "id")
    a = sampling.tag_samples(df.repartition(1), "id").collect()
    b = sampling.tag_samples(df.repartition(13), "id").collect()
    assert sorted(a) == sorted(b)
    rows = {r["id"]: r for r in a}
    assert all((r["split"] == "train") == (_u("split", i) < 0.9) for i, r in rows.items())
    assert all(r["in_half"] == (r["split"] == "train" and _u("half", i) < 0.5)
               for i, r in rows.items())


def test_subsample_is_the_half_of_the_train_rows(spark):
    df = spark.range(0, 1000)
    half = {r["id"] for r in sampling.subsample(df, "id").collect()}
    tagged = sampling.tag_samples(df, "id")
    want = {r["id"] for r in tagged.filter(F.col("in_half")).collect()}
    assert half == want and 0.3 < len(half) / 1000 < 0.6
    summary = sampling.split_summary(tagged).first()
    assert summary["n_train"] + summary["n_test"] == summary["n_rows"] == 1000
