"""Which classes overlap pair by pair, and which points repeat one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_pair_overlap(df: DataFrame, cfs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, label_a, label_b, n_rows, f2, f3 of every two classes, as if they were a dataset.

    ``cfs`` are the class statistics of ``df``.  They give each pair's bounds;
    one more pass over the rows counts those inside, each row once for every
    pair of its class.
    """
    keys = list(keys)
    one = cfs.select(*keys, "feature", F.col("label").alias("label_a"), F.struct("n", "min", "max").alias("a"))
    other = cfs.select(*keys, "feature", F.col("label").alias("label_b"), F.struct("n", "min", "max").alias("b"))
    pair = [*keys, "label_a", "label_b"]
    lo, hi = F.greatest("a.min", "b.min"), F.least("a.max", "b.max")
    span = F.greatest("a.max", "b.max") - F.least("a.min", "b.min")
    bounds = (
        one.join(other, [*keys, "feature"])
        .filter("label_a < label_b")
        .groupBy(*pair)
        .agg(
            F.first(F.col("a.n") + F.col("b.n")).alias("n_rows"),
            F.min(span).alias("least_span"),
            F.product(F.try_divide(F.greatest(hi - lo, F.lit(0.0)), span)).alias("volume"),
            F.sort_array(F.collect_list(F.struct("feature", lo.alias("lo"), hi.alias("hi")))).alias("bounds"),
        )
    )
    sides = bounds.withColumn("label", F.explode(F.array("label_a", "label_b"))).select(*pair, "label", "bounds")
    inside = F.zip_with("features", "bounds", lambda x, b: (x > b["lo"]) & (x < b["hi"]))
    counts = (
        df.select(*keys, "label", "features")
        .join(sides, [*keys, "label"])
        .select(*pair, F.posexplode(inside).alias("feature", "inside"))
        .groupBy(*pair, "feature")
        .agg(F.count_if("inside").alias("n_inside"))
        .groupBy(*pair)
        .agg(F.min("n_inside").alias("fewest"))
    )
    return bounds.join(counts, pair).select(
        *pair,
        "n_rows",
        F.when(F.col("least_span") > 0, F.col("volume")).alias("f2"),
        ((F.col("n_rows") - F.col("fewest")) / F.col("n_rows")).alias("f3"),
    )


def repeated_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n_rows, n_vectors, n_repeated, n_conflicting, best_accuracy.

    Vectors are equal when all their numbers are, 0.0 and -0.0 included.  The
    best accuracy is that of naming each vector's most frequent class.
    """
    keys = list(keys)
    per_class = df.groupBy(*keys, "features", "label").agg(F.count(F.lit(1)).alias("n"))
    vectors = per_class.groupBy(*keys, "features").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("classes"), F.max("n").alias("most")
    )
    return vectors.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_vectors"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_repeated"),
        F.sum(F.when(F.col("classes") > 1, F.col("n")).otherwise(0)).alias("n_conflicting"),
        (F.sum("most") / F.sum("n")).alias("best_accuracy"),
    )
