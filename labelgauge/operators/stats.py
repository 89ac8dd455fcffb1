"""Per-class, per-feature statistics: the shared first pass of every measure.

A labelled frame has ``features`` (array<double>, one width per dataset) and
``label``; ``keys`` names the columns that separate datasets (for example
``("set_id",)``), so that many datasets are measured by one job.

``class_feature_stats`` explodes each vector into (feature, value) rows and
aggregates them by (keys, label, feature).  Partial aggregation keeps the
shuffle at ``c * d`` rows per map task whatever the row count, and a hot
dataset or class is folded before it is shuffled.  Everything else here rolls
up that small table and never touches the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgauge.functions.vectors import positive_zero


def class_feature_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, label, feature, n, min, max, mean, variance (population)."""
    keys = list(keys)
    exploded = df.select(*keys, "label", F.posexplode("features").alias("feature", "x"))
    return exploded.groupBy(*keys, "label", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        positive_zero(F.min("x")).alias("min"),
        positive_zero(F.max("x")).alias("max"),
        F.avg("x").alias("mean"),
        F.var_pop("x").alias("variance"),
    ).withColumn("feature", F.col("feature").cast("int"))


def feature_stats(cfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, feature, min, max, mean over all rows, rolled up from class statistics."""
    keys = list(keys)
    return cfs.groupBy(*keys, "feature").agg(
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
    )


def class_sizes(df: DataFrame, keys: Sequence[str] = (), width: str | None = None) -> DataFrame:
    """keys, label, its rows ``n`` and features ``d``, by a plain count.

    ``width`` names a column that holds the number of features, for frames without vectors.
    """
    d = F.max(F.size("features") if width is None else F.col(width)).cast("bigint").alias("d")
    return df.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"), d)


def class_counts(cfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, label, n, proportion, from the class statistics of feature 0."""
    keys = list(keys)
    return class_shares(cfs.filter(F.col("feature") == 0).select(*keys, "label", "n"), keys)


def class_shares(per_class: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``proportion``: a class's rows ``n`` over those of its dataset."""
    keys = list(keys)
    total = F.sum("n").over(Window.partitionBy(*keys)) if keys else F.sum("n").over(
        Window.partitionBy()
    )
    return per_class.withColumn("proportion", F.col("n") / total)


def dataset_shape(cfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, n_rows, n_features, n_classes."""
    keys = list(keys)
    return cfs.groupBy(*keys).agg(
        F.sum(F.when(F.col("feature") == 0, F.col("n"))).alias("n_rows"),
        (F.max("feature") + 1).cast("bigint").alias("n_features"),
        F.count_distinct("label").alias("n_classes"),
    )
