"""The seven classic complexity measures, F1-F4, T2, C1 and C2.

All of them come from two passes over the rows: the class statistics
(``stats.class_feature_stats``) and one overlap pass with the bounds joined
back.  The statistics are written once, so Spark sends the small bounds to the
rows and leaves the rows where they are.  F1, F2, T2, C1 and C2 are roll-ups of the statistics table; F3 and F4
come from the same overlap counts.  Undefined values are NULL:

* F1: largest Fisher ratio over non-constant features, +Infinity when a
  feature has no within-class scatter, 0 when every feature is constant.
* F2: product of per-feature overlap/span ratios, NULL when a span is 0;
  ``log10_f2`` is summed in log space so wide datasets do not underflow.
* F3: largest share of rows outside one feature's overlap interval.
* F4: share of rows outside the overlap interval of at least one feature.
* T2: rows per feature.  C1: normalised class entropy.  C2: imbalance ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgauge.operators import overlap, stats
from labelgauge.plans.lineage import saved

MEASURES = ("F1", "F2", "F3", "F4", "T2", "C1", "C2")


def f1_from_summary(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, f1."""
    return summary.groupBy(*keys).agg(
        F.coalesce(F.max("ratio"), F.lit(0.0)).alias("f1")
    )


def f1_one_class(cfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, label, f1 with only that class in the between-class numerator.

    A feature without within-class scatter gives +Infinity, but 0 for a class
    whose mean is the overall mean.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "feature")
    x = cfs.select(
        *keys, "label", "feature", "n", "mean",
        (F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)).alias("mean_all"),
        F.sum(F.col("n") * F.col("variance")).over(w).alias("within_ss"),
        F.min("min").over(w).alias("fmin"),
        F.max("max").over(w).alias("fmax"),
    )
    dev = F.col("mean") - F.col("mean_all")
    num = F.col("n") * dev * dev
    ratio = (
        F.when(F.col("fmin") == F.col("fmax"), F.lit(None).cast("double"))
        .when((F.col("within_ss") == 0) & (num > 0), F.lit(float("inf")))
        .otherwise(F.coalesce(F.try_divide(num, F.col("within_ss")), F.lit(0.0)))
    )
    return x.groupBy(*keys, "label").agg(F.coalesce(F.max(ratio), F.lit(0.0)).alias("f1"))


def f2_from_summary(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, f2, log10_f2."""
    span = F.col("range_max") - F.col("range_min")
    ratio = F.try_divide(F.greatest(F.col("hi") - F.col("lo"), F.lit(0.0)), span)
    agg = summary.groupBy(*keys).agg(
        F.count_if(span == 0).alias("zero_spans"),
        F.product(F.when(span != 0, ratio)).alias("prod"),
        F.count_if((span != 0) & (ratio == 0)).alias("zero_ratios"),
        F.sum(F.when(span != 0, F.log10(ratio))).alias("log_sum"),
    )
    f2 = F.when(F.col("zero_spans") > 0, F.lit(None).cast("double")).otherwise(
        F.when(F.col("zero_ratios") > 0, F.lit(0.0)).otherwise(F.col("prod"))
    )
    log10_f2 = F.when(
        (F.col("zero_spans") == 0) & (F.col("zero_ratios") == 0), F.col("log_sum")
    )
    return agg.select(*keys, f2.alias("f2"), log10_f2.alias("log10_f2"))


def balance_measures(cfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, n_rows, n_features, n_classes, t2, c1, c2, from the class statistics."""
    return balance_of_classes(
        cfs.groupBy(*keys, "label").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("d")), keys
    )


def balance_of_classes(sizes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The same measures from one row per class: keys, label, its rows ``n`` and features ``d``."""
    keys = list(keys)
    per_class = sizes.withColumnRenamed("n", "n_i")
    totals = per_class.groupBy(*keys).agg(
        F.sum("n_i").alias("n_rows"),
        F.count(F.lit(1)).alias("n_classes"),
        F.max("d").alias("n_features"),
    )
    j = per_class.join(totals, keys) if keys else per_class.crossJoin(totals)
    p = F.col("n_i") / F.col("n_rows")
    c = F.col("n_classes")
    agg = j.groupBy(*keys).agg(
        F.first("n_rows").alias("n_rows"),
        F.first("n_features").cast("bigint").alias("n_features"),
        F.first("n_classes").alias("n_classes"),
        F.sum(-p * F.log(p)).alias("entropy"),
        F.sum(F.try_divide(F.col("n_i"), F.col("n_rows") - F.col("n_i"))).alias("imb"),
    )
    return agg.select(
        *keys,
        "n_rows",
        "n_features",
        "n_classes",
        (F.col("n_rows") / F.col("n_features")).alias("t2"),
        F.when(c > 1, F.col("entropy") / F.log(c.cast("double"))).alias("c1"),
        F.when(c > 1, (c - 1) / c * F.col("imb")).alias("c2"),
    )


def classic_measures(
    df: DataFrame, keys: Sequence[str] = (), zero_floor: bool = False
) -> DataFrame:
    """keys, n_rows, n_features, n_classes, f1, f2, log10_f2, f3, f4, t2, c1, c2."""
    keys = list(keys)
    cfs = saved(stats.class_feature_stats(df, keys), "class-statistics")
    summary = overlap.feature_summary(cfs, keys, zero_floor=zero_floor)
    bounds = overlap.bound_arrays(summary, keys)
    counts = overlap.overlap_counts(df, bounds, keys)
    parts = [
        balance_measures(cfs, keys),
        f1_from_summary(summary, keys),
        f2_from_summary(summary, keys),
        overlap.efficiency_measures(counts, keys),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, keys) if keys else out.crossJoin(p)
    return out.select(
        *keys, "n_rows", "n_features", "n_classes",
        "f1", "f2", "log10_f2", "f3", "f4", "t2", "c1", "c2",
    )


def measures_long(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, metric, value: the wide measure row unpivoted to F1..C2."""
    keys = list(keys)
    return wide.unpivot(
        keys, [m.lower() for m in MEASURES], "metric", "value"
    ).withColumn("metric", F.upper("metric"))
