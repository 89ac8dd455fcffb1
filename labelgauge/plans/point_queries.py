"""Jobs over the ``points`` feed: validation, statistics and the classic measures.

Every job takes a SparkSession and the folder holding the tables, reads the
raw ``points`` and ``datasets`` tables, keeps the usable points (one per
point_id) and measures every frame dataset at once, keyed by ``set_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.operators import measures, overlap, redundancy, stats
from labelgauge.plans.lineage import saved
from labelgauge.sources import points as P
from labelgauge.sources.tables import read_table

KEYS = ["set_id"]


def _raw(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "points"), read_table(spark, base, "datasets")


def labelled_points(spark: SparkSession, base: str, with_time: bool = False) -> DataFrame:
    """Usable points as a labelled frame: set_id, point_id, features, label[, observed_at]."""
    pts, ds = _raw(spark, base)
    extra = ("observed_at",) if with_time else ()
    return P.usable_points(pts, ds, extra).select(
        "set_id", "point_id", "features", "label", *extra
    )


def labelled_ids(spark: SparkSession, base: str) -> DataFrame:
    """Usable points without their vectors: point_id, set_id, label, n_features."""
    return P.usable_ids(*_raw(spark, base))


def _class_sizes(spark: SparkSession, base: str) -> DataFrame:
    return stats.class_sizes(labelled_ids(spark, base), KEYS, width="n_features")


def _cfs(spark: SparkSession, base: str) -> DataFrame:
    return stats.class_feature_stats(labelled_points(spark, base), KEYS)


def validate_points(spark: SparkSession, base: str) -> DataFrame:
    """Per frame set: rows, distinct points, usable points and failures by reason."""
    return P.validate_points(*_raw(spark, base))


def rejected_points(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Every unusable point with the first reason it fails, written to the quarantine ``table``."""
    return saved(P.rejected_points(*_raw(spark, base)), "rejected-points", table)


def index_point_labels(spark: SparkSession, base: str) -> DataFrame:
    """Usable points with the class index a tree needs."""
    return P.index_point_labels(*_raw(spark, base))


def dataset_shape(spark: SparkSession, base: str) -> DataFrame:
    """Per set: usable rows, declared features, distinct classes."""
    return _class_sizes(spark, base).groupBy("set_id").agg(
        F.sum("n").alias("n_rows"),
        F.max("d").alias("n_features"),
        F.count(F.lit(1)).alias("n_classes"),
    )


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per set and class: usable rows and their share."""
    return stats.class_shares(_class_sizes(spark, base), KEYS).select(
        "set_id", "label", "n", "proportion"
    )


def feature_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: min, max, mean."""
    return stats.feature_stats(_cfs(spark, base), KEYS)


def class_feature_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per set, class and feature: n, min, max, mean, population variance."""
    return _cfs(spark, base).select(
        "set_id", "label", "feature", "n", "min", "max", "mean", "variance"
    )


def overlap_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: the shared class interval and the full range."""
    return overlap.overlap_bounds(_cfs(spark, base), KEYS)


def overlap_bounds_zero_floor(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: bounds with lo and the range top floored at zero."""
    return overlap.overlap_bounds(_cfs(spark, base), KEYS, zero_floor=True)


def fisher_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: between and within class scatter and their ratio."""
    return overlap.feature_summary(_cfs(spark, base), KEYS).select(
        "set_id", "feature", "between_ss", "within_ss", "ratio"
    )


def _counts(spark: SparkSession, base: str, zero_floor: bool = False):
    df = labelled_points(spark, base)
    cfs = saved(stats.class_feature_stats(df, KEYS), "class-statistics")
    summary = overlap.feature_summary(cfs, KEYS, zero_floor)
    return df, cfs, summary, overlap.bound_arrays(summary, KEYS)


def feature_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: rows inside the overlap interval and the share outside."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.feature_efficiency(overlap.overlap_counts(df, bounds, KEYS), KEYS)


def greedy_feature_order(spark: SparkSession, base: str) -> DataFrame:
    """Per set: features in the greedy order that best separates rows."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.greedy_feature_order(df.select("set_id", "features"), bounds, KEYS)


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per set and feature: range, overlap, Fisher ratio and efficiency, ranked."""
    df, cfs, summary, bounds = _counts(spark, base)
    fst = stats.feature_stats(cfs, KEYS)
    eff = overlap.feature_efficiency(overlap.overlap_counts(df, bounds, KEYS), KEYS)
    prof = (
        fst.join(summary.select("set_id", "feature", "lo", "hi", "ratio"), ["set_id", "feature"])
        .join(eff.select("set_id", "feature", "efficiency"), ["set_id", "feature"])
    )
    w = Window.partitionBy("set_id").orderBy(
        F.col("efficiency").desc(), F.col("ratio").desc_nulls_last(), F.col("feature")
    )
    return prof.select(
        "set_id", "feature", "min", "max", "mean", "lo", "hi", "ratio", "efficiency",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def f1_max_fisher_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per set: F1, the largest Fisher discriminant ratio."""
    return measures.f1_from_summary(overlap.feature_summary(_cfs(spark, base), KEYS), KEYS)


def f1_one_class_numerator(spark: SparkSession, base: str) -> DataFrame:
    """Per set and class: F1 with only that class in the between-class sum."""
    return measures.f1_one_class(_cfs(spark, base), KEYS)


def f2_overlap_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per set: F2, the relative volume of the class-overlap box."""
    return measures.f2_from_summary(overlap.feature_summary(_cfs(spark, base), KEYS), KEYS)


def f3_max_feature_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per set: F3, the best single-feature efficiency."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.efficiency_measures(overlap.overlap_counts(df, bounds, KEYS), KEYS).select(
        "set_id", "f3"
    )


def f4_collective_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per set: F4, the share of rows outside the overlap on some feature."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.efficiency_measures(overlap.overlap_counts(df, bounds, KEYS), KEYS).select(
        "set_id", "f4"
    )


def t2_points_per_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Per set: T2, usable rows per feature."""
    return measures.balance_of_classes(_class_sizes(spark, base), KEYS).select("set_id", "n_rows", "t2")


def c1_class_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Per set: C1, the normalised class entropy."""
    return measures.balance_of_classes(_class_sizes(spark, base), KEYS).select(
        "set_id", "n_classes", "c1"
    )


def c2_imbalance_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per set: C2, the multi-class imbalance ratio."""
    return measures.balance_of_classes(_class_sizes(spark, base), KEYS).select(
        "set_id", "n_classes", "c2"
    )


def classic_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per set: all seven classic measures in one row."""
    return measures.classic_measures(labelled_points(spark, base), KEYS)


def zero_floor_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per set: F2, F3 and F4 under zero-floored overlap bounds."""
    return measures.classic_measures(labelled_points(spark, base), KEYS, zero_floor=True).select(
        "set_id", "f2", "f3", "f4"
    )


def overlap_filter(spark: SparkSession, base: str) -> DataFrame:
    """Usable points strictly inside every feature's overlap interval."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.overlap_filter(df, bounds, KEYS).select("point_id", "set_id")


def overlap_rows_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Per set and class: points inside the overlap region on every feature."""
    df, _, _, bounds = _counts(spark, base)
    return overlap.overlap_rows_by_class(df, bounds, KEYS).select(
        "set_id", "label", "n", "n_inside", "share"
    )


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def measures_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per set and month of observation: the seven classic measures of that month."""
    df = labelled_points(spark, base, with_time=True).withColumn("month", utc_month("observed_at"))
    keys = ["set_id", "month"]
    return measures.classic_measures(df, keys).select(
        *keys, "n_rows", "f1", "f2", "f3", "f4", "t2", "c1", "c2"
    )


def class_pair_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per set and two of its classes: F2 and F3 of just those two."""
    df, cfs, _, _ = _counts(spark, base)
    return redundancy.class_pair_overlap(df, cfs, KEYS)


def repeated_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per set: points that repeat another's vector, and those that disagree on its class."""
    return redundancy.repeated_vectors(labelled_points(spark, base), KEYS)
