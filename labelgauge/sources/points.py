"""The ``points`` feed: deduplication, usability checks and quarantine.

Points arrive as loads; a repeated load of a point is an identical copy, so a
point is identified by ``point_id`` alone.  A point is *usable* when its label
is present and its feature array has exactly the declared ``n_features``
entries, none NULL or NaN.  Only usable points enter the measures.

Deduplication is a hash aggregate over the point's columns (copies are equal
in all of them): partial aggregation folds copies inside each map task, so
even a point copied millions of times reaches the shuffle as one row per
task.  The dataset catalogue is joined by
``set_id`` and is small enough for Spark to broadcast by its own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgauge.functions.vectors import has_bad_entry, is_clean_vector

REASONS = ("no_features", "wrong_length", "bad_entry", "no_label")


def frame_catalog(datasets: DataFrame) -> DataFrame:
    """Datasets whose rows live in the points table: set_id, n_features, class_names."""
    return datasets.filter(F.col("origin") == "frame").select(
        "set_id", F.col("n_features").cast("int").alias("n_features"), "class_names"
    )


POINT_KEYS = ("point_id", "set_id", "features", "label")


def _usable_rows(points: DataFrame, datasets: DataFrame) -> DataFrame:
    cat = frame_catalog(datasets).select("set_id", "n_features")
    return points.join(cat, "set_id").filter(
        F.col("label").isNotNull() & is_clean_vector("features", F.col("n_features"))
    )


def usable_ids(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per usable point without its vector: point_id, set_id, label, n_features.

    For jobs that count or tag points: vectors are checked where they are read
    and never shuffled.
    """
    return _usable_rows(points, datasets).select("point_id", "set_id", "label", "n_features").distinct()


def usable_points(
    points: DataFrame, datasets: DataFrame, extra: tuple[str, ...] = ("observed_at", "loaded_at")
) -> DataFrame:
    """One row per usable point: point_id, set_id, features, label and the ``extra`` columns.

    Jobs that need no timestamps pass ``extra=()`` so that the scan reads
    only the four columns they use.

    The usability test is per row and copies are identical, so filtering
    before deduplication is exact and shrinks the shuffle.  Copies are equal
    in every column, so the deduplication is a ``distinct`` over the kept
    columns: a hash aggregate that folds copies map-side, and one whose
    shuffle every consumer of the same plan shares.
    """
    return _usable_rows(points, datasets).select(*POINT_KEYS, *extra).distinct()


def point_flags(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distinct point_id with its copy count and failure flags.

    The flags are worked out for every row as it is read.  Copies are identical
    in every column, so grouping by id and flags is grouping by point_id, as a
    hash aggregate that shuffles no vector.
    """
    cat = frame_catalog(datasets).select("set_id", "n_features")
    flagged = points.join(cat, "set_id", "left").select(
        "point_id", "set_id", "loaded_at", *flag_columns()
    )
    return flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("copies"))


def flag_columns() -> list:
    """The four failure flags of a row with ``features``, ``label`` and ``n_features``.

    ``n_features`` is NULL for a set missing from the catalogue, which makes
    any vector the wrong length.
    """
    f = F.col("features")
    no_features = f.isNull()
    wrong_length = f.isNotNull() & (
        F.col("n_features").isNull() | (F.size(f) != F.col("n_features"))
    )
    bad_entry = (
        f.isNotNull() & ~wrong_length & F.coalesce(has_bad_entry(f), F.lit(False))
    )
    no_label = F.col("label").isNull()
    return [
        no_features.alias("no_features"),
        wrong_length.alias("wrong_length"),
        bad_entry.alias("bad_entry"),
        no_label.alias("no_label"),
    ]


def first_reason() -> F.Column:
    """The first failure of a flagged row, in the order of ``REASONS``; NULL when usable."""
    return (
        F.when(F.col("no_features"), "no_features")
        .when(F.col("wrong_length"), "wrong_length")
        .when(F.col("bad_entry"), "bad_entry")
        .when(F.col("no_label"), "no_label")
    )


def validate_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per frame set: rows, distinct points, usable points and counts per failure reason."""
    flags = point_flags(points, datasets)
    usable = ~(
        F.col("no_features") | F.col("wrong_length") | F.col("bad_entry") | F.col("no_label")
    )
    per_set = flags.groupBy("set_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(usable).alias("n_usable"),
        F.count_if("no_label").alias("n_no_label"),
        F.count_if("no_features").alias("n_no_features"),
        F.count_if("wrong_length").alias("n_wrong_length"),
        F.count_if("bad_entry").alias("n_bad_entry"),
    )
    cat = frame_catalog(datasets).select("set_id")
    cols = [
        "n_rows", "n_points", "n_usable", "n_no_label",
        "n_no_features", "n_wrong_length", "n_bad_entry",
    ]
    out = cat.join(per_set, "set_id", "left")
    return out.select(
        "set_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def rejected_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Quarantine: every unusable point with the first reason it fails."""
    flags = point_flags(points, datasets)
    return (
        flags.withColumn("reason", first_reason())
        .filter(F.col("reason").isNotNull())
        .select("point_id", "set_id", "reason", "loaded_at")
    )


def index_point_labels(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Usable points with ``label_index``: the label's position in the declared classes.

    Labels missing from the declaration follow the declared ones in ascending
    code point order.  The ranking runs on the distinct (set, label) table,
    which is class-sized, never on the points themselves.
    """
    pts = usable_ids(points, datasets).select("point_id", "set_id", "label")
    return pts.join(label_index_table(pts, datasets), ["set_id", "label"]).select(
        "point_id", "set_id", "label", "label_index"
    )


def label_index_table(labelled: DataFrame, datasets: DataFrame) -> DataFrame:
    """(set_id, label, label_index) for every distinct label of each set."""
    from pyspark.sql import Window

    cat = frame_catalog(datasets).select("set_id", "class_names")
    labels = labelled.select("set_id", "label").distinct().join(cat, "set_id", "left")
    declared = F.coalesce(F.array_position(F.col("class_names"), F.col("label")), F.lit(0))
    labels = labels.withColumn("declared_pos", declared)
    n_declared = F.coalesce(F.size("class_names"), F.lit(0))
    idx = F.when(F.col("declared_pos") > 0, F.col("declared_pos") - 1).otherwise(
        F.greatest(n_declared, F.lit(0))
        + F.row_number().over(
            Window.partitionBy("set_id", F.col("declared_pos") == 0).orderBy("label")
        )
        - 1
    )
    return labels.select("set_id", "label", idx.cast("double").alias("label_index"))
