"""Seeded, partition-independent train/test split and half sample.

Membership is a pure function of the row id (see ``functions.hashing``):
train rows have ``u('split', id) < train`` and the half sample keeps train
rows with ``u('half', id) < fraction``.  The two salts differ so that the half
sample is an independent Bernoulli draw over the train rows.  No shuffle, no
dependence on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgauge.functions.hashing import DEFAULT_SEED, unit_hash


def holdout_split(
    df: DataFrame, id_col: str = "id", train: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Adds ``split`` ('train' or 'test')."""
    return df.withColumn(
        "split",
        F.when(unit_hash("split", id_col, seed) < F.lit(train), "train").otherwise("test"),
    )


def half_flag(id_col: str = "id", fraction: float = 0.5, seed: int = DEFAULT_SEED) -> F.Column:
    """Bernoulli flag of the half sample (meaningful on train rows)."""
    return unit_hash("half", id_col, seed) < F.lit(fraction)


def tag_samples(
    df: DataFrame,
    id_col: str = "id",
    train: float = 0.9,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Adds ``split`` and ``in_half`` (train rows kept by the half sample)."""
    s = holdout_split(df, id_col, train, seed)
    return s.withColumn("in_half", (F.col("split") == "train") & half_flag(id_col, fraction, seed))


def subsample(
    df: DataFrame,
    id_col: str = "id",
    train: float = 0.9,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The half sample: train rows kept by a seeded 50% Bernoulli draw."""
    return tag_samples(df, id_col, train, fraction, seed).filter("in_half").drop(
        "split", "in_half"
    )


def split_summary(tagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """keys, n_rows, n_train, n_test, n_half."""
    return tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if("in_half").alias("n_half"),
    )
