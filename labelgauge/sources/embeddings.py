"""Shared ``embeddings`` table as a labelled frame.

Rows need a label and an embedding without NULL or NaN entries; the rest are
dropped and counted.  Entries are widened from float to double before any
arithmetic.  All kept vectors must share one width: a mixed table fails at
run time with an error naming one offending ``vec_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgauge.functions.vectors import has_bad_entry


def _kept(emb: DataFrame):
    return (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.coalesce(has_bad_entry("embedding"), F.lit(True))
    )


def embedding_frame(emb: DataFrame) -> DataFrame:
    """Kept rows: id (vec_id), features (array<double>), label; width-checked."""
    kept = emb.filter(_kept(emb)).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("features"),
        "label",
    )
    widths = kept.agg(
        F.min(F.size("features")).alias("w_min"),
        F.max(F.size("features")).alias("w_max"),
        F.max_by("id", F.size("features")).alias("w_id"),
    )
    check = F.when(
        F.col("w_min") != F.col("w_max"),
        F.raise_error(
            F.concat(
                F.lit("embeddings differ in length; vec_id "),
                F.col("w_id").cast("string"),
                F.lit(" has "),
                F.col("w_max").cast("string"),
                F.lit(" entries, others "),
                F.col("w_min").cast("string"),
            )
        ),
    )
    return kept.crossJoin(widths.select(check.cast("boolean").alias("_bad"))).filter(
        F.coalesce(F.col("_bad"), F.lit(True))
    ).drop("_bad")


def dropped_count(emb: DataFrame) -> DataFrame:
    """One row: n_dropped."""
    return emb.agg(F.count_if(~_kept(emb)).alias("n_dropped"))
