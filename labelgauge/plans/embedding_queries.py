"""Jobs over the shared ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.operators import measures
from labelgauge.sources import embeddings as E
from labelgauge.sources.tables import read_table


def embeddings_classic_measures(spark: SparkSession, base: str) -> DataFrame:
    """The seven classic measures of the embeddings table as one row."""
    emb = read_table(spark, base, "embeddings")
    frame = E.embedding_frame(emb)
    m = measures.classic_measures(frame, ())
    return m.crossJoin(E.dropped_count(emb)).select(
        "n_rows", "n_dropped", F.col("n_features").cast("int").alias("n_features"),
        "n_classes", "f1", "f2", "log10_f2", "f3", "f4", "t2", "c1", "c2",
    )
