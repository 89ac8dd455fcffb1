"""Connected classes of linked ids by alternating stars, for any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgauge.plans.lineage import reliable_checkpoint


def _star(links: DataFrame) -> DataFrame:
    """Tie what is linked to ``a`` (``a`` itself included) to the least id among it."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return tied.unionByName(own).filter("a <> b").distinct()


def classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the least id it is linked to over any path; from links ``a``, ``b``.

    Ids without a link are not returned.  A round ties first the larger and then
    the smaller neighbours of every id to the least one; the number of rounds
    grows with the logarithm of the longest path.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = reliable_checkpoint(links.distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = reliable_checkpoint(_star(larger.filter("a <> b").distinct()))
        # Sums tell whether anything moved; a finished state maps onto itself.
        now = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        state = now
