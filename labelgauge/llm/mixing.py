"""Mix sources to target weights over output shards.

A source's documents are put in a seeded random order and counted off in
blocks of words, through the source once and, where its target asks for more,
a second time from the start.  How many of a source's blocks go to which output
shard is drawn by a splitting tree: at each node the blocks at hand are divided
between the two halves of its shards by a multivariate hypergeometric draw, as
if all blocks had been shuffled and dealt.  A shard finds its own share by
walking down from the root, so no list of documents is ever gathered, every
block is dealt once, and reruns agree.  Documents are shuffled within a shard.

Sources are few: one row of each reaches the driver.  Defined results: a NULL
source is a source of its own, last in order; a NULL or empty text has no words
and is never taken; rows that repeat an id are mixed like any other row, and
should hold the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.llm.text import SPACE, SPACE_RUN
from labelgauge.plans.lineage import reliable_checkpoint
from labelgauge.sources.tables import read_table

SEED = 20250101
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of all documents, and the most a source may repeat.
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 1 << 14
BLOCKS_PER_SHARD = 256
#: Blocks that one splitting tree deals, at most.
TREE_BLOCKS = 1 << 29
#: A word with the white space before it.
SPACED_WORD = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
#: A source's order is counted in 4096 stretches, by the first bits of a row's place.
STRETCH_BITS = 12


def count_words(text: str) -> F.Column:
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


def target_words(sizes: list[int], weights: list[int], total: float) -> list[float]:
    """``total`` shared by weight, no source above ``REPEATS`` times its size; the excess is reshared."""
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= REPEATS * sizes[i]}
        for i in full or open_:
            targets[i] = float(REPEATS * sizes[i]) if full else unit * weights[i]
            total -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def shard_blocks(quotas: list[int], shards: int, shard: int) -> list[range]:
    """The blocks of each source that the splitting tree deals to ``shard``."""
    # The draw takes fewer than a billion blocks, so a larger mix grows several trees side by side.
    trees = -(-sum(quotas) // TREE_BLOCKS) or 1
    tree = shard * trees // shards
    low, high = (-(-n * shards // trees) for n in (tree, tree + 1))
    start = np.array([q * tree // trees for q in quotas], dtype=np.int64)
    left = np.array([q * (tree + 1) // trees for q in quotas], dtype=np.int64) - start
    while high - low > 1:
        middle = (low + high) // 2
        share = int(left.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([SEED, low, high])
        first = draw.multivariate_hypergeometric(left, share, method="marginals")
        if shard < middle:
            high, left = middle, first
        else:
            low, left, start = middle, left - first, start + first
    return [range(int(a), int(a + n)) for a, n in zip(start, left)]


def _row_key(docs: DataFrame, text_col: str = "text") -> F.Column:
    """Equal for rows with the same id and text; rows without an id differ by their texts."""
    return F.concat_ws(":", docs["doc_id"].cast("string"), F.xxhash64(docs[text_col]).cast("string"))


def _nth() -> F.Column:
    """Tells apart rows of one ``key``."""
    return F.row_number().over(Window.partitionBy("key").orderBy("key"))


def _in_order(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the words of the source that come before the row in its random order."""
    places = ["source_no", "stretch"]
    per_stretch = sizes.groupBy(*places).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("words")
    within = Window.partitionBy(*places).orderBy("place", "doc_id", "size")
    here = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (
        sizes.withColumn("here", here)
        .join(per_stretch.select(*places, before.alias("before")), places)
        .withColumn("start", F.col("before") + F.col("here"))
        .drop("before", "here")
    )


def plan_mix(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """What the mix takes of every row, next to the row's ``size`` and its source's ``target``.

    ``take`` holds the number of ``words`` from the start of the text, the
    output ``shard`` and the ``place`` there.  A row taken twice comes twice, a
    row not taken once, with a NULL.  ``key`` and ``nth`` together name a row.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(SEED), "doc_id")
    sizes = reliable_checkpoint(
        docs.select(
            "doc_id",
            _row_key(docs, text_col).alias("key"),
            F.col(source_col).alias("source"),
            count_words(text_col).alias("size"),
            place.alias("place"),
        )
    )
    found = sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    words = [r.words for r in found]
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))]
    targets = target_words(words, weights, SHARE * sum(words))
    quotas = [-(-round(t) // BLOCK_WORDS) for t in targets]
    shards = max(1, sum(quotas) // BLOCKS_PER_SHARD)

    sources = spark.createDataFrame(
        [(i, r.source, r.words, t, round(t)) for i, (r, t) in enumerate(zip(found, targets))],
        "source_no int, name string, source_size long, target double, quota long",
    )

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                yield pd.DataFrame(
                    [
                        (i, block, shard)
                        for i, blocks in enumerate(shard_blocks(quotas, shards, shard))
                        for block in blocks
                    ],
                    columns=["source_no", "block", "shard"],
                )

    dealt = spark.range(shards).mapInPandas(deal, "source_no int, block long, shard long")

    rows = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["name"])).drop("source", "name")
    rows = rows.withColumn("nth", _nth())
    rows = _in_order(rows.withColumn("stretch", F.shiftright("place", 64 - STRETCH_BITS)))
    copies = F.array(F.col("start"), F.col("start") + F.col("source_size"))
    taken = F.filter(copies, lambda at: (at < F.col("quota")) & (F.col("size") > 0))
    rows = rows.withColumn("copy", F.explode_outer(taken))
    rows = rows.withColumn("block", F.floor(F.col("copy") / BLOCK_WORDS))
    rows = rows.join(dealt, ["source_no", "block"], "left")
    take = F.struct(
        F.least("size", F.col("quota") - F.col("copy")).alias("words"),
        "shard",
        F.xxhash64(F.lit(SEED), "place", "copy").alias("place"),
    )
    return rows.select(
        "doc_id", "key", "nth", "size", "source_size", "target",
        F.when(F.col("copy").isNotNull(), take).alias("take"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents, repeats included, shuffled within output shards; columns as they were.

    The document at the end of its source's target is cut after the words it still gives.
    """
    takes = plan_mix(docs).filter("take IS NOT NULL")
    takes = takes.select("key", F.col("nth").alias("number"), "size", "take")
    whole = docs.select(_row_key(docs).alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    # As a difference, the row number is no key of the join: the texts stay where their keys put them.
    mixed = whole.withColumn("nth", _nth()).join(takes, "key").filter(F.col("nth") - F.col("number") == 0)
    words = F.regexp_extract_all("doc.text", F.lit(SPACED_WORD))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("take.words").cast("int")), "")
    text = F.when(F.col("take.words") < F.col("size"), cut).otherwise(F.col("doc.text"))
    return (
        mixed.repartition("take.shard")
        .sortWithinPartitions("take.shard", "take.place")
        .select(*[(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's target."""
    plan = plan_mix(read_table(spark, base_dir, "documents"))
    return (
        plan.groupBy("doc_id", "key", "nth", "size", "source_size", "target")
        .agg(F.coalesce(F.sum("take.words"), F.lit(0)).alias("taken"))
        .drop("key", "nth")
    )
