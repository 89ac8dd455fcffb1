"""From raw documents to packed training windows, stage by stage.

Every stage reads what the one before it wrote, so a lost executor costs at
most the work of one stage:

1. ``quality rules`` drops documents that break a rule;
2. ``line dedup`` takes out lines that many documents share;
3. ``near dedup`` keeps one document of each class of near-duplicates;
4. ``mixing`` brings the sources to their target weights, with repeats;
5. ``packing`` tokenises the mix and fills windows of 2048 ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from labelgauge.llm.line_index import without_shared_lines
from labelgauge.llm.mixing import mix_documents
from labelgauge.llm.near_duplicates import without_near_duplicates
from labelgauge.llm.packing import pack_documents
from labelgauge.llm.quality import keep_clean
from labelgauge.plans.lineage import scratch_path
from labelgauge.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_clean(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' targets, some of them twice."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents, packed into windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
