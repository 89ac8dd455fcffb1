"""The points feed as a stream, with per-row usability flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelgauge.sources import points as P

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The set of seen point ids grows with the feed; RocksDB keeps it on local
    disk with the checkpoint as the durable copy instead of on the JVM heap.
    The provider is recorded in each checkpoint, so a restart keeps it.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def point_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of a points Parquet file or folder, files in arrival order."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def flagged(stream: DataFrame, datasets: DataFrame) -> DataFrame:
    """Stream rows with n_features, the four failure flags, ``reason`` and ``usable``.

    The catalogue is a static, catalogue-sized table: a stream-static join
    that Spark broadcasts.
    """
    cat = P.frame_catalog(datasets).select("set_id", "n_features")
    rows = stream.join(F.broadcast(cat), "set_id", "left")
    out = rows.select(*rows.columns, *P.flag_columns())
    return out.withColumn("reason", P.first_reason()).withColumn(
        "usable", F.col("reason").isNull()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
