"""Jobs over KEEL datasets: catalogue, reading, validation, encoding, measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.functions.text import double_text
from labelgauge.operators import measures, neighbors, sampling
from labelgauge.sources import keel as K
from labelgauge.plans.lineage import reliable_checkpoint, saved, scratch_path
from labelgauge.sources.tables import read_table


def _raw(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "keel_headers"), read_table(spark, base, "keel_lines")


def keel_schema(spark: SparkSession, base: str) -> DataFrame:
    """Per KEEL set: the attribute catalogue declared by its header."""
    return K.keel_schema(read_table(spark, base, "keel_headers"))


def keel_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per KEEL set: whether every data line can be read and encoded."""
    return K.keel_validation(*_raw(spark, base))


def keel_bad_lines(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """KEEL data lines that cannot be encoded, with the reason, written to the quarantine ``table``."""
    return saved(K.bad_lines(*_raw(spark, base)), "bad-keel-lines", table)


def read_keel(spark: SparkSession, base: str) -> DataFrame:
    """Typed values per (data line, attribute); missing values are NULL."""
    enc = K.encoded_lines(*_raw(spark, base), errors=K.STRUCTURAL)
    lf = K.long_fields(enc)
    missing = F.col("text") == "?"
    return lf.select(
        "set_id", "line_no", F.col("name").alias("attribute"),
        F.when(~missing, F.col("text")).alias("text"),
        F.when(F.col("kind").isin("integer", "real"), F.col("number")).alias("number"),
    )


def minmax_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Numeric inputs scaled by their declared range; unranged pass through."""
    enc = K.encoded_lines(*_raw(spark, base), errors=K.STRUCTURAL)
    lf = K.long_fields(enc).filter(
        F.col("kind").isin("integer", "real") & (F.col("role") == "input")
    )
    return lf.select("set_id", "line_no", F.col("name").alias("attribute"),
                     F.col("scaled").alias("value"))


def encode_nominal(spark: SparkSession, base: str) -> DataFrame:
    """Nominal inputs as evenly spaced codes in [0, 1]; missing stays NULL."""
    lf = K.long_fields(K.encoded_lines(*_raw(spark, base))).filter(
        (F.col("kind") == "nominal") & (F.col("role") == "input")
    )
    return lf.select(
        "set_id", "line_no", F.col("name").alias("attribute"),
        F.when(F.col("text") != "?", F.col("value")).alias("value"),
    )


def index_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each line's class as its 0-based declared position; missing is NULL."""
    lab = K.to_labeled(K.encoded_lines(*_raw(spark, base)))
    return lab.select(
        "set_id", "line_no", F.when(F.col("label") >= 0, F.col("label")).alias("label")
    )


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """Every input and output field encoded, with -1.0 for missing values."""
    lf = K.long_fields(K.encoded_lines(*_raw(spark, base))).filter(
        F.col("role").isin("input", "output")
    )
    return lf.select("set_id", "line_no", F.col("name").alias("attribute"), "value")


def denormalize(spark: SparkSession, base: str) -> DataFrame:
    """Encoded numeric inputs mapped back to declared units (-1.0 is data)."""
    lf = K.long_fields(K.encoded_lines(*_raw(spark, base))).filter(
        F.col("kind").isin("integer", "real") & (F.col("role") == "input")
    )
    v = F.col("value")
    ranged = F.col("min").isNotNull() & F.col("max").isNotNull()
    return lf.select(
        "set_id", "line_no", F.col("name").alias("attribute"),
        F.when(ranged, v * (F.col("max") - F.col("min")) + F.col("min")).otherwise(v)
        .alias("value"),
    )


def keel_to_labeled(spark: SparkSession, base: str) -> DataFrame:
    """Each KEEL line as encoded features plus the class index."""
    return K.to_labeled(K.encoded_lines(*_raw(spark, base)))


def keel_to_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each KEEL line as one vector, class index last."""
    return K.to_vectors(K.encoded_lines(*_raw(spark, base)))


def keel_to_csv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Each readable KEEL set as headerless numeric CSV lines.

    They are also written as text, to ``<folder>/set_id=<set>``: the files of a
    set in name order hold its lines in order.
    """
    lines = saved(keel_to_vectors(spark, base).select(
        "set_id", "line_no",
        F.array_join(F.transform("vector", double_text), ",").alias("line"),
    ), "keel-csv-lines")
    ordered = lines.repartitionByRange("set_id", "line_no").sortWithinPartitions("set_id", "line_no")
    ordered.select("set_id", "line").write.partitionBy("set_id").text(
        folder or scratch_path(spark, "keel-csv")
    )
    return lines


def keel_frame(spark: SparkSession, base: str) -> DataFrame:
    """Encoded labelled rows of every readable KEEL set, id = line number.

    Parsed once and checkpointed: the measures read their rows more than
    once, and the text parsing, header catalogue and failure check are then
    not repeated per read.
    """
    return reliable_checkpoint(keel_to_labeled(spark, base).withColumnRenamed("line_no", "id"))


def keel_classic_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per KEEL set: the seven classic measures of its encoded rows."""
    m = measures.classic_measures(keel_frame(spark, base), ["set_id"])
    return m.select("set_id", "n_rows", "n_classes", "f1", "f2", "log10_f2",
                    "f3", "f4", "t2", "c1", "c2")


def keel_neighborhood_density(spark: SparkSession, base: str) -> DataFrame:
    """Per KEEL set: ND with k = 1 over the encoded rows, id = line number."""
    tagged = sampling.tag_samples(keel_frame(spark, base), "id")
    return neighbors.neighborhood_density(tagged, ["set_id"], k=1)
