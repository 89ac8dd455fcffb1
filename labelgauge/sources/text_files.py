"""Datasets stored as text files, with every line's position in its file.

``numbered_lines`` reads whole folders of files in one job and gives each line
its position, from 0.  Spark hands a file to several tasks, cut where it likes,
so a task can only number the lines of its own cuts.  A small table of how many
lines each cut holds then says where it begins in the file, and the positions
come out the same however the files are cut.

Lines end at LF, CR or CRLF.  A folder of part files, as Spark writes them, is
one dataset whose lines run on from part to part in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelgauge.plans.lineage import saved

PART_FILE = "/part-[^/]*$"


def numbered_lines(spark: SparkSession, path: str | list[str], **columns: Column) -> DataFrame:
    """dataset, position and ``columns`` for every line of the files at ``path``.

    ``dataset`` is the path of the file or folder.  ``columns`` are expressions over
    ``line``; they are worked out once, and what they return is saved in place of
    the text.  An empty file gives no row.
    """
    text = spark.read.text(path).withColumnRenamed("value", "line")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("cut"),
        # Consecutive within a task, which reads one cut after another.
        F.monotonically_increasing_id().alias("number"),
        *[column.alias(name) for name, column in columns.items()],
    )
    lines = saved(lines, "numbered-lines")
    cuts = lines.groupBy("file", "cut").agg(F.min("number").alias("first"), F.count("*").alias("n_lines"))
    dataset = F.regexp_replace("file", PART_FILE, "")
    earlier = Window.partitionBy("dataset").orderBy("file", "cut").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))
    cuts = saved(
        cuts.withColumn("dataset", dataset).select("file", "cut", "dataset", (before - F.col("first")).alias("shift")),
        "file-cuts",
    )
    return lines.join(cuts, ["file", "cut"]).select(
        "dataset", (F.col("number") + F.col("shift")).alias("position"), *columns
    )
