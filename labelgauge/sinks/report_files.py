"""Report files: one ``Report.txt`` for each row of a table, written by Spark's tasks.

A report is the folder ``<target>/Report.txt`` holding one text file and a
``_SUCCESS`` marker, the layout of a single-partition Spark text output.  The
task that has a report's row writes its text under a name of its own, renames it
and then sets the marker.  A report therefore exists whole or not at all, a task
that is repeated does no harm, and a rerun leaves finished reports as they are.

Targets may lie on any storage that Arrow opens by its address: local or shared
disks, HDFS, S3, Google or Azure storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgauge.plans.lineage import saved

REPORT_NAME = "Report.txt"
SUCCESS = "_SUCCESS"
PART = "part-00000"


def opened(target: str) -> tuple[fs.FileSystem, str]:
    """The file system of a target and the path there."""
    address = re.sub("^file:/+", "/", target.rstrip("/"))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def write_report_file(target: str, lines: list[str]) -> bool:
    """Write ``<target>/Report.txt`` unless it is finished; True when it was written."""
    store, path = opened(target)
    folder = f"{path}/{REPORT_NAME}"
    if store.get_file_info(f"{folder}/{SUCCESS}").type != fs.FileType.NotFound:
        return False
    store.create_dir(folder)
    own = f"{folder}/_{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write("".join(f"{line}\n" for line in lines).encode())
    store.move(own, f"{folder}/{PART}")
    store.open_output_stream(f"{folder}/{SUCCESS}").close()
    return True


def whole_reports(lines: DataFrame, *keys: str) -> DataFrame:
    """keys and ``lines``: the lines (line_no, line) of each report in one array."""
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy(*keys).agg(in_order.getField("line").alias("lines"))


def write_reports(reports: DataFrame) -> DataFrame:
    """Write a report for each row (target, lines); returns target and whether it was written now."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            written = [write_report_file(row["target"], row["lines"]) for row in rows]
            yield pa.record_batch({"target": batch.column("target"), "written": pa.array(written, pa.bool_())})

    tasks = reports.sparkSession.sparkContext.defaultParallelism
    spread = reports.select("target", "lines").repartition(tasks, "target")
    return saved(spread.mapInArrow(write, "target string, written boolean"), "written-reports")
