"""Measure datasets that lie in files: numeric CSV, or a KEEL header and its data.

Both jobs take paths, read all files there at once and return one row of all
nine measures for each dataset that reads whole.  A file with a bad line fails:
it is logged with the line and gives no row.  A row's id is its position in the
file, so samples and results stay the same however the files are cut for
reading.  Each measured dataset gets a report for each mode of the measuring job:
``<output>/<dataset>/<mode>/Report.txt``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgauge.operators import neighbors, progression, sampling
from labelgauge.plans import reports
from labelgauge.plans.lineage import saved, without_failing_sets
from labelgauge.sinks.report_files import whole_reports, write_reports
from labelgauge.sources import keel
from labelgauge.sources.csv_lines import number_fields
from labelgauge.sources.text_files import numbered_lines

DATASET = ["dataset"]


def labelled_csv_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """dataset, id, features and label of every line of the CSV files that read whole.

    A file's first line sets its width: at least one feature, then the label.
    """
    numbers, fault = number_fields(F.col("line"))
    lines = numbered_lines(spark, path, numbers=numbers, fault=fault)
    widths = saved(lines.filter("position = 0").select("dataset", F.size("numbers").alias("width")), "widths")
    found = F.size("numbers")
    error = (
        F.when(F.col("width") < 2, "expected a feature and a label")
        .when(found != F.col("width"), F.format_string("expected %d fields, found %d", "width", found))
        .otherwise(F.col("fault"))
    )
    # Lines are counted from 1 in messages.
    checked = lines.join(widths, "dataset").select(
        F.col("dataset").alias("set_id"), (F.col("position") + 1).alias("line_no"), "numbers", error.alias("error")
    )
    good = without_failing_sets(checked, F.col("error").isNotNull())
    return good.select(
        F.col("set_id").alias("dataset"),
        (F.col("line_no") - 1).alias("id"),
        F.slice("numbers", 1, found - 1).alias("features"),
        F.element_at("numbers", -1).alias("label"),
    )


def dataset_name(path: Column) -> Column:
    """The last part of a path, up to its first dot."""
    return F.regexp_extract(path, r"([^/.]+)[^/]*$", 1)


def labelled_keel_files(spark: SparkSession, header_path: str | list[str], data_path: str | list[str]) -> DataFrame:
    """dataset, id, features and label of every line of the KEEL data files that read whole.

    A header and its data have the same name up to the first dot; ``dataset`` is that name.
    """

    def stored(path: str | list[str]) -> DataFrame:
        lines = numbered_lines(spark, path, line=F.col("line"))
        return lines.select(dataset_name(F.col("dataset")).alias("set_id"), (F.col("position") + 1).alias("line_no"), "line")

    rows = keel.to_labeled(keel.encoded_lines(stored(header_path), stored(data_path)))
    return rows.select(F.col("set_id").alias("dataset"), (F.col("line_no") - 1).alias("id"), "features", "label")


def all_measures(rows: DataFrame, output: str) -> DataFrame:
    """The nine measures of each dataset in ``rows`` (dataset, id, features, label), with its reports."""
    rows = saved(rows, "labelled-rows")
    classic, seconds = reports.timed_classic_measures(rows, DATASET)
    classic = saved(classic, "measures")

    start = time.perf_counter()
    density = saved(neighbors.neighborhood_density(sampling.tag_samples(rows, "id"), DATASET), "densities")
    density_lines = reports.single_report_lines(density, "ND", "nd", time.perf_counter() - start, DATASET)

    start = time.perf_counter()
    indexed = progression.index_labels_by_value(rows, DATASET)
    trees = progression.tree_progression(sampling.tag_samples(indexed, "id"), DATASET)
    tree_lines = reports.single_report_lines(trees, "DTP", "dtp", time.perf_counter() - start, DATASET)

    lines = {
        "ClassicMetrics": reports.classic_report_lines(classic, seconds, DATASET), "ND": density_lines, "DTP": tree_lines
    }
    for mode, text in lines.items():
        target = F.concat_ws("/", F.lit(output.rstrip("/")), dataset_name(F.col("dataset")), F.lit(mode))
        write_reports(whole_reports(text, *DATASET).withColumn("target", target))
    return classic.join(density.drop("n_test"), DATASET, "left").join(trees, DATASET, "left").select(
        *DATASET, "n_rows", "n_features", "n_classes",
        "f1", "f2", "log10_f2", "f3", "f4", "t2", "c1", "c2",
        "n_train", "n_half", "n_test", "dist_full", "dist_half", "nd", "acc_full", "acc_half", "dtp",
    )


def measure_csv_files(spark: SparkSession, path: str | list[str], output: str | None = None) -> DataFrame:
    """All nine measures of each headerless numeric CSV file at ``path``."""
    return all_measures(labelled_csv_files(spark, path), output or reports.default_output(spark, "csv-file-reports"))


def measure_keel_files(
    spark: SparkSession, header_path: str | list[str], data_path: str | list[str], output: str | None = None
) -> DataFrame:
    """All nine measures of each KEEL data file, read by the header of the same name."""
    rows = labelled_keel_files(spark, header_path, data_path)
    return all_measures(rows, output or reports.default_output(spark, "keel-file-reports"))
