"""Headerless numeric CSV: each line holds the features, then the label.

The parser works on a table of text lines (``set_id, line_no, line``); files are
read and measured by ``plans.file_queries``.  A line is good when it splits on commas into
``n_features + 1`` fields that are all decimal numbers (sign and exponent
allowed) after trimming white space and carriage returns.  A dataset with any
bad line fails whole: it yields no rows and its first bad line is reported.
Failing datasets are found by one aggregation per dataset and removed with
an anti-join, so a large dataset is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgauge.plans.lineage import without_failing_sets

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPACE = r"^[\s]+|[\s]+$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, SPACE, "")


def number_fields(line: Column) -> tuple[Column, Column]:
    """The numbers of a line, NULL where a field is none, and a message on the first such field."""
    fields = F.transform(F.split(line, ",", -1), _trimmed)
    fault = F.get(F.filter(fields, lambda x: ~x.rlike(NUMBER)), F.lit(0))
    numbers = F.transform(fields, lambda x: F.when(x.rlike(NUMBER), x.try_cast("double")))
    return numbers, F.concat(F.lit("not a number: '"), fault, F.lit("'"))


def parse_fields(lines: DataFrame, width_col: str = "n_features") -> DataFrame:
    """Adds ``fields`` (trimmed texts), ``good`` and ``error`` for each line."""
    fields = F.transform(F.split(F.col("line"), ",", -1), _trimmed)
    checked = lines.withColumn("fields", fields)
    width_ok = F.size("fields") == F.col(width_col) + 1
    all_numbers = F.forall("fields", lambda x: x.rlike(NUMBER))
    error = (
        F.when(F.col(width_col).isNull(), F.lit("unknown dataset"))
        .when(~width_ok, F.concat(F.lit("expected "), (F.col(width_col) + 1).cast("string"),
                                  F.lit(" fields, found "), F.size("fields").cast("string")))
        .when(~all_numbers, F.concat(F.lit("not a number: '"),
                                     F.element_at(F.filter("fields", lambda x: ~x.rlike(NUMBER)), 1),
                                     F.lit("'")))
    )
    return checked.withColumn("error", error).withColumn("good", F.col("error").isNull())


def parsed_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of the catalogued datasets with their fields and checks (see ``parse_fields``)."""
    return parse_fields(lines.join(catalog, "set_id"))


def csv_validation(
    lines: DataFrame, catalog: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """Per dataset in ``catalog`` (set_id, n_features): n_lines, n_bad, first_bad_line, ok.

    ``parsed`` (from ``parsed_lines``) saves parsing the text again.
    """
    parsed = parsed if parsed is not None else parsed_lines(lines, catalog)
    per_set = parsed.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.min(F.when(~F.col("good"), F.col("line_no"))).alias("first_bad_line"),
    )
    out = catalog.select("set_id").join(per_set, "set_id", "left")
    return out.select(
        "set_id",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_bad"), F.lit(0)).cast("bigint").alias("n_bad"),
        "first_bad_line",
        (F.coalesce(F.col("n_bad"), F.lit(0)) == 0).alias("ok"),
    )


def csv_failures(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Failing datasets with their first bad line and a message naming both."""
    parsed = parse_fields(lines.join(catalog, "set_id")).filter(~F.col("good"))
    first = parsed.groupBy("set_id").agg(
        F.min_by(F.struct("line_no", "error"), F.col("line_no")).alias("first")
    )
    return first.select(
        "set_id",
        F.col("first.line_no").alias("line_no"),
        F.concat(
            F.lit("dataset "), F.col("set_id").cast("string"), F.lit(": line "),
            F.col("first.line_no").cast("string"), F.lit(": "), F.col("first.error"),
        ).alias("message"),
    )


def labelled_rows(
    lines: DataFrame, catalog: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """set_id, line_no, features (array<double>), label (double) of good datasets only.

    Each failing dataset is logged with its first bad line.
    """
    parsed = parsed if parsed is not None else parsed_lines(lines, catalog)
    good = without_failing_sets(parsed, ~F.col("good"))
    nums = F.transform("fields", lambda x: x.try_cast("double"))
    return good.select(
        "set_id",
        "line_no",
        F.slice(nums, 1, F.col("n_features")).alias("features"),
        F.element_at(nums, -1).alias("label"),
    )
