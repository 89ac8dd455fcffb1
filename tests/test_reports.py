"""Report lines, report files, run requests and the results merge."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from labelgauge.sinks import report_files

T0 = dt.datetime(2026, 3, 1)


def _text(target):
    with open(os.path.join(target, "Report.txt", "part-00000")) as fh:
        return fh.read()


def test_report_files_are_written_once(spark, scratch):
    lines = spark.createDataFrame(
        [(1, i, f"a{i}") for i in range(1, 30)] + [(2, 1, "b1")],
        "report_id bigint, line_no int, line string",
    )
    one, two = os.path.join(scratch, "x", "one"), f"file:{scratch}/two"
    target = F.when(F.col("report_id") == 1, one).otherwise(two)
    whole = report_files.whole_reports(lines, "report_id").withColumn("target", target)
    written = report_files.write_reports(whole).collect()
    assert {(r.target, r.written) for r in written} == {(one, True), (two, True)}
    assert _text(one).splitlines() == [f"a{i}" for i in range(1, 30)]
    assert _text(os.path.join(scratch, "two")) == "b1\n"
    # A stopped task leaves a report without its marker; only that one is written again.
    os.remove(os.path.join(one, "Report.txt", "_SUCCESS"))
    changed = whole.withColumn("lines", F.array(F.lit("changed")))
    again = report_files.write_reports(changed).collect()
    assert {(r.target, r.written) for r in again} == {(one, True), (two, False)}
    assert (_text(one), _text(os.path.join(scratch, "two"))) == ("changed\n", "b1\n")
    assert sorted(os.listdir(os.path.join(one, "Report.txt"))) == ["_SUCCESS", "part-00000"]


def _base(spark, folder):
    rnd = random.Random(4)
    pts = [(i, 1, [rnd.gauss(lab, 1), rnd.random()], str(lab), T0, T0)
           for i, lab in ((i, i % 2) for i in range(1, 121))]
    pts += [(500 + i, 3, [1.0, 2.0], None, T0, T0) for i in range(3)]  # no usable rows
    spark.createDataFrame(pts, "point_id bigint, set_id bigint, features array<double>, "
                          "label string, observed_at timestamp, loaded_at timestamp"
                          ).write.parquet(f"{folder}/points.parquet")
    spark.createDataFrame(
        [(1, "a", "frame", 2, ["0", "1"], None, T0), (2, "b", "csv", 2, None, None, T0),
         (3, "c", "frame", 2, ["x"], None, T0), (4, "d", "csv", 2, None, None, T0)],
        "set_id bigint, name string, origin string, n_features int, class_names array<string>, "
        "description string, created_at timestamp",
    ).write.parquet(f"{folder}/datasets.parquet")
    csv = [(2, i, f"{rnd.random():.4f},{rnd.random():.4f},{i % 3}") for i in range(60)]
    csv += [(4, 0, "1,2,3"), (4, 1, "1,x,3")]
    spark.createDataFrame(csv, "set_id bigint, line_no bigint, line string").write.parquet(
        f"{folder}/csv_lines.parquet")
    req = [(1, 1, "ClassicMetrics", 10, "r/one"), (2, 2, "ND", None, "r/two"),
           (3, 1, "nd", 0, "r/three"), (4, 4, "ClassicMetrics", 32, "r/four"),
           (5, 3, "ND", 256, "r/five"), (6, 1, "ClassicMetrics", 10, "r/six"),
           (7, 2, "DTP ", 10, "r/seven")]
    spark.createDataFrame(
        [(*r, T0 + dt.timedelta(hours=r[0])) for r in req],
        "request_id bigint, set_id bigint, mode string, map_tasks int, output_dir string, "
        "requested_at timestamp",
    ).write.parquet(f"{folder}/requests.parquet")
