"""Tables and files that jobs write besides what they return, read back."""

from __future__ import annotations

import glob
import logging

from labelgauge.plans import keel_queries, point_queries


def _same(spark, path, rows):
    return sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, rows.collect()))


def test_quarantines_are_written(spark, odd, scratch):
    points = point_queries.rejected_points(spark, odd, f"{scratch}/points")
    lines = keel_queries.keel_bad_lines(spark, odd, f"{scratch}/lines")
    assert points.count() and _same(spark, f"{scratch}/points", points)
    assert _same(spark, f"{scratch}/lines", lines)


def test_keel_sets_become_csv_folders_in_line_order(spark, tiny, scratch):
    lines = keel_queries.keel_to_csv(spark, tiny, f"{scratch}/keel").collect()
    for s in {r.set_id for r in lines}:
        want = [r.line for r in sorted(lines, key=lambda r: r.line_no) if r.set_id == s]
        files = sorted(glob.glob(f"{scratch}/keel/set_id={s}/part-*"))
        assert [x for f in files for x in open(f, encoding="utf-8").read().splitlines()] == want


def test_a_keel_set_with_an_unreadable_number_fails_and_is_named(spark, scratch, caplog):
    header = ["@relation r", "@attribute a real", "@attribute c {x, y}", "@inputs a", "@outputs c", "@data"]
    rows = [(s, i, line) for s in (1, 2) for i, line in enumerate(header)]
    schema = "set_id bigint, line_no bigint, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/keel_headers.parquet")
    data = [(1, 6, "1.5, x"), (1, 7, "abc, y"), (2, 6, "2.5,y"), (2, 7, "?,x")]
    spark.createDataFrame(data, schema).write.parquet(f"{scratch}/keel_lines.parquet")
    with caplog.at_level(logging.WARNING):
        got = keel_queries.read_keel(spark, scratch).collect()
    assert sorted((r.set_id, r.line_no, r.attribute, r.text, r.number) for r in got if r.attribute == "a") == [
        (2, 6, "a", "2.5", 2.5), (2, 7, "a", None, None)
    ]
    assert "dataset 1: line 7: bad_number" in caplog.text
