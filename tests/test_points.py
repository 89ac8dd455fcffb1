"""Point-feed checks: deduplication, usability, quarantine and label indexes."""

from __future__ import annotations

import datetime as dt

from labelgauge.sources import points as P

NAN = float("nan")
T0 = dt.datetime(2025, 1, 1)
PSCHEMA = ("point_id bigint, set_id bigint, features array<double>, label string, "
           "observed_at timestamp, loaded_at timestamp")
DSCHEMA = "set_id bigint, origin string, n_features int, class_names array<string>"


def _tables(spark):
    rows = [
        (1, 10, [1.0, 2.0], "a"),
        (1, 10, [1.0, 2.0], "a"),  # repeated load
        (1, 10, [1.0, 2.0], "a"),
        (2, 10, [3.0, 4.0], "B"),
        (3, 10, None, "a"),
        (4, 10, [1.0], "a"),
        (5, 10, [1.0, None], "a"),
        (6, 10, [NAN, 1.0], None),  # fails twice: bad entry and no label
        (7, 10, [5.0, 6.0], None),
        (8, 20, [0.0, 0.0, 0.0], "z"),
        (9, 10, [7.0, 8.0], "zz"),  # a label outside the declared classes
    ]
    pts = spark.createDataFrame([(*r, T0, T0) for r in rows], PSCHEMA)
    ds = spark.createDataFrame(
        [(10, "frame", 2, ["B", "a"]), (20, "frame", 3, ["z"]), (30, "frame", 2, ["q"]),
         (40, "csv", 3, None)],
        DSCHEMA,
    )
    return pts, ds


def test_validation_counts(spark):
    got = {r["set_id"]: r.asDict() for r in P.validate_points(*_tables(spark)).collect()}
    assert set(got) == {10, 20, 30}
    s = got[10]
    assert s["n_rows"] == 12 - 2 and s["n_points"] == 8
    assert s["n_usable"] == 3
    assert (s["n_no_features"], s["n_wrong_length"], s["n_bad_entry"], s["n_no_label"]) == (1, 1, 2, 2)
    assert got[30] == {"set_id": 30, **{k: 0 for k in s if k != "set_id"}}


def test_rejected_points_first_reason(spark):
    got = {r["point_id"]: r["reason"] for r in P.rejected_points(*_tables(spark)).collect()}
    assert got == {3: "no_features", 4: "wrong_length", 5: "bad_entry", 6: "bad_entry",
                   7: "no_label"}


def test_usable_points_once_each(spark):
    got = P.usable_points(*_tables(spark)).select("point_id").collect()
    assert sorted(r[0] for r in got) == [1, 2, 8, 9]


def test_label_index_declared_order_then_extras(spark):
    got = {(r["set_id"], r["label"]): r["label_index"]
           for r in P.index_point_labels(*_tables(spark)).collect()}
    assert got == {(10, "a"): 1.0, (10, "B"): 0.0, (10, "zz"): 2.0, (20, "z"): 0.0}
