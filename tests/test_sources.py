"""CSV and KEEL readers on small files made up for the tests."""

from __future__ import annotations

from labelgauge.sources import csv_lines as C
from labelgauge.sources import keel as K

LSCHEMA = "set_id bigint, line_no bigint, line string"


def test_csv_mixed_number_styles_and_bad_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, 0, "3,0.2500,1"), (1, 2, " 1.250e-01 , -2 ,1.0\r"), (1, 5, "+.5,7.,2"),
            (2, 0, "1,2,3"), (2, 1, "1,,3"),  # empty field
            (3, 0, "1,n/a,0"),
            (4, 0, "1,2"),  # one field missing
        ],
        LSCHEMA,
    )
    cat = spark.createDataFrame([(s, 2) for s in (1, 2, 3, 4)], "set_id bigint, n_features int")
    rows = sorted(C.labelled_rows(lines, cat).collect(), key=lambda r: r["line_no"])
    assert [r["set_id"] for r in rows] == [1, 1, 1]
    assert [r["features"] for r in rows] == [[3.0, 0.25], [0.125, -2.0], [0.5, 7.0]]
    assert [r["label"] for r in rows] == [1.0, 1.0, 2.0]
    val = {r["set_id"]: r for r in C.csv_validation(lines, cat).collect()}
    assert val[1]["ok"] and not val[2]["ok"] and not val[3]["ok"] and not val[4]["ok"]
    assert val[2]["first_bad_line"] == 1
    msgs = {r["set_id"]: r["message"] for r in C.csv_failures(lines, cat).collect()}
    assert "not a number: 'n/a'" in msgs[3] and "expected 3 fields, found 2" in msgs[4]


HEADER = [
    "@relation cereal",
    "% a comment line",
    "@attribute colour {red, light blue, green}",
    "@attribute size real [1.0, 5.0]",
    "@attribute count integer",
    "@attribute kind {one}",
    "@attribute cls {yes, no}",
    "@attribute clsx real [0, 10]",
    "@inputs colour, size, count, kind, clsx",
    "@outputs cls",
    "@data",
]


def _keel(spark, data):
    headers = spark.createDataFrame([(1, i, h) for i, h in enumerate(HEADER)], LSCHEMA)
    lines = spark.createDataFrame(
        [(1, len(HEADER) + i, ln) for i, ln in enumerate(data)], LSCHEMA
    )
    return headers, lines


def test_keel_schema_roles_and_ranges(spark):
    headers, _ = _keel(spark, [])
    sch = {r["name"]: r for r in K.keel_schema(headers).collect()}
    assert list(sorted(sch)) == ["cls", "clsx", "colour", "count", "kind", "size"]
    assert sch["colour"]["domain"] == ["red", "light blue", "green"]
    assert sch["size"]["min"] == 1.0 and sch["size"]["max"] == 5.0
    assert sch["count"]["min"] is None and sch["count"]["kind"] == "integer"
    assert sch["cls"]["role"] == "output" and sch["clsx"]["role"] == "input"


def test_keel_encoding(spark):
    headers, lines = _keel(spark, ["light blue, 3.0, 12, one, no, 5", "green,?,4,one,yes,20"])
    rows = sorted(K.to_labeled(K.encoded_lines(headers, lines)).collect(), key=lambda r: r["line_no"])
    assert rows[0]["features"] == [0.5, 0.5, 12.0, 0.0, 0.5]
    assert rows[0]["label"] == 1.0
    assert rows[1]["features"] == [1.0, -1.0, 4.0, 0.0, 2.0]  # missing is -1, unclamped range
    assert rows[1]["label"] == 0.0


def test_keel_undeclared_nominal_fails_the_set(spark):
    headers, lines = _keel(spark, ["red, 1, 1, one, yes, 1", "pink, 1, 1, one, yes, 1"])
    assert K.encoded_lines(headers, lines).count() == 0
    val = K.keel_validation(headers, lines).first()
    assert not val["ok"] and val["n_unknown_nominal"] == 1


def test_keel_bad_lines_name_the_fault(spark):
    headers, lines = _keel(spark, ["red, 1, 1, one, yes, 1", "pink, 1, 1, one, yes, 1",
                                   "red, 1, one, yes, 1"])
    got = {r["line_no"] - len(HEADER): r["reason"] for r in K.bad_lines(headers, lines).collect()}
    assert got == {1: "unknown_nominal", 2: "wrong_count"}
