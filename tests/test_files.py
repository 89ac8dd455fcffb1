"""Datasets in files: stable positions however files are cut, bad files by name, all nine measures."""

from __future__ import annotations

import logging
import os
import random

import pytest
from pyspark.sql import functions as F

from labelgauge.operators import neighbors, sampling
from labelgauge.plans import file_queries as Q
from labelgauge.sources.text_files import numbered_lines
from tests.brute import classic
from tests.conftest import close

ENDS = {"lf": "\n", "cr": "\r", "crlf": "\r\n"}


def _write(path, lines, end="\n", last=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(end.join(lines) + (end if last else ""))


@pytest.fixture()
def small_cuts(spark):
    """Files cut every so many bytes, for the sizes asked for."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]

    def cut(size):
        spark.conf.set(names[0], str(size))
        spark.conf.set(names[1], "1")

    yield cut
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [211, 212, 1 << 20])
def test_positions_do_not_depend_on_the_cuts(spark, scratch, small_cuts, size):
    want = {}
    for name, end in ENDS.items():
        want[name] = ["é" * (i % 9) + str(i) if i % 7 else "" for i in range(60)]
        _write(f"{scratch}/in/{name}.txt", want[name], end, last=name != "cr")
    want["parts"] = [f"row {i}" for i in range(30)]
    for part in range(3):
        _write(f"{scratch}/in/parts/part-0000{part}-x.txt", want["parts"][part * 10 : part * 10 + 10])
    open(f"{scratch}/in/empty.txt", "w").close()
    small_cuts(size)
    found = {}
    folders = [f"{scratch}/in", f"{scratch}/in/parts"]
    for r in numbered_lines(spark, folders, line=F.col("line")).collect():
        found.setdefault(os.path.basename(r.dataset).split(".")[0], {})[r.position] = r.line
    assert found == {name: dict(enumerate(lines)) for name, lines in want.items()}


def _rows(seed, n, classes=3):
    rng = random.Random(seed)
    return [([rng.randint(-9, 9) / 4 + c, rng.random()], float(c)) for c in (rng.randrange(classes) for _ in range(n))]


def test_csv_files_are_measured_and_bad_ones_named(spark, scratch, caplog):
    data = {"a": _rows(1, 120), "b": _rows(2, 90)}
    for name, end in (("a", "\r\n"), ("b", "\r")):
        _write(f"{scratch}/in/{name}.csv", [f" {f[0]:e} ,{f[1]!r},{int(lab)}" for f, lab in data[name]], end)
    # Faulty files made up for the test.
    bad = {
        "text": (["1,2,0", "1,x,0"], "line 2: not a number: 'x'"),
        "short": (["1,2,0", "1,2,0", "1,2"], "line 3: expected 3 fields, found 2"),
        "blank": (["1,2,0", ""], "line 2: expected 3 fields, found 1"),
        "narrow": (["1", "2"], "line 1: expected a feature and a label"),
        "header": (["x,y,class", "1,2,0"], "line 1: not a number: 'x'"),
    }
    for name, (lines, _) in bad.items():
        _write(f"{scratch}/in/{name}.csv", lines)
    open(f"{scratch}/in/empty.csv", "w").close()
    with caplog.at_level(logging.WARNING):
        found = Q.measure_csv_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    for name, (_, message) in bad.items():
        assert f"in/{name}.csv: {message}" in caplog.text
    assert {os.path.basename(r.dataset) for r in found} == {"a.csv", "b.csv"}
    for r in found:
        name = os.path.basename(r.dataset)[0]
        want = classic(data[name])
        assert r.n_rows == len(data[name]) and r.n_features == 2 and r.n_classes == 3
        assert all(close(r[m], v) for m, v in want.items())
        frame = spark.createDataFrame([(i, f) for i, (f, _) in enumerate(data[name])], "id long, features array<double>")
        want = neighbors.neighborhood_density(sampling.tag_samples(frame, "id")).first()
        assert (r.n_test, *map(lambda x: round(x, 9), (r.dist_full, r.dist_half, r.nd))) == (
            want.n_test, *map(lambda x: round(x, 9), (want.dist_full, want.dist_half, want.nd)))
        assert r.n_train + r.n_test == r.n_rows and 0 <= r.acc_full <= 1
        for mode, heading, value in (("ClassicMetrics", "@F1", r.f1), ("ND", "@ND", r.nd), ("DTP", "@DTP", r.dtp)):
            with open(f"{scratch}/out/{name}/{mode}/Report.txt/part-00000") as fh:
                lines = fh.read().splitlines()
            assert float(lines[lines.index(heading) + 1]) == value


def test_keel_files_are_read_by_the_header_of_their_name(spark, scratch, caplog):
    header = [
        "@relation made up", "@attribute size real [0, 4]", "@attribute hue {red, light blue}",
        "@attribute class {no, yes}", "@inputs size, hue", "@outputs class", "@data",
    ]
    data = ["1, red, no", "4,light blue,yes", "?, red, ?"]
    for name, end in ENDS.items():
        _write(f"{scratch}/headers/{name}.txt", header, end)
        _write(f"{scratch}/data/{name}.dat", data, end)
    _write(f"{scratch}/headers/bad.txt", header)
    _write(f"{scratch}/data/bad.dat", [*data, "1,pink,no"])
    with caplog.at_level(logging.WARNING):
        rows = Q.labelled_keel_files(spark, f"{scratch}/headers", f"{scratch}/data").collect()
    assert "bad: line 4: unknown_nominal" in caplog.text
    want = [(0, [0.25, 0.0], 0.0), (1, [1.0, 1.0], 1.0), (2, [-1.0, 0.0], -1.0)]
    for name in ENDS:
        assert sorted((r.id, r.features, r.label) for r in rows if r.dataset == name) == want
    assert len(rows) == len(ENDS) * len(want)
