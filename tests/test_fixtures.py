"""Small worked examples with known values, and the embeddings table at two scales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from labelgauge.operators import measures, neighbors, overlap, sampling, stats
from labelgauge.sources import csv_lines as C
from labelgauge.sources import embeddings as E
from labelgauge.sources import keel as K
from labelgauge.sources.tables import read_table

FX1 = ["1,2,1,0", "2,1,3,0", "4,4,5,0", "5,7,5.5,0", "6,5,2,0", "8,3,6,0",
       "3,6,4,1", "5,4,5,1", "7,2,8,1", "9,9,9,1"]


def _fx1(spark, shift=0.0):
    lines = spark.createDataFrame([(1, i, ln) for i, ln in enumerate(FX1)],
                                  "set_id bigint, line_no bigint, line string")
    cat = spark.createDataFrame([(1, 3)], "set_id bigint, n_features int")
    rows = C.labelled_rows(lines, cat)
    return rows.withColumn("features", F.transform("features", lambda x: x + F.lit(shift)))


@pytest.mark.parametrize("shift", [0.0, -10.0])
def test_fx1_measures(spark, shift):
    m = measures.classic_measures(_fx1(spark, shift), ["set_id"]).first()
    want = {"f1": 0.479208, "f2": 0.0976562, "f3": 0.7, "f4": 0.8, "t2": 10 / 3,
            "c1": 0.970951, "c2": 1.08333}
    for k, v in want.items():
        assert m[k] == pytest.approx(v, rel=1e-5), k


def test_fx1_greedy_order_and_one_class_numerator(spark):
    df = _fx1(spark)
    cfs = stats.class_feature_stats(df, ["set_id"])
    bounds = overlap.bound_arrays(overlap.feature_summary(cfs, ["set_id"]), ["set_id"])
    order = overlap.greedy_feature_order(df, bounds, ["set_id"]).orderBy("step").collect()
    assert [(r["feature"], r["n_remaining"]) for r in order] == [(2, 3), (1, 2), (0, 2)]
    one = {r["label"]: r["f1"] for r in measures.f1_one_class(cfs, ["set_id"]).collect()}
    assert one[0.0] == pytest.approx(0.191683, rel=1e-5)
    assert one[1.0] == pytest.approx(0.287525, rel=1e-5)


def test_fx2_zero_floor(spark):
    m = measures.classic_measures(_fx1(spark, -10.0), ["set_id"], zero_floor=True).first()
    assert m["f2"] == 0.0 and m["f3"] == 1.0 and m["f4"] == 1.0


def test_fx3_duplicates_and_ties(spark):
    t = spark.createDataFrame(
        [(i, [float(a), float(b)]) for i, (a, b) in enumerate([(0, 0), (3, 4), (3, 4), (6, 8), (0, 5)])],
        "id bigint, features array<double>",
    )
    q = spark.createDataFrame([(100, [0.0, 0.0]), (101, [3.0, 4.0])], "qid bigint, features array<double>")
    got = neighbors.knn_join(t, q, (), 2).orderBy("qid", "rank").collect()
    assert [(r["qid"], r["nid"], round(r["distance"], 6)) for r in got] == [
        (100, 1, 5.0), (100, 2, 5.0), (101, 4, 3.162278), (101, 0, 5.0)]
    man = neighbors.knn_join(t, q, (), 2, "manhattan").orderBy("qid", "rank").collect()
    assert [(r["qid"], r["nid"], r["distance"]) for r in man] == [
        (100, 4, 5.0), (100, 1, 7.0), (101, 4, 4.0), (101, 0, 7.0)]
    avg = neighbors.average_distances(neighbors.knn_join(t, q, (), 4), q, (), 4).orderBy("qid").collect()
    assert avg[0]["avg_distance"] == pytest.approx(6.25) and avg[1]["avg_distance"] == float("inf")


def test_fx4_keel(spark):
    header = ["@relation toy", "@attribute age integer [20, 60]", "@attribute score real",
              "@attribute colour {red, green, blue}", "@attribute site {hq}",
              "@attribute risk {low, high}", "@inputs age, score, colour, site",
              "@outputs risk", "@data"]
    data = ["30,1.5,green,hq,high", "?,-2.0,blue,hq,low", "70,0.0,?,hq,low"]
    schema = "set_id bigint, line_no bigint, line string"
    h = spark.createDataFrame([(1, i, x) for i, x in enumerate(header)], schema)
    d = spark.createDataFrame([(1, 100 + i, x) for i, x in enumerate(data)], schema)
    rows = K.to_labeled(K.encoded_lines(h, d)).orderBy("line_no").collect()
    assert [r["features"] for r in rows] == [[0.25, 1.5, 0.5, 0.0], [-1.0, -2.0, 1.0, 0.0],
                                             [1.25, 0.0, -1.0, 0.0]]
    assert [r["label"] for r in rows] == [1.0, 0.0, 0.0]


@pytest.mark.parametrize("sf,f1,f3,nd", [("sf0.001", 0.0548898, 0.22, 1.777),
                                          ("sf0.01", 0.0426451, 0.236, 1.77422)])
def test_embeddings(spark, data_root, sf, f1, f3, nd):
    frame = E.embedding_frame(read_table(spark, os.path.join(data_root, sf), "embeddings"))
    m = measures.classic_measures(frame).first()
    assert m["f1"] == pytest.approx(f1, rel=1e-5) and m["f3"] == pytest.approx(f3, rel=1e-9)
    assert m["f4"] == 1.0 and m["t2"] == pytest.approx(7.8125)
    dens = neighbors.neighborhood_density(sampling.tag_samples(frame, "id"), (), k=1).first()
    assert dens["nd"] == pytest.approx(nd, rel=1e-3)
