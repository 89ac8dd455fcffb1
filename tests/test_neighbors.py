"""Exact kNN join and neighbourhood density against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelgauge.operators import neighbors, sampling
from tests.brute import euclid, knn, manhattan
from tests.conftest import close


def _data(seed=3, n=300, q=40, d=3):
    rnd = random.Random(seed)
    train = [(i, [round(rnd.uniform(0, 4), 1) for _ in range(d)]) for i in range(n)]
    train += [(n + i, list(train[i][1])) for i in range(20)]  # copied vectors
    queries = [(10_000 + j, [round(rnd.uniform(0, 4), 1) for _ in range(d)]) for j in range(q)]
    queries.append((20_000, list(train[5][1])))  # equal to a training vector
    return train, queries


def _frames(spark, train, queries, sets=(1, 2)):
    t = spark.createDataFrame([(s, i, f) for s in sets for i, f in train],
                              "set_id bigint, id bigint, features array<double>")
    q = spark.createDataFrame([(s, i, f) for s in sets for i, f in queries],
                              "set_id bigint, qid bigint, features array<double>")
    return t, q


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_blocked_join_matches_brute_force(spark, metric, monkeypatch):
    # Small blocks so that every dataset spans several cells.
    monkeypatch.setattr(neighbors, "TRAIN_BLOCK", 64)
    monkeypatch.setattr(neighbors, "QUERY_BLOCK", 8)
    train, queries = _data()
    t, q = _frames(spark, train, queries)
    cands = neighbors.knn_candidates(t, q, ["set_id"], 3, metric, train_block=64, query_block=8)
    got = neighbors.rank_candidates(cands, ["set_id"], 3).collect()
    dist = euclid if metric == "euclidean" else manhattan
    by_q = {}
    for r in got:
        by_q.setdefault((r["set_id"], r["qid"]), []).append((r["rank"], r["distance"], r["nid"]))
    for s in (1, 2):
        for qid, f in queries:
            want = knn(f, train, 3, dist)
            have = sorted(by_q[(s, qid)])
            assert [h[0] for h in have] == [1, 2, 3]
            for (_, dd, nid), (wd, _) in zip(have, want):
                assert close(dd, wd, 1e-12)
                assert close(dist(f, dict(train)[nid]), dd, 1e-12)


def test_blocked_and_expression_strategies_agree(spark):
    train, queries = _data(seed=5, n=120, q=15)
    t, q = _frames(spark, train, queries, sets=(7,))
    a = neighbors.knn_join(t, q, ["set_id"], 2, strategy="blocked")
    b = neighbors.knn_join(t, q, ["set_id"], 2, strategy="expr")
    cols = ["set_id", "qid", "rank", "nid"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_average_distance_infinite_with_too_few_neighbours(spark):
    t = spark.createDataFrame([(1, 1, [0.0]), (1, 2, [0.0]), (1, 3, [2.0])],
                              "set_id bigint, id bigint, features array<double>")
    q = spark.createDataFrame([(1, 9, [0.0]), (1, 8, [1.0])],
                              "set_id bigint, qid bigint, features array<double>")
    ranked = neighbors.knn_join(t, q, ["set_id"], 3)
    got = {r["qid"]: r for r in neighbors.average_distances(ranked, q, ["set_id"], 3).collect()}
    assert got[9]["n_neighbors"] == 1 and got[9]["avg_distance"] == math.inf
    assert got[8]["n_neighbors"] == 3 and close(got[8]["avg_distance"], 1.0)


def test_neighborhood_density_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i * 7919 + 13, [round(rnd.gauss(0, 1), 2), round(rnd.gauss(0, 1), 2)]) for i in range(400)]
    df = spark.createDataFrame([(1, i, f) for i, f in rows], "set_id bigint, id bigint, features array<double>")
    tagged = sampling.tag_samples(df, "id")
    got = neighbors.neighborhood_density(tagged, ["set_id"], k=1).first()
    tags = {r["id"]: (r["split"], r["in_half"]) for r in tagged.collect()}
    train = [(i, f) for i, f in rows if tags[i][0] == "train"]
    half = [(i, f) for i, f in train if tags[i][1]]
    test = [(i, f) for i, f in rows if tags[i][0] == "test"]

    def mean_nn(side):
        ds = [knn(f, side, 1) for _, f in test]
        return sum(x[0][0] if x else math.inf for x in ds) / len(ds)

    full, hf = mean_nn(train), mean_nn(half)
    assert got["n_test"] == len(test)
    assert close(got["dist_full"], full) and close(got["dist_half"], hf)
    assert close(got["nd"], 100 * abs(full - hf) / full)


def test_density_by_k_shares_one_pass(spark):
    rnd = random.Random(2)
    rows = [(1, i, [rnd.random(), rnd.random()]) for i in range(200)]
    tagged = sampling.tag_samples(
        spark.createDataFrame(rows, "set_id bigint, id bigint, features array<double>"), "id"
    )
    d = neighbors.side_distances(tagged, ["set_id"], (1, 3))
    per_k = neighbors.density_from_distances(d, ["set_id"], by_k=True)
    one = neighbors.neighborhood_density(tagged, ["set_id"], k=1).first()
    k1 = per_k.filter(F.col("k") == 1).first()
    assert close(one["nd"], k1["nd"])
    k3 = per_k.filter(F.col("k") == 3).first()
    assert k3["dist_full"] >= k1["dist_full"]


@pytest.mark.parametrize("block", [1000, 40])
@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_tied_neighbours_match_brute_force(spark, metric, block):
    """Whole-number coordinates, so that most distances are tied; one block, then many shells."""
    rnd = random.Random(block)
    train = [(i * 37 % 1009, [float(rnd.randint(0, 3)) for _ in range(3)]) for i in range(500)]
    train += [(2000 + i, [9.0, 9.0, 9.0]) for i in range(60)]
    queries = [(j, [float(rnd.randint(0, 3)) for _ in range(3)]) for j in range(60)] + [(99, [9.0, 9.0, 9.0])]
    t, q = _frames(spark, train, queries)
    t = t.withColumn("all", F.lit(True)).withColumn("even", F.col("id") % 2 == 0)
    cands = neighbors.knn_candidates(
        t, q, ["set_id"], 4, metric, ["all", "even"], train_block=block, query_block=7, whole_blocks=1
    )
    got = {}
    for r in neighbors.rank_candidates(cands, ["set_id"], 4).collect():
        got.setdefault((r.set_id, r.qid, r.side), []).append((r["rank"], r.distance, r.nid))
    dist = euclid if metric == "euclidean" else manhattan
    for qid, f in queries:
        for side, rows in (("all", train), ("even", [x for x in train if x[0] % 2 == 0])):
            want = [(n, d, i) for n, (d, i) in enumerate(knn(f, rows, 4, dist), 1)]
            assert sorted(got[1, qid, side]) == sorted(got[2, qid, side]) == want
    if block == 1000:
        assert cands.groupBy("set_id", "qid", "side").count().agg(F.max("count")).first()[0] == 4


def test_far_shells_are_not_searched(spark):
    rows = [(1, i, [float(i), 0.0]) for i in range(2000)]
    t = spark.createDataFrame(rows, "set_id bigint, id bigint, features array<double>")
    q = t.filter("id % 100 = 50").withColumnRenamed("id", "qid")
    cands = neighbors.knn_candidates(t, q, ["set_id"], 2, train_block=50, query_block=5, whole_blocks=1)
    # At most two rows for each query and block: its own shell and the one or two beside it.
    assert cands.count() <= 20 * 2 * 3
    got = neighbors.rank_candidates(cands, ["set_id"], 2).collect()
    assert sorted((r.qid, r.nid) for r in got) == sorted((r.qid, r.qid + s) for r in q.collect() for s in (-1, 1))


def test_rows_are_copied_once_for_each_large_block(spark):
    t = spark.range(3000).select(F.lit(1).alias("set_id"), "id", F.array(F.rand(1), F.rand(2)).alias("features"))
    q = t.withColumnRenamed("id", "qid")
    plan = neighbors.cell_plan(t, q, ["set_id"], neighbors.TRAIN_BLOCK, neighbors.QUERY_BLOCK)
    refs, queries, _ = neighbors.blocked_sides(t, q, ["set_id"], plan)
    assert (refs.count(), queries.count()) == (3000, 3000)


def test_rows_are_not_copied_for_several_blocks(spark, monkeypatch):
    """Stored rows are read where they lie, so what is written does not grow with the number of blocks."""
    dealt = []
    monkeypatch.setattr(neighbors, "blocked_sides", lambda *sides: dealt.append(sides))
    train, queries = _data(seed=8)
    t, q = _frames(spark, train, queries)
    got = neighbors.rank_candidates(neighbors.knn_candidates(t, q, ["set_id"], 2, train_block=100, query_block=9), ["set_id"], 2)
    want = {(s, j, i, round(d, 9)) for s in (1, 2) for j, f in queries for d, i in knn(f, train, 2)}
    assert {(r.set_id, r.qid, r.nid, round(r.distance, 9)) for r in got.collect()} == want
    assert not dealt


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_rows_passed_over_hold_no_neighbour(metric):
    """Several tiles in order of their distance from a pivot, with and without a bound that is known before."""
    rnd = np.random.default_rng(4)
    pivot = np.array([1.0, 2.0])
    t, q = rnd.normal(size=(5000, 2)), rnd.normal(size=(600, 2))
    t, q = (x[np.argsort(neighbors._distances(x, pivot, metric))] for x in (t, q))
    reach = tuple(neighbors._distances(x, pivot, metric) for x in (q, t))
    exact = np.array([np.sort(neighbors._distances(x[None], t, metric))[:3] for x in q])
    for limit in (None, exact[:, 2]):
        row, _, distance = neighbors._nearest(q, t, np.arange(len(t)), 3, metric, True, limit, reach)
        at = np.lexsort((distance, row))
        assert np.allclose(distance[at].reshape(-1, 3), exact, rtol=1e-12)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_rows_as_far_from_the_pivot_are_passed_over(metric, monkeypatch):
    """Rows on a ring around the pivot: their distances from it tell none apart, the boxes they lie in do."""
    rnd = np.random.default_rng(9)
    angle = [rnd.uniform(0, 2 * np.pi, n) for n in (3000, 20_000)]
    q, t = (np.column_stack([np.cos(a), np.sin(a)]) for a in angle)
    compared, estimate = [], neighbors._estimate

    def counted(*sides):
        rough, error = estimate(*sides)

        def measured(i, j):
            compared.append(rough(i, j))
            return compared[-1]

        return measured, error

    monkeypatch.setattr(neighbors, "_estimate", counted)
    reach = tuple(np.ones(len(x)) for x in (q, t))
    row, _, distance = neighbors._nearest(q, t, np.arange(len(t)), 1, metric, True, None, reach)
    exact = [neighbors._distances(x[None], t, metric).min() for x in q]
    assert np.allclose(distance[np.argsort(row)], exact, rtol=1e-12)
    assert sum(x.size for x in compared) < len(q) * len(t) / 4


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
@pytest.mark.parametrize("offset", [0.0, 1e9, 1e200])
def test_rough_distances_lose_no_neighbour(metric, offset):
    """Copies of queries, tied distances and large offsets, over several tiles."""
    rnd = np.random.default_rng(7)
    t = rnd.integers(0, 12, (2500, 4)).astype(float)
    q = rnd.integers(0, 12, (300, 4)).astype(float)
    t[:50] = q[:50]
    t[:, 0] += offset
    q[:, 0] += offset
    row, near, distance = neighbors._nearest(q, t, np.arange(len(t)), 3, metric, True)
    for i, x in enumerate(q):
        exact = np.abs(t - x).sum(axis=1) if metric == "manhattan" else np.sqrt(np.square(t - x).sum(axis=1))
        want = [j for j in np.lexsort((np.arange(len(t)), exact)) if exact[j] > 0][:3]
        assert sorted(near[row == i]) == sorted(want)
        assert np.allclose(np.sort(distance[row == i]), exact[want], rtol=1e-12)
