"""The search of fewer shells: true distances, ordered ranks, within 10% of exact."""

from __future__ import annotations

import random

from labelgauge.operators import approx_neighbors as A
from labelgauge.operators import sampling
from tests.brute import euclid, knn


def _clustered(seed, n, q, d=3):
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-20, 20) for _ in range(d)] for _ in range(6)]

    def point():
        c = rnd.choice(centres)
        return [round(x + rnd.gauss(0, 1), 2) for x in c]

    train = [(i, point()) for i in range(n)]
    train += [(n + i, list(train[i][1])) for i in range(15)]  # copied vectors
    queries = [(50_000 + j, point()) for j in range(q)] + [(60_000, list(train[3][1]))]
    return train, queries


def test_indexed_search_keeps_the_bound(spark):
    train, queries = _clustered(1, 400, 30)
    t = spark.createDataFrame([(1, i, f) for i, f in train],
                              "set_id bigint, id bigint, features array<double>")
    q = spark.createDataFrame([(1, i, f) for i, f in queries],
                              "set_id bigint, qid bigint, features array<double>")
    got = A.approx_knn_join(t, q, ["set_id"], 3, block=40).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append(r)
    ref = dict(train)
    for qid, f in queries:
        want = knn(f, train, 3)
        rows = sorted(by_q[qid], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert len({r["nid"] for r in rows}) == len(rows)
        prev = 0.0
        for r, (wd, _) in zip(rows, want):
            true = euclid(f, ref[r["nid"]])
            assert true > 0 and abs(r["distance"] - true) <= 1e-9 * true
            assert r["distance"] >= prev
            assert r["distance"] <= 1.1 * wd * (1 + 1e-12)
            prev = r["distance"]


def test_approximate_density_within_bounds(spark):
    train, _ = _clustered(2, 600, 0)
    df = spark.createDataFrame([(1, i * 31 + 7, f) for i, f in train],
                               "set_id bigint, id bigint, features array<double>")
    tagged = sampling.tag_samples(df, "id")
    from labelgauge.operators import neighbors

    exact = neighbors.neighborhood_density(tagged, ["set_id"], k=1).first()
    approx = A.approx_neighborhood_density(tagged, ["set_id"], k=1, block=40).first()
    assert approx["n_test"] == exact["n_test"]
    for c in ("dist_full", "dist_half"):
        assert exact[c] * (1 - 1e-12) <= approx[c] <= 1.1 * exact[c] * (1 + 1e-12)
