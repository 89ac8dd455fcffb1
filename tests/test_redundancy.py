"""Class pairs, repeated vectors and order lines against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from labelgauge.operators import redundancy, stats
from labelgauge.plans import order_queries
from tests.brute import classic
from tests.conftest import close

SCHEMA = "set_id bigint, features array<double>, label string"


def _sets():
    rnd = random.Random(4)
    point = lambda i: [float(round(rnd.gauss(i, 1.2))), rnd.choice([0.0, -0.0]), rnd.uniform(0, 1 + i)]
    return {
        1: [(point(i % 4), "éEea"[i % 4]) for i in range(120)],
        2: [([float(i % 5), float(i % 3)], "xy"[i % 7 == 0]) for i in range(60)],
        3: [([1.0], "only")] * 4,
    }


def _frame(spark):
    return spark.createDataFrame([(s, f, c) for s, rows in _sets().items() for f, c in rows], SCHEMA)


def test_class_pairs_are_measured_like_datasets_of_two_classes(spark):
    df = _frame(spark)
    got = redundancy.class_pair_overlap(df, stats.class_feature_stats(df, ["set_id"]), ["set_id"]).collect()
    found = {(r.set_id, r.label_a, r.label_b): r for r in got}
    want = {}
    for s, rows in _sets().items():
        for a, b in combinations(sorted({c for _, c in rows}), 2):
            want[s, a, b] = [r for r in rows if r[1] in (a, b)]
    assert set(found) == set(want)
    for key, rows in want.items():
        m = classic(rows)
        assert found[key].n_rows == len(rows)
        assert close(found[key].f2, m["f2"]) and close(found[key].f3, m["f3"])


def test_repeated_vectors(spark):
    got = {r.set_id: r for r in redundancy.repeated_vectors(_frame(spark), ["set_id"]).collect()}
    for s, rows in _sets().items():
        by_vector = defaultdict(Counter)
        for f, c in rows:
            by_vector[tuple(x + 0.0 for x in f)][c] += 1
        sizes = [(sum(c.values()), len(c), max(c.values())) for c in by_vector.values()]
        assert tuple(got[s])[1:5] == (
            len(rows), len(sizes), sum(n for n, _, _ in sizes if n > 1), sum(n for n, k, _ in sizes if k > 1)
        )
        assert math.isclose(got[s].best_accuracy, sum(m for _, _, m in sizes) / len(rows))


def test_order_lines_measures(spark, tiny):
    rows = [(list(r.features), r.label) for r in order_queries.order_lines(spark, tiny).collect()]
    assert len(rows) == spark.read.parquet(f"{tiny}/lineitem.parquet").count()
    got = order_queries.order_lines_measures(spark, tiny).first()
    for name, value in classic(rows).items():
        assert close(got[name], value, 1e-6), name
    codes = order_queries.nominal_codes(spark.createDataFrame([("b",), (None,), ("B",), ("é",), ("b",)], "v string"), "v")
    assert {r.v: r.code for r in codes.collect()} == {"B": 0.0, "b": 0.5, "é": 1.0}
