"""The seven classic measures against a plain-Python statement of them."""

from __future__ import annotations

import math
import random

import pytest

from labelgauge.operators import measures, overlap, stats
from tests.brute import classic
from tests.conftest import close

SCHEMA = "set_id bigint, features array<double>, label string"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sets():
    rnd = random.Random(7)
    sets = {}
    # Three classes whose names differ only by case and accent.
    sets[1] = [([rnd.gauss(i, 1.0), rnd.uniform(-5, 5), round(rnd.gauss(0, 2), 1)], lab)
               for i, lab in enumerate(["cafe", "Cafe", "café"]) for _ in range(20 + 7 * i)]
    # A constant feature and a feature equal to the class index.
    sets[2] = [([3.0, float(i), rnd.random()], str(i)) for i in range(3) for _ in range(10)]
    # One class only.
    sets[3] = [([rnd.random(), rnd.random()], "only") for _ in range(15)]
    # Separable classes, negative values, with repeated vectors.
    sets[4] = [([-10.0 - i, -1.0], "neg") for i in range(5)] * 2 + [
        ([10.0 + i, -2.0], "pos") for i in range(7)
    ]
    return sets


def test_classic_measures_match_plain_statement(spark):
    sets = _sets()
    rows = [(sid, f, lab) for sid, rs in sets.items() for f, lab in rs]
    got = {r["set_id"]: r for r in measures.classic_measures(_frame(spark, rows), ["set_id"]).collect()}
    assert set(got) == set(sets)
    for sid, rs in sets.items():
        want = classic(rs)
        for m, v in want.items():
            assert close(got[sid][m], v), (sid, m, got[sid][m], v)
        if want["f2"] and want["f2"] > 0:
            assert close(got[sid]["log10_f2"], math.log10(want["f2"]))


def test_single_class_and_constant_feature(spark):
    sets = _sets()
    rows = [(sid, f, lab) for sid, rs in sets.items() for f, lab in rs]
    got = {r["set_id"]: r for r in measures.classic_measures(_frame(spark, rows), ["set_id"]).collect()}
    assert got[3]["f2"] == pytest.approx(1.0)
    assert got[3]["c1"] is None and got[3]["c2"] is None
    assert got[2]["f2"] is None  # the constant feature has no span
    assert got[2]["f1"] == math.inf  # feature 1 is the class index: no within-class scatter
    assert got[4]["f3"] == 1.0


def test_laws_shift_scale_and_order(spark):
    rows = [(1, f, lab) for f, lab in _sets()[1]]
    base = measures.classic_measures(_frame(spark, rows), ["set_id"]).first()
    moved = [(1, [2.5 * f[2] + 100, 3.0 * f[0] - 7, 0.5 * f[1]], lab) for _, f, lab in rows]
    other = measures.classic_measures(_frame(spark, moved), ["set_id"]).first()
    for m in ("f1", "f2", "f3", "f4", "t2", "c1", "c2"):
        assert close(base[m], other[m], rel=1e-7), m


def test_without_keys_is_one_dataset(spark):
    rows = _sets()[1]
    df = spark.createDataFrame(rows, "features array<double>, label string")
    got = measures.classic_measures(df).collect()
    assert len(got) == 1
    want = classic(rows)
    assert all(close(got[0][m], v) for m, v in want.items())


def test_class_statistics_roll_up(spark):
    rows = [(sid, f, lab) for sid, rs in _sets().items() for f, lab in rs]
    cfs = stats.class_feature_stats(_frame(spark, rows), ["set_id"])
    shape = {r["set_id"]: r for r in stats.dataset_shape(cfs, ["set_id"]).collect()}
    assert shape[1]["n_rows"] == 20 + 27 + 34 and shape[1]["n_classes"] == 3
    bounds = overlap.overlap_bounds(cfs, ["set_id"]).filter("set_id = 4").orderBy("feature").collect()
    assert bounds[0]["lo"] == 10.0 and bounds[0]["hi"] == -10.0  # no overlap on feature 0
    assert bounds[0]["range_min"] == -14.0 and bounds[0]["range_max"] == 16.0


def test_zero_floor_variant_floors_bounds(spark):
    rows = [(4, f, lab) for f, lab in _sets()[4]]
    cfs = stats.class_feature_stats(_frame(spark, rows), ["set_id"])
    b = overlap.overlap_bounds(cfs, ["set_id"], zero_floor=True).orderBy("feature").collect()
    assert all(r["lo"] >= 0 and r["range_max"] >= 0 for r in b)


def test_greedy_order_removes_rows_step_by_step(spark):
    rows = [(1, f, lab) for f, lab in _sets()[1]]
    df = _frame(spark, rows)
    cfs = stats.class_feature_stats(df, ["set_id"])
    bounds = overlap.bound_arrays(overlap.feature_summary(cfs, ["set_id"]), ["set_id"])
    order = overlap.greedy_feature_order(df, bounds, ["set_id"]).orderBy("step").collect()
    remaining = [r["n_remaining"] for r in order]
    assert remaining == sorted(remaining, reverse=True)
    assert sorted(r["feature"] for r in order) == list(range(len(order)))
    # The first pick leaves the fewest rows inside of any single feature.
    eff = overlap.feature_efficiency(overlap.overlap_counts(df, bounds, ["set_id"]), ["set_id"])
    assert order[0]["n_remaining"] == min(r["n_overlap"] for r in eff.collect())


def _plain_greedy(rows):
    """step, feature, n_remaining by the rule itself: always the feature with fewest rows inside."""
    classes = {}
    for f, label in rows:
        classes.setdefault(label, []).append(f)
    d = len(rows[0][0])
    lo = [max(min(f[j] for f in c) for c in classes.values()) for j in range(d)]
    hi = [min(max(f[j] for f in c) for c in classes.values()) for j in range(d)]
    left, free, out = [f for f, _ in rows], list(range(d)), []
    while left and free:
        inside = {j: [f for f in left if lo[j] < f[j] < hi[j]] for j in free}
        best = min(free, key=lambda j: (len(inside[j]), j))
        left = inside[best]
        free.remove(best)
        out.append((len(out) + 1, best, len(left)))
    return out


def test_greedy_order_matches_plain_statement(spark):
    rnd = random.Random(9)
    sets = {s: [([rnd.gauss(i % 3, s) for _ in range(6)], str(i % 3)) for i in range(150)] for s in (1, 2, 9)}
    df = _frame(spark, [(s, f, label) for s, rows in sets.items() for f, label in rows])
    cfs = stats.class_feature_stats(df, ["set_id"])
    bounds = overlap.bound_arrays(overlap.feature_summary(cfs, ["set_id"]), ["set_id"])
    for limit in (overlap.LOCAL_LIMIT, 0):
        got = overlap.greedy_feature_order(df, bounds, ["set_id"], local_limit=limit).collect()
        for s, rows in sets.items():
            mine = sorted((r["step"], r["feature"], r["n_remaining"]) for r in got if r["set_id"] == s)
            assert mine == _plain_greedy(rows)


def test_one_class_numerator_is_zero_for_a_class_at_the_overall_mean(spark):
    """Three equal classes and a feature equal to the class index: no scatter within classes."""
    rows = [(1, [float(i % 3)], "abc"[i % 3]) for i in range(30)]
    cfs = stats.class_feature_stats(_frame(spark, rows), ["set_id"])
    got = {r["label"]: r["f1"] for r in measures.f1_one_class(cfs, ["set_id"]).collect()}
    assert got == {"a": math.inf, "b": 0.0, "c": math.inf}


def test_rows_are_counted_by_feature_without_sorting_them(spark):
    masks = spark.createDataFrame(
        [(1, [True, False], 3), (1, [True, True], 2), (2, [False], 4)], "set_id long, inside array<boolean>, cnt long"
    )
    counted = overlap.rows_by_feature(masks, ["set_id"])
    assert sorted(map(tuple, counted.collect())) == [(1, 0, 5, 5), (1, 1, 2, 5), (2, 0, 0, 4)]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
