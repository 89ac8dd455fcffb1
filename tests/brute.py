"""Plain-Python statements of the measures, to test the Spark jobs against."""

from __future__ import annotations

import math
from collections import defaultdict


def classic(rows):
    """rows: list of (features, label) of one dataset -> dict of the seven measures."""
    n = len(rows)
    d = len(rows[0][0])
    by_class = defaultdict(list)
    for f, lab in rows:
        by_class[lab].append(f)
    c = len(by_class)
    f1_ratios, vols, zero_span = [], [], False
    lo, hi = [], []
    for j in range(d):
        col = [f[j] for f, _ in rows]
        mean = sum(col) / n
        between = within = 0.0
        mins, maxs = [], []
        for pts in by_class.values():
            xs = [p[j] for p in pts]
            m = sum(xs) / len(xs)
            between += len(xs) * (m - mean) ** 2
            within += sum((x - m) ** 2 for x in xs)
            mins.append(min(xs))
            maxs.append(max(xs))
        span = max(maxs) - min(mins)
        lo.append(max(mins))
        hi.append(min(maxs))
        if span == 0:
            zero_span = True
        else:
            f1_ratios.append(math.inf if within == 0 else between / within)
            vols.append(max(0.0, hi[j] - lo[j]) / span)
    f1 = max(f1_ratios) if f1_ratios else 0.0
    f2 = None if zero_span else math.prod(vols)
    inside = [[lo[j] < f[j] < hi[j] for j in range(d)] for f, _ in rows]
    f3 = max((n - sum(r[j] for r in inside)) / n for j in range(d))
    f4 = (n - sum(all(r) for r in inside)) / n
    sizes = [len(v) for v in by_class.values()]
    c1 = c2 = None
    if c > 1:
        c1 = -sum(s / n * math.log(s / n) for s in sizes) / math.log(c)
        c2 = (c - 1) / c * sum(s / (n - s) for s in sizes)
    return {"f1": f1, "f2": f2, "f3": f3, "f4": f4, "t2": n / d, "c1": c1, "c2": c2}


def euclid(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))


def manhattan(a, b):
    return sum(abs(x - y) for x, y in zip(a, b))


def knn(query, train, k, dist=euclid):
    """[(distance, id)] of the k nearest non-identical rows; train: list of (id, features)."""
    cands = sorted((dist(query, f), i) for i, f in train)
    return [(dd, i) for dd, i in cands if dd > 0][:k]
