"""Approximate k-nearest neighbours with a guaranteed bound on the error.

The reported neighbour at rank r is always a true non-identical row at its
true distance, and that distance is at most ``(1 + epsilon)`` times the exact
distance at rank r.

The search is the exact join's (``neighbors``): a query knows ``U``, its k-th distance
so far, and compares only rows that may be nearer.  Here it compares only those that
may be nearer than ``U / (1 + epsilon)``.  If a true neighbour of rank r is missed by
that, the exact r-th distance is at least ``U / (1 + epsilon)``, while the reported
one is at most ``U``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labelgauge.operators import neighbors as N

EPSILON = 0.1
#: Smaller blocks than those of the exact join, so that a query's bound is tight before most rows are read.
BLOCK = 16_384


def approx_knn_join(
    train: DataFrame, queries: DataFrame, keys: Sequence[str] = (), k: int = 1,
    metric: str = "euclidean", epsilon: float = EPSILON, block: int = BLOCK,
) -> DataFrame:
    """keys, qid, rank, nid, distance: k non-identical neighbours within (1 + epsilon).

    ``train`` has keys, ``id``, ``features``; ``queries`` has keys, ``qid``,
    ``features``.  A query with m candidates gets min(k, m) rows.
    """
    found = N.knn_candidates(train, queries, keys, k, metric, train_block=block, epsilon=epsilon, whole_blocks=1)
    return N.rank_candidates(found, keys, k).drop("side")


def approx_neighborhood_density(
    tagged: DataFrame, keys: Sequence[str] = (), k: int = 1, epsilon: float = EPSILON, block: int = BLOCK
) -> DataFrame:
    """keys, n_test, dist_full, dist_half, nd with approximate nearest distances.

    ``tagged`` is as for ``neighbors.neighborhood_density``.
    """
    return N.neighborhood_density(tagged, keys, k, train_block=block, epsilon=epsilon, whole_blocks=1)
