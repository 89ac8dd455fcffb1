"""SQL statements of the neighbour jobs, for engines with list functions (DuckDB).

They state by brute force what the blocked Spark jobs return: every pair of
a query row and a usable point of its set, the non-zero distances, and the
nearest first.  Distances equal to about 12 significant digits tie and are
ordered by point id.  The tests run them over the same tables.
"""

from labelgauge.plans.point_sql import LONG_SELECT, MEASURE_PARTS, SPLIT, USABLE_POINTS

USABLE_PROBES = """
probes_ok AS (
    SELECT q.probe_id, q.set_id, q.features
    FROM probes q JOIN datasets d ON q.set_id = d.set_id AND d.origin = 'frame'
    WHERE q.features IS NOT NULL AND len(q.features) = d.n_features
      AND len(list_filter(q.features, lambda x: x IS NULL OR isnan(x))) = 0
)"""

TIE_KEY = "round(distance / pow(10, floor(log10(distance))), 11)"


def _probe_pairs(distance: str) -> str:
    return f"""
WITH {USABLE_POINTS}, {USABLE_PROBES},
pairs AS (
    SELECT q.probe_id, u.point_id, {distance} AS distance
    FROM probes_ok q JOIN usable u ON q.set_id = u.set_id
),
ranked AS (
    SELECT probe_id, point_id, distance,
           row_number() OVER (PARTITION BY probe_id ORDER BY
               floor(log10(distance)), {TIE_KEY}, point_id) AS rank
    FROM pairs WHERE distance > 0
)"""


EUCLIDEAN = ("sqrt(list_reduce(list_transform(list_zip(q.features, u.features), "
             "lambda x: (x[1] - x[2]) * (x[1] - x[2])), lambda a, b: a + b))")
MANHATTAN = ("list_reduce(list_transform(list_zip(q.features, u.features), "
             "lambda x: abs(x[1] - x[2])), lambda a, b: a + b)")

PROBE_NEIGHBORS_EUCLIDEAN_SQL = _probe_pairs(EUCLIDEAN) + """
SELECT probe_id, rank::INTEGER AS rank, point_id, distance FROM ranked WHERE rank <= 3
"""

PROBE_NEIGHBORS_MANHATTAN_SQL = _probe_pairs(MANHATTAN) + """
SELECT probe_id, rank::INTEGER AS rank, point_id, distance FROM ranked WHERE rank <= 3
"""

PROBE_AVERAGE_DISTANCE_SQL = _probe_pairs(EUCLIDEAN) + """,
per_probe AS (
    SELECT probe_id, count(*) AS m, avg(distance) AS avg_d FROM ranked WHERE rank <= 3
    GROUP BY probe_id
)
SELECT q.probe_id, q.set_id, coalesce(p.m, 0)::INTEGER AS n_neighbors,
       CASE WHEN coalesce(p.m, 0) < 3 THEN 'inf'::DOUBLE ELSE p.avg_d END AS avg_distance
FROM probes_ok q LEFT JOIN per_probe p ON q.probe_id = p.probe_id
"""

DISTANCE_PARTS = """
pairs AS (
    SELECT t.point_id, t.set_id, r.half_draw,
           sqrt(list_reduce(list_transform(list_zip(t.features, r.features),
               lambda x: (x[1] - x[2]) * (x[1] - x[2])), lambda a, b: a + b)) AS distance
    FROM tagged t JOIN tagged r ON t.set_id = r.set_id AND NOT t.is_train AND r.is_train
),
per_test AS (
    SELECT t.point_id, t.set_id,
        coalesce(min(p.distance) FILTER (WHERE p.distance > 0), 'inf'::DOUBLE) AS dist_full,
        coalesce(min(p.distance) FILTER (WHERE p.distance > 0 AND p.half_draw), 'inf'::DOUBLE)
            AS dist_half
    FROM tagged t LEFT JOIN pairs p ON t.point_id = p.point_id AND t.set_id = p.set_id
    WHERE NOT t.is_train
    GROUP BY t.point_id, t.set_id
),
per_set AS (
    SELECT set_id, count(*) AS n_test, avg(dist_full) AS dist_full, avg(dist_half) AS dist_half
    FROM per_test GROUP BY set_id
),
density AS (
    SELECT s.set_id, coalesce(p.n_test, 0)::BIGINT AS n_test, p.dist_full, p.dist_half,
        CASE WHEN p.dist_full <> 0 AND p.dist_full <> 'inf'::DOUBLE
             THEN 100 * abs(p.dist_full - p.dist_half) / p.dist_full END AS nd
    FROM (SELECT DISTINCT set_id FROM usable) s LEFT JOIN per_set p ON s.set_id = p.set_id
)"""

TEST_DISTANCES_SQL = f"""
WITH {USABLE_POINTS}, {SPLIT}, {DISTANCE_PARTS}
SELECT point_id, set_id, dist_full, dist_half FROM per_test
"""

NEIGHBORHOOD_DENSITY_SQL = f"""
WITH {USABLE_POINTS}, {SPLIT}, {DISTANCE_PARTS}
SELECT set_id, n_test, dist_full, dist_half, nd FROM density
"""

COMPLEXITY_REPORT_SQL = f"""
WITH {USABLE_POINTS}, {MEASURE_PARTS}, {SPLIT}, {DISTANCE_PARTS},
classic AS (
    SELECT b.set_id, f12.f1, f12.f2, f34.f3, f34.f4, b.t2, b.c1, b.c2
    FROM balance b JOIN f12 USING (set_id) JOIN f34 USING (set_id)
)
{LONG_SELECT} UNION ALL SELECT set_id, 'ND' AS metric, nd AS value FROM density
"""
