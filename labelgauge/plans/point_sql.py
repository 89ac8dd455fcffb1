"""SQL statements of the point jobs, for engines with list functions (DuckDB).

Each constant states in SQL what one job over the ``points`` and
``datasets`` tables returns; the tests run it over the same tables and
compare it with the Spark job.  The statements read the tables by name.
"""

USABLE_POINTS = """
usable AS (
    SELECT DISTINCT p.point_id, p.set_id, p.features, p.label
    FROM points p JOIN datasets d ON p.set_id = d.set_id AND d.origin = 'frame'
    WHERE p.label IS NOT NULL AND p.features IS NOT NULL
      AND len(p.features) = d.n_features
      AND len(list_filter(p.features, lambda x: x IS NULL OR isnan(x))) = 0
)"""

CELLS = """
cells AS (
    SELECT set_id, point_id, label,
           generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x
    FROM usable
),
cfs AS (
    SELECT set_id, label, feature, count(*) AS n, min(x) AS min, max(x) AS max,
           avg(x) AS mean, var_pop(x) AS variance
    FROM cells GROUP BY set_id, label, feature
)"""

POINT_VALIDATION_SQL = """
WITH per_point AS (
    SELECT point_id, any_value(set_id) AS set_id, count(*) AS copies,
           any_value(features) AS features, any_value(label) AS label
    FROM points GROUP BY point_id
),
flags AS (
    SELECT p.set_id, p.copies,
           p.features IS NULL AS no_features,
           p.features IS NOT NULL AND (d.n_features IS NULL OR len(p.features) <> d.n_features)
               AS wrong_length,
           p.features IS NOT NULL AND len(p.features) = d.n_features
               AND len(list_filter(p.features, lambda x: x IS NULL OR isnan(x))) > 0
               AS bad_entry,
           p.label IS NULL AS no_label
    FROM per_point p LEFT JOIN datasets d ON p.set_id = d.set_id
),
per_set AS (
    SELECT set_id, sum(copies) AS n_rows, count(*) AS n_points,
           count_if(NOT (no_features OR wrong_length OR bad_entry OR no_label)) AS n_usable,
           count_if(no_label) AS n_no_label, count_if(no_features) AS n_no_features,
           count_if(wrong_length) AS n_wrong_length, count_if(bad_entry) AS n_bad_entry
    FROM flags GROUP BY set_id
)
SELECT d.set_id,
       coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_points, 0)::BIGINT AS n_points,
       coalesce(n_usable, 0)::BIGINT AS n_usable, coalesce(n_no_label, 0)::BIGINT AS n_no_label,
       coalesce(n_no_features, 0)::BIGINT AS n_no_features,
       coalesce(n_wrong_length, 0)::BIGINT AS n_wrong_length,
       coalesce(n_bad_entry, 0)::BIGINT AS n_bad_entry
FROM datasets d LEFT JOIN per_set s ON d.set_id = s.set_id
WHERE d.origin = 'frame'
"""

CLASS_COUNTS_SQL = f"""
WITH {USABLE_POINTS}
SELECT set_id, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY set_id) AS proportion
FROM usable GROUP BY set_id, label
"""

CLASS_FEATURE_STATS_SQL = f"""
WITH {USABLE_POINTS}, {CELLS}
SELECT set_id, label, feature::INTEGER AS feature, n, min, max, mean, variance FROM cfs
"""

SPLIT_SIZES_SQL = f"""
WITH {USABLE_POINTS},
u AS (
    SELECT set_id,
        ('0x' || substr(md5('123456789:split:' || point_id::VARCHAR), 1, 8))::UBIGINT
            / 4294967296.0 AS u_split,
        ('0x' || substr(md5('123456789:half:' || point_id::VARCHAR), 1, 8))::UBIGINT
            / 4294967296.0 AS u_half
    FROM usable
)
SELECT set_id, count(*) AS n_rows, count_if(u_split < 0.9) AS n_train,
       count_if(u_split >= 0.9) AS n_test, count_if(u_split < 0.9 AND u_half < 0.5) AS n_half
FROM u GROUP BY set_id
"""

MEASURE_PARTS = f"""
{CELLS},
feature_sums AS (
    SELECT set_id, feature, sum(n * mean) / sum(n) AS mean_all FROM cfs GROUP BY set_id, feature
),
summary AS (
    SELECT c.set_id, c.feature,
           max(c.min) AS lo, min(c.max) AS hi,
           max(c.max) - min(c.min) AS span,
           min(c.min) AS range_min, max(c.max) AS range_max,
           sum(c.n * (c.mean - f.mean_all) * (c.mean - f.mean_all)) AS between_ss,
           sum(c.n * c.variance) AS within_ss
    FROM cfs c JOIN feature_sums f USING (set_id, feature)
    GROUP BY c.set_id, c.feature
),
ratios AS (
    SELECT *,
        CASE WHEN span = 0 THEN NULL
             WHEN within_ss = 0 THEN 'inf'::DOUBLE
             ELSE between_ss / within_ss END AS ratio,
        CASE WHEN span = 0 THEN NULL ELSE greatest(hi - lo, 0) / span END AS vol
    FROM summary
),
f12 AS (
    SELECT set_id, coalesce(max(ratio), 0) AS f1,
        CASE WHEN count_if(span = 0) > 0 THEN NULL ELSE product(vol) END AS f2
    FROM ratios GROUP BY set_id
),
judged AS (
    SELECT c.set_id, c.point_id, c.feature, c.x > r.lo AND c.x < r.hi AS inside
    FROM cells c JOIN ratios r USING (set_id, feature)
),
per_feature AS (
    SELECT set_id, feature, count(*) AS n, count_if(inside) AS n_in
    FROM judged GROUP BY set_id, feature
),
per_row AS (
    SELECT set_id, point_id, bool_and(inside) AS all_in FROM judged GROUP BY set_id, point_id
),
f34 AS (
    SELECT f.set_id, f.f3, (r.n - r.n_in) / r.n AS f4
    FROM (SELECT set_id, max((n - n_in) / n) AS f3 FROM per_feature GROUP BY set_id) f
    JOIN (SELECT set_id, count(*) AS n, count_if(all_in) AS n_in FROM per_row GROUP BY set_id) r
    USING (set_id)
),
classes AS (SELECT set_id, label, count(*) AS n_i FROM usable GROUP BY set_id, label),
balance AS (
    SELECT c.set_id, t.n_rows, t.n_classes, d.n_features::BIGINT AS n_features,
        t.n_rows / d.n_features AS t2,
        CASE WHEN t.n_classes > 1
             THEN -sum((c.n_i / t.n_rows) * ln(c.n_i / t.n_rows)) / ln(t.n_classes) END AS c1,
        CASE WHEN t.n_classes > 1
             THEN (t.n_classes - 1) / t.n_classes * sum(c.n_i / (t.n_rows - c.n_i)) END AS c2
    FROM classes c
    JOIN (SELECT set_id, sum(n_i) AS n_rows, count(*) AS n_classes FROM classes GROUP BY set_id) t
        USING (set_id)
    JOIN datasets d ON d.set_id = c.set_id
    GROUP BY c.set_id, t.n_rows, t.n_classes, d.n_features
)
"""

CLASSIC_PARTS = f"{USABLE_POINTS}, {MEASURE_PARTS}"

CLASSIC_SELECT = """
SELECT b.set_id, b.n_rows::BIGINT AS n_rows, b.n_features, b.n_classes::BIGINT AS n_classes,
       f12.f1, f12.f2, CASE WHEN f12.f2 > 0 THEN log10(f12.f2) END AS log10_f2,
       f34.f3, f34.f4, b.t2, b.c1, b.c2
FROM balance b JOIN f12 USING (set_id) JOIN f34 USING (set_id)
"""

LONG_SELECT = " UNION ALL ".join(
    f"SELECT set_id, '{m.upper()}' AS metric, {m} AS value FROM classic"
    for m in ("f1", "f2", "f3", "f4", "t2", "c1", "c2")
)

CLASSIC_MEASURES_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT b.set_id, b.n_rows::BIGINT AS n_rows, b.n_features, b.n_classes::BIGINT AS n_classes,
       f12.f1, f12.f2, CASE WHEN f12.f2 > 0 THEN log10(f12.f2) END AS log10_f2,
       f34.f3, f34.f4, b.t2, b.c1, b.c2
FROM balance b JOIN f12 USING (set_id) JOIN f34 USING (set_id)
"""

FEATURE_STATS_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, feature::INTEGER AS feature, min(min) AS min, max(max) AS max,
       sum(n * mean) / sum(n) AS mean
FROM cfs GROUP BY set_id, feature
"""

OVERLAP_BOUNDS_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, feature::INTEGER AS feature, lo, hi, range_min, range_max FROM summary
"""

FISHER_RATIOS_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, feature::INTEGER AS feature, between_ss, within_ss, ratio FROM ratios
"""

FEATURE_EFFICIENCY_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, feature::INTEGER AS feature, n_in AS n_overlap, (n - n_in) / n AS efficiency
FROM per_feature
"""

DATASET_SHAPE_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, n_rows::BIGINT AS n_rows, n_features, n_classes::BIGINT AS n_classes FROM balance
"""

MAX_FISHER_RATIO_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, f1 FROM f12
"""

OVERLAP_VOLUME_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, f2, CASE WHEN f2 > 0 THEN log10(f2) END AS log10_f2 FROM f12
"""

MAX_FEATURE_EFFICIENCY_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, f3 FROM f34
"""

COLLECTIVE_EFFICIENCY_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, f4 FROM f34
"""

POINTS_PER_DIMENSION_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, n_rows::BIGINT AS n_rows, t2 FROM balance
"""

CLASS_ENTROPY_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, n_classes::BIGINT AS n_classes, c1 FROM balance
"""

IMBALANCE_RATIO_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT set_id, n_classes::BIGINT AS n_classes, c2 FROM balance
"""

OVERLAP_REGION_POINTS_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT point_id, set_id FROM per_row WHERE all_in
"""

OVERLAP_ROWS_BY_CLASS_SQL = f"""
WITH {CLASSIC_PARTS}
SELECT u.set_id, u.label, count(*) AS n, count_if(r.all_in) AS n_inside,
       count_if(r.all_in) / count(*) AS share
FROM usable u JOIN per_row r ON u.point_id = r.point_id
GROUP BY u.set_id, u.label
"""

SPLIT = """
tagged AS (
    SELECT *,
        ('0x' || substr(md5('123456789:split:' || point_id::VARCHAR), 1, 8))::UBIGINT
            / 4294967296.0 < 0.9 AS is_train,
        ('0x' || substr(md5('123456789:half:' || point_id::VARCHAR), 1, 8))::UBIGINT
            / 4294967296.0 < 0.5 AS half_draw
    FROM usable
)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {USABLE_POINTS}, {SPLIT}
SELECT point_id, set_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM tagged
"""

HALF_SAMPLE_SQL = f"""
WITH {USABLE_POINTS}, {SPLIT}
SELECT point_id, set_id FROM tagged WHERE is_train AND half_draw
"""

REJECTED_POINTS_SQL = """
WITH per_point AS (
    SELECT point_id, any_value(set_id) AS set_id, any_value(features) AS features,
           any_value(label) AS label, any_value(loaded_at) AS loaded_at
    FROM points GROUP BY point_id
),
reasons AS (
    SELECT p.point_id, p.set_id, p.loaded_at,
        CASE WHEN p.features IS NULL THEN 'no_features'
             WHEN d.n_features IS NULL OR len(p.features) <> d.n_features THEN 'wrong_length'
             WHEN len(list_filter(p.features, lambda x: x IS NULL OR isnan(x))) > 0
                 THEN 'bad_entry'
             WHEN p.label IS NULL THEN 'no_label' END AS reason
    FROM per_point p LEFT JOIN datasets d ON p.set_id = d.set_id AND d.origin = 'frame'
)
SELECT point_id, set_id, reason, timezone('UTC', loaded_at) AS loaded_at
FROM reasons WHERE reason IS NOT NULL
"""

POINT_LABEL_INDEX_SQL = f"""
WITH {USABLE_POINTS},
labels AS (
    SELECT DISTINCT u.set_id, u.label, list_position(d.class_names, u.label) AS pos,
           coalesce(len(d.class_names), 0) AS n_declared
    FROM usable u JOIN datasets d ON u.set_id = d.set_id
),
indexed AS (
    SELECT set_id, label,
        CASE WHEN pos IS NOT NULL AND pos > 0 THEN pos - 1
             ELSE n_declared + row_number() OVER (
                 PARTITION BY set_id, (pos IS NULL OR pos = 0) ORDER BY label) - 1
        END::DOUBLE AS label_index
    FROM labels
)
SELECT u.point_id, u.set_id, u.label, i.label_index
FROM usable u JOIN indexed i ON u.set_id = i.set_id AND u.label = i.label
"""
