"""SQL statements of the numeric CSV jobs, for engines with list functions (DuckDB).

A line is good when it splits on commas into n_features + 1 fields that are
decimal numbers after trimming white space; a set with a bad line yields no
rows.  Rows keep repeated lines, with the line number as the row id.
"""

from labelgauge.plans.neighbor_sql import DISTANCE_PARTS
from labelgauge.plans.point_sql import LONG_SELECT, MEASURE_PARTS, SPLIT

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CHECKED_LINES = rf"""
checked AS (
    SELECT l.set_id, l.line_no, d.n_features, f.fields,
        len(f.fields) = d.n_features + 1
        AND len(list_filter(f.fields, lambda x: NOT regexp_matches(x, '{NUMBER}'))) = 0 AS good
    FROM csv_lines l
    JOIN datasets d ON l.set_id = d.set_id AND d.origin = 'csv'
    CROSS JOIN LATERAL (
        SELECT list_transform(string_split(l.line, ','),
                              lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields
    ) f
)"""

CSV_ROWS = f"""
{CHECKED_LINES},
good_sets AS (SELECT set_id FROM checked GROUP BY set_id HAVING bool_and(good)),
usable AS (
    SELECT c.set_id, c.line_no AS point_id,
           list_transform(c.fields[1:c.n_features], lambda x: x::DOUBLE) AS features,
           c.fields[c.n_features + 1]::DOUBLE AS label
    FROM checked c JOIN good_sets g ON c.set_id = g.set_id
)"""

CSV_VALIDATION_SQL = f"""
WITH {CHECKED_LINES},
per_set AS (
    SELECT set_id, count(*) AS n_lines, count_if(NOT good) AS n_bad,
           min(line_no) FILTER (WHERE NOT good) AS first_bad_line
    FROM checked GROUP BY set_id
)
SELECT d.set_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_bad, 0)::BIGINT AS n_bad,
       first_bad_line, coalesce(n_bad, 0) = 0 AS ok
FROM datasets d LEFT JOIN per_set p ON d.set_id = p.set_id
WHERE d.origin = 'csv'
"""

CSV_ROWS_SQL = f"""
WITH {CSV_ROWS}
SELECT set_id, point_id AS line_no, features, label FROM usable
"""

CSV_CLASSIC_METRICS_SQL = f"""
WITH {CSV_ROWS}, {MEASURE_PARTS},
classic AS (
    SELECT b.set_id, f12.f1, f12.f2, f34.f3, f34.f4, b.t2, b.c1, b.c2
    FROM balance b JOIN f12 USING (set_id) JOIN f34 USING (set_id)
)
{LONG_SELECT}
"""

CSV_NEIGHBORHOOD_DENSITY_SQL = f"""
WITH {CSV_ROWS}, {SPLIT}, {DISTANCE_PARTS}
SELECT set_id, n_test, dist_full, dist_half, nd FROM density
"""
