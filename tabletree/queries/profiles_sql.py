"""DuckDB reference SQL for the profiling queries."""

from tabletree.datasets import CENSUS
from tabletree.queries.inputs_sql import (
    ALL_FINITE,
    CENSUS_STRING_COLUMNS,
    FEATURE_NAMES,
    UNPIVOTED_FLOWS,
    unpivot_sql,
    expand_template,
)

FIRST_RECORDS = "SELECT * FROM census_records ORDER BY record_id LIMIT 5"

MISSING_COUNTS = f"""
SELECT coalesce(feature, '(all)') AS feature, count(flow_id) AS n_cells,
       count(flow_id) - count(v) AS n_null, count(*) FILTER (isnan(v)) AS n_nan,
       count(*) FILTER (isinf(v)) AS n_infinite,
       n_null + n_nan + n_infinite AS n_missing, n_missing > 0 AS any_missing
FROM {FEATURE_NAMES} LEFT JOIN {UNPIVOTED_FLOWS} USING (feature) GROUP BY ROLLUP (feature)
"""

MEDIANS = f"""
SELECT feature, count(v) AS n_values, median(v) AS median_value
FROM {FEATURE_NAMES} LEFT JOIN (SELECT * FROM {UNPIVOTED_FLOWS} WHERE isfinite(v)) USING (feature) GROUP BY feature
"""

LARGEST_MAGNITUDES = f"""
SELECT coalesce(feature, '(all)') AS feature, max(abs(v)) AS max_abs,
       first(flow_id ORDER BY abs(v) DESC NULLS LAST, flow_id) AS flow_id
FROM {FEATURE_NAMES} LEFT JOIN (SELECT * FROM {UNPIVOTED_FLOWS} WHERE isfinite(v)) USING (feature)
GROUP BY ROLLUP (feature)
"""

CLASS_PROFILE = f"""
SELECT attack, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS class_share,
       count(*) FILTER ({ALL_FINITE}) AS n_complete,
       row_number() OVER (ORDER BY count(*) DESC, attack) = 1 AS is_majority
FROM net_flows WHERE attack IS NOT NULL GROUP BY attack
"""

CENSUS_SUMMARY = f"""
WITH flagged AS (
    SELECT *, record_id > min(record_id) OVER (PARTITION BY {expand_template("$", CENSUS.layout.types)}) AS repeats,
           min(income) OVER alike <> max(income) OVER alike AS conflicts
    FROM census_records WHERE income IS NOT NULL
    WINDOW alike AS (PARTITION BY {expand_template("$", CENSUS.roles.features)})),
populations AS (
    SELECT 'all' AS population, * FROM flagged
    UNION ALL
    SELECT 'known', * FROM flagged WHERE {expand_template("$::VARCHAR <> '?'", CENSUS.roles.features, " AND ")})
SELECT population, income, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY population) AS class_share,
       count(*) FILTER (repeats) AS n_duplicate, count(*) FILTER (conflicts) AS n_conflicting
FROM populations GROUP BY population, income
"""

DOMAIN_VIOLATIONS = f"""
SELECT record_id, c.column_name,
       CASE WHEN cell_text IS NULL THEN 'missing'
            WHEN cell_text = '?' THEN 'unknown'
            WHEN c.column_name IN ({expand_template("'$'", CENSUS_STRING_COLUMNS)}) AND code IS NULL THEN 'unlisted'
            WHEN c.column_name = 'age' AND age <= 16 OR c.column_name = 'fnlwgt' AND fnlwgt <= 1
              OR c.column_name = 'hours_per_week' AND hours_per_week <= 0 THEN 'out_of_range' END AS problem,
       cell_text
FROM {unpivot_sql("census_records", CENSUS.layout.types, "VARCHAR", "column_name", "cell_text")} c
LEFT JOIN census_codes b ON b.column_name = c.column_name AND code = cell_text
WHERE problem IS NOT NULL
"""
