"""DuckDB reference SQL for trees that are fully determined by their training data, using exhaustive split search."""

from tabletree.datasets import CENSUS
from tabletree.queries.inputs_sql import (
    CENSUS_STRING_COLUMNS,
    FLOW_FEATURES,
    VALID_FLOWS,
    unpivot_sql,
    expand_template,
)


def _bits(count_expr: str) -> str:
    """Return a SQL aggregate for total count times entropy, in bits. Expects one input row per class."""
    return f"(sum({count_expr}) * log2(greatest(sum({count_expr}), 1)) - fsum({count_expr} * log2(greatest({count_expr}, 1))))"


def _candidate_splits_sql(table: str, min_child_rows: int) -> str:
    """Return SQL listing every valid threshold and its information gain, per feature and `node_no` of `table`."""
    return f"""(
    WITH counts AS MATERIALIZED (
        SELECT node_no, feature, slot, v, attack, count(*) AS n FROM {unpivot_sql(table, FLOW_FEATURES, "DOUBLE")}
        WHERE isfinite(v) GROUP BY ALL),
    points AS (
        SELECT *, lead(v) OVER (PARTITION BY node_no, slot ORDER BY v) AS next_v
        FROM (SELECT DISTINCT node_no, feature, slot, v FROM counts)),
    totals AS (SELECT node_no, slot, attack, sum(n) AS total FROM counts GROUP BY ALL),
    running AS (
        SELECT *, sum(coalesce(n, 0)) OVER (PARTITION BY node_no, slot, attack ORDER BY v) AS below
        FROM points JOIN totals USING (node_no, slot) LEFT JOIN counts USING (node_no, feature, slot, v, attack))
    SELECT node_no, feature, slot, v / 2 + next_v / 2 AS threshold,
           sum(total)::BIGINT AS n_rows, sum(below)::BIGINT AS n_left,
           ({_bits("total")} - {_bits("below")} - {_bits("(total - below)")}) / sum(total) AS gain
    FROM running GROUP BY node_no, feature, slot, v, next_v
    HAVING least(sum(below), sum(total - below)) >= {min_child_rows})"""


def _best_split_sql(candidates: str, partition_by: str, tiebreaker: str) -> str:
    return f"""(
    SELECT * FROM (SELECT * FROM {candidates} QUALIFY gain >= max(gain) OVER (PARTITION BY {partition_by}) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {tiebreaker}) = 1)"""


_LABELLED_ROOT = "(SELECT *, 1 AS node_no FROM net_flows WHERE attack IS NOT NULL)"

BEST_SPLITS = f"""
SELECT feature, n_rows, threshold, n_left, if(gain < 1e-9, 0, gain) AS gain
FROM {_best_split_sql(_candidate_splits_sql(_LABELLED_ROOT, 1), "slot", "threshold")}
"""

_EXACT_LEVELS = ", ".join(
    f"""
    splits_{depth} AS MATERIALIZED (
        SELECT * FROM {_best_split_sql(_candidate_splits_sql(f"rows_{depth}", 100), "node_no", "slot, threshold")} WHERE gain > 1e-9),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT r.* REPLACE (
            2 * r.node_no + ([{expand_template("$::DOUBLE", FLOW_FEATURES)}][slot + 1] > threshold)::INT AS node_no)
        FROM rows_{depth} r JOIN splits_{depth} s ON s.node_no = r.node_no)"""
    for depth in range(5)
)

EXACT_ENTROPY_TREE = f"""
WITH rows_0 AS MATERIALIZED (SELECT *, 1::BIGINT AS node_no FROM {VALID_FLOWS}), {_EXACT_LEVELS},
classes AS ({expand_template("SELECT node_no, attack, count(*) AS n FROM rows_$ GROUP BY ALL", range(6), " UNION ALL ")}),
splits AS ({expand_template("SELECT node_no, feature, threshold FROM splits_$", range(5), " UNION ALL ")})
SELECT node_no, feature, threshold, sum(n)::BIGINT AS n_rows,
       first(attack ORDER BY n DESC, attack) AS prediction, max(n) AS n_correct
FROM classes LEFT JOIN splits USING (node_no) GROUP BY ALL
"""

_ID3_LEVELS = ", ".join(
    f"""
    branches_{depth} AS (
        SELECT path, feature, slot, sum(n) AS n, {_bits("n")} AS bits
        FROM (SELECT path, feature, slot, v, income, count(*) AS n
              FROM {unpivot_sql(f"rows_{depth}", CENSUS.roles.categorical, "VARCHAR")} GROUP BY ALL)
        GROUP BY path, feature, slot, v),
    wholes_{depth} AS (
        SELECT path, {_bits("n")} AS whole
        FROM (SELECT path, income, count(*) AS n FROM rows_{depth} GROUP BY ALL) GROUP BY path HAVING sum(n) >= 100),
    gains_{depth} AS (
        SELECT path, feature, slot, (whole - sum(bits)) / sum(n) AS gain
        FROM branches_{depth} JOIN wholes_{depth} USING (path) GROUP BY path, feature, slot, whole),
    splits_{depth} AS MATERIALIZED (SELECT * FROM {_best_split_sql(f"gains_{depth}", "path", "slot")} WHERE gain > 1e-9),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT r.* REPLACE (list_append(r.path, [{expand_template("$", CENSUS.roles.categorical)}][slot + 1]) AS path)
        FROM rows_{depth} r JOIN splits_{depth} s ON s.path = r.path)"""
    for depth in range(5)
)

ID3_TREE = f"""
WITH rows_0 AS MATERIALIZED (
    SELECT *, []::VARCHAR[] AS path FROM census_records WHERE {expand_template("$ IS NOT NULL", CENSUS_STRING_COLUMNS, " AND ")}),
{_ID3_LEVELS},
classes AS (
    SELECT path, income, count(*) AS n, min(record_id) AS id
    FROM ({expand_template("SELECT * FROM rows_$", range(6), " UNION ALL ")}) GROUP BY ALL),
nodes AS (
    SELECT path, min(id) AS id, sum(n)::BIGINT AS n_rows, first(income ORDER BY n DESC, income) AS prediction
    FROM classes GROUP BY path)
SELECT len(n.path)::INT AS node_depth, n.id AS first_record_id, p.id AS parent_record_id,
       n.path[-1] AS branch_value, feature, n.n_rows, n.prediction
FROM nodes n
LEFT JOIN nodes p ON p.path = array_pop_back(n.path) AND len(n.path) > 0
LEFT JOIN ({expand_template("SELECT * FROM splits_$", range(5), " UNION ALL ")}) s ON s.path = n.path
"""
