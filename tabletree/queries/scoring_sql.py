"""DuckDB reference SQL for the queries that score data with saved trees."""

from tabletree.datasets import CENSUS, FLOWS
from tabletree.queries.inputs_sql import (
    FEATURE_NAMES,
    MAIN_FLOW_TREE,
    SCORED_FLOWS,
    VALID_FLOWS,
    uniform_hash_sql,
    scored,
    node_visits_sql,
)

_PREDICTION_COLUMNS = (
    "node_no, prediction AS predicted, confidence, feature IS NULL AS reached_leaf"
)

FLOW_PREDICTIONS = f"SELECT flow_id, {_PREDICTION_COLUMNS} FROM {SCORED_FLOWS}"

CENSUS_PREDICTIONS = f"""
SELECT record_id, {_PREDICTION_COLUMNS} FROM {scored("census_records", CENSUS.roles, "model_name = 'census_main'")}
"""

MODEL_ACCURACIES = " UNION ALL ".join(
    f"""
    SELECT model_name, dataset, coalesce(sum(n), 0)::BIGINT AS n_scored, coalesce(sum(hits), 0)::BIGINT AS n_correct,
           sum(hits) / sum(n) AS accuracy, max(n) / sum(n) AS majority_accuracy
    FROM tree_nodes LEFT JOIN (
        SELECT model_name, count(*) AS n, count(*) FILTER (prediction = {dataset.roles.target}) AS hits
        FROM {scored(table, dataset.roles, f"dataset = '{dataset.name}'")}
        WHERE {dataset.roles.target} IS NOT NULL GROUP BY model_name, {dataset.roles.target}) USING (model_name)
    WHERE node_no = 1 AND dataset = '{dataset.name}' GROUP BY model_name, dataset"""
    for table, dataset in (("net_flows", FLOWS), ("census_records", CENSUS))
)

CONFUSION_MATRIX = f"""
SELECT attack, prediction AS predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY attack) AS share_of_actual,
       count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_predicted
FROM {SCORED_FLOWS} WHERE attack IS NOT NULL GROUP BY attack, prediction
"""

LEAF_PROBABILITIES = f"""
SELECT node_no, attack, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY node_no) AS probability,
       row_number() OVER (PARTITION BY node_no ORDER BY count(*) DESC, attack) = 1 AS is_predicted
FROM {SCORED_FLOWS} WHERE attack IS NOT NULL AND feature IS NULL GROUP BY node_no, attack
"""

CLASS_PROBABILITIES = f"""
WITH counts AS (
    SELECT node_no, attack, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY node_no) AS share
    FROM {node_visits_sql("net_flows", FLOWS.roles, MAIN_FLOW_TREE)} JOIN net_flows USING (flow_id)
    WHERE attack IS NOT NULL AND {uniform_hash_sql("split", "flow_id")} < 0.7 GROUP BY node_no, attack),
lists AS (
    SELECT node_no, list(attack ORDER BY attack) AS classes, list(n ORDER BY attack) AS class_rows,
           list(share ORDER BY attack) AS probabilities
    FROM counts GROUP BY node_no)
SELECT flow_id, node_no, classes, class_rows, probabilities
FROM {SCORED_FLOWS} LEFT JOIN lists USING (node_no) WHERE {uniform_hash_sql("split", "flow_id")} >= 0.7
"""

_LARGE_TREE = (
    "(SELECT '' AS model_name, node_no, feature, threshold FROM unpruned_nodes)"
)

LARGE_TREE_PROBABILITIES = f"""
WITH counts AS (
    SELECT node_no, attack, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY node_no) AS share
    FROM (SELECT node_no, unnest(class_counts, recursive := true) FROM unpruned_nodes)
    WHERE attack IS NOT NULL AND n_rows > 0),
lists AS (
    SELECT node_no, first(attack ORDER BY n_rows DESC, attack) AS predicted, list(attack ORDER BY attack) AS classes,
           list(share ORDER BY attack) AS probabilities
    FROM counts GROUP BY node_no)
SELECT flow_id, node_no, predicted, classes, probabilities
FROM {node_visits_sql("net_flows", FLOWS.roles, "true", _LARGE_TREE)} LEFT JOIN lists USING (node_no) WHERE is_last
"""

ACCURACY_BY_DEPTH = f"""
WITH stands AS (
    SELECT moves, prediction = attack AS hit, unnest(range(moves, if(is_last, 21, moves + 1))) AS max_depth
    FROM {node_visits_sql("net_flows", FLOWS.roles, "model_name = 'flows_deep'")} JOIN net_flows USING (flow_id)
    WHERE attack IS NOT NULL)
SELECT max_depth::INT AS max_depth, count(moves) AS n_scored, count(*) FILTER (moves = max_depth) AS n_at_depth,
       count(*) FILTER (hit) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy
FROM range(21) d(max_depth) LEFT JOIN stands USING (max_depth) GROUP BY d.max_depth
"""

FEATURE_IMPORTANCE = f"""
WITH moved AS MATERIALIZED (
    SELECT node_no // 2 AS parent, node_no AS child, attack
    FROM {node_visits_sql(VALID_FLOWS, FLOWS.roles, MAIN_FLOW_TREE)} JOIN net_flows USING (flow_id) WHERE moves > 0),
terms AS (
    SELECT parent, count(*) * entropy(attack) AS bits FROM moved GROUP BY parent
    UNION ALL SELECT parent, -count(*) * entropy(attack) FROM moved GROUP BY parent, child),
gains AS (SELECT parent AS node_no, sum(bits) AS gain FROM terms GROUP BY parent HAVING gain >= 1e-6),
totals AS (
    SELECT feature, count(node_no) AS n_splits, coalesce(sum(gain), 0) AS total_gain
    FROM {FEATURE_NAMES} LEFT JOIN (SELECT * FROM tree_nodes WHERE {MAIN_FLOW_TREE}) USING (feature)
    LEFT JOIN gains USING (node_no) GROUP BY feature)
SELECT *, coalesce(total_gain / nullif(sum(total_gain) OVER (), 0), 0) AS importance FROM totals
"""
