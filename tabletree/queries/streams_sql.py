"""DuckDB reference SQL for the streaming queries, giving their expected results once all rows have arrived."""

from tabletree.datasets import CENSUS, FLOWS
from tabletree.queries.features_sql import impute_medians_sql
from tabletree.queries.inputs_sql import (
    CENSUS_STRING_COLUMNS,
    UNPIVOTED_FLOWS,
    MAIN_FLOW_TREE,
    SCORED_FLOWS,
    unpivot_sql,
    expand_template,
    finite_or_null_sql,
    valid_records_sql,
    scored,
)
from tabletree.queries.reports_sql import (
    LATEST_SAVES,
    HAS_VALID_TRAINING_TIME,
    TRACE_ENTRIES,
)
from tabletree.sources.traces import METRICS

INGESTED_CENSUS = f"SELECT line_id, file_name, {expand_template('$', CENSUS.layout.types)} FROM {valid_records_sql(CENSUS)}"

SCORED_LINES = f"""
WITH cleaned AS MATERIALIZED {impute_medians_sql(valid_records_sql(FLOWS), "net_flows")}
SELECT line_id, n_filled, node_no, prediction AS predicted, attack
FROM {scored("cleaned", FLOWS.line_roles, MAIN_FLOW_TREE)}
"""

HOURLY_ACCURACY = f"""
SELECT to_timestamp(floor(epoch(flow_start) / 3600) * 3600) AS hour_start, count(*) AS n_scored,
       count(*) FILTER (prediction = attack) AS n_correct, n_correct / n_scored AS accuracy
FROM {SCORED_FLOWS} WHERE flow_start IS NOT NULL AND attack IS NOT NULL GROUP BY hour_start
"""

FLAGS_BY_SOURCE = f"""
SELECT ipv4_src_addr, count(*) AS n_flows, count(*) FILTER (flagged) AS n_flagged,
       (count(DISTINCT prediction) FILTER (flagged))::INT AS n_kinds,
       min(flow_start) FILTER (flagged) AS first_flagged, max(flow_start) FILTER (flagged) AS last_flagged
FROM (SELECT *, prediction <> 'Normal' AS flagged FROM {SCORED_FLOWS})
WHERE ipv4_src_addr IS NOT NULL GROUP BY ipv4_src_addr
"""

DAILY_MISSING_COUNTS = f"""
SELECT make_timestamp(epoch_us(flow_start))::DATE AS flow_date, feature, count(*) AS n_rows,
       count(*) - count({finite_or_null_sql("v")}) AS n_missing, max(abs({finite_or_null_sql("v")})) AS max_abs
FROM {UNPIVOTED_FLOWS} WHERE flow_start IS NOT NULL GROUP BY ALL
"""

FINAL_DICTIONARY = f"""
SELECT column_name, category, count(*) AS n_rows, min(record_id) AS first_record_id,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM {unpivot_sql("census_records", CENSUS_STRING_COLUMNS, "VARCHAR", "column_name", "category")}
WHERE category IS NOT NULL GROUP BY column_name, category
"""

MERGED_TRACES = f"""
SELECT job_id, step, file_id, saved_at, {expand_template("$", METRICS)}
FROM {TRACE_ENTRIES} WHERE job_id IS NOT NULL AND step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id, step ORDER BY saved_at DESC, file_id DESC) = 1
"""

RUN_PROGRESS = f"""
SELECT run_id, count(*) AS n_steps, max(step) AS last_step, last(scale_factor ORDER BY step) AS last_scale,
       max(saved_at) AS last_saved_at,
       coalesce(sum({finite_or_null_sql("training_time_seconds")}), 0) AS total_training_seconds,
       last(seconds ORDER BY step) / first(seconds ORDER BY step) AS time_ratio
FROM (SELECT *, CASE WHEN {HAS_VALID_TRAINING_TIME} THEN training_time_seconds END AS seconds FROM {LATEST_SAVES})
GROUP BY run_id
"""
