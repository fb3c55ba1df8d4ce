"""DuckDB reference SQL for the experiment reports."""

from tabletree.queries.inputs_sql import expand_template, finite_or_null_sql
from tabletree.sources.traces import METRICS

LATEST_SAVES = """(
    SELECT * FROM run_steps QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY saved_at DESC) = 1)"""
HAS_VALID_TRAINING_TIME = (
    "(isfinite(training_time_seconds) AND training_time_seconds > 0)"
)
# DuckDB resolves range predicates from Parquet statistics, which exclude NaN, so NaN needs an explicit check.
_HAS_VALID_ACCURACY = "(isfinite(accuracy) AND accuracy BETWEEN 0 AND 1)"


def _extract_metric_sql(name: str, data_type: str) -> str:
    value_sql = f"(entry -> '{name}')::VARCHAR"
    if data_type == "double":
        return f"{finite_or_null_sql(f'try_cast({value_sql} AS DOUBLE)')} AS {name}"
    return f"CASE WHEN regexp_full_match({value_sql}, '-?[0-9]+') THEN try_cast({value_sql} AS {data_type}) END AS {name}"


TRACE_ENTRIES = f"""(
    WITH objects AS (
        SELECT * REPLACE (if(json_valid(body) AND regexp_matches(body, '^\\s*[{{]'), body, '{{}}') AS body)
        FROM trace_files),
    members AS (
        SELECT file_id, job_id, saved_at, m.key AS member, m.value AS entry, m.type AS kind
        FROM objects, json_each(body) m
        QUALIFY row_number() OVER (PARTITION BY file_id, m.key ORDER BY m.id DESC) = 1)
    SELECT file_id, job_id, saved_at, member,
           CASE WHEN regexp_full_match(member, '0|[1-9][0-9]*') THEN try_cast(member AS INT) END AS step,
           {", ".join(_extract_metric_sql(name, data_type) for name, data_type in METRICS.items())}
    FROM members WHERE kind = 'OBJECT')"""

TRACE_STEPS = f"SELECT file_id, step, job_id, {expand_template('$', METRICS)} FROM {TRACE_ENTRIES} WHERE step IS NOT NULL"

SCALING_CURVES = f"""
SELECT file_id, step, scale_factor, dataset_size_bytes / 1073741824 AS size_gib,
       training_time_seconds / nullif(first(training_time_seconds) OVER (PARTITION BY file_id ORDER BY step), 0)
           AS time_ratio
FROM {TRACE_ENTRIES} WHERE step IS NOT NULL
"""

METHOD_COMPARISONS = f"""
SELECT file_id, member AS method_name, accuracy, training_time_seconds, evaluation_time_seconds,
       max(accuracy) OVER (PARTITION BY file_id) - accuracy AS accuracy_gap,
       seconds / min(seconds) OVER (PARTITION BY file_id) AS time_ratio
FROM (SELECT *, CASE WHEN {HAS_VALID_TRAINING_TIME} THEN training_time_seconds END AS seconds FROM {TRACE_ENTRIES})
WHERE step IS NULL
"""

NODE_SPEEDUPS = f"""
SELECT *, first(mean_seconds) OVER (PARTITION BY dataset, dataset_size_bytes ORDER BY number_of_nodes)
          / mean_seconds AS speedup
FROM (
    SELECT dataset, dataset_size_bytes, number_of_nodes, count(*) AS n_steps,
           avg(training_time_seconds) AS mean_seconds
    FROM {LATEST_SAVES} JOIN experiment_runs USING (run_id)
    WHERE full_dataset AND dataset IS NOT NULL AND dataset_size_bytes IS NOT NULL AND number_of_nodes > 0
      AND {HAS_VALID_TRAINING_TIME}
    GROUP BY ALL)
"""

SCALING_EXPONENTS = f"""
SELECT * REPLACE (if(abs(exponent) < 1e-9, 0, exponent) AS exponent)
FROM (
    SELECT run_id, count(*) AS n_steps, min(scale_factor) AS min_scale, max(scale_factor) AS max_scale,
           regr_slope(ln(training_time_seconds), ln(scale_factor)) AS exponent
    FROM {LATEST_SAVES} WHERE scale_factor > 0 AND {HAS_VALID_TRAINING_TIME} GROUP BY run_id HAVING min_scale < max_scale)
"""

ACCURACY_BY_SIZE = f"""
SELECT dataset, (length(bin(dataset_size_bytes)) - 1)::INT AS size_band, count(*) AS n_steps,
       count(DISTINCT run_id) AS n_runs, avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy,
       max(accuracy) AS max_accuracy
FROM {LATEST_SAVES} JOIN experiment_runs USING (run_id)
WHERE dataset IS NOT NULL AND dataset_size_bytes > 0 AND {_HAS_VALID_ACCURACY} GROUP BY ALL
"""

_PLANNED_STEPS = "(SELECT *, unnest(range(len(scales)))::INT AS step, unnest(scales) AS planned_scale FROM experiment_runs)"

PENDING_STEPS = f"""
SELECT run_id, step, planned_scale AS scale_factor, least(budget, source_bytes) AS base_bytes,
       base_bytes / source_bytes AS sample_fraction
FROM (
    SELECT *, CASE WHEN full_dataset THEN source_bytes
                   WHEN runner = 'local' AND cores > 0 THEN 256000::BIGINT * if(cores <= 2, 1, cores)
                   WHEN runner = 'cluster' AND nodes > 0 THEN 10485760::BIGINT * nodes END AS budget
    FROM {_PLANNED_STEPS} QUALIFY min(coalesce(planned_scale, 0)) OVER (PARTITION BY run_id) >= 1)
ANTI JOIN run_steps USING (run_id, step)
WHERE source_bytes > 0 AND budget IS NOT NULL
"""

RUN_AUDIT = f"""
WITH planned AS {_PLANNED_STEPS}, saved AS {LATEST_SAVES},
matched AS (SELECT * FROM planned JOIN saved USING (run_id, step)),
redone AS (SELECT run_id FROM run_steps GROUP BY run_id, step HAVING count(DISTINCT saved_at) > 1)
SELECT run_id, run_id IN (SELECT run_id FROM experiment_runs) AS is_listed,
       (SELECT count(*) FROM planned WHERE run_id = r.run_id) AS n_planned,
       (SELECT count(*) FROM saved WHERE run_id = r.run_id) AS n_saved,
       (SELECT count(*) FROM planned ANTI JOIN saved USING (run_id, step) WHERE run_id = r.run_id) AS n_missing,
       (SELECT count(*) FROM saved ANTI JOIN planned USING (run_id, step) WHERE run_id = r.run_id) AS n_unplanned,
       (SELECT count(*) FROM redone WHERE run_id = r.run_id) AS n_redone,
       (SELECT count(*) FROM matched WHERE run_id = r.run_id AND (planned_scale = scale_factor) IS NOT TRUE)
           AS n_wrong_scale,
       (SELECT count(*) FROM saved WHERE run_id = r.run_id AND ({_HAS_VALID_ACCURACY} AND {HAS_VALID_TRAINING_TIME}) IS NOT TRUE)
           AS n_bad_metrics
FROM (SELECT run_id FROM experiment_runs UNION SELECT run_id FROM run_steps) r
"""
