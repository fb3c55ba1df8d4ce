"""DuckDB reference SQL for the CSV file queries."""

from tabletree.datasets import CENSUS, FLOWS
from tabletree.queries.inputs_sql import (
    CENSUS_STRING_COLUMNS,
    LINE_TABLES,
    expand_template,
    parse_lines_sql,
    valid_records_sql,
    split_lines_sql,
    cast_field_sql,
)

FLOW_RECORDS = f"SELECT file_name, {expand_template('$', FLOWS.model_fields)} FROM {valid_records_sql(FLOWS)}"

CENSUS_RECORDS = f"SELECT file_name, {expand_template('$', CENSUS.model_fields)} FROM {valid_records_sql(CENSUS)}"

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,"]*),"""

CAPTURE_RECORDS = f"""
WITH split AS MATERIALIZED (
    SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           CASE WHEN regexp_full_match(line || ',', '({_FIELD_PATTERN})+') THEN list_transform(
               regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1),
               lambda v: if(v[1] = '"', replace(v[2:-2], '""', '"'), v)) END AS f
    FROM capture_lines),
headers AS (
    SELECT file_name, f AS names FROM split WHERE line_no = 1 AND NOT list_contains(f, '') AND list_unique(f) = len(f)),
records AS (SELECT * FROM split JOIN headers USING (file_name) WHERE len(f) = len(names) AND f <> names),
texts AS (
    SELECT line_id, file_name, name, nullif(f[list_position(names, name)], '') AS v
    FROM records, (SELECT DISTINCT unnest(names) AS name FROM headers)),
cells AS MATERIALIZED (SELECT *, {cast_field_sql("v", "bigint")} AS whole, {cast_field_sql("v", "double")} AS number FROM texts),
kinds AS (
    SELECT name, CASE WHEN count(v) = 0 OR 100 * count(number) < 95 * count(v) THEN 'string'
                      WHEN count(whole) = count(number) THEN 'bigint' ELSE 'double' END AS kind
    FROM cells GROUP BY name)
SELECT line_id, file_name, coalesce(list(whole ORDER BY name) FILTER (kind = 'bigint'), []) AS integers,
       coalesce(list(number ORDER BY name) FILTER (kind = 'double'), []) AS doubles,
       coalesce(list(v ORDER BY name) FILTER (kind = 'string'), []) AS texts
FROM cells JOIN kinds USING (name) GROUP BY line_id, file_name
HAVING NOT bool_or(kind <> 'string' AND v IS NOT NULL AND number IS NULL)
"""

INFERRED_TYPES = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, field_no::INT AS field_no,
           {expand_template("count(*) FILTER (kind = '$') AS n_$", ["empty", "int", "bigint", "double", "text"])},
           CASE WHEN n_text > 0 THEN 'string' WHEN n_double > 0 THEN 'double' WHEN n_bigint > 0 THEN 'bigint'
                WHEN n_int > 0 THEN 'int' ELSE 'string' END AS inferred_type
    FROM (
        SELECT field_no,
               CASE WHEN v = '' THEN 'empty'
                    WHEN {cast_field_sql("v", "int")} IS NOT NULL THEN 'int'
                    WHEN {cast_field_sql("v", "bigint")} IS NOT NULL THEN 'bigint'
                    WHEN {cast_field_sql("v", "double")} IS NOT NULL THEN 'double' ELSE 'text' END AS kind
        FROM (SELECT unnest(f) AS v, unnest(range(len(f))) AS field_no FROM {split_lines_sql(dataset)}
              WHERE len(f) = {len(dataset.layout.types)} AND f[1] <> '{dataset.layout.header[0]}'))
    GROUP BY field_no""" for dataset in (FLOWS, CENSUS))

LINES_BY_STATUS = " UNION ALL ".join(
    f"""
    SELECT '{dataset.name}' AS dataset, file_name, count(*) AS n_lines,
           {expand_template("count(*) FILTER (status = '$') AS n_$", ["blank", "header", "wrong_width", "bad_value"])},
           count(*) FILTER (status = 'record') AS n_records,
           arg_min(status, line_id) = 'header' AS starts_with_header
    FROM {parse_lines_sql(dataset)} GROUP BY file_name""" for dataset in (FLOWS, CENSUS)
)

DATASET_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, count(*) AS n_files, coalesce(sum(n), 0)::BIGINT AS n_lines,
           coalesce(sum(size), 0)::BIGINT AS n_bytes, coalesce(max(size), 0)::BIGINT AS largest_file_bytes
    FROM (SELECT count(*) AS n, sum(strlen(line) + 1) AS size FROM {table} GROUP BY file_name)"""
    for name, table in LINE_TABLES.items()
)

EXPORTED_CENSUS = f"""SELECT * REPLACE ({expand_template("nullif($, '') AS $", CENSUS_STRING_COLUMNS)}) FROM census_records"""

SHUFFLED_FLOWS = f"""
SELECT line_id,
       row_number() OVER (ORDER BY substr(md5('42:shuffle:' || line_id), 1, 8), line_id) - 1 AS row_pos,
       row_pos < count(*) OVER () // 2 AS in_half, ipv4_src_addr, in_bytes, attack
FROM {valid_records_sql(FLOWS)}
"""
