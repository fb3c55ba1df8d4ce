"""DuckDB reference SQL for the cleaning and encoding queries."""

from tabletree.datasets import CENSUS
from tabletree.queries.inputs_sql import (
    CENSUS_STRING_COLUMNS,
    COMPLETE_CENSUS,
    FLOW_FEATURES,
    VALID_FLOWS,
    dictionary,
    expand_template,
    finite_or_null_sql,
    valid_records_sql,
)


def impute_medians_sql(table: str, fit_table: str) -> str:
    """Build SQL that imputes missing flow features in `table` with the medians of `fit_table` and adds `n_filled`."""
    return f"""(
    SELECT t.* REPLACE ({expand_template(f"coalesce({finite_or_null_sql('t.$')}, m.$) AS $", FLOW_FEATURES)}),
           {expand_template(f"({finite_or_null_sql('t.$')} IS NULL AND m.$ IS NOT NULL)::INT", FLOW_FEATURES, " + ")} AS n_filled
    FROM {table} t, (SELECT {expand_template(f"median({finite_or_null_sql('$')}) AS $", FLOW_FEATURES)} FROM {fit_table}) m)"""


NUMERIC_MATRIX = f"SELECT flow_id, {expand_template(finite_or_null_sql('$') + ' AS $', FLOW_FEATURES)} FROM net_flows"

IMPUTED_FLOWS = f"SELECT flow_id, {expand_template('$', FLOW_FEATURES)}, attack, n_filled FROM {impute_medians_sql('net_flows', 'net_flows')}"

IMPUTED_FROM_TRAINING = f"""
WITH split AS (
    SELECT *, if(row_number() OVER (ORDER BY flow_id) <= count(*) OVER () * 4 // 5, 'train', 'test') AS subset
    FROM net_flows)
SELECT flow_id, subset, {expand_template("$", FLOW_FEATURES)}, n_filled
FROM {impute_medians_sql("split", "(SELECT * FROM split WHERE subset = 'train')")}
"""

CENSUS_DICTIONARY = (
    f"SELECT * FROM {dictionary('census_records', CENSUS_STRING_COLUMNS)}"
)

ATTACK_CODES = """
SELECT flow_id, attack,
       CASE WHEN attack IS NOT NULL THEN dense_rank() OVER (ORDER BY attack NULLS LAST) - 1 END AS attack_code
FROM net_flows
"""

_CENSUS_INDEXES = (
    f"WITH entries AS MATERIALIZED {dictionary(COMPLETE_CENSUS, CENSUS_STRING_COLUMNS)}"
)
_CATEGORY_INDEX_LOOKUP = "(SELECT category_index::DOUBLE FROM entries WHERE column_name = '$' AND category = r.$)"
_CENSUS_VECTOR = f"[{expand_template(_CATEGORY_INDEX_LOOKUP, CENSUS.roles.categorical)}, {expand_template('$', CENSUS.roles.numeric)}]"

CENSUS_FEATURES = f"""
{_CENSUS_INDEXES}
SELECT record_id, {_CENSUS_VECTOR} AS features, income, {expand_template(_CATEGORY_INDEX_LOOKUP, ["income"])} AS income_indexed
FROM {COMPLETE_CENSUS} r
"""

FLOW_FEATURE_VECTORS = f"""
WITH entries AS {dictionary(VALID_FLOWS, ["attack"])}
SELECT flow_id, [{expand_template("$::DOUBLE", FLOW_FEATURES)}] AS features, attack,
       {expand_template(_CATEGORY_INDEX_LOOKUP, ["attack"])} AS attack_indexed
FROM {VALID_FLOWS} r
"""

ENCODED_NEW_RECORDS = f"""
{_CENSUS_INDEXES}
SELECT line_id,
       CASE WHEN {expand_template("$ IS NULL", CENSUS.roles.features, " OR ")} THEN 'missing'
            WHEN list_count(vector) < len(vector) THEN 'unseen' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN vector END AS features
FROM (SELECT *, {_CENSUS_VECTOR} AS vector FROM {valid_records_sql(CENSUS)} r)
"""

CATEGORY_INDEX_CHANGES = f"""
WITH all_rows AS (
    SELECT {expand_template("$", CENSUS_STRING_COLUMNS)} FROM census_records
    UNION ALL SELECT {expand_template("$", CENSUS_STRING_COLUMNS)} FROM {valid_records_sql(CENSUS)})
SELECT column_name, category, coalesce(o.n_rows, 0) AS n_old, m.n_rows - n_old AS n_new,
       o.category_index AS old_index, m.category_index AS new_index, old_index IS DISTINCT FROM new_index AS moved
FROM {dictionary("all_rows", CENSUS_STRING_COLUMNS)} m
LEFT JOIN {dictionary("census_records", CENSUS_STRING_COLUMNS)} o USING (column_name, category)
"""
