"""DuckDB reference SQL for the sampling and splitting queries."""

from tabletree.datasets import CENSUS, FLOWS, Dataset
from tabletree.queries.inputs_sql import (
    LINE_TABLES,
    uniform_hash_sql,
    valid_records_sql,
)


def _base_samples_sql(dataset: Dataset, unit_column: str, budgets_sql: str) -> str:
    return f"""
    SELECT {unit_column}, line_id, least(budget, size)::BIGINT AS base_bytes, base_bytes / size AS sample_fraction,
           {dataset.roles.target}
    FROM {valid_records_sql(dataset)}, (VALUES {budgets_sql}) b({unit_column}, budget),
         (SELECT sum(strlen(line) + 1) AS size FROM {LINE_TABLES[dataset.name]})
    WHERE {uniform_hash_sql("sample", "line_id")} < sample_fraction"""


FLOW_SAMPLE = f"SELECT flow_id, ipv4_src_addr, in_bytes, attack FROM net_flows WHERE {uniform_hash_sql('sample', 'flow_id')} < 0.1"

SAMPLES_PER_CORE = _base_samples_sql(
    CENSUS, "cores", "(1, 256000), (2, 256000), (3, 768000), (7, 1792000)"
)

SAMPLES_PER_NODE = _base_samples_sql(
    FLOWS, "nodes", "(2, 20971520), (3, 31457280), (4, 41943040)"
)

HOLDOUT_SPLIT = f"""
SELECT flow_id, if({uniform_hash_sql("split", "flow_id")} < 0.7, 'train', 'test') AS subset, attack FROM net_flows
"""

ORDERED_SPLIT = """
SELECT flow_id, row_number() OVER (ORDER BY flow_id) - 1 AS row_pos,
       if(row_pos < count(*) OVER () * 4 // 5, 'train', 'test') AS subset, attack
FROM net_flows
"""

RANDOM_FOLDS = f"""
SELECT record_id, floor(5 * {uniform_hash_sql("fold", "record_id")})::INT AS fold, income
FROM census_records WHERE {uniform_hash_sql("split", "record_id")} < 0.7
"""

STRATIFIED_FOLDS = """
WITH labelled AS (
    SELECT flow_id, attack, min(flow_id) OVER (PARTITION BY attack) AS first_id,
           row_number() OVER (PARTITION BY attack ORDER BY flow_id) AS place
    FROM net_flows WHERE attack IS NOT NULL),
dealt AS (SELECT attack, (row_number() OVER (ORDER BY first_id, flow_id) - 1) % 5 AS fold FROM labelled),
quotas AS (SELECT *, row_number() OVER (PARTITION BY attack ORDER BY fold) AS place FROM dealt)
SELECT flow_id, attack, fold::INT AS fold FROM labelled JOIN quotas USING (attack, place)
"""

CENSUS_REPLICATED_8X = """
SELECT record_id, copy_no::INT AS copy_no, r.* EXCLUDE (record_id) FROM census_records r, range(1, 9) c(copy_no)
"""
