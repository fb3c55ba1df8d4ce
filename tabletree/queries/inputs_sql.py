"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from tabletree.datasets import CENSUS, FLOWS, Dataset
from tabletree.operators.roles import ColumnRoles

FLOW_FEATURES = FLOWS.roles.numeric
CENSUS_STRING_COLUMNS = (*CENSUS.roles.categorical, CENSUS.roles.target)
LINE_TABLES = {FLOWS.name: "flow_lines", CENSUS.name: "census_lines"}
INTEGER_PATTERN = "[+-]?[0-9]+"
DOUBLE_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|-inf|NaN"


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render `template` once per name, substituting it for every `$`, and join the results with `separator`."""
    return separator.join(template.replace("$", str(name)) for name in names)


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that casts `expr` to a double, or null if it is not finite."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def uniform_hash_sql(salt: str, key: str) -> str:
    """Build SQL that hashes `key` with `salt` to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || substr(md5('42:{salt}:' || {key}), 1, 8))::BIGINT / 4294967296::DOUBLE)"


def cast_field_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a CSV field to `data_type`, or null if it is empty or invalid."""
    if data_type == "string":
        return f"nullif({expr}, '')"
    pattern = DOUBLE_PATTERN if data_type == "double" else INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def split_lines_sql(dataset: Dataset) -> str:
    """Build SQL that splits each of a dataset's lines into the field list `f`."""
    return f"(SELECT *, string_split(line, '{dataset.layout.separator}') AS f FROM {LINE_TABLES[dataset.name]})"


def parse_lines_sql(dataset: Dataset) -> str:
    """Build SQL that parses a dataset's lines into typed fields and a validation `status`."""
    fields = [
        (f"f[{position}]", name, data_type)
        for position, (name, data_type) in enumerate(dataset.layout.types.items(), 1)
    ]
    select_list = ", ".join(
        f"{cast_field_sql(expr, data_type)} AS {name}"
        for expr, name, data_type in fields
    )
    has_invalid_value = " OR ".join(
        f"({expr} <> '' AND {name} IS NULL)" for expr, name, _ in fields
    )
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                   WHEN f[1] = '{dataset.layout.header[0]}' THEN 'header'
                   WHEN len(f) <> {len(fields)} THEN 'wrong_width'
                   WHEN {has_invalid_value} THEN 'bad_value' ELSE 'record' END AS status
    FROM (SELECT *, {select_list} FROM {split_lines_sql(dataset)}))"""


def valid_records_sql(dataset: Dataset) -> str:
    """Build SQL that selects a dataset's well-formed CSV records."""
    return f"(SELECT * FROM {parse_lines_sql(dataset)} WHERE status = 'record')"


def unpivot_sql(
    table: str,
    columns: Iterable[str],
    data_type: str,
    name_col: str = "feature",
    value_col: str = "v",
) -> str:
    """Build SQL that unpivots `columns` into `name_col`, a zero-based `slot`, and `value_col` cast to `data_type`."""
    columns = list(columns)
    return f"""(
    SELECT *, unnest([{expand_template("'$'", columns)}]) AS {name_col}, unnest(range({len(columns)})) AS slot,
           unnest([{expand_template(f"$::{data_type}", columns)}]) AS {value_col}
    FROM {table})"""


def dictionary(table: str, columns: Iterable[str]) -> str:
    """Build SQL for the frequency-ordered category dictionary of `columns`."""
    return f"""(
    SELECT column_name, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index
    FROM {unpivot_sql(table, columns, "VARCHAR", "column_name", "category")}
    WHERE category IS NOT NULL GROUP BY column_name, category)"""


def node_visits_sql(
    table: str, roles: ColumnRoles, root_filter: str, nodes_table: str = "tree_nodes"
) -> str:
    """Build SQL that lists every node each row visits in the trees whose root matches `root_filter`.

    The result has the node columns, the row key, the node depth (`moves`) and an `is_last` flag for the final node.
    """
    (key,) = roles.key
    split_conditions = expand_template(
        f"WHEN '$' THEN {finite_or_null_sql('r.$')} <= {finite_or_null_sql('w.threshold')}",
        roles.numeric,
        " ",
    )
    split_conditions += expand_template(
        " WHEN '$' THEN list_contains(w.left_values, r.$)", roles.categorical, ""
    )
    return f"""(
    WITH RECURSIVE r AS MATERIALIZED (SELECT * FROM {table}),
    w AS (
        SELECT r.{key}, 0 AS moves, n.* FROM r, (SELECT * FROM {nodes_table} WHERE node_no = 1 AND {root_filter}) n
        UNION ALL
        SELECT w.{key}, w.moves + 1, n.*
        FROM w JOIN r ON r.{key} = w.{key}
        JOIN {nodes_table} n
          ON n.model_name = w.model_name AND n.node_no = 2 * w.node_no + (NOT CASE w.feature {split_conditions} END)::INT)
    SELECT *, moves = max(moves) OVER (PARTITION BY model_name, {key}) AS is_last FROM w)"""


def scored(table: str, roles: ColumnRoles, root_filter: str) -> str:
    """Build SQL that joins each row of `table` to the node where its tree traversal ends."""
    (key,) = roles.key
    return f"(SELECT * FROM {table} JOIN {node_visits_sql(table, roles, root_filter)} USING ({key}) WHERE is_last)"


FEATURE_NAMES = (
    f"""(SELECT unnest([{expand_template("'$'", FLOW_FEATURES)}]) AS feature)"""
)
UNPIVOTED_FLOWS = unpivot_sql("net_flows", FLOW_FEATURES, "DOUBLE")
ALL_FINITE = expand_template("isfinite($::DOUBLE)", FLOW_FEATURES, " AND ")
VALID_FLOWS = f"(SELECT * FROM net_flows WHERE attack IS NOT NULL AND {ALL_FINITE})"
COMPLETE_CENSUS = f"(SELECT * FROM census_records WHERE {expand_template('$ IS NOT NULL', CENSUS.layout.types, ' AND ')})"
MAIN_FLOW_TREE = "model_name = 'flows_main'"
SCORED_FLOWS = scored("net_flows", FLOWS.roles, MAIN_FLOW_TREE)
