"""Edge-case rows for the test tables. All data, including the malformed lines and files, is synthetic."""

from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import make_census_line, make_flow_line

_NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
_END_OF_DAY = datetime(2025, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC)

# Each entry overrides fields in a copy of its table's first row.
_FLOWS = [
    {"attack": ""},
    {"attack": "Ünknown 'kind'", "ipv4_src_addr": ""},
    {"attack": None, "flow_start": None, "ipv4_src_addr": None},
    {"l7_proto": -0.0, "in_bytes": -(2**63), "l4_src_port": -(2**31)},
    {
        "l7_proto": nan,
        "src_to_dst_avg_throughput": inf,
        "dst_to_src_avg_throughput": -inf,
    },
    {"src_to_dst_avg_throughput": 1.7e308, "dst_to_src_avg_throughput": -1.7e308},
    {"flow_start": datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)},
    {"flow_start": _END_OF_DAY},
]
_CENSUS = [
    {"workclass": "", "income": ""},
    {
        "workclass": ' a "quoted", \\ value\\',
        "occupation": "two\nlines",
        "race": "carriage\rreturn",
    },
    {"native_country": "Me\u0301xico", "sex": "#note", "income": "?"},
    {"native_country": "México", "age": 16, "fnlwgt": 1, "hours_per_week": 0},
    {"income": ">50K"},
    {"income": "<=50K"},
]
_FLOW_LINES = [
    *(
        {"line": make_flow_line(in_bytes=text)}
        for text in ["+7", "007", " 7", "7.0", "1e3", "٧", str(2**63), "-"]
    ),
    *(
        {"line": make_flow_line(l7_proto=text)}
        for text in ["1.", ".5", "1e999", "-inf", "NaN", "nan", "Infinity", "1d"]
    ),
    *(
        {"line": text}
        for text in [
            "",
            "   ",
            "\t",
            "," * 25,
            "IPV4_SRC_ADDR",
            make_flow_line() + ",",
            make_flow_line() + "\r",
        ]
    ),
    {"line": make_flow_line(label=2**31)},
    *(
        {"line": make_flow_line(), "file_name": name}
        for name in ["_first.csv", "a b/c%20d+e=.csv", "x.csv.gz", ""]
    ),
]
_CENSUS_LINES = [
    {"line": make_census_line(occupation="Never-seen")},
    {"line": make_census_line(occupation='a,"b"', income="")},
    {"line": make_census_line(workclass=" Private ")},
    {"line": make_census_line(age="?")},
    {"line": make_census_line(age="")},
    {"line": make_census_line().replace(", ", ",")},
]
_RUNS = [
    {"scales": None},
    {"scales": []},
    {"scales": [1, None]},
    {
        "scales": [4, 4, 2],
        "runner": "local",
        "cores": 2**31 - 1,
        "full_dataset": None,
        "source_bytes": 2**60,
    },
    {"scales": [1], "runner": "Local", "cores": 4, "full_dataset": False},
    {"scales": [1], "dataset": None, "full_dataset": True},
]
_CHECKPOINTS = [
    {"step": -1},
    {"step": 70, "saved_at": _NOON, "accuracy": 0.5, "training_time_seconds": 3.0},
    {
        "step": 70,
        "saved_at": _END_OF_DAY,
        "accuracy": nan,
        "training_time_seconds": None,
        "scale_factor": None,
    },
    {"step": 71, "training_time_seconds": inf, "dataset_size_bytes": 2**62 - 1},
    {"run_id": -5, "training_time_seconds": -1.0},
    {"run_id": -5, "training_time_seconds": -1.0},
]
_TRACE_BODIES = [
    None,
    "",
    "null",
    '[{"0": {"accuracy": 1}}]',
    '{"0": {"accuracy": 1}} trailing',
    '{"0": {"accuracy": 1}}, {"1": {}}',
    '{"0": {"accuracy": 1}, "1": {"accu',
    '{"0": {"accuracy": 0.1}, "0": {"accuracy": 0.2}, "1": {}, "1": 5}',
    '{"0": {"accuracy": "0.5", "scale_factor": 2.0, "number_of_nodes": 4294967296, "dataset_size_bytes": 1e3}}',
    '{"10": {"training_time_seconds": 5},\n "2": {"training_time_seconds": 0, "accuracy": NaN}}',
    '{"01": {"accuracy": 1}, "-1": {"accuracy": 0.5}, "4294967296": {}, "a \\"b\\"": {"x": [{}]}, "3": "{}"}',
]


def _make_malformed_trees(nodes: list[dict]) -> list[dict]:
    """Return the saved trees with missing children and invalid split conditions, plus a tree without a root."""
    overrides = {
        9: {"threshold": nan, "left_values": None},
        10: {"feature": "AGE"},
        12: {"left_values": [None, "?"]},
    }
    malformed_nodes = [
        node | overrides.get(node["node_no"], {})
        for node in nodes
        if node["node_no"] != 15
    ]
    return [
        *malformed_nodes,
        nodes[0] | {"model_name": "rootless", "node_no": 2},
        nodes[0] | {"node_no": 0},
    ]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables from `source_dir` to `output_dir`, adding the edge-case rows."""
    overrides_by_table = {
        "net_flows": _FLOWS,
        "census_records": _CENSUS,
        "flow_lines": _FLOW_LINES,
        "census_lines": _CENSUS_LINES,
        "experiment_runs": _RUNS,
        "trace_files": [{"body": body, "job_id": 1} for body in _TRACE_BODIES],
    }
    for name in [
        *overrides_by_table,
        "run_steps",
        "tree_nodes",
        "census_codes",
        "capture_lines",
        "unpruned_nodes",
    ]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, key_column = table.to_pylist(), table.column_names[0]
        rows += [
            rows[0] | overrides | {key_column: -i}
            for i, overrides in enumerate(overrides_by_table.get(name, []))
        ]
        if name in ("net_flows", "census_records"):
            rows.append({key_column: 2**62})
        if name == "run_steps":
            rows += [rows[0] | overrides for overrides in _CHECKPOINTS]
        if name == "tree_nodes":
            rows = _make_malformed_trees(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
