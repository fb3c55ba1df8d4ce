"""Dataset metadata used by the jobs, and the two built-in datasets: network flows and census."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from tabletree.functions.columns import quoted
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.csv_lines import CsvLayout


@dataclass(frozen=True)
class Dataset:
    """A dataset's CSV layout and the column roles of its typed table.

    `table_only` gives the names and types of extra columns that precede the CSV columns in the table. `unknown` is
    the missing-value marker. `floors` maps columns to exclusive lower bounds for valid values.
    """

    name: str
    layout: CsvLayout
    roles: ColumnRoles
    table_only: Mapping[str, str] = field(default_factory=dict)
    floors: Mapping[str, float] = field(default_factory=dict)
    unknown: str = "?"

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        """Build a dataset from its JSON representation."""
        parsed = {
            "layout": CsvLayout.from_dict(data["layout"]),
            "roles": ColumnRoles.from_dict(data["roles"]),
        }
        return cls(**{**data, **parsed})

    @property
    def table_schema(self) -> str:
        """The schema of the typed table as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}"
            for name, dtype in {**self.table_only, **self.layout.types}.items()
        )

    @property
    def line_roles(self) -> ColumnRoles:
        """The column roles for records parsed from CSV lines, keyed by `line_id`."""
        return self.roles.keyed_by("line_id")

    @property
    def model_fields(self) -> list[str]:
        """The feature and target column names, in file order."""
        return [name for name in self.layout.types if name in self.roles.columns]


# Column types of a flow file, in file order.
_FLOW_TYPES = {
    "ipv4_src_addr": "string",
    "ipv4_dst_addr": "string",
    "l4_src_port": "int",
    "l4_dst_port": "int",
    "protocol": "int",
    "l7_proto": "double",
    "in_bytes": "bigint",
    "in_pkts": "bigint",
    "out_bytes": "bigint",
    "out_pkts": "bigint",
    "tcp_flags": "int",
    "flow_duration_milliseconds": "bigint",
    "min_ttl": "int",
    "max_ttl": "int",
    "longest_flow_pkt": "int",
    "shortest_flow_pkt": "int",
    "retransmitted_in_pkts": "int",
    "src_to_dst_avg_throughput": "double",
    "dst_to_src_avg_throughput": "double",
    "tcp_win_max_in": "int",
    "icmp_type": "int",
    "dns_ttl_answer": "bigint",
    "src_to_dst_second_bytes": "double",
    "dst_to_src_second_bytes": "double",
    "label": "int",
    "attack": "string",
}

# Flow columns that must be excluded from models: they are identifiers, are unreliable or leak the target.
FLOW_DROPPED_COLUMNS = (
    "flow_start",
    "ipv4_src_addr",
    "ipv4_dst_addr",
    "src_to_dst_second_bytes",
    "dst_to_src_second_bytes",
    "label",
)
BENIGN_CLASS = "Normal"

FLOWS = Dataset(
    name="flows",
    layout=CsvLayout(
        types=_FLOW_TYPES,
        header=tuple(
            name.title() if name in ("label", "attack") else name.upper()
            for name in _FLOW_TYPES
        ),
    ),
    roles=ColumnRoles(
        target="attack",
        numeric=tuple(
            name
            for name in _FLOW_TYPES
            if name not in (*FLOW_DROPPED_COLUMNS, "attack")
        ),
        key=("flow_id",),
    ),
    table_only={"flow_id": "bigint", "flow_start": "timestamp"},
)

# Column types of a census file, in file order.
_CENSUS_TYPES = {
    "age": "int",
    "workclass": "string",
    "fnlwgt": "int",
    "education": "string",
    "education_num": "int",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "int",
    "capital_loss": "int",
    "hours_per_week": "int",
    "native_country": "string",
    "income": "string",
}

CENSUS = Dataset(
    name="census",
    layout=CsvLayout(
        types=_CENSUS_TYPES,
        header=tuple(name.replace("_", "-") for name in _CENSUS_TYPES),
        separator=", ",
    ),
    roles=ColumnRoles(
        target="income",
        numeric=tuple(name for name, dtype in _CENSUS_TYPES.items() if dtype == "int"),
        categorical=tuple(
            name
            for name, dtype in _CENSUS_TYPES.items()
            if dtype != "int" and name != "income"
        ),
        key=("record_id",),
    ),
    table_only={"record_id": "bigint"},
    # The census only includes records with values strictly above these bounds.
    floors={"age": 16, "fnlwgt": 1, "hours_per_week": 0},
)

DATASETS = {dataset.name: dataset for dataset in (FLOWS, CENSUS)}
