"""Builders for small test inputs. The census records and network flows are synthetic."""

import random
from pathlib import Path

from tabletree.datasets import CENSUS, FLOWS, Dataset
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.csv_lines import CsvLayout
from tabletree.trees.settings import ParamGrid

POINT_SCHEMA = "id bigint, x int, y double, z int, kind string"
POINT_ROLES = ColumnRoles("kind", numeric=("x", "y", "z"), key=("id",))
POINTS = Dataset(
    "points",
    CsvLayout(
        {"x": "int", "y": "double", "z": "int", "kind": "string"},
        header=("X", "Y", "Z", "Kind"),
    ),
    POINT_ROLES,
    table_only={"id": "bigint"},
)
SMALL_GRID = ParamGrid(max_depths=(1, 3), min_rows=(5,), folds=2)


def generate_points(n_rows: int, noise: float = 0.0, first_id: int = 0) -> list[dict]:
    """Generate rows with non-contiguous IDs. `kind` is derived from x and y, or is random with probability `noise`."""
    rng, rows = random.Random(first_id), []
    for i in range(n_rows):
        x = rng.randrange(20)
        y = rng.randrange(-20, 20) / 4
        label = "low" if x < 8 else "cold" if y < 0 else "warm"
        if rng.random() < noise:
            label = rng.choice(["low", "cold", "warm", "Émigré", ""])
        rows.append(
            {
                "id": first_id + 3 * i,
                "x": x,
                "y": y,
                "z": rng.randrange(3),
                "kind": label,
            }
        )
    return rows


def make_point_lines(rows: list[dict]) -> list[str]:
    """Format rows from `generate_points` as CSV lines, including the header."""
    return [
        POINTS.layout.header_line,
        *(",".join(str(row[name]) for name in POINTS.layout.types) for row in rows),
    ]


def make_flow_line(**overrides: object) -> str:
    """Build a flow CSV line from valid defaults and the given field overrides."""
    defaults = dict.fromkeys(FLOWS.layout.types, 1) | {
        "ipv4_src_addr": "192.0.2.1",
        "attack": "Normal",
    }
    return ",".join(map(str, (defaults | overrides).values()))


def make_census_line(**overrides: object) -> str:
    """Build a census CSV line from valid defaults and the given field overrides."""
    defaults = {
        name: 40 if dtype == "int" else "?"
        for name, dtype in CENSUS.layout.types.items()
    } | {"income": ">50K"}
    return ", ".join(map(str, (defaults | overrides).values()))


def write_file(path: Path, lines: list[str], line_end: str = "\n") -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)
