"""Column roles: the feature, target and key columns of a table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabletree.sources.tables import create_small_df

# Columns that jobs add to a table. They would overwrite a feature or a target of the same name.
RESERVED_NAMES = frozenset(
    "line_id file_name line status reason outcome version copy_no scale_factor subset fold row_pos n_filled features"
    " model_name node_no predicted confidence reached_leaf".split()
)


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column in training. Columns without a role are dropped.

    `key` columns identify a row. They make samples, splits and folds deterministic and are never model inputs.
    If `group` columns are given, rows in the same group stay together in random splits and folds.
    """

    target: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    group: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.target in self.features:
            raise ValueError(f"the target {self.target!r} cannot also be a feature")
        duplicates = [
            name
            for name, count in Counter((*self.key, *self.features, self.target)).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(f"columns have more than one role: {duplicates}")
        reserved = [
            name
            for name in (*self.features, self.target)
            if name.lower() in RESERVED_NAMES
        ]
        if reserved:
            raise ValueError(
                f"jobs add columns named {reserved} themselves; rename yours"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Build roles from parsed JSON, converting column lists to tuples."""
        return cls(
            **{
                role: names if role == "target" else tuple(names)
                for role, names in config.items()
            }
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns in feature vector order: categorical first, then numeric."""
        return (*self.categorical, *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that have a role."""
        return tuple(
            dict.fromkeys((*self.key, *self.group, *self.features, self.target))
        )

    @property
    def split_key(self) -> tuple[str, ...]:
        """The columns that determine a row's random split and fold assignment."""
        return self.group or self.key

    @property
    def coded(self) -> tuple[str, ...]:
        """The dictionary-encoded columns: the categorical features and the target."""
        return (*self.categorical, self.target)

    @property
    def row_id(self) -> str:
        """The key column, for jobs that require a single-column key."""
        if len(self.key) != 1:
            raise ValueError(
                f"this job needs exactly one key column, not {list(self.key)}"
            )
        return self.key[0]

    def keyed_by(self, *key: str) -> Self:
        """Return a copy of these roles with the given key columns."""
        return replace(self, key=key)

    def checked(self, rows: DataFrame) -> Self:
        """Validate that all declared columns exist in `rows` and numeric features have numeric types; return self."""
        missing_cols = [name for name in self.columns if name not in rows.columns]
        if missing_cols:
            raise ValueError(f"the table lacks the declared columns {missing_cols}")
        non_numeric_cols = sorted(set(self.numeric) - set(get_numeric_columns(rows)))
        if non_numeric_cols:
            raise ValueError(
                f"columns declared numeric do not hold numbers: {non_numeric_cols}"
            )
        return self


def get_numeric_columns(rows: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    fields = rows.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def infer_roles(
    rows: DataFrame,
    target: str,
    categorical: Sequence[str] = (),
    drop: Sequence[str] = (),
    key: Sequence[str] = (),
) -> ColumnRoles:
    """Infer roles, treating every unlisted column as a numeric feature. Columns in `drop` need not exist."""
    declared_cols = {target, *categorical, *drop, *key}
    numeric = tuple(name for name in rows.columns if name not in declared_cols)
    return ColumnRoles(target, numeric, tuple(categorical), tuple(key)).checked(rows)


def describe_roles(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per column of `rows`, with its `column_role` and, for features, its `feature_slot`."""
    roles.checked(rows)
    role_by_column = {
        roles.target: "target",
        **dict.fromkeys(roles.numeric, "numeric"),
        **dict.fromkeys(roles.categorical, "categorical"),
    }
    slot_by_feature = {name: slot for slot, name in enumerate(roles.features)}
    records = (
        {
            "column_name": name,
            "column_role": role_by_column.get(name, "dropped"),
            "feature_slot": slot_by_feature.get(name),
        }
        for name in rows.columns
    )
    return create_small_df(
        rows.sparkSession,
        records,
        "column_name string, column_role string, feature_slot int",
    )
