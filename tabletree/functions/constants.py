"""Small array literals embedded in a query plan, such as feature names or the levels of a small tree."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr

# A quote would terminate the SQL string literal, and a dollar sign could trigger variable substitution.
_JSON_ESCAPES = {ord(char): rf"\u{ord(char):04x}" for char in "'$"}


def constant_array_sql(values: Iterable[object], element_type: str = "string") -> str:
    """Return the `constant_array` expression as a SQL string."""
    escaped_json = json.dumps(list(values), separators=(",", ":")).translate(
        _JSON_ESCAPES
    )
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"


def constant_array(values: Iterable[object], element_type: str = "string") -> Column:
    """Build an array literal that Catalyst parses once. `lit` would send each element to the JVM separately."""
    return expr(constant_array_sql(values, element_type))


def position_in_values(text: Column, values: Iterable[str]) -> Column:
    """Return the 1-based index of `text` in `values`, or 0 if it is not found."""
    return array_position(constant_array(values), text).cast("int")
