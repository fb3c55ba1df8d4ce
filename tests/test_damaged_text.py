"""Fuzz tests that compare the parsers with Python's built-in parsing on randomly corrupted synthetic text."""

import json
import math
import random
import re
from tabletree.sources.csv_lines import parse_records
from tabletree.sources.tables import create_small_df
from tests.comparing import to_sorted_tuples
from tests.samples import POINTS

INTEGER_BITS = {"int": 32, "bigint": 64}


def generate_corrupted_texts(text, fragments, n_variants=4_000):
    """Yield variants of `text` with up to three short substrings replaced by random picks from `fragments`."""
    rng = random.Random(7)
    for _ in range(n_variants):
        variant = text
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(variant) + 1)
            variant = (
                variant[:start]
                + rng.choice(fragments)
                + variant[start + rng.randrange(3) :]
            )
        yield variant


def fits_integer_type(value, dtype):
    return -(2 ** (INTEGER_BITS[dtype] - 1)) <= value < 2 ** (INTEGER_BITS[dtype] - 1)


def expected_metric_value(value, dtype):
    if dtype == "double":
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    return value if type(value) is int and fits_integer_type(value, dtype) else None


def test_line_parses_iff_every_field_is_empty_or_valid(spark):
    float_pattern = (
        r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|-inf|NaN"
    )
    record_pattern = re.compile(
        rf"([+-]?[0-9]+)?,({float_pattern})?,([+-]?[0-9]+)?,([^,]+)?"
    )
    lines = list(
        generate_corrupted_texts(
            "12,3.5,-7,low", [*'0,.e+- "\t\r\0dfx٣', "", "inf", "NaN", "2147483647"]
        )
    )
    expected = []
    for n, line in enumerate(lines):
        if match := record_pattern.fullmatch(line):
            x, y, z, label = (
                text and parse(text)
                for parse, text in zip((int, float, int, str), match.groups())
            )
            if fits_integer_type(x or 0, "int") and fits_integer_type(z or 0, "int"):
                expected.append((n, x, y, z, label))
    lines_df = create_small_df(
        spark,
        ({"id": n, "line": line} for n, line in enumerate(lines)),
        "id int, line string",
    )
    actual = to_sorted_tuples(
        parse_records(lines_df, POINTS.layout), "id", *POINTS.layout.types
    )
    assert [*map(repr, actual)] == [*map(repr, expected)]
