"""End-to-end tests for the timed experiments, from CSV files to traces, on data labeled by a known rule."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from tabletree.plans import baseline
from tabletree.plans.retraining import retrain_daily
from tabletree.sources.tables import create_small_df
from tabletree.trees import binning
from tabletree.trees.binned import fit_binned_tree
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import TreeParams
from tests.comparing import to_sorted_tuples
from tests.samples import (
    POINT_ROLES,
    POINT_SCHEMA,
    POINTS,
    SMALL_GRID,
    make_point_lines,
    generate_points,
    write_file,
)

RESULT_COLUMNS = (
    "step",
    "scale_factor",
    "n_rows",
    "n_train",
    "max_depth",
    "min_rows",
    "accuracy",
)


@pytest.fixture
def source(tmp_path):
    # Synthetic data: valid records, then one with a NaN feature, one with a missing label and a malformed line.
    return write_file(
        tmp_path / "in/points.csv",
        [*make_point_lines(generate_points(500)), "1,NaN,0,low", "1,1,0,", "cut,off"],
    )


def fail_on_retrain(*_):
    raise AssertionError("a saved step was trained again")


def test_baseline_imputes_missing_values_and_saves_metrics(spark, source, output):
    result = baseline.run_baseline(spark, source, output, POINTS).first()
    assert result[:5] == (400, 101, 3, 1, 1.0) and result.cv_accuracy > 0.9
    metrics = json.loads(Path(output, "metrics.json").read_text())
    assert (metrics["missing_by_feature"], metrics["largest_training_magnitude"]) == (
        {"x": 0, "y": 1, "z": 0},
        19,
    )


def test_methods_are_compared_on_same_split(spark, source, output):
    comparison_df = baseline.compare_with_baseline(
        spark, source, output, POINTS, nodes=3, grid=SMALL_GRID
    )
    assert to_sorted_tuples(comparison_df, "method_name", "n_train", "n_correct") == [
        ("tuned", 400, 101),
        ("untuned", 400, 101),
    ]
    assert list(json.loads(Path(output, "methods.json").read_text())) == [
        "tuned",
        "untuned",
    ]


def test_daily_retraining_uses_only_prior_dates_and_skips_completed_dates(
    spark, output
):
    def make_daily_rows(day, **overrides):
        timestamp = datetime(2025, 3, day, 23, 30, tzinfo=UTC)
        return [
            row | {"at": timestamp, **overrides}
            for row in generate_points(300, first_id=1_000 * day)
        ]

    def retrain(rows):
        df = create_small_df(spark, rows, f"{POINT_SCHEMA}, at timestamp")
        return to_sorted_tuples(
            retrain_daily(df, output, POINT_ROLES, "at", TreeParams(3, min_rows=5))
        )

    assert retrain(make_daily_rows(1) + make_daily_rows(2)) == [
        (date(2025, 3, 2), 300, 300, 1.0)
    ]
    rerun_results = retrain(
        make_daily_rows(1) + make_daily_rows(2) + make_daily_rows(5, kind="brand new")
    )
    assert rerun_results == [
        (date(2025, 3, 2), 300, 300, 1.0),
        (date(2025, 3, 5), 600, 300, 0.0),
    ]
    assert sorted(path.name for path in Path(output, "models").iterdir()) == [
        "date=2025-03-02",
        "date=2025-03-05",
    ]


def test_daily_retraining_encodes_each_date_once_and_computes_bins_from_prior_dates_only(
    spark, output, monkeypatch
):
    df = create_small_df(
        spark, generate_points(400, noise=0.2), POINT_SCHEMA
    ).selectExpr(
        "id",
        "x",
        "y * (1 + id DIV 300) AS y",
        "z",
        "kind",
        "timestamp_seconds(id DIV 300 * 86400) AS at",
    )
    params = TreeParams(3, min_rows=5)
    original_code_blocks = binning.code_blocks
    encoded_row_counts = []
    expected = to_sorted_tuples(
        fit_binned_tree(df.filter("id < 600"), POINT_ROLES, params).nodes.drop(
            "class_counts"
        )
    )

    def spy_code_blocks(input_df, *args):
        encoded_row_counts.append(input_df.count())
        return original_code_blocks(input_df, *args)

    monkeypatch.setattr(binning, "code_blocks", spy_code_blocks)
    assert to_sorted_tuples(
        retrain_daily(df, output, POINT_ROLES, "at", params), "n_train"
    ) == [(100,), (200,), (300,)]
    assert encoded_row_counts == [100] * 3
    assert (
        to_sorted_tuples(
            TreeModel.load(spark, f"{output}/models/date=1970-01-03").nodes.drop(
                "class_counts"
            )
        )
        == expected
    )
