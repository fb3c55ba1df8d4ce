"""Core operators, covering the code paths for small tables and for large or skewed tables."""

import math
import time
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tabletree.concurrency import time_limit
from tabletree.datasets import FLOWS
from tabletree.functions.constants import constant_array
from tabletree.operators import quantiles, sampling, splits
from tabletree.operators.cleaning import fit_medians, usable_rows
from tabletree.operators.ordering import with_row_ids
from tabletree.operators.roles import ColumnRoles, infer_roles
from tabletree.queries import profiles, subsets
from tabletree.queries.inputs import read_census, read_flows
from tabletree.sources.tables import create_small_df
from tests.comparing import run_sql, to_sorted_tuples
from tests.samples import POINT_SCHEMA, generate_points


@pytest.fixture(scope="module")
def finite_values(odd_tables):
    table = run_sql("SELECT * FROM net_flows", odd_tables)
    values = {
        name: table[name].to_numpy().astype(float) for name in FLOWS.roles.numeric
    }
    return {
        name: np.sort(column[np.isfinite(column)]) for name, column in values.items()
    }


def test_constant_array_preserves_literal_values(spark):
    strings = ["it's", '"\\"', "${env:HOME}", ":name ?", "\U0001f333\n", None]
    numbers = [0.1, 5e-324, -1.7e308, None]
    assert spark.range(1).select(
        constant_array(strings), constant_array(numbers, "double")
    ).first() == (strings, numbers)


def test_random_split_requires_key_and_generated_row_ids_are_unique(spark):
    keyless_df = spark.range(30).select(lit("same").alias("text"))
    with pytest.raises(ValueError, match="key columns"):
        splits.split_randomly(keyless_df, [])
    assert len(set(to_sorted_tuples(with_row_ids(keyless_df), "row_id"))) == 30


def test_median_is_exact_when_outside_sampled_bounds(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BAND_DEVIATIONS", 0)
    squares_df = spark.range(20_000).select((col("id") * col("id")).alias("square"))
    assert fit_medians(squares_df, ["square"]) == {
        "square": median(n * n for n in range(20_000))
    }


def test_approx_medians_are_within_rank_tolerance(spark, odd_tables, finite_values):
    estimates = to_sorted_tuples(profiles.flow_column_medians_approx(spark, odd_tables))
    assert len(estimates) == len(finite_values)
    for name, n_values, estimate in estimates:
        values = finite_values[name]
        assert n_values == len(values) and estimate in values
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * n_values + 1
        )


def test_quantile_cut_points_are_within_rank_tolerance(
    spark, odd_tables, finite_values
):
    cuts = to_sorted_tuples(profiles.flow_feature_quantiles(spark, odd_tables))
    assert [cut[:2] for cut in cuts] == [
        (name, k) for name in sorted(finite_values) for k in range(1, 70)
    ]
    for name, cut_no, n_values, value in cuts:
        assert (finite_values[name] < value).sum() <= (
            cut_no / 70 + 0.001
        ) * n_values + 1
        assert (finite_values[name] <= value).sum() >= (
            cut_no / 70 - 0.001
        ) * n_values - 1


def test_approx_distinct_counts_are_within_tolerance(spark, odd_tables, finite_values):
    expected = [
        (name, len(v), pytest.approx(len(set(v)), rel=0.03))
        for name, v in sorted(finite_values.items())
    ]
    assert (
        to_sorted_tuples(profiles.flow_feature_cardinality(spark, odd_tables))
        == expected
    )


@pytest.mark.parametrize(
    "n_rows, share, n_train",
    [(0, 0.8, 0), (1, 0.8, 0), (7, 0.8, 5), (7, 0.5, 3), (3, 1, 3)],
)
def test_ordered_split_rounds_train_size_down(spark, n_rows, share, n_train):
    ids = [2**62 + 3 * n for n in range(n_rows)]
    df = create_small_df(spark, ({"id": n} for n in reversed(ids)), "id bigint")
    train_df, _ = splits.get_train_test(splits.split_in_order(df, "id", share))
    assert to_sorted_tuples(train_df, "id") == [(n,) for n in ids[:n_train]]


def test_leakage_report_matches_explicit_replication_and_split(spark, odd_tables):
    replicated_df = sampling.replicate_rows(
        read_census(spark, odd_tables).select("record_id"), 32
    )
    assignments = to_sorted_tuples(
        splits.split_randomly(replicated_df, ["record_id", "copy_no"])
    )
    expected = []
    for scale in (1, 2, 4, 8, 32):
        train_ids = [
            record_id
            for record_id, copy_no, subset in assignments
            if copy_no <= scale and subset == "train"
        ]
        test_ids = [
            record_id
            for record_id, copy_no, subset in assignments
            if copy_no <= scale and subset == "test"
        ]
        n_leaked = np.isin(test_ids, train_ids).sum()
        assert len(train_ids) / (len(train_ids) + len(test_ids)) == pytest.approx(
            0.7, abs=0.05
        )
        assert n_leaked / len(test_ids) == pytest.approx(
            1 - 0.3 ** (scale - 1), abs=0.07
        )
        expected.append(
            (
                scale,
                len(train_ids) + len(test_ids),
                len(train_ids),
                len(test_ids),
                n_leaked,
            )
        )
    assert (
        to_sorted_tuples(subsets.census_replicated_split(spark, odd_tables)) == expected
    )


def test_sample_budget_scales_with_cores_and_is_capped_at_input_size(caplog):
    assert [sampling.get_core_budget_bytes(cores) for cores in (1, 2, 3, 7)] == [
        256_000,
        256_000,
        768_000,
        1_792_000,
    ]
    assert sampling.size_sample_to_budget(
        1_024_000, sampling.get_core_budget_bytes(2)
    ) == sampling.BaseSample(256_000, 0.25)
    assert sampling.size_sample_to_budget(
        4_000_000, sampling.get_node_budget_bytes(4)
    ) == sampling.BaseSample(4_000_000, 1.0)
    assert "exceeds the data set" in caplog.text


def test_rejects_invalid_sample_fraction_and_replication_factor(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.sample_fraction(spark.range(1), 1.5, ["id"])
    with pytest.raises(ValueError, match="at least 1"):
        sampling.replicate_rows(spark.range(1), 0)


def test_column_roles_are_validated_against_schema(spark):
    df = create_small_df(spark, generate_points(1), POINT_SCHEMA)
    assert infer_roles(df, "z", ["kind"], drop=["absent"], key=["id"]).features == (
        "kind",
        "x",
        "y",
    )
    with pytest.raises(ValueError, match="do not hold numbers"):
        infer_roles(df, "z")
    with pytest.raises(ValueError, match="lacks"):
        ColumnRoles("absent", ("x",)).checked(df)
    with pytest.raises(ValueError, match="cannot also be a feature"):
        ColumnRoles("x", ("x", "y"))
    with pytest.raises(ValueError, match="rename"):
        ColumnRoles("kind", ("x", "Confidence"))


def test_categorical_features_are_indexed_before_numeric_features(spark, odd_tables):
    roles = {
        (dataset, name): rest
        for dataset, name, *rest in to_sorted_tuples(
            profiles.column_roles(spark, odd_tables)
        )
    }
    assert len(roles) == 28 + 16
    assert roles["census", "workclass"] == ["categorical", 0] and roles[
        "census", "age"
    ] == ["numeric", 8]
    assert roles["flows", "dns_ttl_answer"] == ["numeric", 19]
    assert roles["flows", "label"] == ["dropped", None] and roles[
        "flows", "attack"
    ] == ["target", None]


def test_usable_rows_filter_is_pushed_down_to_scan(spark, odd_tables, capsys):
    usable_rows(read_flows(spark, odd_tables), FLOWS.roles).select("attack").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "IsNotNull(attack)" in plan and "ipv4_src_addr" not in plan


def test_time_limit_cancels_a_running_job(spark):
    start_time = time.monotonic()
    with pytest.raises(TimeoutError), time_limit(spark, 0.5):
        spark.range(10**13).agg(F.max(xxhash64("id"))).first()
    assert time.monotonic() - start_time < 30
