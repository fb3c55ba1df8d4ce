"""Compute cost and task distribution of hyperparameter sweep steps."""

import pytest

from tabletree.operators.grouping import compute_fingerprint
from tabletree.operators.roles import ColumnRoles
from tabletree.trees import binning
from tabletree.trees.binned import fit_binned_tree

ROLES = ColumnRoles("kind", ("x",), key=("id",))


def make_range_df(spark, n_rows, n_partitions):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id", "id % 10 AS x", "int(id % 10 < 5) AS kind"
    )


@pytest.mark.parametrize("n_rows", [0, 1_000])
def test_checksum_is_the_exact_sum_of_the_row_hashes(spark, n_rows):
    df = make_range_df(spark, n_rows, 3)
    assert compute_fingerprint(df) == (
        n_rows,
        str(df.selectExpr("sum(CAST(xxhash64(*) AS decimal(38)))").first()[0]),
    )


@pytest.mark.parametrize("own_limit", [None, "1048576"])
def test_arrow_batch_byte_limit_is_disabled_unless_set_in_session(
    spark, monkeypatch, request, own_limit
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_checkpoint = binning.checkpoint
    observed_limits = []

    def spy_checkpoint(blocks_df):
        observed_limits.append(spark.conf.get(conf_key))
        return original_checkpoint(blocks_df)

    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    if own_limit:
        spark.conf.set(conf_key, own_limit)
    monkeypatch.setattr(binning, "checkpoint", spy_checkpoint)
    assert binning.EncodedRows.read(
        make_range_df(spark, 100, 1), ROLES, 10
    ).part_sizes() == [100]
    assert (
        observed_limits == [own_limit or str(2**31 - 1)]
        and spark.conf.get(conf_key, None) == own_limit
    )


def test_encoding_is_consistent_across_batches_with_different_categories(spark):
    df = spark.range(0, 35_000, 1, 1).selectExpr(
        "string(id DIV 7000) AS town", "id DIV 7000 % 2 AS kind"
    )
    model = fit_binned_tree(df, ColumnRoles("kind", categorical=("town",)))
    assert model.score(df).filter("predicted = string(kind)").count() == 35_000
