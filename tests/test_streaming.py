"""File-source streaming jobs, including restarts and failure recovery."""

import json
import os
import threading
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tabletree.operators.roles import ColumnRoles
from tabletree.sources.tables import save_table, create_small_df
from tabletree.sources.versions import UpsertTable, VersionStore
from tabletree.streaming import jobs, lines, monitoring, refresh
from tabletree.streaming.batches import start_batch_writer, start_upserts
from tabletree.streaming.refresh import RefreshingScorer
from tabletree.streaming.sources import read_table_stream
from tabletree.streaming.traces import get_job_steps_table, get_progress_table
from tabletree.trees.model import NODE_SCHEMA, TreeModel
from tests.comparing import to_sorted_tuples
from tests.samples import (
    POINT_ROLES,
    POINT_SCHEMA,
    POINTS,
    SMALL_GRID,
    generate_points,
    write_file,
)


def make_constant_model(spark, node_no=1):
    nodes = [{"node_no": node_no, "prediction": "no idea", "confidence": 0.0}]
    return TreeModel(create_small_df(spark, nodes, NODE_SCHEMA), POINT_ROLES)


def test_restarted_ingest_processes_only_new_files_regardless_of_mtime(
    spark, tmp_path, output
):
    input_dir = write_file(
        tmp_path / "in/a.csv", ["X,Y,Z,Kind", "1,1,1,low", "1,1,1,low"]
    )
    jobs.ingest_arrivals(spark, input_dir, output, POINTS).awaitTermination()
    write_file(tmp_path / "in/b.csv", ["2,,1,low", "made-up damage"])
    os.utime(tmp_path / "in/b.csv", (1_000, 1_000))
    jobs.ingest_arrivals(spark, input_dir, output, POINTS).awaitTermination()
    assert to_sorted_tuples(lines.read_results(spark, output), "file_name", "x") == [
        ("a.csv", 1),
        ("a.csv", 1),
        ("b.csv", 2),
    ]
    assert to_sorted_tuples(lines.read_quarantine(spark, output)) == [
        ("b.csv", "made-up damage", "1 fields instead of 4")
    ]


@pytest.mark.parametrize("written_before_the_stop", [False, True])
def test_restart_counts_failed_batch_exactly_once_and_includes_late_rows(
    spark, tmp_path, output, written_before_the_stop
):
    input_dir = str(tmp_path / "in")
    schema = "at timestamp, x int"
    table = UpsertTable(spark, output, ["date", "feature"])

    def write_input_batch(name, *days):
        rows = ({"at": datetime(2025, 3, day, tzinfo=UTC)} for day in days)
        save_table(create_small_df(spark, rows, schema), f"{input_dir}/{name}")

    def fail_batch(batch_df, batch_id):
        if written_before_the_stop:
            table.upsert(batch_df, batch_id)
        raise InterruptedError

    write_input_batch("first", 1, 20)
    missing_counts_df = monitoring.count_daily_missing_values(
        read_table_stream(spark, input_dir, schema), ["x"], "at"
    )
    with pytest.raises(StreamingQueryException):
        start_batch_writer(
            missing_counts_df, table.versions, fail_batch, mode="update"
        ).awaitTermination()
    write_input_batch("second", 1)
    start_upserts(missing_counts_df, table).awaitTermination()
    assert to_sorted_tuples(table.read(), "date", "n_missing") == [
        (date(2025, 3, 1), 2),
        (date(2025, 3, 20), 1),
    ]


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(
    spark, tmp_path, output
):
    def write_snapshot(name, steps, mtime):
        write_file(tmp_path / "in" / name, [json.dumps(steps)])
        os.utime(tmp_path / "in" / name, (mtime, mtime))

    write_snapshot("7/second.json", {"0": {"accuracy": 0.9}}, 2_000)
    write_snapshot("7/unreadable.json", None, 2_000)
    write_snapshot("by-hand.json", {"0": {"accuracy": 0.1}}, 2_000)
    jobs.merge_trace_files(spark, str(tmp_path / "in"), output).awaitTermination()
    write_snapshot(
        "7/first.json", {"0": {"accuracy": 0.5}, "1": {"accuracy": 0.6}}, 1_000
    )
    jobs.merge_trace_files(spark, str(tmp_path / "in"), output).awaitTermination()
    assert to_sorted_tuples(
        get_job_steps_table(spark, output).read(), "job_id", "step", "accuracy"
    ) == [(7, 0, 0.9), (7, 1, 0.6)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/unreadable"), "file_name"
    ) == [("7/unreadable.json",)]


def test_malformed_lines_are_quarantined_even_if_the_model_has_no_root(
    spark, tmp_path, output
):
    input_dir = write_file(tmp_path / "in/a.csv", ["1,1,1,low", "made-up damage"])
    jobs.score_arrivals(
        spark, input_dir, output, POINTS, make_constant_model(spark, node_no=2)
    ).awaitTermination()
    assert to_sorted_tuples(lines.read_quarantine(spark, output), "line") == [
        ("made-up damage",)
    ]
    assert lines.read_results(spark, output).isEmpty()


def test_category_counts_persist_across_restarts(spark, tmp_path, output):
    dataset = replace(POINTS, roles=ColumnRoles("kind", key=("id",)))
    for batch_id, labels in enumerate(["aab", "bbc"]):
        rows = (
            {"id": 10 * batch_id + offset, "kind": label}
            for offset, label in enumerate(labels)
        )
        save_table(
            create_small_df(spark, rows, POINT_SCHEMA), f"{tmp_path}/in/{batch_id}"
        )
        jobs.track_categories(
            spark, f"{tmp_path}/in", output, dataset
        ).awaitTermination()
    latest_df = spark.read.parquet(VersionStore(spark, output).folders()[-1])
    assert to_sorted_tuples(latest_df, "category", "n_rows", "category_index") == [
        ("a", 2, 1),
        ("b", 3, 0),
        ("c", 1, 2),
    ]


def test_backfill_uses_each_retuned_model_and_retunes_after_final_batch(spark, output):
    rows = generate_points(900)
    rows[-1]["x"] = rows[0]["kind"] = None
    scorer = RefreshingScorer(spark, output, POINT_ROLES)
    scorer.publish(make_constant_model(spark))
    scored_df = scorer.backfill(
        create_small_df(spark, rows, POINT_SCHEMA),
        "id",
        waves=3,
        grid=SMALL_GRID,
        lead=1,
    )

    ids, versions = zip(*to_sorted_tuples(scored_df, "id", "model_version"))
    assert list(ids) == [row["id"] for row in rows]
    assert list(versions) == sorted(versions) and set(versions) == {0, 1, 2}
    assert scored_df.filter("model_version > 0 AND predicted = kind").count() > 580
    roots = [
        TreeModel.load(spark, scorer.models.folder(n))
        .nodes.filter("node_no = 1")
        .first()
        for n in (2, 3)
    ]
    assert [root.n_rows for root in roots] == [versions.index(2) - 1, 898]


def test_backfill_writes_a_file_per_core_and_counts_each_row_once(
    spark, output, monkeypatch
):
    original_usable_rows = refresh.usable_rows
    n_read = []

    def spy_usable_rows(batch_df, roles):
        n_read.append(batch_df.count())
        return original_usable_rows(batch_df, roles)

    monkeypatch.setattr(refresh, "usable_rows", spy_usable_rows)
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", "1 AS x", "1d AS y", "1 AS z", "'low' AS kind"
    )
    scorer = RefreshingScorer(spark, output, POINT_ROLES)
    scorer.publish(make_constant_model(spark))
    scored_df = scorer.backfill(
        df, "id", waves=2, grid=replace(SMALL_GRID, min_rows=(10**6,)), lead=1
    )
    assert scored_df.count() == sum(n_read) == 100_000
    assert (
        min(
            len(list(Path(batch_dir).glob("*.parquet")))
            for batch_dir in VersionStore(spark, f"{output}/inbox").folders()
        )
        >= 4
    )
    assert (
        json.loads(Path(scorer.decisions.folders()[-1], "decision.json").read_text())[
            "n_rows"
        ]
        == 100_000
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_backfill_handles_empty_batches_and_is_idempotent(spark, output, waves):
    df = create_small_df(spark, generate_points(1), POINT_SCHEMA)
    scorer = RefreshingScorer(spark, output, POINT_ROLES)
    scorer.publish(make_constant_model(spark))
    assert [scorer.backfill(df, "id", waves).count() for _ in range(2)] == [1, 1]
