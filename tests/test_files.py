"""Reading and writing CSV files, and publishing outputs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tabletree.datasets import CENSUS
from tabletree.plans import ingest
from tabletree.sources import storage
from tabletree.sources.storage import publishing, read_json, scratch_scope, write_json
from tabletree.sources.tables import checkpoint, materialize, create_small_df
from tabletree.sources.text_files import (
    measure_files,
    read_ordered_lines,
    with_line_numbers,
)
from tabletree.sources.versions import UpsertTable
from tests.comparing import to_sorted_tuples
from tests.samples import (
    POINTS,
    make_census_line,
    make_point_lines,
    generate_points,
    write_file,
)


def parts(folder):
    return [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("part-*"))
    ]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    files = {"a.csv": [f"a{n}" for n in range(300)], "b/c d.csv": ["", "last"]}
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    try:
        numbered_lines = to_sorted_tuples(
            with_line_numbers(materialize(read_ordered_lines(spark, str(tmp_path))))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert numbered_lines == [(n, *entry) for n, entry in enumerate(expected_lines)]


def test_measure_files_counts_bytes_excluding_markers_and_rejects_missing_path(
    spark, tmp_path
):
    write_file(tmp_path / "_SUCCESS", ["marker"])
    assert to_sorted_tuples(
        measure_files(spark, write_file(tmp_path / "a.csv", ["é", ""]))
    ) == [(1, 2, 4, 4)]
    with pytest.raises(FileNotFoundError):
        measure_files(spark, str(tmp_path / "absent"))


def test_reingesting_file_overwrites_its_valid_and_quarantined_rows(
    spark, tmp_path, output
):
    # The malformed lines are synthetic test data.
    write_file(
        tmp_path / "first/a.csv",
        [CENSUS.layout.header_line, make_census_line(age=21), "cut, off"],
    )
    write_file(
        tmp_path / "first/b.csv",
        [make_census_line(age=22), make_census_line(age="old"), ""],
    )
    write_file(tmp_path / "first/c.csv", [make_census_line(age=23)])
    ingest.ingest_files(spark, str(tmp_path / "first"), output, CENSUS)
    quarantined = to_sorted_tuples(
        ingest.read_ingested(spark, output, CENSUS, ingest.QUARANTINED),
        "file_name",
        "reason",
    )
    assert quarantined == [
        ("a.csv", "2 fields instead of 15"),
        ("b.csv", "invalid age"),
    ]

    write_file(tmp_path / "second/a.csv", [make_census_line(age=31)])
    write_file(tmp_path / "second/c.csv", [])
    ingested_df = ingest.ingest_files(spark, str(tmp_path / "second"), output, CENSUS)
    assert to_sorted_tuples(ingested_df, "file_name", "age") == [
        ("a.csv", 31),
        ("b.csv", 22),
    ]
    assert to_sorted_tuples(
        ingest.read_ingested(spark, output, CENSUS, ingest.QUARANTINED), "file_name"
    ) == [("b.csv",)]


def test_inferred_schema_is_saved_with_header_column_names(spark, tmp_path, output):
    input_dir = write_file(
        tmp_path / "in/a.csv", ["X,B,C,D", "1,1,1,", f"2,{2**31},1e3,"]
    )
    ingest.infer_schema(spark, input_dir, output, POINTS)
    assert ingest.load_layout(spark, output).types == {
        "X": "int",
        "B": "bigint",
        "C": "double",
        "D": "string",
    }


def test_arbitrary_csv_with_header_can_be_described_and_ingested(
    spark, tmp_path, output
):
    lines = ["Host;in.bytes;status;Port;Kind", "a;1.5;open;80;x", "b;inf;shut;22;y"]
    input_dir = write_file(tmp_path / "in/a.csv", lines, line_end="\r\n")
    dataset = ingest.describe_csv(
        spark,
        input_dir,
        output,
        "Kind",
        drop=["Host"],
        categorical=["Port"],
        separator=";",
    )
    assert (dataset.roles.categorical, dataset.roles.numeric) == (
        ("Port", "status_field"),
        ("in.bytes",),
    )
    ingested_df = ingest.ingest_files(spark, input_dir, f"{output}/table", dataset)
    assert to_sorted_tuples(ingested_df) == [
        ("a.csv", 1.5, "open", 80, "x"),
        ("a.csv", float("inf"), "shut", 22, "y"),
    ]


def test_interrupted_publish_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "metrics.json")
    write_json(spark, path, {"accuracy": 0.5})
    with pytest.raises(InterruptedError), publishing(spark, path) as staging_path:
        Path(staging_path).write_text("{")
        raise InterruptedError
    with pytest.raises(FileExistsError):
        write_json(spark, path, {}, replace=False)
    assert read_json(spark, path) == {"accuracy": 0.5}
    assert not list(tmp_path.glob("_temporary*"))


def test_next_job_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "metrics.json")
    original_rename = storage._rename

    def fail_on_staging_rename(spark, source, target):
        if source.endswith("/draft"):
            raise InterruptedError
        original_rename(spark, source, target)

    write_json(spark, path, {"accuracy": 0.5})
    monkeypatch.setattr(storage, "_rename", fail_on_staging_rename)
    with pytest.raises(InterruptedError):
        write_json(spark, path, {})
    with pytest.raises(FileExistsError):
        write_json(spark, path, {}, replace=False)
    assert read_json(spark, path) == {"accuracy": 0.5}


def test_scratch_scope_cleans_up_only_its_own_intermediate_data(spark, scratch_files):
    outer_df = materialize(spark.range(3))
    files_before = scratch_files()
    with scratch_scope(spark):
        assert (
            checkpoint(materialize(outer_df)).count() == 3
            and scratch_files() > files_before
        )
    assert scratch_files() == files_before and outer_df.count() == 3


def test_scratch_root_defaults_to_warehouse_subdirectory(spark, monkeypatch):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": warehouse_dir}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda _: None)
    assert storage.get_scratch_root(spark).startswith(f"{warehouse_dir}/")


def test_loading_numbered_records_writes_raw_lines_once(
    spark, tmp_path, output, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    written_columns = []

    def spy_parquet(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    lines = ingest.read_source_lines(
        spark,
        write_file(tmp_path / "in/a.csv", make_point_lines(generate_points(3))),
        POINTS.layout,
    )
    assert to_sorted_tuples(
        ingest.load_records(lines, POINTS.layout, output, ["x"]), "line_id"
    ) == [(1,), (2,), (3,)]
    assert sum("line" in columns for columns in written_columns) == 1


def test_upsert_keeps_latest_row_per_key_across_snapshots_and_failures(spark, output):
    table = UpsertTable(spark, output, key=["k"], newest=["at"], snapshot_every=2)
    for key, event_time, value in [
        (1, 5, "new"),
        (2, 1, "old"),
        (1, 4, "late"),
        (2, 2, None),
    ]:
        table.upsert(
            create_small_df(
                spark,
                [{"k": key, "at": event_time, "value": value}],
                "k int, at int, value string",
            )
        )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr(
                "1 AS k", "9 AS at", "string(raise_error('stopped')) AS value"
            )
        )
    assert Path(f"{output}/version=2/snapshot").is_dir()
    assert to_sorted_tuples(table.read()) == [(1, 5, "new"), (2, 2, None)]
