"""Tests for running jobs from the command line."""

import json
from dataclasses import asdict
from pathlib import Path

import pytest

from tabletree.cli import COMMANDS, JOBS, main
from tabletree.sources.tables import save_table, create_small_df
from tabletree.streaming.lines import read_results
from tests.comparing import to_sorted_tuples
from tests.samples import (
    POINT_ROLES,
    POINT_SCHEMA,
    POINTS,
    make_point_lines,
    generate_points,
    write_file,
)


def run(command):
    main(command.split())


def test_every_job_has_help_text(capsys):
    parser = COMMANDS.parser()
    help_text = parser.format_help()
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job, "--help"])
        assert (
            job in help_text
            and exc_info.value.code == 0
            and f"tabletree {job}" in capsys.readouterr().out
        )


def test_describe_csv_then_train_full_writes_result_and_trace(spark, tmp_path, output):
    source = write_file(
        tmp_path / "in/points.csv", make_point_lines(generate_points(400))
    )
    run(f"describe-csv --source {source} --output {output} --target Kind --drop Z")
    run(
        f"train-full --source {source} --output {output} --dataset {output}/dataset.json --nodes 3 --run-id first"
        f" --max-depths 1 2 --min-rows 5 --folds 2 --result {output}/result"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/result"), "n_rows", "max_depth", "accuracy"
    ) == [(400, 2, 1.0)]
    assert (
        json.loads(Path(output, "first/nodes=3/trace.json").read_text())["0"][
            "number_of_nodes"
        ]
        == 3
    )


def test_trained_model_works_with_batch_and_streaming_scoring_commands(
    spark, tmp_path, output, capsys
):
    save_table(
        create_small_df(spark, generate_points(400), POINT_SCHEMA), f"{tmp_path}/rows"
    )
    write_file(tmp_path / "roles.json", [json.dumps(asdict(POINT_ROLES))])
    write_file(tmp_path / "dataset.json", [json.dumps(asdict(POINTS))])
    run(
        f"train --rows {tmp_path}/rows --roles {tmp_path}/roles.json --output {output} --min-rows 5"
    )
    assert "node_no" in capsys.readouterr().out

    source = write_file(tmp_path / "in/new.csv", ["1,1,1,", "15,-2,1,"])
    input_args = (
        f"--model {output}/model --source {source} --dataset {tmp_path}/dataset.json"
    )
    run(f"score-files {input_args} --output {output}/batch")
    run(f"stream-score {input_args} --output {output}/stream")
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/batch/predictions"), "predicted"
    ) == [("cold",), ("low",)]
    assert to_sorted_tuples(read_results(spark, f"{output}/stream"), "predicted") == [
        ("cold",),
        ("low",),
    ]
