"""Ingesting CSV files that require schema inference. All malformed records are synthetic test data."""

import pytest

from tabletree.plans import ingest
from tabletree.streaming import jobs, lines
from tests.comparing import to_sorted_tuples
from tests.samples import write_file


@pytest.fixture
def source(tmp_path):
    valid_lines = [f"{size},plain,x" for size in range(40)]
    malformed_lines = [
        "n/a,plain,x",
        '"size",note,kind',
        "",
        '1,stray"quote,x',
        "1,short",
    ]
    write_file(
        tmp_path / "in/a.csv",
        ["size,note,kind", *valid_lines, '"41","a, ""b"" \\",', *malformed_lines],
    )
    write_file(tmp_path / "in/b.csv", ['"kind","Size","size"', '"y",0.5,"42"'])
    return write_file(tmp_path / "in/c.csv", ["size,size", "1,2"])


def test_infers_numeric_type_despite_invalid_values_and_repeated_headers(
    spark, source, output
):
    ingested_df = ingest.ingest_unknown_files(spark, source, output)
    expected_types = {
        "kind": "string",
        "size": "bigint",
        "Size_field": "double",
        "note": "string",
    }
    assert ingest.load_layout(spark, output).types == expected_types
    assert ingested_df.count() == 42
    assert to_sorted_tuples(ingested_df.filter("size > 40"), *expected_types) == [
        (None, 41, None, 'a, "b" \\'),
        ("y", 42, 0.5, None),
    ]

    quarantined_df = spark.read.parquet(f"{output}/lines").filter(
        "outcome = 'quarantined'"
    )
    assert dict(to_sorted_tuples(quarantined_df, "line", "reason")) == {
        "n/a,plain,x": "invalid size",
        '1,stray"quote,x': "a stray quote",
        "1,short": "2 fields instead of 3",
        "size,size": "its file has no header",
        "1,2": "its file has no header",
    }


def test_quoted_csv_files_with_single_schema_can_be_streamed(spark, tmp_path, output):
    input_dir = write_file(tmp_path / "in/a.csv", ["size,kind", '"1","x,y"'])
    dataset = ingest.describe_csv(spark, input_dir, output, "kind")
    jobs.ingest_arrivals(spark, input_dir, f"{output}/live", dataset).awaitTermination()
    assert to_sorted_tuples(
        lines.read_results(spark, f"{output}/live"), "size", "kind"
    ) == [(1, "x,y")]
