"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from rosterflow import cli
from tests.awkward import write_tables
from tests.builders import ADA_ID, with_sequence_numbers, register
from tests.helpers import collect_tuples


def test_job_writes_output_tables_and_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, api_requests=with_sequence_numbers(register()))
    output_dir = str(tmp_path / "output")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "register_members",
            "--data-dir",
            data_dir,
            "--output-dir",
            output_dir,
            "--result-dir",
            result_dir,
        ]
    )
    assert collect_tuples(spark.read.parquet(result_dir), "code") == [("OK",)]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/members"), "id") == [
        (ADA_ID,)
    ]


@pytest.mark.usefixtures("spark")
def test_result_is_printed_without_result_dir(data_root, capsys):
    cli.main(
        ["top_email_domains", "--data-dir", str(data_root / "sf0.001"), "--places", "1"]
    )
    assert "mail_domain" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    parse = cli.build_parser().parse_args
    expected_as_of = datetime(2026, 8, 1, tzinfo=UTC)
    assert (
        parse(["stalled_members", "--data-dir", "x", "--as-of", "2026-08-01"]).as_of
        == expected_as_of
    )
    assert (
        parse(
            ["extract_intents_with_model", "--data-dir", "x", "--model", "builtins:max"]
        ).model
        is max
    )


def test_missing_required_options_are_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["apply_request_batches", "--requests-dir", "x"])
    assert "--members-path, --output-dir" in capsys.readouterr().err
