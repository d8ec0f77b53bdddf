"""Test the command-line interface."""

import pytest

from blotter.cli import main
from blotter.jobs import discover_jobs
from tests.comparing import assert_same_rows


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in discover_jobs())


def test_describe_shows_job_options(capsys):
    main(["describe", "descent_profile_top"])
    assert "--set year=...  (default: 2015)" in capsys.readouterr().out


def test_run_applies_options_and_saves_result(spark, tiny, tmp_path):
    options = ["--set", "n=1", "--set", 'open_statuses=["Adult Arrest"]']
    output_path = str(tmp_path / "ranking")
    main(
        [
            "run",
            "top_closure_areas",
            "--data",
            str(tiny),
            "--save",
            output_path,
            *options,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        [(2010, "East", 100, 1), (2015, "South", 50, 1)],
    )


def test_sql_reads_data_directory_with_table_override(spark, tiny, tmp_path, capsys):
    (tmp_path / "codes.csv").write_text("Vict Descent,Vict Descent Full\nZ,Zed\n")
    query = "SELECT dr_no, vict_descent_full FROM incidents JOIN descent_codes USING (vict_descent)"
    main(["sql", query, "--data", str(tiny), "--table", f"descent_codes={tmp_path}"])
    assert "|10   |Zed" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run no_such_job --data x", "there is no job"),
        ("run count_rows", "give the input"),
        ("run count_rows --table incident=x", "unknown table"),
        ("run count_rows --data x --set n=1", "unknown option"),
        ("run count_rows --data x --set n", "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
