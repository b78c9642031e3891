"""Test the command-line interface."""

from pathlib import Path

import pytest

from civicpanel import cli
from tests import made_up


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []


def test_options_are_passed_to_job(spark, tmp_path, output_dir, capsys):
    requests = [made_up.request(111, "03/01/2015"), made_up.request(222, "04/01/2015")]
    source_dir = made_up.write_source(tmp_path / "source", service_requests=requests)
    cli.main(["month_extract", source_dir, "--year", "2015", "--month", "4"])
    stdout = capsys.readouterr().out
    assert "222" in stdout and "111" not in stdout

    cli.main(
        [
            "clean_requests",
            source_dir,
            "--output-dir",
            output_dir,
            "--save",
            f"{tmp_path}/copy",
        ]
    )
    assert (
        spark.read.parquet(
            f"{output_dir}/raw/cleaned_service_data", f"{tmp_path}/copy"
        ).count()
        == 4
    )
