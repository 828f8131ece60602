import inspect
from pathlib import Path

import pytest

from ridecast.cli import main
from ridecast.plans.catalog import discover_jobs
from tests.rows import values


def test_every_job_is_documented_and_accepts_spark_and_data_dir():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in discover_jobs().items():
        assert inspect.getdoc(job) and f"### {name}\n" in jobs_doc
        inspect.signature(job).bind("spark", "data_dir")


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "rides_per_hour_by_rain" in capsys.readouterr().out


def test_job_accepts_options_and_writes_output(spark, small_dir, tmp_path):
    path_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "result"),
    ]
    assert (
        main(
            [
                "land_weather_days",
                small_dir,
                "--start",
                "2020-10-30",
                "--end",
                "2021-04-30",
                *path_args,
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert set(
        values(result_df.selectExpr("string(date_sub(request_date, day_no))"))
    ) == {"2020-10-29"}
    assert (tmp_path / "warehouse" / "landing").is_dir()


def test_failed_quality_gate_returns_nonzero_exit_code(spark, empty_dir, capsys):
    assert main(["staging_quality_gate", empty_dir]) == 1
    assert "stops_load" in capsys.readouterr().out
