"""Tests for the command-line interface."""

import pytest

from cardtrail.cli import get_jobs, main


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_and_fails_if_it_exists(spark, awkward_dir, tmp_path):
    path_args = [
        "--data",
        awkward_dir,
        "--store",
        f"{tmp_path}/store",
        "--output",
        f"{tmp_path}/out",
    ]
    args = ["run", "clean_charges", *path_args]
    main(args)
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
    assert (tmp_path / "store" / "clean_charges").is_dir()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_run_passes_settings_to_job(spark, awkward_dir, tmp_path):
    settings = ["--set", "thresholds=[5, 60]", "--set", 'keys=["account_number"]']
    main(
        [
            "run",
            "repeat_threshold_sweep",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
            *settings,
        ]
    )
    assert sorted(
        row.threshold_seconds for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == [5, 60]


def test_run_rejects_unknown_setting_and_lists_valid_settings(capsys):
    with pytest.raises(SystemExit):
        main(["run", "rolling_time", "--data", "tables", "--set", "span=7d"])
    assert "has no setting span; it has width" in capsys.readouterr().err


def test_run_rejects_store_option_for_job_without_storage(capsys):
    with pytest.raises(SystemExit):
        main(["run", "flag_repeats", "--data", "tables", "--store", "store"])
    assert "stores nothing" in capsys.readouterr().err
