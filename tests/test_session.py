"""Tests for the shared checkpoint directory and the CLI."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    read_report,
    session_settings,
)
from tunelode.cli import all_jobs, main
from tunelode.plans.ratings import RATING_BUCKETS_SQL, rating_buckets
from tunelode.session import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpoint,
    scratch_path,
    shared_folder,
)


def test_iteration_checkpoint_keeps_only_its_latest_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tunelode.session.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "table-of-another-run").mkdir()
    checkpoint = IterationCheckpoint()
    state = spark.range(1)
    for _ in range(3):
        state = checkpoint.replace(state.selectExpr("id + 1 AS id"))
    assert state.first().id == 3
    assert len(list(tmp_path.iterdir())) == 2


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            paths = {scratch_path(spark, "job"), scratch_path(spark, "job")}
    assert len(paths) == 2
    assert all(path.startswith(f"{tmp_path}/job-") for path in paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_saves_result_and_report(spark, odd_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "rating_buckets",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--save",
            result_dir,
        ]
    )
    assert_matches_sql(spark.read.parquet(result_dir), RATING_BUCKETS_SQL, odd_dir)
    assert read_report(tmp_path)["boundaries"]


def test_rejects_output_dir_of_completed_run(spark, odd_dir, tmp_path):
    rating_buckets(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        rating_buckets(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["map_at_5", "--output", "unused"]]
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
