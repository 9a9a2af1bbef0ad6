"""The command-line runner."""

import pytest

from listsync.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    for name in ["export_receivers", "incremental_sync", "sync_diff_counts", "page_slice",
                 "epoch_seconds_of_subscriptions", "recovery_after_failure"]:
        assert name in names
    assert not [n for n in names if n.startswith("_")]


def test_settings_for_a_job_without_them_are_refused(tmp_path):
    with pytest.raises(SystemExit):
        main(["classify_responses", str(tmp_path), str(tmp_path / "out"), "--group", "1"])


def test_written_result_equals_the_job(spark, root, tmp_path):
    from listsync import jobs
    out = str(tmp_path / "out")
    assert main(["sync_diff_counts", f"{root}/sf0.001", out, "--group", "4100217"]) == 0
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, jobs.sync_diff_counts(spark, f"{root}/sf0.001").collect()))
    assert got == want
