"""Job folders live below the session's shared folder, one new folder per run."""

from __future__ import annotations

from portolan.storage import list_folder, new_run_folder, path_exists, shared_folder


def test_run_folders_are_new_and_below_the_shared_folder(spark):
    base = shared_folder(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    assert base == configured
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/portolan/job-")
    assert not path_exists(spark, a)


def test_listing_an_absent_folder_is_empty(spark, scratch):
    assert list_folder(spark, scratch + "/absent") == []
    assert list_folder(spark, scratch) == []
