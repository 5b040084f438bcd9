"""Test scratch directory resolution and concurrent job execution."""

from types import SimpleNamespace

import pytest

from siftmill.session import CHECKPOINT_SETTING, map_concurrently, scratch_folder


def mock_cluster_session(conf):
    """Return a mock YARN session with no checkpoint directory, and a list recording any set."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        applicationId="app-1",
        getCheckpointDir=str,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_scratch_data_and_checkpoints_use_configured_directory():
    session, checkpoint_dirs = mock_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first.startswith("hdfs:///shared/siftmill-app-1/job-") and first != second
    assert set(checkpoint_dirs) == {"hdfs:///shared"}


def test_cluster_session_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(mock_cluster_session({})[0], "job")


def test_map_concurrently_inherits_job_group_and_finishes_other_tasks_on_failure(spark):
    results = []

    def record_job_group(divisor):
        results.append(
            (1 // divisor, spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, record_job_group, [0, 1, 1])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(1, "nightly")] * 2
