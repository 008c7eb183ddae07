"""Tests for session helpers and the shared scratch directory requirement on clusters."""

import threading
from types import SimpleNamespace

import pytest

from feedmill import storage
from feedmill.session import (
    MIN_CLUSTER_CORES,
    default_settings,
    expected_cores,
    job_description,
    run_concurrently,
)


def mock_starting_cluster():
    """Return a mock session for a starting cluster with two cores and no checkpoint directory."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_folder(mock_starting_cluster(), "job")


def test_expected_cores_applies_minimum_to_starting_cluster(spark):
    assert expected_cores(mock_starting_cluster()) == MIN_CLUSTER_CORES
    assert expected_cores(spark) == spark.sparkContext.defaultParallelism


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")


def test_steps_run_concurrently_and_inherit_job_description(spark):
    start_barrier = threading.Barrier(2, timeout=60)

    def step():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    with job_description(spark, "stage"):
        assert run_concurrently(spark, [step, step]) == ["stage", "stage"]


def test_step_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
