import pytest


@pytest.fixture
def small_batches(spark):
    """Use tiny Arrow batches and disable coalescing, so that groups span batch and partition boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
