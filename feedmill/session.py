"""Helpers for creating and configuring Spark sessions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8
MIN_CLUSTER_CORES = 200


def build_session(
    app_name: str = "feedmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Resources and the master come from ``spark-submit`` unless specified.

    DataFrame debugging (call-site capture) is disabled, as the parser builds hundreds of column expressions.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_task_bytes(spark: SparkSession) -> int:
    """The most bytes of files that the session gives one task: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def expected_cores(spark: SparkSession) -> int:
    """Return the core count to plan for, with a minimum on clusters as executors may still be starting."""
    sc = spark.sparkContext
    return max(
        sc.defaultParallelism, 1 if sc.master.startswith("local") else MIN_CLUSTER_CORES
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the event log description for Spark jobs started within the block."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so that straggler tasks do not leave executors idle.

    Returns results in input order. If a step fails, its error is raised after the others finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation that collects ``metrics`` on its first action, with no extra pass."""
    observation = Observation()
    return (
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)
