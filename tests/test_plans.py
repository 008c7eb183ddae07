"""Regression tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.graphs import Links
from feedmill.plans import curation, loading
from feedmill.reports import counts, estimates, profiles, quality, raw_lines, trends
from feedmill.session import default_settings
from feedmill.sinks.endpoint import StandInEndpoint, put_batches
from feedmill.sources.text import read_lines, read_numbered_lines, reads_small_files
from tests.files import write_files
from tests.odd_tables import record_line

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000

JVM_ONLY_JOBS = [
    counts.orgs_per_signal_rollup,
    counts.source_exclusive_orgs,
    counts.top_orgs_per_signal,
    counts.watchlist_signal_counts,
    estimates.approx_orgs_per_signal,
    profiles.org_signal_profile,
    profiles.story_cluster_summary,
    quality.detect_schema_drift,
    quality.profile_curated_columns,
    raw_lines.account_for_raw_lines,
    raw_lines.audit_load_completeness,
    trends.daily_orgs_per_signal,
    trends.signal_follow_ups,
]


@pytest.fixture
def explain(capsys):
    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def tree(tmp_path):
    return write_files(tmp_path, {"2020/01/01/00/a.txt": [record_line("a", "x")] * 50})


def test_count_prunes_columns_and_shuffles_by_signal_and_org(
    spark, sample_dir, explain
):
    plan = explain(counts.orgs_per_signal(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<orgs_bvid:string,signal:string>" in plan
    assert "PushedFilters: [IsNotNull(signal), Not(EqualTo(signal,))]" in plan
    shuffle_keys = [
        re.findall(r"(\w+)#", arguments)
        for arguments in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["signal", "orgs_bvid"], ["signal"]]


def test_curation_splits_each_line_once_without_a_shuffle(spark, tree, explain):
    plan = explain(curation.curated_records(loading.read_raw_zone(spark, tree)))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_parser_codegen_stays_below_jit_limit(spark, sample_dir, tree, explain):
    for df in (
        raw_lines.parse_delimited_lines(spark, sample_dir),
        curation.curated_records(loading.read_raw_zone(spark, tree)),
        curation.load_crawled_records(spark, sample_dir),
    ):
        assert (
            0
            < max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen")))
            )
            < JIT_LIMIT
        )


def test_sending_and_numbering_lines_do_not_shuffle_text(spark, tree, explain):
    assert "Exchange" not in explain(
        put_batches(read_lines(spark, tree), StandInEndpoint)
    )
    assert "Exchange hashpartitioning" not in explain(read_numbered_lines(spark, tree))


@pytest.mark.parametrize(
    ("step", "writes", "reads"), [(1, 1, 1), (3, 1, 2), (1000, 2, 2)]
)
def test_ordered_send_reshuffles_only_batches_spanning_blocks(
    spark, explain, step, writes, reads
):
    n_lines = 150_000
    file_name = F.when(F.col("id") == 1, "short").otherwise("long").alias("file_name")
    lines_df = spark.range(1, n_lines + 1).select(
        file_name, ((F.col("id") - 1) * step).alias("line_no")
    )
    sent_df = put_batches(lines_df, StandInEndpoint, file_column="file_name").where(
        "position = 0"
    )
    assert len(sent_df.collect()) == 301
    final_plan, _, details = explain(sent_df, "formatted").partition(
        "== Initial Plan =="
    )
    reused_exchanges = dict(
        re.findall(r"\((\d+)\) ReusedExchange \[Reuses operator id: (\d+)", details)
    )
    stages = re.findall(
        r"ShuffleQueryStage .*rowCount=(.*)\)\n.*Exchange \((\d+)\)", final_plan
    )
    shuffle_reads = [
        (reused_exchanges.get(exchange, exchange), float(n_rows))
        for n_rows, exchange in stages
    ]
    assert sum(dict(shuffle_reads).values()) == pytest.approx(
        writes * n_lines, rel=0.05
    )
    assert sum(n_rows for _, n_rows in shuffle_reads) == pytest.approx(
        reads * n_lines, rel=0.05
    )
    assert "Broadcast" not in final_plan


def test_receipts_shuffle_text_once_without_size_column(
    spark, sample_dir, explain, monkeypatch
):
    monkeypatch.setattr(loading, "store", lambda df, path: df)
    receipts_df = loading.batch_put_receipts(spark, sample_dir)
    receipts_df.collect()
    final_plan, _, details = explain(receipts_df, "formatted").partition(
        "== Initial Plan =="
    )
    exchanges = re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: (.*\bline#.*)", details)
    (shuffled_columns,) = [
        columns
        for exchange, columns in exchanges
        if f"Exchange ({exchange})" in final_plan
    ]
    assert re.findall(r"(\w+)#", shuffled_columns) == [
        "file_name",
        "line_no",
        "line",
        "refuse_with",
        "line_block",
    ]


def test_large_files_are_balanced_across_partitions(spark, tmp_path):
    files = {f"{i}.txt": ["x" * 999] * (1000 if i < 16 else 1) for i in range(160)}
    root = write_files(tmp_path, files)

    def get_max_partition_rows(spark, scan=lambda spark, root: spark.read.text(root)):
        return (
            scan(spark, root)
            .groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with default_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert (
            reads_small_files(get_max_partition_rows)(spark)
            < get_max_partition_rows(spark) / 2
        )
    assert get_max_partition_rows(spark, read_lines) < 1.6 * 16_000 / min(
        spark.sparkContext.defaultParallelism, 16
    )


@pytest.mark.parametrize(("sender", "receiver"), [("org", "story"), ("story", "org")])
def test_message_passing_does_not_shuffle_bucketed_edges(
    spark, explain, sender, receiver
):
    edges = Links.between(
        spark.range(500).select(
            (F.col("id") % 7).alias("org"), (F.col("id") % 90).alias("story")
        )
    )
    values_df = storage.materialize(
        edges.nodes(sender).agg(F.count("*").alias("value")), "values"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(edges.send(values_df, sender, receiver).agg(F.sum("value")))
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [receiver, sender]


@pytest.mark.parametrize("report", JVM_ONLY_JOBS, ids=lambda report: report.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, explain, report
):
    plan = explain(report(spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
