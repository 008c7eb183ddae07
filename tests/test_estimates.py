"""Test that approximate aggregations stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from feedmill.functions.sql import ARRIVAL_DAY, records, unpivot_tokens_sql
from feedmill.reports import estimates
from feedmill.streaming.live_counts import stream_approx_orgs_last_day
from tests.comparing import to_sorted_rows, run_sql
from tests.odd_tables import record_line


def assert_counts_are_close(estimated, exact):
    """Assert that the counts in the last column differ by at most max(5%, 2) and all other columns are equal."""
    actual, expected = (
        {row[:-1]: row[-1] for row in to_sorted_rows(result)}
        for result in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    for key, count in expected.items():
        assert abs(actual[key] - count) <= max(0.05 * count, 2)
        assert (actual[key] == 0) == (count == 0)


def test_approx_orgs_per_signal(spark, data_dir):
    exact_sql = "SELECT signal, count(*), count(DISTINCT orgs_bvid) FROM curated_signals WHERE signal <> '' GROUP BY 1"
    assert_counts_are_close(
        estimates.approx_orgs_per_signal(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_estimated_counts_with_high_cardinality_and_empty_id(spark):
    df = spark.range(400_000).select(
        F.lit("big").alias("signal"), F.expr("string(id div 2)").alias("orgs_bvid")
    )
    df = df.unionByName(spark.createDataFrame([("blank", "")], df.schema))
    exact_df = df.groupBy("signal").agg(F.count("*"), F.count_distinct("orgs_bvid"))
    assert_counts_are_close(estimates.estimated_counts(df), exact_df)


def test_weekly_and_monthly_rollups_from_daily_summaries(spark, data_dir):
    exact_sql = f"""
        SELECT signal, period, date_trunc(period, day)::DATE, count(DISTINCT day), count(DISTINCT orgs_bvid)
        FROM (SELECT *, {ARRIVAL_DAY} AS day, unnest(['week', 'month']) AS period FROM curated_signals)
        WHERE signal <> '' AND day IS NOT NULL GROUP BY ALL"""
    assert_counts_are_close(
        estimates.approx_orgs_from_daily_summaries(spark, data_dir),
        run_sql(exact_sql, data_dir),
    )


def test_streaming_sliding_window_counts(spark, data_dir):
    exact_sql = f"""
        SELECT signal, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(arrived_at))) - to_hours(back),
            count(*), count(DISTINCT orgs_bvid)
        FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {records("stream_records")})
        WHERE signal <> '' GROUP BY ALL"""
    assert_counts_are_close(
        stream_approx_orgs_last_day(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_sql = """
        SELECT signal, measure, list(value)
        FROM (UNPIVOT curated_signals ON sentiment, similarity_score INTO NAME measure VALUE value)
        WHERE signal <> '' AND isfinite(value) GROUP BY ALL"""
    values_by_group = {
        row[:2]: row[2] for row in to_sorted_rows(run_sql(values_sql, data_dir))
    }
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    }
    assert actual.keys() == values_by_group.keys()
    for key, (n, *quantiles) in actual.items():
        assert n == len(values_by_group[key]) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert estimate in values_by_group[key]
            assert (
                sum(value < estimate for value in values_by_group[key])
                <= (q + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values_by_group[key])
                >= (q - 0.01) * n - 1
            )


def assert_frequent_orgs(actual_df, exact_counts):
    total = sum(exact_counts.values())
    rows = to_sorted_rows(actual_df)
    assert {org for org, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for org, estimate, total_rows in rows:
        assert exact_counts[org] >= 0.004 * total and total_rows == total
        assert abs(estimate - exact_counts[org]) <= max(0.001 * total, 1)


def test_approx_frequent_orgs(spark, data_dir):
    exact = run_sql(
        "SELECT orgs_bvid, count(*) FROM curated_signals WHERE orgs_bvid <> '' GROUP BY 1",
        data_dir,
    )
    assert_frequent_orgs(
        estimates.approx_frequent_orgs(spark, data_dir), dict(to_sorted_rows(exact))
    )


@pytest.mark.parametrize("tasks", [1, 100])
def test_frequent_orgs_are_found_when_followed_by_many_rare_orgs(spark, tasks):
    org_col = F.expr(
        "CASE WHEN id < 1500 THEN 'in' WHEN id < 2699 THEN 'out' ELSE string(id) END"
    )
    df = spark.range(300_000, numPartitions=tasks).select(org_col.alias("orgs_bvid"))
    assert_frequent_orgs(
        estimates.frequent_orgs(df),
        dict(to_sorted_rows(df.groupBy("orgs_bvid").count())),
    )


def test_small_inputs_are_crawled_without_sampling(spark, data_dir):
    class_conditions = [
        "class IS NULL",
        "class = 'long'",
        "class = 'double'",
        "class = 'string'",
    ]
    shares_sql = ", ".join(
        f"count(*) FILTER ({condition}) / count(*)" for condition in class_conditions
    )
    exact = run_sql(
        f"SELECT column_name, {shares_sql} FROM {unpivot_tokens_sql(records('landed_lines'))} GROUP BY 1",
        data_dir,
    )
    expected = {row[0]: row[1:] for row in to_sorted_rows(exact)}
    actual = to_sorted_rows(estimates.approx_crawl_from_sample(spark, data_dir))
    assert len(actual) == 13
    for column_name, *estimated in actual:
        assert estimated == pytest.approx(expected.get(column_name, (None,) * 4))


def test_sample_grows_until_it_has_enough_valid_records(spark):
    remaining_fields = record_line("a", "x").partition(";")[2]
    line_col = F.expr(
        f"CASE WHEN id % 8 > 0 THEN 'junk' WHEN id < 600000 THEN '1;{remaining_fields}' ELSE 'n/a;{remaining_fields}' END"
    )
    shares_df = estimates.sampled_token_shares(
        spark.range(2_000_000).select(line_col.alias("line"))
    )
    col0_shares = shares_df.filter("column_name = 'col0'").first()
    assert (col0_shares.share_missing, col0_shares.share_double) == (0, 0)
    assert (
        col0_shares.share_long == pytest.approx(0.3, abs=0.02)
        and col0_shares.share_long != 0.3
    )
