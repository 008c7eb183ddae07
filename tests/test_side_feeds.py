"""Tests for feeds without a declared schema. The files are synthetic, and some are intentionally malformed."""

import pytest

from feedmill.plans import side_feeds
from feedmill.plans.table_grouping import group_folders_into_tables, group_into_tables
from feedmill.sources import catalog
from feedmill.sources.text import split_into_lines
from tests.comparing import to_sorted_rows

FILES = {
    "staff/2019/a.csv": 'org;staff;note;ORG\nA;10;;1.5\nB;n/a;"";2\nragged\n',
    "staff/2020/b.csv": 'C;;;3\r"open;1;2;3',
    "Watch List/a.csv": "X1\nX2",
    "loose.csv": "1;2",
}


def make_files_df(spark, files):
    return spark.createDataFrame(
        list(files.items()), "file_path string, content string"
    )


def test_crawl_creates_catalog_table_per_feed(spark, tmp_path):
    database = catalog.create_work_database(spark, str(tmp_path))
    for _ in range(2):
        side_feeds.crawl_feeds(
            make_files_df(spark, FILES), database, f"{tmp_path}/tables"
        )
    watch_list_table = side_feeds.feed_table_name("Watch List")
    assert {table.name for table in spark.catalog.listTables(database)} == {
        "staff",
        watch_list_table,
    }
    staff_df = catalog.read_table(spark, database, "staff")
    assert staff_df.dtypes == [
        ("org", "string"),
        ("staff", "string"),
        ("note", "string"),
        ("ORG_3", "double"),
    ]
    assert to_sorted_rows(staff_df) == [
        ("A", "10", None, 1.5),
        ("B", "n/a", "", 2.0),
        ("C", None, None, 3.0),
    ]
    assert to_sorted_rows(catalog.read_table(spark, database, watch_list_table)) == [
        ("X1",),
        ("X2",),
    ]


def test_inferred_schema_preserves_values_and_drops_empty_columns(spark, tmp_path):
    report_df = side_feeds.curate_feeds(make_files_df(spark, FILES), str(tmp_path))
    assert [row[1:] for row in to_sorted_rows(report_df.filter("feed = 'staff'"))] == [
        (0, "org", "string", 3, 3),
        (1, "staff.long", "bigint", 3, 1),
        (1, "staff.string", "string", 3, 1),
        (3, "ORG_3", "double", 3, 3),
    ]
    curated_df = spark.read.parquet(f"{tmp_path}/staff").select(
        "org", "staff.*", "ORG_3"
    )
    assert to_sorted_rows(curated_df) == [
        ("A", 10, None, 1.5),
        ("B", None, "n/a", 2.0),
        ("C", None, None, 3.0),
    ]


def test_all_lines_except_headers_and_blanks_are_curated_or_rejected(spark, tmp_path):
    files = {
        "f/one": 'org;staff\nA;1\n\nB;2\n"open;3\nC',
        "f/two": "D;4;wide\nE;5",
        "stray": "F;6",
    }
    assert set(
        to_sorted_rows(
            side_feeds.curate_feeds(make_files_df(spark, files), str(tmp_path)).select(
                "n_rows"
            )
        )
    ) == {(3,)}
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/_rejects/lines").select(
            "file_path", "line_no", "reason"
        )
    ) == [
        ("f/one", 5, "bad_quote"),
        ("f/one", 6, "too_few_fields"),
        ("f/two", 1, "too_many_fields"),
        ("stray", 1, "no_feed"),
    ]


def test_curated_value_counts_match_crawl(spark, data_dir):
    crawled_df = side_feeds.crawl_side_feeds(spark, data_dir).filter(
        "inferred_type NOT IN ('string', 'void')"
    )
    curated_df = (
        side_feeds.curate_feed_with_discovered_schema(spark, data_dir)
        .groupBy("feed", "position")
        .sum("n_values")
    )
    assert set(
        to_sorted_rows(crawled_df.select("feed", "position", "n_values"))
    ) <= set(to_sorted_rows(curated_df))


def test_map_feed_writes_rejects_and_raises_on_duplicate_targets(spark, tmp_path):
    files_df = make_files_df(spark, {"f": "SIGNAL;id\nmerger;7\nbad"})
    header = ["signal", "ID"]
    mapping = side_feeds.mapping_from_header(header)
    mapped_df = side_feeds.map_feed(files_df, header, mapping, f"{tmp_path}/rejects")
    assert to_sorted_rows(mapped_df.select("id", "signal", "sentiment")) == [
        (7, "merger", None)
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("line_no", "line")
    ) == [(3, "bad")]
    with pytest.raises(ValueError, match="repeats"):
        side_feeds.map_feed(
            files_df, header, [*mapping, mapping[0]], f"{tmp_path}/rejects"
        )


def collect_tables(spark, files):
    tables_df = group_into_tables(split_into_lines(make_files_df(spark, files)))
    return to_sorted_rows(
        tables_df.select("location", "field_kinds", "partition_depth", "n_files")
    )


def test_folders_with_similar_schemas_form_one_partitioned_table(spark):
    files = {
        f"{year}/{month}/f.csv": "name;size\na;1\nb;"
        for year in (2019, 2020)
        for month in range(4)
    }
    files |= {
        "2020/0/odd.csv": "1;2;3",
        "2020/0/blank.csv": "\n",
        "2020/1/gaps.csv": "a;\nb;",
    }
    assert collect_tables(spark, files) == [("", "text,number", 2, 10)]


def test_large_feed_is_not_merged_with_sibling_feeds(spark):
    files = {f"big/{day}/f.csv": "a;1" for day in range(20)}
    files |= {
        "small/f.csv": "1;a",
        "mixed/x/f.csv": "a",
        "mixed/y/f.csv": "1;2;3",
        "loose.csv": "a;b;c;d",
    }
    assert collect_tables(spark, files) == [
        ("big", "text,number", 1, 20),
        ("loose.csv", "text,text,text,text", 0, 1),
        ("mixed/x", "text", 0, 1),
        ("mixed/y", "number,number,number", 0, 1),
        ("small", "number,text", 0, 1),
    ]


def test_sample_feeds_are_grouped_into_separate_tables(spark, sample_dir):
    tables_df = group_folders_into_tables(spark, sample_dir).filter("n_files > 1")
    assert dict(to_sorted_rows(tables_df.select("location", "width"))) == {
        "landed_lines": 13,
        "side_files/old_signals": 4,
        "side_files/org_register": 5,
        "side_files/source_weights": 3,
        "side_files/watchlists": 1,
    }
