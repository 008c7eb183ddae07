"""Test crawling a changing zone and multiple targets. Data is synthetic, and some files are intentionally malformed."""

import shutil

import pytest

from feedmill.feed import Classifier
from feedmill.functions.delimited import Dialect
from feedmill.plans.targets import crawl_targets
from feedmill.sources import catalog
from tests.comparing import to_sorted_rows
from tests.files import write_files

ID_NAME_CLASSIFIER = Classifier(("id", "name"))


@pytest.fixture
def database(spark, tmp_path):
    return catalog.create_work_database(spark, str(tmp_path))


def test_each_target_uses_first_matching_classifier(spark, tmp_path, database, caplog):
    files_by_target = {
        "padded": {"a/f": [' id ;"name "', ' 1 ;" x"', "ragged"]},
        "commas": {
            "f": ["stray", "n,who", "1, y", "n,who"],
            "deep/er/_g": ["N,WHO", "2,z"],
        },
        "single": {"f": ["id", " 7"]},
        "broken": {"f": ['"open', ""]},
    }
    classifiers = [
        Classifier(("id", "name"), Dialect(trim=True)),
        Classifier((), Dialect(","), header_mode="present", allow_single_column=False),
        Classifier((), header_mode="absent"),
    ]
    targets = {
        name: write_files(tmp_path / name, files)
        for name, files in files_by_target.items()
    }
    report_df = crawl_targets(spark, targets, classifiers, database).filter(
        "position IS DISTINCT FROM 1"
    )
    assert to_sorted_rows(
        report_df.select("target", "classifier", "n_rows", "inferred_type")
    ) == [
        ("broken", None, None, None),
        ("commas", 2, 3, "choice<long,string>"),
        ("padded", 1, 1, "long"),
        ("single", 3, 2, "string"),
    ]
    assert (
        "no classifier fits the target broken" in caplog.text
        and not catalog.table_exists(spark, database, "broken")
    )

    def read_table_rows(table, *columns):
        return to_sorted_rows(
            catalog.read_table(spark, database, table).select(*columns)
        )

    assert read_table_rows("padded", "col0", "col1") == [(1, "x")]
    assert read_table_rows("commas", "col0", "col1") == [
        ("1", " y"),
        ("2", "z"),
        ("n", "who"),
    ]
    assert read_table_rows("single", "col0") == [(" 7",), ("id",)]
