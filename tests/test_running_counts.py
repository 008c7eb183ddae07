"""Incremental counts match a full recount as days are added, replaced and deleted."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedmill import storage
from feedmill.plans.publishing import open_counts_table
from feedmill.plans.running_counts import RunningCounts
from tests.comparing import to_sorted_rows


@pytest.fixture
def counts(spark, tmp_path):
    return RunningCounts(
        open_counts_table(spark, f"{tmp_path}/counts"),
        f"{tmp_path}/store",
        pairs_per_bucket=16,
    )


def update(counts, rows, replacing=()):
    records_df = counts.spark.createDataFrame(
        rows, "day string, signal string, orgs_bvid string"
    ).coalesce(1)
    return to_sorted_rows(counts.update(records_df, replacing))


def compute_expected_counts(rows_by_day):
    orgs_by_signal = defaultdict(set)
    for _, signal, org in (
        row for rows in rows_by_day.values() for row in rows if row[1]
    ):
        orgs_by_signal[signal] |= {org} - {None}
    return orgs_by_signal


def test_incremental_updates_match_full_recount(counts):
    rng = random.Random(4)
    rows_by_day = defaultdict(list)
    signals = [None, "", " ", *"abcdefgh"]
    orgs = [None, None, "", *"tuvwxyz"]
    steps = [
        ("1234", "", 60),
        ("2", "", 6),
        ("1", "1", 3),
        ("", "23", 0),
        ("45", "4", 4),
        ("", "14", 0),
    ]
    for target_days, replacing, n_rows in steps:
        before = compute_expected_counts(rows_by_day)
        rows = [
            (rng.choice(target_days), rng.choice(signals), rng.choice(orgs))
            for _ in range(n_rows)
        ]
        rows_by_day |= {day: [] for day in replacing}
        for row in rows:
            rows_by_day[row[0]].append(row)
        after = compute_expected_counts(rows_by_day)
        expected_counts = {signal: len(org_ids) for signal, org_ids in after.items()}
        assert update(counts, rows, list(replacing)) == sorted(
            (
                s,
                len(before[s]),
                len(after[s] - before[s]),
                len(before[s] - after[s]),
                expected_counts.get(s),
            )
            for s in {*before, *after}
        )
        assert dict(to_sorted_rows(counts.table.read())) == expected_counts
        assert len(counts.runs) <= 3


def test_signal_is_retained_while_any_day_contains_it(counts):
    counts.table.upsert(
        counts.spark.createDataFrame([("a", 9), ("stale", 4)], counts.table.schema)
    )
    initial_changes = update(
        counts, [("1", "a", "x"), ("2", "a", None), ("1", "b", "x")]
    )
    assert initial_changes == [
        ("a", 0, 1, 0, 1),
        ("b", 0, 1, 0, 1),
        ("stale", 0, 0, 0, None),
    ]
    assert update(counts, [], ["1"]) == [("a", 1, 0, 1, 0), ("b", 1, 0, 1, None)]


def test_update_can_be_retried_after_failure_before_commit(counts, monkeypatch):
    update(counts, [("1", "a", "x"), ("1", "b", None), ("2", "a", "gone")])
    batch = [
        ("2", "a", "x"),
        ("2", "a", "y"),
        ("3", "a", "z"),
        ("2", "b", None),
        ("2", "c", None),
    ]

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "create_small_file", fail_commit)
        update(counts, batch, ["2"])
    assert update(counts, batch, ["2"]) == [
        ("a", 2, 2, 1, 3),
        ("b", 0, 0, 0, 0),
        ("c", 0, 0, 0, 0),
    ]
    assert update(counts, batch, ["2"]) == [
        ("a", 3, 0, 0, 3),
        ("b", 0, 0, 0, 0),
        ("c", 0, 0, 0, 0),
    ]
    assert to_sorted_rows(counts.table.read()) == [("a", 3), ("b", 0), ("c", 0)]


def test_small_batch_reads_only_affected_day_and_org_buckets(spark, counts, tmp_path):
    update(
        counts, [*(("old", "a", f"org{n}") for n in range(200)), ("new", "a", "org7")]
    )
    (run,) = counts.runs
    assert run["n_buckets"] == 16
    (org_row,) = (
        spark.read.parquet(f"{tmp_path}/store/{run['name']}/by_pair")
        .filter("orgs_bvid = 'org7'")
        .collect()
    )
    for path in (tmp_path / "store").rglob("*.parquet"):
        if path.parent.name not in (
            f"part={org_row.part}",
            f"part={hashlib.md5(b'new').hexdigest()}",
        ):
            path.write_text("would fail if it were read")
    batch = [("new", "a", "org7"), ("new", "b", "org7")]
    assert update(counts, batch, ["new"]) == [("a", 200, 0, 0, 200), ("b", 0, 1, 0, 1)]
