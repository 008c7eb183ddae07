"""Tests for headline models, evaluated on held-out days, and organisation segments. Short headlines are synthetic."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.functions.sql import ARRIVAL_DAY
from feedmill.models import headlines, segments
from feedmill.sources.parquet import load_signals
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def held_out(data_dir, target, condition):
    """Return the (title, target) rows split into training and test sets by arrival day."""
    base_query = f"SELECT title, {target} FROM curated_signals WHERE title <> '' AND {condition} AND {ARRIVAL_DAY}"
    return [
        to_sorted_rows(run_sql(f"{base_query} {op} DATE '2019-12-18'", data_dir))
        for op in ("<", ">=")
    ]


def test_signal_model_outperforms_majority_class_baseline(spark, sample_dir):
    predicted = {
        row[0]: row[1]
        for row in to_sorted_rows(headlines.learn_missing_signals(spark, sample_dir))
    }
    train, test = held_out(sample_dir, "signal", "signal <> ''")
    ((majority_class, _),) = Counter(signal for _, signal in train).most_common(1)
    accuracy = statistics.mean(predicted[title] == signal for title, signal in test)
    assert (
        accuracy
        >= statistics.mean(signal == majority_class for _, signal in test) + 0.3
    )
    assert set(predicted.values()) <= {signal for _, signal in train}


def test_sentiment_model_outperforms_mean_baseline(spark, sample_dir):
    predicted = {
        row[0]: row[1]
        for row in to_sorted_rows(headlines.learn_missing_sentiment(spark, sample_dir))
    }
    train, test = held_out(sample_dir, "sentiment", "sentiment BETWEEN -1 AND 1")
    mean = statistics.mean(value for _, value in train)
    labels = [value for _, value in test]
    assert math.dist(
        labels, [predicted[title] for title, _ in test]
    ) <= 0.7 * math.dist(labels, [mean] * len(test))
    assert all(-1 <= value <= 1 for value in predicted.values())


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "column", "unknown"),
    [
        (headlines.learn_missing_signals, "n_unlabelled", "signal <> ''"),
        (headlines.learn_missing_sentiment, "n_missing", "sentiment BETWEEN -1 AND 1"),
    ],
    ids=["signal", "sentiment"],
)
def test_every_title_has_a_prediction(spark, request, tables, job, column, unknown):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""SELECT title, count(*) FILTER (({unknown}) IS NOT TRUE) AS {column}
        FROM curated_signals WHERE title <> '' GROUP BY title"""
    assert_same_rows(
        job(spark, data_dir).dropna().select("title", column),
        run_sql(expected_sql, data_dir),
    )


def make_labelled_df(spark, rows):
    schema = "title string, signal string, sentiment double, partition_2 string"
    return spark.createDataFrame(rows, schema).withColumns(
        {"partition_0": F.lit("2019"), "partition_1": F.lit("12")}
    )


def test_holdout_labels_do_not_leak_into_saved_models(spark, tmp_path):
    train = [("Shares soar", "up", 0.8, "17"), ("Shares sink", "down", -0.8, "01")] * 20
    signals_df = make_labelled_df(
        spark, [*train, *[("Shares soar", "down", -1.0, "18")] * 99]
    )
    inference_df = make_labelled_df(spark, train[:1])
    headlines.train_signal_model(signals_df, f"{tmp_path}/signal")
    headlines.train_sentiment_model(signals_df, f"{tmp_path}/sentiment")
    assert (
        headlines.predict_signal(
            headlines.load_model(f"{tmp_path}/signal"), inference_df
        )
        .first()
        .predicted_signal
        == "up"
    )
    scored_df = headlines.predict_sentiment(
        headlines.load_model(f"{tmp_path}/sentiment"), inference_df
    )
    assert scored_df.first().predicted_sentiment > 0.5
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/signal/test_report")) == [
        (40, 99, 0.0, 1.0)
    ]
    assert spark.read.parquet(f"{tmp_path}/sentiment/test_report").first().rmse > 1.5


def test_vocabulary_is_not_limited_to_top_10000_words(spark, tmp_path):
    titles = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 10_000, 100)
    ]
    common_word_rows = [
        (title, signal, 0.0, "01") for title in titles for signal in ("up", "down") * 2
    ]
    signals_df = make_labelled_df(
        spark,
        [
            *common_word_rows,
            ("zeppelin", "up", 0.0, "01"),
            ("quagmire", "down", 0.0, "01"),
        ],
    )
    model = headlines.train_signal_model(signals_df, str(tmp_path))
    inference_df = spark.createDataFrame([("quagmire",), ("zeppelin",)], "title string")
    assert to_sorted_rows(headlines.predict_signal(model, inference_df)) == [
        ("quagmire", "down"),
        ("zeppelin", "up"),
    ]


def test_handles_single_blank_title_and_empty_training_set(spark, tmp_path):
    blank_df = make_labelled_df(spark, [(" ", "only", 0.5, "01")])
    signal_df = headlines.predict_signal(
        headlines.train_signal_model(blank_df, f"{tmp_path}/signal"), blank_df
    )
    sentiment_df = headlines.predict_sentiment(
        headlines.train_sentiment_model(blank_df, f"{tmp_path}/sentiment"), blank_df
    )
    assert (
        signal_df.first().predicted_signal,
        sentiment_df.first().predicted_sentiment,
    ) == ("only", 0.5)
    holdout_df = make_labelled_df(spark, [("Later", "up", 0.5, "30")])
    model = headlines.train_signal_model(holdout_df, f"{tmp_path}/none")
    assert headlines.predict_signal(model, holdout_df).first().predicted_signal is None


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_are_compact_and_report_distance_to_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_good_segments(
        segments.segment_orgs_by_signal_mix(spark, data_dir),
        load_signals(spark, data_dir),
    )


def assert_good_segments(result_df, signals_df):
    counts_by_org = defaultdict(Counter)
    for signal, org in signals_df.select("signal", "orgs_bvid").collect():
        if signal and org:
            counts_by_org[org][signal] += 1
    actual = result_df.toPandas()
    assert dict(zip(actual.orgs_bvid, actual.n_rows)) == {
        org: c.total() for org, c in counts_by_org.items() if c.total() >= 5
    }
    assert set(actual.segment) <= set(range(8))

    vocabulary = sorted(
        {signal for counts in counts_by_org.values() for signal in counts}
    )
    features = np.array(
        [
            [counts_by_org[org][signal] for signal in vocabulary]
            for org in actual.orgs_bvid
        ]
    )
    features = features / features.sum(axis=1, keepdims=True)
    centroids = {
        segment: features[actual.segment == segment].mean(axis=0)
        for segment in set(actual.segment)
    }
    assigned_dist = np.linalg.norm(
        features - [centroids[segment] for segment in actual.segment], axis=1
    )
    nearest_dist = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert np.allclose(actual.distance, assigned_dist, atol=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert np.sum(assigned_dist**2) <= 0.8 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert segments.segment_orgs_by_signal_mix(spark, empty_dir).collect() == []


def test_segmentation_handles_high_cardinality_signals(spark):
    signal_expr = (
        "if(id % 4 = 0, concat('rare', id), concat('common', id DIV 200 % 8)) AS signal"
    )
    signals_df = spark.range(48_000).selectExpr(
        signal_expr, "string(id DIV 200) AS orgs_bvid"
    )
    assert_good_segments(segments.segment_orgs(signals_df), signals_df)
