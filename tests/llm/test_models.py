"""Tests for the language and toxicity models. All texts, including the insults, are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import queries, toxicity
from feedmill.llm.pitman_yor import PitmanYorConfig, score_documents
from feedmill.sources.parquet import load_table
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    text_of,
)

FAST_SETTINGS = {"strength": 1.0, "parent_strength": 1.0, "burn_in": 1, "samples": 2}


def test_language_model_is_normalized_and_learns_word_order(spark):
    train_rows = [(n, "a b " * (n % 3) + "c") for n in range(200)]
    words = ["a", "b", "c", "unseen"]
    eval_texts = [
        "a b",
        "b a",
        *words,
        *(f"c {word}" for word in words),
        *(f"c {x} {y}" for x in words for y in words),
    ]
    docs_df = make_documents_df(
        spark,
        train_rows + [(1000 + n, text) for n, text in enumerate(["", *eval_texts])],
    )
    scores_df = score_documents(
        docs_df,
        F.col("doc_id") < 1000,
        PitmanYorConfig(cell_tokens=100, **FAST_SETTINGS),
    ).filter("NOT trained")
    p = {
        ["", *eval_texts][row.doc_id - 1000]: 10**row.score
        for row in scores_df.collect()
    }
    assert p["a b"] > 100 * p["b a"]
    assert p["c"] == pytest.approx(1 / 3, abs=0.02)

    # The prefix "c x" has total probability p("c x") / P(end | x), covering that exact text and all texts with a
    # prefix "c x y". Solve for 1 / P(end | x), then check that the empty text and all one-word prefixes sum to 1.
    three_word_probs = np.array([[p[f"c {x} {y}"] for y in words] for x in words])
    two_word_probs = np.array([p[f"c {x}"] for x in words])
    inverse_end_probs = np.linalg.solve(
        np.diag(two_word_probs) - three_word_probs, two_word_probs
    )
    assert p[""] + np.array([p[x] for x in words]) @ inverse_end_probs == pytest.approx(
        1, abs=1e-3
    )


def test_language_model_handles_edge_cases_and_empty_training_set(spark):
    rows = make_edge_case_rows()
    scores = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id") != 903,
        PitmanYorConfig(**FAST_SETTINGS),
    ).collect()
    assert sorted(row.n_tokens for row in scores) == sorted(
        len((text or "").split()) + 1 for _, text in rows
    )
    assert all(
        math.isfinite(row.score) and row.score < 0 and row.perplexity > 1
        for row in scores
    )
    assert {row.trained for row in scores if row.doc_id is None} == {False}
    untrained_df = score_documents(
        make_documents_df(spark, rows[:3] + rows[5:]),
        F.lit(False),
        PitmanYorConfig(**FAST_SETTINGS),
    )
    assert set(
        collect_sorted(untrained_df, "n_known", "train_tokens", "base_score", "score")
    ) == {(0, 0, 0.0, 0.0)}
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(True), PitmanYorConfig(**FAST_SETTINGS)
        ).collect()
        == []
    )


INSULTS = ["numbskull", "dunderhead", "nitwit", "blockhead"]


def generate_sentences(seed, *inserted_words):
    words = generate_words(seed, 60, 300)
    for i, word in enumerate(inserted_words):
        words[15 * i + 4] = word
    return " ".join(
        f"{text_of(words[start : start + 10])}." for start in range(0, 60, 10)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_sentences(
                n, *rng.choices(INSULTS, k=rng.randint(1, 3) * (n % 4 == 0))
            ),
        )
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (900, 1),
        (901, 0),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    return toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize(
    "insults",
    [
        INSULTS[:2],
        ["NUMBSKULL!", "n.i.t.w.i.t"],
        ["dunderxhead", "numbsskull"],
        ["n i t w i t", "b l o c k h e a d"],
        ["nuxmbskxull", "dunxderhexad"],
    ],
)
def test_drops_obfuscated_insults_and_keeps_clean_rows(spark, model, insults):
    clean_rows = [
        *((n, generate_sentences(n)) for n in range(1000, 1030)),
        *make_edge_case_rows(),
    ]
    filtered_df = toxicity.drop_toxic(
        make_documents_df(
            spark, [*clean_rows, (1, generate_sentences(2000, *insults))]
        ),
        model,
    )
    assert sorted(collect_sorted(filtered_df, "doc_id"), key=repr) == sorted(
        ((doc_id,) for doc_id, _ in clean_rows), key=repr
    )


def test_distinguishes_toxic_phrases_by_word_order(spark):
    toxic_phrases = ["drop dead", "get lost"]
    benign_phrases = ["dead drop", "lost get"]
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_sentences(n, *(benign_phrases if n % 4 else toxic_phrases)))
            for n in range(400)
        ],
    )
    fitted_model = toxicity.fit_toxicity(
        docs_df, docs_df.select("doc_id", (F.col("doc_id") % 4 == 0).alias("toxic"))
    )
    restored_model = toxicity.ToxicityModel.from_row(
        spark.createDataFrame([fitted_model.to_row()], toxicity.MODEL_SCHEMA).first()
    )
    texts = [
        generate_sentences(999, *phrases)
        for phrases in (toxic_phrases, benign_phrases, ["drop. dead", "get. lost"])
    ] + ["", None]
    scores = restored_model.score(pa.record_batch({"text": texts}))["score"]
    assert scores[0] > toxicity.TOXICITY_THRESHOLD > max(scores[1:])


def test_phrase_weights_decay_with_gap_length():
    sentences = toxicity.Sentences.of(
        pa.array(["drop it now dead. dead drop", "Drop dead, dead", None])
    )
    result = sentences.with_phrases(["never seen", "drop dead"])
    assert result.sums(result.vocabulary == "drop dead") == pytest.approx(
        [0.49, 0, 1.7]
    )


def test_model_serialization_preserves_scores(spark, model):
    model_row = spark.createDataFrame([model.to_row()], toxicity.MODEL_SCHEMA).first()
    batch = pa.record_batch(
        {"text": [generate_sentences(1), generate_sentences(2, *INSULTS), "", None]}
    )
    assert toxicity.ToxicityModel.from_row(model_row).score(batch)[
        "score"
    ] == pytest.approx(model.score(batch)["score"])


@pytest.mark.parametrize("labels", [[], [(905, 0)], [(905, 1)]])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels):
    docs_df = make_documents_df(spark, make_edge_case_rows()[5:] if labels else [])
    model = toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = (
        make_documents_df(spark, make_edge_case_rows())
        .select(toxicity.toxicity_score(model, F.col("text")))
        .distinct()
        .collect()
    )
    assert len(scores) == 1 and 0 < scores[0][0] < 1


def test_held_out_accuracy_on_generated_corpus(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
