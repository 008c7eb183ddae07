"""Test the pipeline from raw documents to sequences on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmill import storage
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    text_of,
)
from tests.llm.test_models import INSULTS, generate_sentences

BOILERPLATE = "Every page of this made-up site ends with the very same line."
BENCHMARK_ITEM = generate_words(7000, 30)
TOXIC, NEAR_COPY, LEAK = 500, 501, 502


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (n, generate_sentences(n, *INSULTS[n % 3 : n % 3 + 2] * (n % 4 == 0)))
        for n in range(200)
    ]
    rows += [(n, f"{generate_sentences(n)}\n{BOILERPLATE}") for n in range(300, 306)]
    rows += [
        (TOXIC, generate_sentences(TOXIC, *INSULTS)),
        (NEAR_COPY, f"{generate_sentences(1)} end"),
    ]
    rows += [(LEAK, text_of(generate_words(1, 9), BENCHMARK_ITEM[4:15]))]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.withColumn("n_dropped", F.lit("mine")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, text_of(BENCHMARK_ITEM))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_removes_only_its_target_cases(spark, corpus_dir):
    docs_df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = storage.materialize(stage(spark, docs_df, corpus_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(collect_sorted(filtered_df, "n_dropped")) == {("mine",)}
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        )
        docs_df = filtered_df
    assert dropped_ids == {
        "toxicity": [*range(0, 200, 4), TOXIC],
        "line_dedup": [],
        "near_duplicates": [NEAR_COPY, 905],
        "decontamination": [LEAK],
    }
    assert collect_sorted(
        docs_df.filter(F.col("text").contains(BOILERPLATE)), "doc_id"
    ) == [(305,)]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()
    assert collect_sorted(
        corpus_pipeline.run(spark, corpus_dir).filter("piece = 0"), "doc_id"
    ) == collect_sorted(docs_df, "doc_id")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, stage):
    assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []


def test_preserves_non_numeric_n_chars_column(spark, corpus_dir):
    docs_df = make_documents_df(spark, [(n, BOILERPLATE) for n in range(5)]).withColumn(
        "n_chars", F.lit("mine")
    )
    result_df = corpus_pipeline.drop_boilerplate_lines(spark, docs_df, corpus_dir)
    assert collect_sorted(result_df, "text", "n_chars") == [("", "mine")] * 4 + [
        (BOILERPLATE, "mine")
    ]
