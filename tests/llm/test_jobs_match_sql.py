"""Compare job output on the generated tables with reference SQL queries."""

import zlib

import pytest

from feedmill.llm import queries, sql
from tests.comparing import assert_same_rows, run_sql

JOBS = [
    (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    (queries.url_verdicts, sql.URL_VERDICTS),
    (queries.repeated_lines, sql.REPEATED_LINES),
    (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
    (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
    (queries.near_duplicate_embeddings, sql.NEAR_DUPLICATE_EMBEDDINGS),
]


@pytest.mark.parametrize(
    ("job", "expected"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
def test_job_matches_sql(spark, sample_dir, job, expected):
    assert_same_rows(job(spark, sample_dir), run_sql(expected, sample_dir))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    scores_pdf = scores.to_pandas()
    held_out_ids = [
        doc_id
        for doc_id in scores_pdf.doc_id.tolist()
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    assert scores_pdf.doc_id[scores_pdf.held_out].tolist() == held_out_ids
    expected = run_sql(
        sql.UNIGRAM_SCORES.replace("$held_out", str(held_out_ids)), sample_dir
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    assert (
        scores_pdf.score[scores_pdf.held_out].sum()
        > 0.92 * scores_pdf.base_score[scores_pdf.held_out].sum()
    )


@pytest.mark.parametrize("job", [queries.benchmark_overlap, queries.url_verdicts])
def test_scan_plan_has_no_shuffle_and_one_python_udf_node(spark, sample_dir, job):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "html" not in plan and "source" not in plan
