"""Test line, passage and near-duplicate document deduplication against brute force. All texts are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedmill.llm import jaccard_join
from feedmill.llm.documents import NULL_ID_SENTINEL
from feedmill.llm.jaccard_join import (
    JaccardSimilarity,
    drop_near_duplicates,
    link_similar_documents,
)
from feedmill.llm.line_dedup import drop_repeated_lines
from feedmill.llm.suffix_dedup import drop_repeated_passages, find_repeated_passages
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_words,
    text_of,
)


def doc_id_sort_key(doc_id):
    return NULL_ID_SENTINEL if doc_id is None else doc_id


def test_frequent_lines_are_kept_only_in_document_with_largest_id(spark, small_batches):
    rng = random.Random(0)
    pool = [
        *(text_of(generate_words(seed, 12)) for seed in range(60)),
        "é" * 39,
        "é" * 40,
        "",
    ]
    hot_line = "A line that nearly every document holds, and more than once"
    rows = [
        (
            n,
            "\n".join(
                [*rng.choices(pool, k=4), f" {hot_line.upper()}\r", hot_line][
                    : 4 + n % 3
                ]
            ),
        )
        for n in range(70)
    ]
    rows += [*make_edge_case_rows(), (80, hot_line), (80, hot_line), (None, pool[0])]
    rows += [(n, "é" * 39 + "\n" + "é" * 40) for n in range(90, 95)]

    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id_sort_key(doc_id))

    def compute_expected_row(doc_id, text):
        lines = (text or "").split("\n")
        frequent_lines = {
            key
            for key in map(normalize, lines)
            if len(key) >= 40 and len(ids_by_line[key]) >= 5
        }
        retained_lines = [
            line
            for line in lines
            if normalize(line) not in frequent_lines
            or max(ids_by_line[normalize(line)]) == doc_id_sort_key(doc_id)
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    result_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_rows(compute_expected_row(*row) for row in rows)


def compute_expected_repeats(rows, size):
    tokenized_docs = [
        (doc_id_sort_key(doc_id), (text or "").split()) for doc_id, text in rows
    ]
    ids_by_ngram = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - size + 1):
            ids_by_ngram[tuple(words[start : start + size])].add(doc_id)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        windows = [
            (i, ids_by_ngram[tuple(words[i : i + size])])
            for i in range(len(words) - size + 1)
        ]
        repeated = {i + j for i, ids in windows if len(ids) > 1 for j in range(size)}
        removed = {
            i + j for i, ids in windows if min(ids) < sort_key for j in range(size)
        }
        yield doc_id, len(words), len(repeated), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def collect_repeats(spark, rows, size):
    deduplicated_df = drop_repeated_passages(make_documents_df(spark, rows), size)
    result_rows = collect_sorted(
        deduplicated_df, "doc_id", "n_words", "n_repeated", "n_removed", "text"
    )
    return sort_rows((*row[:4], (row[4] or "").split()) for row in result_rows)


def test_repeated_fifty_word_passages_are_kept_only_in_first_document(spark):
    passage = generate_words(0, 120)
    spans = [(0, 120), (0, 49), (3, 53), (30, 120), (70, 120), (10, 61)]
    rows = [
        (
            n,
            text_of(
                generate_words(n + 1, n * 7), passage[a:b], generate_words(n + 50, 9)
            ),
        )
        for n, (a, b) in enumerate(spans)
    ]
    rows += [*make_edge_case_rows(), (None, text_of(passage))]
    rows += [
        (20, "la " * 300),
        (21, "la\n" * 55),
        (22, text_of(generate_words(7, 60) * 2)),
    ]
    assert collect_repeats(spark, rows, 50) == sort_rows(
        compute_expected_repeats(rows, 50)
    )


def test_passage_dedup_is_exact_when_frequent_seeds_span_batches(spark, small_batches):
    rows = [(n, text_of(generate_words(n, 30, n_types=2))) for n in range(25)]
    assert collect_repeats(spark, rows, 9) == sort_rows(
        compute_expected_repeats(rows, 9)
    )


@pytest.mark.parametrize(("size", "n_types"), [(50, 5000), (9, 2)])
def test_finds_repeated_passages_within_and_across_documents(
    spark, request, size, n_types
):
    rows = [(n, text_of(generate_words(n, 25, n_types))) for n in range(12)]
    rows += [
        (20, "la " * (size + 1)),
        (21, "lo " * size),
        (22, text_of(generate_words(7, 60), ["between"], generate_words(7, 55))),
    ]
    if n_types == 2:
        request.getfixturevalue("small_batches")
    else:
        rows += [*make_edge_case_rows(), (None, text_of(generate_words(901, 52)))]
    tokenized_docs = [(doc_id, (text or "").split()) for doc_id, text in set(rows)]
    occurrences_by_ngram = defaultdict(set)
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - size + 1):
            occurrences_by_ngram[tuple(words[start : start + size])].add(
                (doc_id_sort_key(doc_id), start)
            )

    def compute_expected_passages(doc_id, words):
        windows = [
            (i, occurrences_by_ngram[tuple(words[i : i + size])])
            for i in range(len(words) - size + 1)
        ]
        repeated = {
            i + j
            for i, occurrences in windows
            if len(occurrences) > 1
            for j in range(size)
        }
        copied = {
            i + j
            for i, occurrences in windows
            if min(occurrences) < (doc_id_sort_key(doc_id), i)
            for j in range(size)
        }
        boundaries = sorted(repeated ^ {position + 1 for position in repeated})
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            yield doc_id, start, end - start, len(
                copied & set(range(start, end))
            ), text_of(words[start:end])

    result_df = find_repeated_passages(make_documents_df(spark, rows), size)
    assert collect_sorted(result_df, *result_df.columns) == sort_rows(
        row for doc in tokenized_docs for row in compute_expected_passages(*doc)
    )


def make_near_duplicate_rows():
    rng = random.Random(1)
    base_words = generate_words(0, 150)
    chain_words = generate_words(1, 400)
    edited = [
        [f"edit{n}" if rng.random() < 0.012 else word for word in base_words]
        for n in range(40)
    ]
    shifted = [chain_words[start : start + 100] for start in range(0, 60, 4)]
    boilerplate = [
        [*generate_words(2, 60), *generate_words(n + 10, n)] for n in range(0, 30, 2)
    ]
    short = [
        ["a"],
        ["A"],
        ["a", "b"],
        ["a", "b", "c"],
        ["a"] * 9,
        ["a"] * 12,
        generate_words(3, 11),
        generate_words(3, 12),
    ]
    texts = [text_of(words) for words in edited + shifted + boilerplate + short]
    return [
        *zip(rng.sample(range(500), len(texts)), texts),
        *make_edge_case_rows(),
        (None, texts[0]),
    ]


def compute_expected_clusters(rows, similarity):
    size = similarity.shingle_words
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= similarity.threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = [doc_id_sort_key(doc_id) for doc_id, _ in rows]
    for _ in rows:
        component_ids = [
            min([cid, *(component_ids[j] for j in links)])
            for cid, links in zip(component_ids, adjacency)
        ]
    return [
        (row[0], len(shingles), None if cid == NULL_ID_SENTINEL else cid, len(links))
        for row, shingles, cid, links in zip(
            rows, shingle_sets, component_ids, adjacency
        )
    ]


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(JaccardSimilarity(3, Fraction(9, 10)), 4), (JaccardSimilarity(), 2048)],
)
def test_links_and_components_match_brute_force(spark, similarity, block_sets):
    rows = make_near_duplicate_rows()
    result_df = link_similar_documents(
        make_documents_df(spark, rows), similarity, block_sets
    )
    assert collect_sorted(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == sort_rows(compute_expected_clusters(rows, similarity))


def test_shuffle_volume_and_group_size_are_bounded_with_boilerplate(spark, monkeypatch):
    rng = random.Random(2)
    pool = [generate_words(seed, 12, 10**6) for seed in range(60)]
    base_words = generate_words(99, 200, 10**6)
    rows = [(n, text_of(*rng.sample(pool, 6))) for n in range(1500)]
    rows += [(2000 + n, text_of(base_words, [f"tail{n}"])) for n in range(400)]
    metrics, original_fn = {}, jaccard_join._meetings

    def record_shuffle_metrics(blocks, similarity):
        routed_df = original_fn(blocks, similarity)
        n_bytes = F.sum(F.length("union") + F.length("members") + F.length("columns"))
        _, metrics["bytes"], metrics["blocks"] = zip(
            *routed_df.groupBy("to").agg(n_bytes, F.count("*")).collect()
        )
        return routed_df

    monkeypatch.setattr(jaccard_join, "_meetings", record_shuffle_metrics)
    result_df = link_similar_documents(
        make_documents_df(spark, rows),
        JaccardSimilarity(3, Fraction(9, 10)),
        block_sets=40,
    )
    assert set(
        collect_sorted(result_df.filter("doc_id >= 2000"), "component_id", "n_links")
    ) == {(2000, 399)}
    assert max(metrics["blocks"]) == jaccard_join.BLOCKS_PER_TILE + 1
    assert sum(metrics["bytes"]) < 2 * sum(len(text) for _, text in rows)


def test_keeps_one_row_per_component(spark):
    text = text_of(generate_words(0, 200))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, None),
        (7, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [rows[1], *rows[4:]]


@pytest.mark.parametrize(
    "operator",
    [
        drop_repeated_lines,
        drop_repeated_passages,
        find_repeated_passages,
        link_similar_documents,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
