"""Test PII seed matching against reference regexes, and context-based discovery. All identifiers are synthetic."""

import hashlib
import random
import re

from feedmill import storage
from feedmill.llm.personal_data import find_personal_data, redact
from feedmill.llm.queries import personal_data_spans
from feedmill.sources.parquet import load_table
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_seed_spans(text):
    rules = RULES if text and re.search("[0-9@]", text) else {}
    candidates = (
        (kind, match, is_valid)
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_seed_spans_are_leftmost_valid_matches(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "\n",
        "1.2.3.4",
        "0255",
        "256",
    ]
    parts += ["4111 1111-1111 1111", "+1 (555) 010-9999"]
    rows = [(n, "".join(rng.choices(parts, k=12))) for n in range(300)]
    rows += [*make_edge_case_rows(), rows[0], (0, rows[1][1]), (None, rows[2][1])]
    rows += [(400, "1 " * 50_000), (401, "a@" + "b." * 30_000)]
    result_rows = collect_sorted(
        find_personal_data(make_documents_df(spark, rows)), "doc_id", "spans"
    )
    seed_spans = (
        (doc_id, [tuple(span)[:3] for span in spans if span.is_seed])
        for doc_id, spans in result_rows
    )
    assert sort_rows(seed_spans) == sort_rows(
        (doc_id, find_seed_spans(text)) for doc_id, text in rows
    )


def test_high_confidence_patterns_discover_identifiers_across_iterations(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(12)]
    texts = [f"w{n}x hotline: +1 (555) 010-99{n:02d} q{n}" for n in range(40)]
    texts += [f"hotline: {number}." for number in local_numbers]
    texts += [f"pager {number}" for number in [*local_numbers, "555-0199"]]
    texts += [f"write to user{n}@example.org" for n in range(20)] + [
        "write to kim [at] example [dot] org"
    ]
    texts += ["hotline: 7", "order 555-0177", "hotline: +1 23 45", "write to 555-0166"]
    pii_df = find_personal_data(make_documents_df(spark, list(enumerate(texts))))
    redacted = dict(pii_df.select("text", redact("text")).collect())
    assert redacted["hotline: 555-0100."] == "hotline: <phone>."
    assert redacted["pager 555-0199"] == "pager <phone>"
    assert (
        redacted["write to kim [at] example [dot] org"]
        == redacted["write to user1@example.org"]
        == "write to <email>"
    )
    assert [redacted[text] for text in texts[-4:]] == texts[-4:]


def test_redacts_overlapping_spans_once_without_python_udfs(spark):
    pii_df = find_personal_data(
        make_documents_df(spark, [(1, "😀 10.0.0.1@example.org!"), (2, None), (3, "")])
    )
    assert [
        row[0] for row in pii_df.orderBy("doc_id").select(redact("text")).collect()
    ] == ["😀 <ip>!", None, ""]
    assert "Python" not in pii_df._jdf.queryExecution().executedPlan().toString()
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_leaves_no_pii_in_shared_work_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        storage,
        "work_folder",
        lambda _, label: f"{tmp_path}/{storage.unique_name(label)}",
    )
    assert (
        find_personal_data(
            make_documents_df(spark, [(1, "write to jo@made-up.example")])
        )
        .first()
        .spans
    )
    (remaining_path,) = tmp_path.iterdir()
    assert "made-up" not in str(spark.read.parquet(str(remaining_path)).collect())


def test_job_reports_seed_span_counts_and_digests(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = find_seed_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    docs = load_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result_df = personal_data_spans(spark, sample_dir).drop("spans")
    assert collect_sorted(result_df, *result_df.columns) == sort_rows(
        build_expected_row(*doc) for doc in docs
    )
