"""Tests for benchmark decontamination and URL filtering. All texts and URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from feedmill.llm.decontamination import drop_contaminated, find_benchmark_passages
from feedmill.llm.queries import URL_RULES, url_verdicts
from feedmill.llm.sql import URL_VERDICTS
from feedmill.llm.url_filter import Rule, classify_urls
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_words,
    text_of,
)

BENCHMARK_ITEM = generate_words(1, 25)
BENCHMARK_ITEMS = [
    (10, text_of(BENCHMARK_ITEM)),
    (9, text_of(BENCHMARK_ITEM[5:17])),
    (9, "Déjà vu"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
] * 2
ROWS = [
    (1, text_of(generate_words(2, 40), BENCHMARK_ITEM[3:16], generate_words(3, 9))),
    (2, "_".join(BENCHMARK_ITEM[:10]).upper()),
    (3, text_of(BENCHMARK_ITEM[:9])),
    (4, text_of(BENCHMARK_ITEM[9:12])),
    (5, "déjà-VU, déjà vu; DÉJÀ vu"),
    (5, "déjà-VU, déjà vu; DÉJÀ vu"),
    (None, "Nameless."),
    *make_edge_case_rows(),
]


def compute_expected_overlap(text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids - {"None"})


@pytest.mark.parametrize("shard_bytes", [10**6, 200])
def test_finds_benchmark_passages_regardless_of_shard_size(spark, shard_bytes):
    docs_df = (
        make_documents_df(spark, ROWS)
        .coalesce(1)
        .withColumn("n_words", F.lit("replaced"))
    )
    result_df = find_benchmark_passages(
        docs_df,
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string"),
        10,
        shard_bytes,
    )
    expected = sort_rows(
        (doc_id, *compute_expected_overlap(text)) for doc_id, text in ROWS
    )
    assert (
        collect_sorted(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(spark, ROWS)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        row for row in ROWS if not compute_expected_overlap(row[1])[1]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(ROWS)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def collect_url_verdicts(spark, urls, rules):
    pages_df = spark.createDataFrame(
        [(url, "old") for url in urls], "url string, host string"
    ).coalesce(1)
    return {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classify_urls(pages_df, rules).collect()
    }


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    long_path = "/en/" + "x" * 20_000
    expected = {
        "HTTP://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?q=/x": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://a.com/x.net/://b.net/": ("a.com", "/x.net/://b.net/", None, "allow"),
        "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        **dict.fromkeys(["a.net/", "", None], ("", "", None, "allow")),
    }
    assert collect_url_verdicts(spark, [*expected] * 2, URL_RULES) == expected


def test_url_filter_handles_wildcards_ties_and_empty_inputs(spark):
    rules = [
        Rule("allow", "ads?.*", "/*.js"),
        Rule("block", "ads?.*", "/*.j*"),
        Rule("block", "*casino*"),
    ]
    verdicts = collect_url_verdicts(
        spark,
        [
            "s://x.adsé.io/a/b.js",
            "s://ads12.io/b.js",
            "s://mycasino.io",
            "s://a.io/casino",
        ],
        rules,
    )
    assert [row[2] for row in verdicts.values()] == [
        "ads?.*/*.j*",
        None,
        "*casino*",
        None,
    ]
    assert collect_url_verdicts(spark, ["s://a.net/"], []) == {
        "s://a.net/": ("a.net", "/", None, "allow")
    }
    assert collect_url_verdicts(spark, [], rules) == {}
    with pytest.raises(ValueError):
        Rule("maybe", "net")


def test_applies_longest_match_in_large_rule_set(spark):
    rules = [
        *(Rule("block", f"h{n}.io") for n in range(100_000)),
        Rule("allow", "io"),
        Rule("allow", "h7.io", "/open"),
    ]
    verdicts = collect_url_verdicts(
        spark,
        [
            "s://a.h99999.io/",
            "s://h7.io/open",
            "s://h7.io/",
            "s://h100000.io/",
            "s://a.b",
        ],
        rules,
    )
    assert [row[2] for row in verdicts.values()] == [
        "h99999.io",
        "h7.io/open",
        "h7.io",
        "io",
        None,
    ]


def test_fallbacks_apply_only_when_no_rule_matches(spark, tmp_path):
    urls = [
        "s://mycasino.org/fr/",
        "s://mycasino.org/en/",
        "s://x.ads2.io",
        "s://a.io/b/tag/c/page/2",
        "s://roads.io",
    ]
    spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert [row.verdict for row in verdicts_df.sort("page_id").collect()] == [
        "allow",
        "block",
        "block",
        "block",
        "allow",
    ]
    assert_same_rows(verdicts_df, run_sql(URL_VERDICTS, str(tmp_path)))
