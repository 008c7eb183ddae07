"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT_WORD_COUNT = 60_000

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "digest",
    "facts",
    "row",
    "keep",
    "group",
    "set",
    "salt",
    "position",
    "count",
    "a.b",
]


def generate_words(seed: int, n_words: int, n_types: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join("abcdefghij"[int(digit)] for digit in str(rng.randrange(n_types)))
        for _ in range(n_words)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank and very long texts, null ids, duplicate rows and a duplicate id."""
    duplicate_text = text_of(generate_words(901, 70))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, text_of(generate_words(900, LONG_TEXT_WORD_COUNT, 10**6))),
        (904, "x" * 300_000),
        (905, duplicate_text),
        (905, duplicate_text),
        (905, "Same id, ÄNOTHER text 😀"),
        (None, text_of(generate_words(902, 70))),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return (
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        if add_conflicting_columns
        else docs_df
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that any conflicting columns are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name in df.columns
    )
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
