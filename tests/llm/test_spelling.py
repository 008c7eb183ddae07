"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedmill.llm import spelling, tiles
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_sorted,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
)

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    first_mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b[:first_mismatch] + b[first_mismatch + 1 :]


def compute_expected_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def collect_variant_groups(spark, rows, **options):
    counts_df = spark.createDataFrame(rows, "word string, n long")
    counts_df = counts_df.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "form", "root", "block", "blocks"], F.lit("mine")
        )
    )
    return collect_sorted(spelling.group_variants(counts_df, **options), *COLUMNS)


@pytest.mark.parametrize("part_rows", [5, tiles.PART_ROWS])
def test_variant_groups_match_brute_force(spark, small_batches, part_rows):
    rng = random.Random(3)
    # 'a', 'A' and 'á' are counted together, and 'a' and 'f' fall into the same character class.
    words = {
        "".join(
            rng.choices("aAáfbcde😀", [9, 1, 1, 3, 4, 2, 2, 2, 1], k=rng.randint(1, 7))
        )
        for _ in range(900)
    }
    counts = {word: rng.choice([3, 3, 6, 12, 50, 400]) for word in sorted(words)}
    assert collect_variant_groups(
        spark, list(counts.items()), part_rows=part_rows
    ) == compute_expected_groups(counts)


def test_handles_long_chains_anagrams_and_very_long_words(spark):
    counts = {"z" * length: 2**length for length in range(1, 40)}
    counts |= {"".join(letters): 7 for letters in itertools.permutations("stare")} | {
        "stars": 14,
        "share": 14,
    }
    counts |= {
        "xy" * 100_000: 9,
        "xy" * 50_000 + "y" + "xy" * 50_000: 4,
        "yx" * 100_000: 90,
    }
    assert collect_variant_groups(
        spark, list(counts.items()), part_rows=50
    ) == compute_expected_groups(counts)


def test_handles_null_empty_and_duplicate_words(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("colour", 2),
        ("colour", 2),
        ("color", 2),
        ("dolor", None),
        ("molor", None),
    ]
    assert collect_variant_groups(spark, rows) == [
        ("color", "colour", "colour", 2, 3, 4),
        ("colour", None, "colour", 4, 1, None),
        ("dolor", "color", "colour", 0, 2, 2),
        ("molor", "color", "colour", 0, 2, 2),
    ]
    assert collect_variant_groups(spark, []) == []


def test_word_counts_cover_full_document_text(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, "Élan-VITAL élan9vital×two vitals"),
            (None, "x" * 300_000),
        ],
    )
    counts = dict(
        spelling.count_words(
            spelling.extract_words(docs_df), min_length=4, min_count=1
        ).collect()
    )
    assert [
        counts[word]
        for word in ("Élan", "élan", "vital", "vital×two", "Änother", "x" * 300_000)
    ] == [1] * 5 + [2]
    assert min(map(len, counts)) == 4


def test_skewed_block_is_split_into_small_tiles_without_crowd_only_tiles(spark):
    crowd_col = F.when(F.col("id") >= 300, 1).alias("crowd")
    df = spark.range(3000).select("id", F.lit(0).alias("block"), crowd_col)
    tiled_df = tiles.replicate_to_tiles(df, tiles.find_oversized_blocks(df, 100), "id")
    tile_sizes = (
        tiled_df.groupBy(*tiles.TILE_KEY_COLUMNS)
        .agg(F.count("*"), F.count("crowd"))
        .collect()
    )
    assert len(tile_sizes) == 6 + 3 * 27
    assert all(n_crowd_rows < n_rows < 300 for *_, n_rows, n_crowd_rows in tile_sizes)
