"""Test executor-side kernels against reference implementations, without Spark."""

import itertools
import math
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import arrays, seating, string_kernel, top_k
from feedmill.llm.decontamination import WuManber
from feedmill.llm.encoding import TokenEncoder, WordCache
from feedmill.llm.packing import best_fit_decreasing
from feedmill.llm.url_filter import GlobAutomaton
from feedmill.llm.words import Words

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.none() | st.text("aB é😀\t\n\x1c\xa0", max_size=12), max_size=6))
def test_words_are_split_on_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    actual = [tokens[start:end] for start, end in itertools.pairwise(words.offsets)]
    assert actual == [(text or "").encode().lower().split() for text in texts]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300))))
def test_column_compression_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        arrays.decompress_columns(arrays.compress_columns(*columns)), columns
    )


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_wu_manber_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 4, 3000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[[0, 127, 128, 700, -1]], axis=0)
    expected = [
        (i, p)
        for i, window in enumerate(windows)
        for p, pattern in enumerate(patterns)
        if (window == pattern).all()
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


@no_deadline
@given(
    st.lists(st.text("aé*?#", max_size=9), max_size=25),
    st.lists(st.text("aé#b", max_size=8), min_size=1),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    regexes = [glob.replace("?", "[^#]").replace("*", "[^#]*") for glob in globs]
    expected = [
        next(
            (n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            len(globs),
        )
        for text in texts
    ]
    assert (
        GlobAutomaton([glob.encode() for glob in globs])
        .first_match(pa.array(texts))
        .tolist()
        == expected
    )


@no_deadline
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in bin_loads if load + size <= 20]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + size)
    bins, _ = best_fit_decreasing(np.array(sizes), 20)
    assert sorted(np.bincount(bins, sizes)) == sorted(bin_loads)


def test_bit_sliced_addition_matches_integer_addition():
    a, b = np.random.default_rng(0).integers(0, [[512], [32]], (2, 64))

    def to_bit_slices(numbers, n_bits):
        return np.stack(
            [
                np.packbits(numbers >> bit & 1, bitorder="little").view("<u8")
                for bit in range(n_bits)
            ]
        )

    assert np.array_equal(
        top_k.add_slices(to_bit_slices(a, 9), to_bit_slices(b, 5)),
        to_bit_slices(a + b, 10),
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize(
    ("customers", "weight"),
    [(2, 0.5), (12, 2.0), (64, 9.0), (65, 30.0), (70, 900.0), (500, 0.4), (500, 200.0)],
)
def test_sampled_table_counts_follow_stirling_distribution(customers, weight, discount):
    pmf = np.array([0.0, 1.0])
    for n_seated in range(1, customers):
        pmf = np.append(
            pmf * (n_seated - discount * np.arange(len(pmf))), 0
        ) + weight * np.append(0, pmf)
        pmf /= pmf.sum()
    samples = seating.sample_table_counts(
        np.full(8000, customers),
        np.full(8000, weight),
        discount,
        np.random.default_rng(1),
    )
    # Kolmogorov-Smirnov test: an exact sampler exceeds this critical value about 0.1% of the time.
    assert np.abs(
        np.cumsum(np.bincount(samples, minlength=len(pmf)) / 8000 - pmf)
    ).max() < 1.95 / math.sqrt(8000)


@pytest.mark.parametrize("customers", [65, 3000, 10**8])
def test_log_stirling_integral_satisfies_recurrence(customers):
    table_counts = np.geomspace(2, min(customers, 10**6), 40).astype(int)
    n = np.full(40, customers)
    log_existing_table = seating.log_stirling(n, table_counts, 0.9)
    log_new_table = seating.log_stirling(n, table_counts - 1, 0.9)
    expected = np.logaddexp(
        log_existing_table + np.log(n - 0.9 * table_counts), log_new_table
    ) - np.log(n + 1)
    assert np.allclose(
        seating.log_stirling(n + 1, table_counts, 0.9), expected, rtol=0, atol=1e-6
    )


@pytest.mark.parametrize("common_from", [2, string_kernel.COMMON_LANDMARKS])
def test_string_kernel_sums_gap_weighted_subsequences(monkeypatch, common_from):
    monkeypatch.setattr(string_kernel, "COMMON_LANDMARKS", common_from)

    def extract_features(word):
        weights = {}
        for positions in itertools.combinations(range(len(word) + 2), 3):
            key = "".join(f" {word} "[position] for position in positions)
            weights[key] = weights.get(key, 0) + string_kernel.GAP_DECAY ** (
                positions[2] - positions[0] - 2
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def compute_kernel(a, b):
        return sum(
            weight * extract_features(b).get(key, 0)
            for key, weight in extract_features(a).items()
        )

    landmarks = ["banana", "bandana", "é"]
    words = ["banana", "bananna", "nab", "é", "zzz", "bxxxxxaxxxxxn", "ban ana"]
    index = string_kernel.LandmarkIndex(landmarks)
    expected = [
        [compute_kernel(a, b) ** power for power in (2, 16) for b in landmarks]
        for a in words
    ]
    assert np.allclose(index.kernel(words), expected, atol=1e-5)
    whitened = index.kernel(landmarks) @ index.whitening()
    assert np.allclose(
        whitened @ whitened.T, sum(np.hsplit(index.kernel(landmarks), 2)), atol=1e-5
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TokenEncoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text())


@no_deadline
@given(
    texts=st.lists(st.text("aAsé\u0301ÉßΣİ×1'.,!<| \n\xa0", max_size=20), max_size=5)
)
def test_encoder_fast_paths_preserve_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


@no_deadline
@given(
    st.lists(st.lists(st.text("abé", max_size=3), unique=True, max_size=8), max_size=8),
    st.booleans(),
)
def test_word_cache_handles_overflow_and_hash_collisions(batches, force_collisions):
    cache = WordCache(capacity=10)
    with pytest.MonkeyPatch.context() as patch:
        if force_collisions:
            patch.setattr("feedmill.llm.encoding.xxh3_64_intdigest", len)
        for words in batches:
            actual = cache.get(
                pa.array(words, pa.large_binary()),
                lambda misses: [2 * word.encode() for word in misses],
            )
            assert actual.to_pylist() == [2 * word.encode() for word in words]
            assert len(cache.words) <= 10 + len(words)


def test_word_cache_encodes_each_word_once():
    cache, encoded_words = WordCache(), []

    def encode_misses(misses):
        encoded_words.extend(misses)
        return [word.encode() for word in misses]

    for words in (["a", "b"], ["c", "a"], ["b", "c", "d"]):
        cache.get(pa.array(words, pa.large_binary()), encode_misses)
    assert sorted(encoded_words) == ["a", "b", "c", "d"]
