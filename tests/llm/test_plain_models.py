"""Test the ML operators against reference implementations. All texts, insults and identifiers are synthetic."""

import itertools
import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import toxicity
from feedmill.llm.personal_data import BootstrapConfig, find_personal_data
from feedmill.llm.pitman_yor import PitmanYorConfig, score_documents
from feedmill.llm.string_kernel import GAP_DECAY, LandmarkIndex
from feedmill.sources.parquet import load_table
from tests.llm.corpora import make_documents_df, generate_words, text_of


class ChineseRestaurantProcess:
    """Sequential Pitman-Yor sampler. Without a ``parent``, the base distribution is uniform over ``n_dishes`` words."""

    def __init__(self, discount, strength, rng, parent=None, n_dishes=None):
        self.discount = discount
        self.strength = strength
        self.rng = rng
        self.parent = parent
        self.n_dishes = n_dishes
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def masses(self, word):
        base_prob = self.parent.probability(word) if self.parent else 1 / self.n_dishes
        new_table_mass = (self.strength + self.discount * self.n_tables) * base_prob
        return [*(size - self.discount for size in self.tables[word]), new_table_mass]

    def probability(self, word):
        return sum(self.masses(word)) / (self.strength + self.n_customers)

    def seat(self, word, may_open=True):
        sizes = self.tables[word]
        (table,) = (
            self.rng.choices(range(len(sizes) + 1), self.masses(word))
            if may_open
            else (0,)
        )
        if table == len(sizes):
            sizes.append(0)
            self.n_tables += 1
            if self.parent:
                self.parent.seat(word, may_open)
        sizes[table] += 1
        self.n_customers += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.n_customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.n_tables -= 1
            if self.parent:
                self.parent.unseat(word)


def compute_reference_scores(train_texts, texts, config, n_sweeps):
    """Score texts with probabilities averaged over ``n_sweeps`` Gibbs sweeps. If zero, use one table per word per context."""

    def extract_bigrams(text):
        return list(itertools.pairwise(["", *text.split(), ""]))

    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in extract_bigrams(text)]
    n_dishes = len({word for _, word in train_bigrams}) + 1
    parent = ChineseRestaurantProcess(
        config.parent_discount, config.parent_strength, rng, n_dishes=n_dishes
    )
    contexts = defaultdict(
        lambda: ChineseRestaurantProcess(config.discount, config.strength, rng, parent)
    )
    for context, word in train_bigrams:
        contexts[context].seat(word, may_open=n_sweeps > 0)

    samples = {bigram: [] for text in texts for bigram in extract_bigrams(text)}
    for _ in range(max(n_sweeps, 1)):
        for context, word in train_bigrams if n_sweeps else ():
            contexts[context].unseat(word)
            contexts[context].seat(word)
        for (context, word), probabilities in samples.items():
            probabilities.append(contexts[context].probability(word))
    return np.array(
        [
            sum(
                math.log10(np.mean(samples[bigram])) for bigram in extract_bigrams(text)
            )
            for text in texts
        ]
    )


def test_language_model_scores_match_sequential_gibbs_sampler(spark):
    rng = random.Random(1)
    zipf_weights = [1 / rank**1.3 for rank in range(1, 41)]
    texts = [
        text_of([f"w{n}" for n in rng.choices(range(40), zipf_weights, k=12)])
        for _ in range(160)
    ] + ["w1 unseen", ""]
    config = PitmanYorConfig(0.6, 5.0, 0.4, 2.0, burn_in=5, samples=8, cell_tokens=500)
    scored_df = score_documents(
        make_documents_df(spark, list(enumerate(texts))), F.col("doc_id") < 120, config
    )
    scores, n_tokens = np.array(
        scored_df.orderBy("doc_id").select("score", "n_tokens").collect()
    ).T

    gibbs_scores, baseline_scores = (
        compute_reference_scores(texts[:120], texts, config, n_sweeps)
        for n_sweeps in (150, 0)
    )
    error = np.abs(scores - gibbs_scores) / n_tokens
    assert (
        error.mean() < 0.005
        and error.mean()
        < (np.abs(baseline_scores - gibbs_scores) / n_tokens).mean() / 3
    )
    # Scale by sqrt(n_tokens) because the noise from using only eight samples averages out over a text's tokens.
    assert (error * np.sqrt(n_tokens)).max() < 0.1


@cache
def unit_features(word):
    weights = Counter()
    for a, b, c in itertools.combinations(range(len(word) + 2), 3):
        weights[
            "".join(f" {word} "[position] for position in (a, b, c))
        ] += GAP_DECAY ** (c - a - 2)
    return {
        key: weight / math.hypot(*weights.values()) for key, weight in weights.items()
    }


@cache
def word_kernel(a, b):
    k = sum(
        weight * unit_features(b).get(key, 0)
        for key, weight in unit_features(a).items()
    )
    return k**2 + k**16


def compute_exact_margins(train_sentences, signs, eval_sentences, cost):
    """Fit a full-kernel squared-hinge SVM in the dual and return the margins of ``eval_sentences``."""

    def compute_gram_matrix(sentences):
        bias_prior_variance = 1000
        sums = [
            [
                sum(itertools.starmap(word_kernel, itertools.product(a, b)))
                for b in train_sentences
            ]
            for a in sentences
        ]
        return np.array(sums) + bias_prior_variance

    hessian = compute_gram_matrix(train_sentences) * np.outer(signs, signs) + np.eye(
        len(signs)
    ) / (2 * cost)
    support_mask = np.ones(len(signs), bool)
    for _ in range(50):
        alphas = np.zeros(len(signs))
        alphas[support_mask] = np.linalg.solve(
            hessian[support_mask][:, support_mask], np.ones(support_mask.sum())
        )
        support_mask = np.where(support_mask, alphas > 0, hessian @ alphas < 1)
    assert alphas.min() >= 0 and (hessian @ alphas).min() > 1 - 1e-6
    return compute_gram_matrix(eval_sentences) @ (alphas * signs)


INSULTS = ["numbskull", "dunderhead", "nitwit"]
SIGNS = np.where(np.arange(120) % 3, -1.0, 1.0)
SENTENCES = [
    [*generate_words(n, 5, 150), *[INSULTS[n // 3 % 3]] * (n % 3 == 0)]
    for n in range(120)
]
PROBES = [
    [*generate_words(500 + n, 5, 150), *extra]
    for n, extra in enumerate([[], *zip(INSULTS), ["numbxskull"], []] * 5)
]


def test_svm_matches_exact_solution_when_all_words_are_landmarks():
    landmarks = LandmarkIndex(
        sorted({word for sentence in SENTENCES for word in sentence})
    )
    train_features, eval_features = (
        np.array([landmarks.kernel(words).sum(axis=0) for words in sentences])
        @ landmarks.whitening()
        for sentences in (SENTENCES, PROBES)
    )
    *weights, bias = toxicity._fit_svm(train_features, SIGNS, np.full(len(SIGNS), 3.0))
    assert eval_features @ weights + bias == pytest.approx(
        compute_exact_margins(SENTENCES, SIGNS, PROBES, 3.0), abs=1e-3
    )


def test_toxicity_model_with_few_landmarks_approximates_exact_svm(spark):
    docs_df = make_documents_df(
        spark, [(n, text_of(words)) for n, words in enumerate(SENTENCES)]
    )
    model = toxicity.fit_toxicity(
        docs_df, docs_df.select("doc_id", (F.col("doc_id") % 3 == 0).alias("toxic"))
    )
    scores = model.score(pa.record_batch({"text": list(map(text_of, PROBES))}))["score"]
    exact_margins = compute_exact_margins(
        SENTENCES, SIGNS, PROBES, toxicity.TrainingConfig().cost
    )
    # Only the toxicity model is trained with misspelling augmentation, so the exact SVM need not detect misspelled insults.
    is_misspelled = np.array(["numbxskull" in words for words in PROBES])
    assert np.array_equal(
        scores >= toxicity.TOXICITY_THRESHOLD, (exact_margins > 0) | is_misspelled
    )
    assert (
        np.corrcoef(scores[~is_misspelled], exact_margins[~is_misspelled])[0, 1] > 0.9
    )


# Maps each value family to (format string, PII kind as a seed, candidate PII kind for discovery).
FAMILIES = {
    "phone": ("+1 555 010 9{:03d}", "phone", None),
    "email": ("user{}@example.org", "email", None),
    "invalid": ("+1 23 {}", None, None),
    "local": ("555-0{:03d}", None, "phone"),
    "spelled": ("kim{} [at] example [dot] org", None, "email"),
    "code": ("A{}", None, "nothing"),
}


def run_reference_bootstrap(mentions, config):
    """Return (confidence, kind) for each discovered value. Each mention is (four context words, value, family)."""
    values_by_pattern, seeds, candidate_kinds, discovered = defaultdict(set), {}, {}, {}
    for (a, b, c, d), value, family in mentions:
        for pattern in [(b, 0), (a, b, 0), (0, c, d), (b, 0, c)]:
            values_by_pattern[pattern].add(value)
        _, kind, candidate_kinds[value] = FAMILIES[family]
        seeds |= {value: (1.0, kind)} if kind else {}

    for _ in range(config.iterations):
        error_probs = defaultdict(lambda: 1.0)
        for values, kind in itertools.product(
            values_by_pattern.values(), ["phone", "email"]
        ):
            support = {
                v: score
                for v, (score, value_kind) in (seeds | discovered).items()
                if v in values and value_kind == kind
            }
            weighted_count = sum(
                config.unknown_weight if candidate_kinds[v] and v not in support else 1
                for v in values
            )
            confidence = sum(support.values()) / (weighted_count + config.prior)
            if (
                len(support) >= config.min_support
                and confidence >= config.min_confidence
            ):
                for value in (v for v in values if candidate_kinds[v] == kind):
                    error_probs[value] *= 1 - confidence
        n_before, discovered = len(discovered), {
            value: (1 - error_prob, candidate_kinds[value])
            for value, error_prob in error_probs.items()
        }
        if len(discovered) == n_before:
            break
    return discovered


def collect_discovered_spans(docs_df, config=BootstrapConfig()):
    spans_df = (
        find_personal_data(docs_df, config)
        .select("doc_id", "text", F.inline("spans"))
        .filter("NOT is_seed")
    )
    return {
        (row.doc_id, row.text[row.start : row.end], row.kind): row.confidence
        for row in spans_df.collect()
    }


def test_bootstrapping_matches_reference_implementation(spark):
    rng, mentions = random.Random(3), []
    families_by_cue = {
        "hotline": {
            "phone": range(60),
            "local": range(20),
            "invalid": range(2),
            "code": range(3),
        },
        "pager": {"local": range(26)},
        "mail": {"email": range(40), "spelled": range(8), "local": range(40, 42)},
        "order": {"phone": range(6), "code": range(40), "local": range(50, 60)},
    }
    for cue, families in families_by_cue.items():
        for family, number in (
            (family, number)
            for family, numbers in families.items()
            for number in numbers
        ):
            context = (
                rng.choice(["our", "my"]),
                cue,
                *generate_words(rng.random(), 2, 30),
            )
            mentions += [
                (context, FAMILIES[family][0].format(number), family)
            ] * rng.randint(1, 2)

    expected = run_reference_bootstrap(mentions, BootstrapConfig())
    assert (
        len(expected)
        > len(run_reference_bootstrap(mentions, BootstrapConfig(iterations=1)))
        > 0
    )
    rows = [
        (n, f"{a} {b} {value} {c} {d}")
        for n, ((a, b, c, d), value, _) in enumerate(mentions)
    ]
    expected_spans = (
        (n, value, *expected[value])
        for n, (_, value, _) in enumerate(mentions)
        if value in expected
    )
    assert collect_discovered_spans(make_documents_df(spark, rows)) == pytest.approx(
        {(n, v, kind): confidence for n, v, confidence, kind in expected_spans}
    )


def test_discovers_all_injected_identifiers_without_false_positives(spark, sample_dir):
    cues = {
        "phone": "ring",
        "local": "ring",
        "email": "write to",
        "spelled": "write to",
        "code": "see order",
    }
    families = itertools.cycle(["phone", "email"] * 4 + ["local", "spelled", "code"])
    rows, expected = [], set()
    for (doc_id, text), family in zip(
        load_table(spark, sample_dir, "documents")["doc_id", "text"].collect(), families
    ):
        template, _, kind = FAMILIES[family]
        value = template.format(len(rows) % 1000)
        words = (text or "").split(" ")
        words.insert(len(words) // 2, f"so {cues[family]} {value} today")
        rows.append((doc_id, text_of(words)))
        expected |= {(doc_id, value, kind)} if kind in ("phone", "email") else set()
    assert (
        expected
        and set(collect_discovered_spans(make_documents_df(spark, rows))) == expected
    )
