"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences sums a subsequence kernel over their word pairs, and a Nystroem
approximation with landmark words maps it to features for a linear SVM. A *phrase* is a word pair that
is more predictive than either word alone. It is added as an extra token whose weight decays with the
gap between its words, so subsequences span words and word order matters.

Sentence labels are derived from document labels: sentences in clean documents are clean, and those
that contain a toxic document's most indicative words are toxic. A logistic calibration curve, fitted
on held-out documents, maps a document's sentence margins to its score.

Training runs in a single task on a bounded sample and returns the model as one small row. Scoring is
a single scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.llm.arrays import distinct, lengths_to_run_ids, run_starts
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    Columns,
    arrow_schema,
    split_batch,
    select_keyed_texts,
    apply_text_udf,
)
from feedmill.llm.string_kernel import GAP_DECAY, LandmarkIndex
from feedmill.llm.words import Words, byte_strings

TOXICITY_THRESHOLD = 0.7
# Longer words are split into overlapping chunks and longer sentences into several sentences. No text is dropped.
MAX_WORD_LENGTH = 24
MAX_SENTENCE_LENGTH = 20
MIN_SPELLED_OUT_LETTERS = 3
# The calibration curve's word count feature is clipped to this range.
USUAL_WORDS = (100, 5000)
WORD_CACHE_CAPACITY = 600_000
N_INDICATIVE_WORDS = 3
STEM_CHARS = 5
N_FOLDS = 4
MISSPELT_WEIGHT = 0.1
MODEL_SCHEMA = "landmarks array<string>, coefficients array<float>, bias double, curve array<double>, phrases array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` distinct texts and ``max_bytes`` per label.

    The SVM trains on up to ``max_sentences`` clean sentences, as many hard negatives, and half as many toxic ones.
    Up to ``n_landmarks`` landmarks are chosen from the words and the ``n_phrases`` most indicative phrases.
    """

    max_documents: int = 2000
    max_bytes: int = 8 << 20
    max_sentences: int = 6000
    n_landmarks: int = 256
    cost: float = 3.0
    seed: int = 0
    n_phrases: int = 64


def _decode_utf8(words: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [word.decode(errors="replace") for word in byte_strings(words)], pa.string()
        )


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences of a batch of texts: token ``i`` is ``vocabulary[codes[i]]``, in sentence ``owners[i]``.

    Words are lower-cased and stripped to letters and digits. Runs of single characters also yield the
    word they spell. Very long words are split into overlapping chunks and run-on sentences into several,
    so that weak similarities cannot add up to a false positive. Words have ``weights`` of 1.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    texts: np.ndarray
    n_words: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        words = Words.of(texts)
        data = np.frombuffer(words.data, np.uint8)
        is_start = np.zeros(len(words.codes) + 1, bool)
        is_start[1:] = np.isin(data[words.ends - 1], list(b".!?"))
        is_start[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = (
            True
        )
        is_start[words.offsets] = True
        positions = np.arange(len(is_start))
        is_start = (
            positions - np.maximum.accumulate(positions * is_start)
        ) % MAX_SENTENCE_LENGTH == 0
        sentence_ids = np.cumsum(is_start[:-1]) - 1
        text_ids = lengths_to_run_ids(words.counts)

        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(_decode_utf8(words.vocabulary)), r"[^\pL\pN]+", ""
        )
        lengths = pc.utf8_length(cleaned).to_numpy()[words.codes]
        single_chars = np.flatnonzero(lengths == 1)
        run_offsets = np.flatnonzero(
            run_starts(
                text_ids[single_chars], single_chars - np.arange(len(single_chars))
            )
        )
        sizes = np.diff(run_offsets, append=len(single_chars))
        runs = zip(
            single_chars[run_offsets[sizes >= MIN_SPELLED_OUT_LETTERS]],
            sizes[sizes >= MIN_SPELLED_OUT_LETTERS],
        )
        extra = [
            (pos, "".join(cleaned.take(words.codes[pos : pos + size]).to_pylist()))
            for pos, size in runs
        ]
        extra += [
            (pos, cleaned[words.codes[pos]].as_py())
            for pos in np.flatnonzero(lengths > MAX_WORD_LENGTH)
        ]
        step = MAX_WORD_LENGTH // 2
        extra = [
            (pos, word[i : i + MAX_WORD_LENGTH])
            for pos, word in extra
            for i in range(0, max(len(word) - step, 1), step)
        ]

        valid_length = (lengths > 0) & (lengths <= MAX_WORD_LENGTH)
        encoded = pa.concat_arrays(
            [cleaned, pa.array([word for _, word in extra], pa.string())]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()[
            np.append(words.codes[valid_length], len(cleaned) + np.arange(len(extra)))
        ]
        is_used = np.bincount(codes, minlength=len(encoded.dictionary)) > 0
        vocabulary = encoded.dictionary.filter(is_used).to_numpy(zero_copy_only=False)
        sentence_ids = np.append(
            sentence_ids[valid_length], sentence_ids[[pos for pos, _ in extra]]
        )
        codes, weights = (np.cumsum(is_used) - 1)[codes], np.ones(
            len(codes), np.float32
        )
        return cls(
            vocabulary,
            codes,
            sentence_ids,
            text_ids[is_start[:-1]],
            words.counts,
            weights,
        )

    @classmethod
    def of_many(cls, table: pa.Table) -> "Sentences":
        """Apply :meth:`of` to a ``text`` column of any size, one chunk at a time to bound working memory."""
        word_codes = {}
        parts = []
        n_sentences = 0
        n_texts = 0
        for batch in table.to_batches():
            for part in (cls.of(chunk["text"]) for chunk in split_batch(batch)):
                codes = np.array(
                    [
                        word_codes.setdefault(word, len(word_codes))
                        for word in part.vocabulary
                    ],
                    np.int32,
                )
                sentence_ids = (part.owners + n_sentences).astype(np.int32)
                parts.append(
                    (
                        codes[part.codes],
                        sentence_ids,
                        part.texts + n_texts,
                        part.n_words,
                        part.weights,
                    )
                )
                n_sentences = n_sentences + len(part.texts)
                n_texts = n_texts + len(part.n_words)
        pa.default_memory_pool().release_unused()
        if not parts:
            return cls.of(pa.array([], pa.string()))
        return cls(
            np.array(list(word_codes), object), *map(np.concatenate, zip(*parts))
        )

    def with_phrases(self, phrases: Sequence[str]) -> "Sentences":
        """Add a phrase token wherever its second word follows its first in a sentence, at any distance."""
        if not phrases:
            return self
        words = pa.array([word for phrase in phrases for word in phrase.split()])
        n_vocab = len(self.vocabulary)
        word_codes = (
            pc.index_in(words, pa.array(self.vocabulary, pa.string()))
            .fill_null(n_vocab)
            .to_numpy()
            .astype(np.int64)
        )
        phrase_keys = word_codes[::2] * (n_vocab + 1) + word_codes[1::2]
        order = np.argsort(self.owners, kind="stable")
        codes = self.codes[order]
        sentence_ids = self.owners[order]
        key_order = np.argsort(phrase_keys)

        starts = np.flatnonzero(np.isin(codes, word_codes[::2]))
        parts = [(self.codes, self.owners, self.weights)]
        gap = 0
        while len(starts := starts[starts + gap + 1 < len(codes)]):
            starts = starts[sentence_ids[starts + gap + 1] == sentence_ids[starts]]
            pair_keys = (
                codes[starts].astype(np.int64) * (n_vocab + 1) + codes[starts + gap + 1]
            )
            phrase_ids = key_order[
                np.minimum(
                    np.searchsorted(phrase_keys[key_order], pair_keys),
                    len(phrase_keys) - 1,
                )
            ]
            is_match = phrase_keys[phrase_ids] == pair_keys
            weights = np.full(is_match.sum(), GAP_DECAY**gap, np.float32)
            parts.append(
                (
                    (n_vocab + phrase_ids[is_match]).astype(codes.dtype),
                    sentence_ids[starts[is_match]],
                    weights,
                )
            )
            gap += 1
        codes, sentence_ids, weights = map(np.concatenate, zip(*parts))
        vocabulary = np.append(self.vocabulary, np.array(phrases, object))
        return replace(
            self,
            vocabulary=vocabulary,
            codes=codes,
            owners=sentence_ids,
            weights=weights,
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, word_values[self.codes] * self.weights, len(self.texts)
        )

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return calibration features per text: top two margins, log sum of positive margins, log length, intercept."""
        n_texts = len(self.n_words)
        order = np.lexsort([-margins, self.texts])
        ranks = np.arange(len(order)) - np.searchsorted(self.texts, self.texts)
        top_margins = np.full((n_texts, 2), -1.0)
        top_margins[self.texts[ranks < 2], ranks[ranks < 2]] = np.clip(
            margins[order[ranks < 2]], -1, 1.5
        )
        positive_sum = np.bincount(self.texts, np.maximum(margins, 0), n_texts)
        log_length = np.log1p(np.clip(self.n_words, *USUAL_WORDS)) / 8
        return np.column_stack(
            [top_margins, np.log1p(positive_sum), log_length, np.ones(n_texts)]
        )


@dataclass(frozen=True)
class KernelSVM:
    """An SVM whose sentence margin is ``bias`` plus the sum of each word's kernel row times ``coefficients``."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def word_values(self, words: np.ndarray) -> np.ndarray:
        return self.landmarks.kernel(words, self.coefficients)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated SVM. If ``machine`` is None, the score depends only on the intercept, ``curve[-1]``."""

    machine: KernelSVM | None
    curve: np.ndarray
    phrases: Sequence[str] = ()
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    @classmethod
    def constant(cls, n_toxic: int, n_clean: int) -> "ToxicityModel":
        """Return a model that always predicts the smoothed proportion of toxic texts."""
        return cls(None, np.array([0, 0, 0, 0, np.log((n_toxic + 1) / (n_clean + 1))]))

    @classmethod
    def from_row(cls, row: Columns) -> "ToxicityModel":
        if row["landmarks"] is None:
            return cls(None, np.array(row["curve"]))
        svm = KernelSVM(
            LandmarkIndex(row["landmarks"]),
            np.array(row["coefficients"], np.float32),
            row["bias"],
        )
        return cls(svm, np.array(row["curve"]), row["phrases"])

    def to_row(self) -> dict[str, Any]:
        """Serialize the model to plain values matching ``MODEL_SCHEMA``, for storage in a table."""
        svm = self.machine
        return {
            "landmarks": svm and svm.landmarks.words,
            "coefficients": svm and svm.coefficients.tolist(),
            "bias": svm and float(svm.bias),
            "curve": self.curve.tolist(),
            "phrases": list(self.phrases),
        }

    def score(self, chunk: pa.RecordBatch) -> Columns:
        sentences = Sentences.of(chunk["text"]).with_phrases(self.phrases)
        margins = np.full(len(sentences.texts), -1.0)
        if self.machine:
            if len(self.cache) > WORD_CACHE_CAPACITY:
                self.cache.clear()
            values = np.fromiter(
                map(self.cache.get, sentences.vocabulary, repeat(np.nan)), float
            )
            cache_misses = np.flatnonzero(np.isnan(values))
            values[cache_misses] = self.machine.word_values(
                sentences.vocabulary[cache_misses]
            )
            self.cache.update(
                zip(sentences.vocabulary[cache_misses], values[cache_misses].tolist())
            )
            margins = self.machine.bias + sentences.sums(values)
        return {"score": _logistic(sentences.evidence(margins) @ self.curve)}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _g_statistic(
    text_ids: np.ndarray, codes: np.ndarray, is_toxic: np.ndarray, n_codes: int
) -> np.ndarray:
    """Return the G statistic for each code that is over-represented in toxic documents, and 0 for the rest."""
    pairs = text_ids.astype(np.int64) * n_codes + codes
    pairs.sort()
    text_ids, codes = np.divmod(pairs[run_starts(pairs)], n_codes)
    del pairs
    n_toxic = np.bincount(codes, is_toxic[text_ids], n_codes)
    n_total = np.maximum(np.bincount(codes, minlength=n_codes), 1)
    base_rate = np.clip(n_toxic.sum() / max(len(codes), 1), 1e-6, 1 - 1e-6)
    n_clean = n_total - n_toxic
    g = sum(
        n * np.log(np.maximum(n, 1) / (n_total * p))
        for n, p in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    return np.where(n_toxic > base_rate * n_total, g, 0)


def _select_indicative_phrases(
    sample: Sentences, is_toxic: np.ndarray, n_phrases: int
) -> list[str]:
    """Select the top bigrams whose G statistic is more than twice that of either word alone.

    About one in n bigrams would reach log n by chance, so the statistic must also exceed twice that.
    """
    text_ids = sample.texts.astype(np.int32)[sample.owners]
    n_vocab = len(sample.vocabulary)
    word_scores = _g_statistic(text_ids, sample.codes, is_toxic, n_vocab)
    starts = np.flatnonzero(sample.owners[1:] == sample.owners[:-1]).astype(np.int32)
    bigrams, bigram_ids = distinct(
        sample.codes[starts].astype(np.int64) * n_vocab + sample.codes[starts + 1]
    )
    scores, (a, b) = _g_statistic(
        text_ids[starts], bigram_ids, is_toxic, len(bigrams)
    ), np.divmod(bigrams, max(n_vocab, 1))
    selected = np.flatnonzero(
        scores
        > 2
        * np.maximum(np.maximum(word_scores[a], word_scores[b]), np.log1p(len(bigrams)))
    )
    selected = selected[np.argsort(-scores[selected], kind="stable")[:n_phrases]]
    return [
        f"{sample.vocabulary[a[pair]]} {sample.vocabulary[b[pair]]}"
        for pair in selected
    ]


def _select_indicative_words(
    sample: Sentences, is_toxic: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each toxic document's most indicative words, and a score for every vocabulary word."""
    text_ids = sample.texts.astype(np.int32)[sample.owners]
    positions = np.flatnonzero(train_mask[text_ids] & (sample.weights == 1)).astype(
        np.int32
    )
    stems, stem_ids = np.unique(
        sample.vocabulary.astype(f"U{STEM_CHARS}"), return_inverse=True
    )
    word_scores = _g_statistic(
        text_ids[positions], sample.codes[positions], is_toxic, len(sample.vocabulary)
    )
    stem_scores = _g_statistic(
        text_ids[positions],
        stem_ids.astype(np.int32)[sample.codes[positions]],
        is_toxic,
        len(stems),
    )
    scores = np.where(
        word_scores > 0,
        np.maximum(word_scores, (word_scores + stem_scores[stem_ids]) / 2),
        0,
    )

    positions = positions[
        is_toxic[text_ids[positions]] & (scores[sample.codes[positions]] > 0)
    ]
    positions = positions[
        np.lexsort(
            [
                sample.codes[positions],
                -scores[sample.codes[positions]],
                text_ids[positions],
            ]
        )
    ]
    positions = positions[run_starts(text_ids[positions], sample.codes[positions])]
    top_idx = np.maximum.accumulate(
        np.where(run_starts(text_ids[positions]), np.arange(len(positions)), 0)
    )
    score = scores[sample.codes[positions]]
    return (
        positions[
            (np.arange(len(positions)) - top_idx < N_INDICATIVE_WORDS)
            & (score >= score[top_idx] / 2)
        ],
        scores,
    )


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise the primal squared hinge loss with Newton's method and return the weights, with the bias last."""
    features = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag(np.append(np.ones(features.shape[1] - 1), 1e-3)) / 2
    active = np.ones(len(labels), bool)
    for _ in range(20):
        rows = features[active]
        weighted = rows.T * costs[active]
        weights = np.linalg.solve(weighted @ rows + ridge, weighted @ labels[active])
        active, prev_active = labels * (features @ weights) < 1, active
        if np.array_equal(active, prev_active) or not active.any():
            break
    return weights


def _fit_kernel_svm(
    sample: Sentences,
    is_toxic: np.ndarray,
    train_mask: np.ndarray,
    config: TrainingConfig,
) -> KernelSVM | None:
    """Fit an SVM on the documents in ``train_mask``, then refit with hard negatives mined from the clean sentences.

    Each toxic sentence is augmented with a copy that has one or two characters inserted into its indicative word.
    """
    rng = np.random.default_rng(config.seed)
    indicative, scores = _select_indicative_words(sample, is_toxic, train_mask)
    clean_ids = np.flatnonzero((train_mask & ~is_toxic)[sample.texts])
    if not len(indicative) or not len(clean_ids):
        return None
    landmark_codes = np.unique(sample.codes[indicative])
    landmark_codes = landmark_codes[
        np.argsort(-scores[landmark_codes], kind="stable")[: config.n_landmarks]
    ]
    landmarks = LandmarkIndex(sample.vocabulary[landmark_codes])
    whitening = landmarks.whitening()

    def compute_kernel_rows(sentence_ids: np.ndarray) -> np.ndarray:
        unique_ids, row_idx = np.unique(sentence_ids, return_inverse=True)
        positions = np.flatnonzero(np.isin(sample.owners, unique_ids))
        positions = positions[np.argsort(sample.codes[positions], kind="stable")]
        rows = np.zeros((len(unique_ids), len(whitening)), np.float32)
        for batch in np.array_split(positions, len(positions) // 5_000 + 1):
            codes, code_idx = np.unique(sample.codes[batch], return_inverse=True)
            values = (
                landmarks.kernel(sample.vocabulary[codes])[code_idx]
                * sample.weights[batch, None]
            )
            flat_idx = np.searchsorted(unique_ids, sample.owners[batch])[:, None] * len(
                whitening
            ) + np.arange(len(whitening))
            np.add.at(rows.ravel(), flat_idx.ravel(), values.ravel())
        return rows[row_idx]

    def add_typos(word: str) -> str:
        for pos in rng.integers(1, max(len(word), 2), rng.integers(1, 3)):
            word = word[:pos] + chr(rng.integers(ord("a"), ord("z") + 1)) + word[pos:]
        return word

    indicative = rng.permutation(
        indicative[np.isin(sample.codes[indicative], landmark_codes)]
    )[: config.max_sentences // 2]
    words = sample.vocabulary[sample.codes[indicative]]
    toxic_rows = compute_kernel_rows(sample.owners[indicative])
    augmented = (
        toxic_rows
        - landmarks.kernel(words)
        + landmarks.kernel([add_typos(word) for word in words])
    )
    rows = np.vstack(
        [
            toxic_rows,
            augmented,
            compute_kernel_rows(rng.permutation(clean_ids)[: config.max_sentences]),
        ]
    )

    def fit(rows: np.ndarray) -> KernelSVM:
        row_type = np.minimum(np.arange(len(rows)) // len(indicative), 2)
        costs = config.cost * np.where(row_type == 1, MISSPELT_WEIGHT, 1)
        weights = _fit_svm(rows @ whitening, np.where(row_type < 2, 1.0, -1.0), costs)
        return KernelSVM(
            landmarks, (whitening @ weights[:-1]).astype(np.float32), weights[-1]
        )

    margins = _sentence_margins(fit(rows), sample, train_mask & ~is_toxic)[clean_ids]
    hard_negatives = np.argsort(-margins)[
        : min(config.max_sentences, np.count_nonzero(margins > -0.8))
    ]
    return fit(np.vstack([rows, compute_kernel_rows(clean_ids[hard_negatives])]))


def _sentence_margins(
    svm: KernelSVM | None, sample: Sentences, doc_mask: np.ndarray
) -> np.ndarray:
    """Return a margin for every sentence. Only the margins for documents in ``doc_mask`` are valid."""
    if svm is None:
        return np.full(len(sample.texts), -1.0)
    codes = np.unique(sample.codes[doc_mask[sample.texts][sample.owners]])
    values = np.zeros(len(sample.vocabulary))
    values[codes] = svm.word_values(sample.vocabulary[codes])
    return svm.bias + sample.sums(values)


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a small L2 penalty, using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        p = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (p - is_toxic)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            features.T * (weights * p * (1 - p)) @ features + ridge, gradient
        )
    return coefficients


def _draw_sample(
    texts: DataFrame, labelled: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``labelled`` texts in hash order, up to the per-label document and byte limits in ``config``."""
    selected = []
    for label in (False, True):
        remaining_bytes = config.max_bytes
        candidates = labelled.filter(F.col("toxic") == label).orderBy("digest")
        for row in candidates.limit(config.max_documents).collect():
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                selected.append(row.asDict())
    keys = pa.Table.from_pylist(
        selected, arrow_schema(f"{ROW_KEY_SCHEMA}, toxic boolean")
    )
    sample = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(keys)), ROW_KEY_COLUMNS
    )
    return sample.dropDuplicates(["digest"]).select("digest", "text", "toxic")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the ``docs`` whose id appears in ``labels``; 0 is clean and any other label is toxic.

    Null ids, labels and texts are ignored. Texts are deduplicated and count as toxic if any of their labels
    is toxic. If either class is missing, the model always predicts the smoothed proportion of toxic texts.
    """
    labels = labels.select(
        named(id_column).cast("long"), named(label_column).cast("boolean")
    ).toDF("doc", "toxic")
    labels = labels.dropna().groupBy("doc").agg(F.max("toxic").alias("toxic"))
    scratch = storage.ScratchSpace()
    texts = select_keyed_texts(docs, id_column, text_column)
    text_sizes = texts.filter(F.col("text").isNotNull()).select(
        *ROW_KEY_COLUMNS, F.octet_length("text").alias("bytes")
    )
    labelled = text_sizes.join(labels, "doc").groupBy("digest", "bytes")
    labelled = scratch.store(
        labelled.agg(F.min("doc").alias("doc"), F.max("toxic").alias("toxic")),
        "labelled",
    )
    n_toxic, n_clean = labelled.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    schema = arrow_schema(MODEL_SCHEMA)

    def fit(sample: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_fit_model(sample.sort_by("digest"), n_toxic, n_clean, config).to_row()],
            schema,
        )

    models = (
        _draw_sample(texts, labelled, config)
        .groupBy()
        .applyInArrow(fit, MODEL_SCHEMA)
        .collect()
    )
    scratch.free_all()
    return (
        ToxicityModel.from_row(models[0])
        if models
        else ToxicityModel.constant(n_toxic, n_clean)
    )


def _fit_model(
    table: pa.Table, n_toxic: int, n_clean: int, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model on a sample, reweighting calibration to the full class counts ``n_toxic`` and ``n_clean``."""
    is_toxic = table["toxic"].to_numpy().astype(bool)
    sample = Sentences.of_many(table)
    phrases = _select_indicative_phrases(sample, is_toxic, config.n_phrases)
    sample = sample.with_phrases(phrases)
    svm = _fit_kernel_svm(sample, is_toxic, np.ones(len(table), bool), config)
    if svm is None:
        return ToxicityModel.constant(n_toxic, n_clean)

    folds = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % N_FOLDS
    features = np.zeros((len(table), 5))
    for held_out in (folds == fold for fold in range(N_FOLDS)):
        margins = _sentence_margins(
            _fit_kernel_svm(sample, is_toxic, ~held_out, config), sample, held_out
        )
        features[held_out] = sample.evidence(margins)[held_out]
    weights = np.where(is_toxic, n_toxic / is_toxic.sum(), n_clean / (~is_toxic).sum())
    return ToxicityModel(
        svm,
        _fit_calibration_curve(features, is_toxic, weights / weights.mean()),
        phrases,
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return a score from 0 to 1 based only on the text. Null is treated as empty text, with no toxic sentences."""
    return apply_text_udf(model.score, "score double", text)["score"]


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged.

    Each row is scored independently, without truncation or deduplication. Empty input gives empty output.
    """
    return docs.filter(toxicity_score(model, named(text_column)) < threshold)
