"""Distributed training and scoring for a hierarchical Pitman-Yor bigram model (Teh, 2006).

Each context is a Chinese restaurant process whose customers are the words that follow it. Each table
is in turn a customer of a shared parent restaurant with a uniform base distribution. Blocked Gibbs
sweeps resample the table count of each word, and scores average the predictions of the last sweeps.

The vocabulary is hash-partitioned into *stripes*, and a *cell* holds the bigrams for one (context
stripe, word stripe) pair. This limits skew: a frequent word is spread over a row and a column of cells,
and a frequent bigram is pre-aggregated within each *block* of documents. Blocks, cells and stripes
exchange compressed arrays through shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.llm.arrays import (
    distinct,
    compress_columns,
    run_starts,
    split_keys,
    decompress_columns,
)
from feedmill.llm.documents import Columns, map_text_chunks
from feedmill.llm.messages import shuffle_by_recipient, map_recipient_groups
from feedmill.llm.seating import sample_table_counts
from feedmill.llm.words import Words
from feedmill.storage import ScratchSpace

BLOCK_BYTES = 8 << 20
LOG_RESOLUTION = 1 << 20
_END_HASH = 0
_BLOCK_SCHEMA = "ids array<long>, train array<boolean>, tokens binary, words array<long>, counts array<long>, n long"
_MESSAGE_SCHEMA = "to long, sender long, body binary"
_STRIPE_SCHEMA = f"{_MESSAGE_SCHEMA}, customers long, tables long"
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model settings. Scores average ``samples`` sweeps after ``burn_in`` sweeps. Discounts must be in (0, 1)."""

    discount: float = 0.9
    strength: float = 100.0
    parent_discount: float = 0.7
    parent_strength: float = 1000.0
    burn_in: int = 2
    samples: int = 3
    cell_tokens: int = 2_000_000
    seed: int = 0


def _tokenize_block(chunk: pa.RecordBatch) -> Columns:
    """Tokenize a block. Code 0 is the end-of-text token, and also the context of the next text's first word."""
    words = Words.of(chunk["text"])
    codes = np.insert(words.codes + 1, words.offsets[1:], 0)
    train = chunk["train"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        codes[np.repeat(train, words.counts + 1)], minlength=len(words.vocabulary) + 1
    )
    return {
        "ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
        "train": [train],
        "tokens": [compress_columns(codes)],
        "words": [np.insert(words.vocabulary_hashes().view(np.int64), 0, _END_HASH)],
        "counts": [counts],
        "n": [len(codes)],
    }


def _pack_symbols(entries: pa.Table) -> pa.Table:
    order = np.argsort(entries["code"].to_numpy())
    symbols = compress_columns(
        entries["symbol"].to_numpy()[order], entries["total"].to_numpy()[order]
    )
    return pa.table({"block": entries["block"][:1], "symbols": [symbols]})


@dataclass(frozen=True)
class ChineseRestaurantFranchise:
    """Executor-side training and scoring steps. A word's symbol is ``index * n_stripes + stripe``.

    A stored cell holds its bigrams, their customer and table counts, and table counts summed over samples.
    A stored stripe holds each word's customer and table counts, both as a context and in the parent.
    Model state is sent with a negative ``sender`` so that it sorts before any request.
    """

    settings: PitmanYorConfig
    n_stripes: int
    stripe_size: int
    n_tokens: int
    n_types: int

    def _rng(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, *stream])

    def _pairs(self, block: dict) -> tuple[np.ndarray, ...]:
        """Return each token's code and bigram index, then the distinct bigrams' order by cell, cells, contexts and words."""
        (codes,), (symbols, _) = decompress_columns(
            block["tokens"]
        ), decompress_columns(block["symbols"])
        bigrams, bigram_indexes = distinct(np.roll(codes, 1) * len(symbols) + codes)
        indexes, stripes = split_keys(symbols, self.n_stripes)
        contexts, words = split_keys(bigrams, len(symbols))
        cells = (stripes[contexts] * self.n_stripes + stripes[words]).astype(
            np.min_scalar_type(self.n_stripes**2)
        )
        return (
            codes,
            bigram_indexes,
            np.argsort(cells, kind="stable"),
            cells,
            indexes[contexts],
            indexes[words],
        )

    def send_pairs(self, block_id: int, rows: Iterator[dict]) -> Iterator[Columns]:
        """Send a block's distinct bigrams and their training counts to their cells."""
        block = next(rows)
        codes, bigram_indexes, order, cells, contexts, words = self._pairs(block)
        train_mask = np.repeat(
            block["train"], np.diff(np.flatnonzero(codes == 0), prepend=-1)
        )
        counts = np.bincount(bigram_indexes[train_mask], minlength=len(cells))
        groups = np.split(order, np.flatnonzero(run_starts(cells[order]))[1:])
        yield {
            "to": [int(cells[group[0]]) for group in groups],
            "sender": [block_id] * len(groups),
            "body": [
                compress_columns(contexts[group], words[group], counts[group])
                for group in groups
            ],
        }

    def open_cell(self, cell: int, messages: Iterator[dict]) -> Iterator[Columns]:
        """Aggregate a cell's bigram counts and initialise each bigram with one table."""

        def merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
            keys, counts = np.concatenate(partial_counts, axis=1)
            keys, key_indexes = distinct(keys)
            return np.stack([keys, np.bincount(key_indexes, counts).astype(np.int64)])

        partial_counts, n_buffered = [np.zeros((2, 0), np.int64)], 0
        for message in messages:
            contexts, words, counts = decompress_columns(message["body"])
            partial_counts.append(
                np.stack([contexts * self.stripe_size + words, counts])[:, counts > 0]
            )
            n_buffered += len(counts)
            if n_buffered > self.settings.cell_tokens:
                partial_counts, n_buffered = [merge_counts(partial_counts)], 0
        keys, counts = merge_counts(partial_counts)
        yield self._cell(
            cell, keys, counts, np.minimum(counts, 1), np.zeros_like(counts)
        )

    @staticmethod
    def _cell(cell: int, keys: np.ndarray, *columns: np.ndarray) -> Columns:
        return {
            "to": [cell],
            "sender": [-1],
            "body": [compress_columns(np.diff(keys, prepend=0), *columns)],
        }

    def send_sums(self, cell: int, rows: Iterator[dict]) -> Iterator[Columns]:
        """Send a cell's partial sums to its two stripes: customers and tables by context, and tables by word."""
        key_deltas, counts, tables, _ = decompress_columns(next(rows)["body"])
        contexts, words = split_keys(np.cumsum(key_deltas), self.stripe_size)
        sums = [
            np.bincount(index, values, self.stripe_size).astype(np.int64)
            for index, values in (
                (contexts, counts),
                (contexts, tables),
                (words, tables),
            )
        ]
        yield {
            "to": divmod(cell, self.n_stripes),
            "sender": [0, 1],
            "body": [compress_columns(*sums[:2]), compress_columns(sums[2])],
        }

    def seat_parent(
        self, sweep: int, n_tables: int, stripe: int, messages: Iterator[dict]
    ) -> Iterator[Columns]:
        """Aggregate a stripe and resample its parent table counts. ``n_tables`` is the parent's previous total."""
        sums = np.zeros((3, self.stripe_size), np.int64)
        for message in messages:
            sums[
                slice(2, 3) if message["sender"] else slice(0, 2)
            ] += decompress_columns(message["body"])
        discount = self.settings.parent_discount
        strength = self.settings.parent_strength
        weight = (
            discount
            * self._rng(0, sweep).gamma(strength / discount + n_tables)
            / (self.n_types + 1)
        )
        tables = sample_table_counts(
            sums[2],
            np.full(self.stripe_size, weight),
            discount,
            self._rng(1, sweep, stripe),
        )
        totals = {"customers": [sums[2].sum()], "tables": [tables.sum()]}
        yield {
            "to": [stripe],
            "sender": [sweep],
            "body": [compress_columns(*sums, tables)],
            **totals,
        }

    def _parent_masses(
        self, stripe: list[np.ndarray], n_tables: int
    ) -> tuple[np.ndarray, float]:
        """Return each word's unnormalised mass in the parent from its existing tables and from a new table."""
        discount = self.settings.parent_discount
        strength = self.settings.parent_strength
        return stripe[2] - discount * stripe[3], (strength + discount * n_tables) / (
            self.n_types + 1
        )

    def reseat(
        self, sweep: int, totals: tuple[int, int], cell: int, messages: Iterator[dict]
    ) -> Iterator[Columns]:
        """Resample a cell's table counts. Bigrams are independent given the parent and a Gamma variable per context."""
        settings, (row, column) = self.settings, divmod(cell, self.n_stripes)
        context_stats, word_stats, *cell_states = (
            decompress_columns(message["body"]) for message in messages
        )
        # Only repeated bigrams need resampling. Their words are repeated too, so they sort first in their stripes.
        context_stats, word_stats = (
            [sums[: np.count_nonzero(s[0] > 1)] for sums in s]
            for s in (context_stats, word_stats)
        )
        existing_mass, new_mass = self._parent_masses(word_stats, totals[1])
        parent_probs = (self._rng(2, sweep, column).gamma(existing_mass) + new_mass) / (
            settings.parent_strength + totals[0]
        )
        latent = self._rng(3, sweep, row).gamma(
            settings.strength / settings.discount + context_stats[1]
        )
        for key_deltas, counts, tables, table_sums in cell_states:
            keys = np.cumsum(key_deltas)
            repeated = np.flatnonzero(counts > 1)
            contexts, words = split_keys(keys[repeated], self.stripe_size)
            weights = settings.discount * latent[contexts] * parent_probs[words]
            tables[repeated] = sample_table_counts(
                counts[repeated], weights, settings.discount, self._rng(4, sweep, cell)
            )
            yield self._cell(
                cell,
                keys,
                counts,
                tables,
                table_sums + tables * (sweep > settings.burn_in),
            )

    def answer(
        self, totals: list[tuple[int, int]], cell: int, messages: Iterator[dict]
    ) -> Iterator[Columns]:
        """Reply to each block with -log10 of each requested bigram's mean probability across samples."""
        settings, backoffs = self.settings, []
        for n_customers, n_tables in totals:
            context_stats = decompress_columns(next(messages)["body"])
            word_stats = decompress_columns(next(messages)["body"])
            parent_probs = sum(self._parent_masses(word_stats, n_tables)) / (
                settings.parent_strength + n_customers
            )
            backoffs.append(
                (settings.strength + settings.discount * context_stats[1], parent_probs)
            )
        if (cell_state := next(messages, None)) is None:
            return
        key_deltas, counts, _, table_sums = decompress_columns(cell_state["body"])
        keys = np.append(np.cumsum(key_deltas), np.iinfo(np.int64).max)
        discounted_counts = np.append(
            counts - settings.discount * table_sums / settings.samples, 0
        )
        for request in messages:
            contexts, words, _ = decompress_columns(request["body"])
            lookup_keys = contexts * self.stripe_size + words
            positions = np.searchsorted(keys, lookup_keys)
            backoff_mass = (
                sum(
                    mass[contexts] * parent_probs[words]
                    for mass, parent_probs in backoffs
                )
                / settings.samples
            )
            mass = (
                np.where(
                    keys[positions] == lookup_keys, discounted_counts[positions], 0
                )
                + backoff_mass
            )
            neg_log_probs = np.log10(
                (settings.strength + context_stats[0][contexts]) / mass
            )
            body = compress_columns(
                np.rint(np.maximum(neg_log_probs, 0) * LOG_RESOLUTION).astype(np.int64)
            )
            yield {"to": [request["sender"]], "sender": [cell], "body": [body]}

    def score_block(self, _: int, rows: Iterator[dict]) -> Iterator[Columns]:
        block = next(rows)
        codes, bigram_indexes, order, *_ = self._pairs(block)
        neg_log_probs = np.empty(len(order), np.int64)
        neg_log_probs[order] = np.concatenate(
            [decompress_columns(reply["body"])[0] for reply in rows]
        )
        counts = decompress_columns(block["symbols"])[1]
        unigram_log_probs = np.log10(
            (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))
        )
        doc_starts = np.flatnonzero(np.roll(codes, 1) == 0)
        yield {
            "doc_id": block["ids"],
            "trained": block["train"],
            "n_tokens": np.diff(doc_starts, append=len(codes)),
            "n_known": np.add.reduceat((counts > 0)[codes], doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(unigram_log_probs[codes], doc_starts),
            "score": -np.add.reduceat(neg_log_probs[bigram_indexes], doc_starts)
            / LOG_RESOLUTION,
        }


def _replicate_to_cells(
    stripes: DataFrame, n_stripes: int, sender: int
) -> list[DataFrame]:
    """Replicate each stripe to its row of cells, tagged ``sender``, and to its column, tagged ``sender + 1``."""
    replicas = stripes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)))
    )
    cells = [
        F.col("to") * n_stripes + F.col("other"),
        F.col("other") * n_stripes + F.col("to"),
    ]
    messages = [
        replicas.select(cell, F.lit(sender + axis), "body")
        for axis, cell in enumerate(cells)
    ]
    return [df.toDF("to", "sender", "body") for df in messages]


def _encode_blocks(
    texts: DataFrame, settings: PitmanYorConfig, scratch: ScratchSpace
) -> tuple[DataFrame, ChineseRestaurantFranchise]:
    """Store the texts as dictionary-encoded blocks, with each code's symbol and total training count."""
    tokenized = map_text_chunks(
        texts, _tokenize_block, _BLOCK_SCHEMA, BLOCK_BYTES
    ).withColumn("block", F.monotonically_increasing_id())
    tokenized = scratch.store(tokenized, "split_blocks")
    n_stripes = max(
        1,
        math.ceil(
            math.sqrt(
                (tokenized.agg(F.sum("n")).first()[0] or 0) / settings.cell_tokens
            )
        ),
    )

    entries = tokenized.select(
        "block", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "entry")
    )
    word_counts = entries.groupBy(F.col("entry.words").alias("word")).agg(
        F.sum("entry.counts").alias("total")
    )
    stripe = F.pmod("word", F.lit(n_stripes))
    index = (
        F.row_number()
        .over(Window.partitionBy(stripe).orderBy(F.desc("total"), "word"))
        .cast("long")
        - 1
    )
    vocabulary = scratch.store(
        word_counts.withColumn("symbol", index * n_stripes + stripe), "vocabulary"
    )
    max_symbol, n_tokens, n_types = vocabulary.agg(
        F.max("symbol"), F.sum("total"), F.count_if(F.col("total") > 0)
    ).first()

    code_symbols = (
        entries.select("block", "code", F.col("entry.words").alias("word"))
        .join(vocabulary, "word")
        .drop("word")
    )
    symbols = scratch.store(
        code_symbols.groupBy("block").applyInArrow(
            _pack_symbols, "block long, symbols binary"
        ),
        "symbols",
    )
    blocks = tokenized.join(symbols, "block").select(
        F.col("block").alias("to"), "ids", "train", "tokens", "symbols"
    )
    blocks = scratch.store(blocks, "blocks")
    scratch.free(tokenized, vocabulary, symbols)
    return blocks, ChineseRestaurantFranchise(
        settings, n_stripes, (max_symbol or 0) // n_stripes + 1, n_tokens or 0, n_types
    )


def score_documents(
    docs: DataFrame,
    train: Column,
    settings: PitmanYorConfig = PitmanYorConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``train`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. Words are
    identified by 64-bit hashes. Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (unigram log10 probability with add-half smoothing),
    ``score`` (model log10 probability) and ``perplexity``. Unseen words are treated as one unknown word.

    A null or empty text yields only the end token. Rows with null or duplicate ids are still counted
    and returned, and extra columns are ignored. Texts are never truncated. All scores are 0 if there
    are no training rows, and empty input returns no rows.
    """
    scratch = ScratchSpace()
    texts = docs.select(
        named(id_column).cast("long"),
        named(text_column),
        F.coalesce(train, F.lit(False)),
    )
    blocks, model = _encode_blocks(
        texts.toDF("doc_id", "text", "train"), settings, scratch
    )
    bigrams = map_recipient_groups(blocks, model.send_pairs, _MESSAGE_SCHEMA)
    cells = scratch.store(
        map_recipient_groups(
            shuffle_by_recipient(bigrams), model.open_cell, _MESSAGE_SCHEMA
        ),
        "cells",
    )

    states, stripes, totals = [], None, (0, model.n_types)
    for sweep in range(settings.burn_in + settings.samples + 1):
        if stripes is not None:
            messages = shuffle_by_recipient(
                *_replicate_to_cells(stripes, model.n_stripes, -3), cells
            )
            previous_cells = cells
            cells = scratch.store(
                map_recipient_groups(
                    messages, partial(model.reseat, sweep, totals), _MESSAGE_SCHEMA
                ),
                "cells",
            )
            scratch.free(previous_cells)
        sums = shuffle_by_recipient(
            map_recipient_groups(cells, model.send_sums, _MESSAGE_SCHEMA)
        )
        stripes = scratch.store(
            map_recipient_groups(
                sums, partial(model.seat_parent, sweep, totals[1]), _STRIPE_SCHEMA
            ),
            "stripes",
        )
        totals = tuple(
            total or 0
            for total in stripes.agg(F.sum("customers"), F.sum("tables")).first()
        )
        states.append((stripes, totals))

    samples = states[-settings.samples :]
    messages = []
    for sample_index, (stripes, _) in enumerate(samples):
        messages += _replicate_to_cells(
            stripes, model.n_stripes, 2 * (sample_index - len(samples)) - 1
        )
    score_bigrams = partial(model.answer, [totals for _, totals in samples])
    replies = scratch.store(
        map_recipient_groups(
            shuffle_by_recipient(*messages, cells, bigrams),
            score_bigrams,
            _MESSAGE_SCHEMA,
        ),
        "replies",
    )
    scratch.free(cells, *(stripes for stripes, _ in states))

    scores = map_recipient_groups(
        shuffle_by_recipient(blocks.withColumn("sender", F.lit(-1)), replies),
        model.score_block,
        _SCORE_SCHEMA,
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(model.n_tokens).cast("long"), "perplexity": perplexity}
    )
