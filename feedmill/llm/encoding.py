"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library.

Running a tokenizer is much slower than a cache lookup, so there are two fast paths, each enabled
only if it reproduces the tokenizer's ids on a set of probe strings. If whitespace only separates
words, each distinct word is encoded once. Plain alphabetic words are split from their trailing
punctuation and passed directly to the tokenizer's model, bypassing the normalizer's regexes.
"""

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from feedmill.llm.arrays import lengths_to_offsets, concat_ranges
from feedmill.llm.words import Words, byte_strings, concat_text_bytes

WORD_CACHE_CAPACITY = 1_500_000
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")
_PLAIN_PROBES = [
    "a",
    "Élan,",
    "camelCase.",
    "STRAßE!?",
    "naïve;",
    "thethethe...",
    _LETTERS,
]
_PROBES = ["It's", "12", "(b),", *_PLAIN_PROBES]


class WordCache:
    """Token id cache for about ``capacity`` words, stored in flat arrays that use far less memory than a dict.

    Words are looked up by hash and then compared by value, so a hash collision only causes a cache miss.
    """

    def __init__(self, capacity: int = WORD_CACHE_CAPACITY):
        self.capacity = capacity
        self._clear()

    def _clear(self) -> None:
        """Reset to a sentinel entry (the empty word with the maximum hash) that keeps lookups in bounds."""
        self.words = self.ids = pa.array([b""], pa.large_binary())
        self.hashes, self.slots = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def get(
        self, words: pa.Array, encode_words: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return token ids for distinct ``words``, encoding cache misses with ``encode_words`` and caching them."""
        if len(self.words) > self.capacity:
            self._clear()
        hashes = np.fromiter(map(xxh3_64_intdigest, byte_strings(words)), np.uint64)
        order = np.argsort(hashes)
        pos = np.searchsorted(self.hashes, hashes[order])
        slots = np.empty(len(words), np.int32)
        slots[order] = self.slots[pos]
        is_miss = pc.not_equal(self.words.take(slots), words).to_numpy(
            zero_copy_only=False
        )[order]
        misses, pos = order[is_miss], pos[is_miss]
        ids = encode_words(
            [word.decode(errors="replace") for word in byte_strings(words.take(misses))]
        )
        slots[misses] = len(self.words) + np.arange(len(misses))
        self.hashes, self.slots = np.insert(
            self.hashes, pos, hashes[misses]
        ), np.insert(self.slots, pos, slots[misses])
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_binary())])
        pa.default_memory_pool().release_unused()
        return self.ids.take(slots)


class TokenEncoder:
    """Encode texts as little-endian uint32 token ids, without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.stems = WordCache(), WordCache()
        per_word_ids = b"".join(map(self._whole, _PROBES))
        self.by_word = all(
            self._whole(sep.join(["", *_PROBES, ""])) == per_word_ids
            for sep in (" ", "\t\n\v\f\r ")
        )

        self.spelling = {
            ord(letter): self._as_the_model_reads(letter) for letter in _LETTERS
        }
        self.ignores_case = all(
            self.spelling[ord(x)] == self.spelling[ord(x.lower())] for x in _LETTERS
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes_match = self._by_stems(_PLAIN_PROBES) == self._each_whole(_PLAIN_PROBES)
        self.by_stem = probes_match and not any(
            map(_PLAIN_WORD.fullmatch, added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self.by_word:
            encoded = self._each_whole(
                [text.decode(errors="replace") for text in byte_strings(texts)]
            )
            return _concat_token_ids(pa.array(encoded, pa.large_binary()))
        words = Words.of(texts, lower=False)
        encode_words = self._by_stems if self.by_stem else self._each_whole
        ids, offsets = _concat_token_ids(self.words.get(words.vocabulary, encode_words))
        lengths = np.diff(offsets).take(words.codes)
        return (
            ids.take(concat_ranges(offsets.take(words.codes), lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _by_stems(self, words: list[str]) -> list[bytes]:
        """Encode a plain word's letters (its stem) and trailing punctuation separately, and other words whole."""
        matches = map(_PLAIN_WORD.fullmatch, words)
        parts = [
            match.groups() if match else ("", word)
            for match, word in zip(matches, words)
        ]
        stems = pa.array(
            [stem.lower() if self.ignores_case else stem for stem, _ in parts],
            pa.large_binary(),
        )
        stems = stems.dictionary_encode()
        stem_ids = byte_strings(
            self.stems.get(stems.dictionary, self._each_stem).take(stems.indices)
        )
        suffix_ids = {
            suffix: self._whole(suffix) for suffix in {suffix for _, suffix in parts}
        }
        return [ids + suffix_ids[suffix] for ids, (_, suffix) in zip(stem_ids, parts)]

    def _each_stem(self, stems: list[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        return [
            array(
                "I", [token.id for token in tokenize(stem.translate(char_map))]
            ).tobytes()
            for stem in stems
        ]

    def _each_whole(self, texts: list[str]) -> list[bytes]:
        return list(map(self._whole, texts))

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _as_the_model_reads(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _concat_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_text_bytes(encoded)
    return np.frombuffer(data, "<u4"), offsets // 4
