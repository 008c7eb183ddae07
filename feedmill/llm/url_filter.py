"""URL filtering with allow and block glob rules, matched by a single bit-parallel automaton.

Each rule uses one bit per pattern byte in a state vector of 64-bit words. Each URL byte shifts and
masks the vector (Shift-And), advancing every rule at once; a ``*`` is a self-loop that keeps its bit
set. The cost per URL is its length times the number of words, with no backtracking. Large rule sets
run in shards, in priority order, so that a task holds only one shard's masks in memory at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ascii_lower, named
from feedmill.llm.documents import Columns, unpack_struct, apply_text_udf
from feedmill.llm.words import concat_text_bytes

STATES_PER_SHARD = 1 << 16
STATE_WORDS_PER_BATCH = 1 << 18
_VERDICT_SCHEMA = "rule string, verdict string, fallback string"

# Separates host from path in a canonical URL. Neither can contain it, and no wildcard matches it.
_SEPARATOR = "#"
_BYTES = np.arange(256)
_NO_BYTE = np.zeros(256, bool)
_ANY_BYTE = _BYTES != ord(_SEPARATOR)
_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any characters and ``?`` exactly one. Host matching is ASCII case-insensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or _SEPARATOR in self.name:
            raise ValueError(
                f"{self} must allow or block, and cannot hold {_SEPARATOR}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> bytes:
        return b"*." + self.host.encode().lower() + f"{_SEPARATOR}{self.path}*".encode()


# Hosts and paths that rarely contain useful training text: gambling, adult sites, ads, logins, shops and listings.
BLOCKLIST_RULES = (
    *(
        Rule("block", host)
        for host in ("*casino*", "*porn*", "xxx", "ads.*", "ads?.*", "adserver*")
    ),
    *(
        Rule("block", "*", path)
        for path in (
            "*/wp-admin/",
            "*/wp-login",
            "*/cart/",
            "*/checkout/",
            "*/tag/*/page/",
        )
    ),
)


class GlobAutomaton:
    """A Shift-And automaton for globs, with per-byte masks for transitions (``enters``) and self-loops (``stays``)."""

    def __init__(self, globs: Sequence[bytes]):
        transitions, self_loops, start_states = [], [], []
        for glob in globs:
            start_states.append(len(transitions))
            transitions.append(_NO_BYTE)
            self_loops.append(_NO_BYTE)
            for byte in glob:
                if byte == ord("*"):
                    self_loops[-1] = _ANY_BYTE
                else:
                    is_wildcard = byte == ord("?")
                    transitions.append(
                        _ANY_BYTE & ~_CONTINUATION_BYTE
                        if is_wildcard
                        else _BYTES == byte
                    )
                    self_loops.append(_CONTINUATION_BYTE if is_wildcard else _NO_BYTE)

        states = np.arange(len(transitions) + 1)
        self.last_states = np.array([*start_states, len(transitions)][1:], np.int64) - 1
        self.enters = self._as_words(np.array([*transitions, _NO_BYTE]).T)
        self.stays = self._as_words(np.array([*self_loops, _NO_BYTE]).T)
        self.initial = self._as_words(np.isin(states, start_states)[None])
        self.accepting = self._as_words(np.isin(states, self.last_states)[None])

    @staticmethod
    def _as_words(bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
        return np.ascontiguousarray(
            np.packbits(padded, axis=1, bitorder="little")
        ).view("<u8")

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        data, offsets = concat_text_bytes(texts)
        data = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, STATE_WORDS_PER_BATCH // self.initial.size)
        for rows in np.split(longest_first, range(batch_size, len(texts), batch_size)):
            matches[rows] = self._winners(self._run(data, offsets[rows], lengths[rows]))
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state vector. ``lengths`` must be descending, so active texts form a prefix."""
        states = np.repeat(self.initial, len(starts), axis=0)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, count in enumerate(active_counts):
            state = states[:count]
            byte = data[starts[:count] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:count] = shifted & self.enters[byte] | state & self.stays[byte]
        return states

    def _winners(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_idx]
        lowest_set_bit = word_idx * 64 + np.bitwise_count(~bits & bits - np.uint64(1))
        return np.where(
            bits != 0,
            np.searchsorted(self.last_states, lowest_set_bit),
            len(self.last_states),
        )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host after the first ``://``, with A-Z lower-cased, and the path without query or fragment."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return ascii_lower(host), path


def first_matches(globs: Sequence[bytes], texts: pa.Array) -> np.ndarray:
    """Run :meth:`GlobAutomaton.first_match` over any number of globs, in shards. Matched texts skip later shards."""
    glob_idx = np.full(len(texts), len(globs))
    unmatched = np.arange(len(texts))
    shards = np.cumsum([len(glob) + 1 for glob in globs]) // STATES_PER_SHARD
    for start, size in zip(
        *np.unique(shards, return_index=True, return_counts=True)[1:]
    ):
        if len(unmatched):
            matches = GlobAutomaton(globs[start : start + size]).first_match(
                texts.take(unmatched)
            )
            glob_idx[unmatched[matches < size]] = start + matches[matches < size]
            unmatched = unmatched[matches == size]
    return glob_idx


def _sort_by_priority(rules: Sequence[Rule]) -> list[Rule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    url_column: str = "url",
    fallbacks: Sequence[Rule] = (),
) -> DataFrame:
    """Add ``host``, ``path``, the name of the longest matching ``rule``, and its ``verdict``.

    Ties on length prefer block rules, then the name that sorts first. If no rule matches, ``rule`` is
    null and the verdict comes from the highest-priority matching ``fallback``, or else ``default``. Any
    number of rules and fallbacks is supported. A null URL, or one without ``://``, has an empty host and
    path, and long URLs are never truncated. Rows are classified independently, and empty input gives
    empty output. Input columns with the same names as the output columns are overwritten.
    """
    sorted_rules = [*_sort_by_priority(rules), *_sort_by_priority(fallbacks)]
    globs = [rule.glob for rule in sorted_rules]
    n_rules = len(rules)
    names = pa.array([*(rule.name for rule in sorted_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in sorted_rules), default])

    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        matches = first_matches(globs, chunk["text"])
        rule, fallback = (
            names.take(pa.array(matches, mask=mask))
            for mask in (matches >= n_rules, matches < n_rules)
        )
        return {"rule": rule, "verdict": verdicts.take(matches), "fallback": fallback}

    host, path = host_and_path(named(url_column))
    verdict = apply_text_udf(
        classify_chunk,
        _VERDICT_SCHEMA,
        F.concat(F.lit("."), host, F.lit(_SEPARATOR), path),
    )
    return pages.withColumns(
        {"host": host, "path": path, **unpack_struct(verdict, _VERDICT_SCHEMA)}
    )
