"""Detect personal data (PII) by bootstrapped contextual extraction, using only DataFrame functions.

Strictly validated email addresses, IP addresses, card and phone numbers are the *seeds*. The words
around a mention are its *patterns*. In the bipartite graph of patterns and distinct values, a pattern
is scored by the known values of each kind that it occurs with. High-confidence patterns then label
identifier-like values that no seed rule matches, and those count as known in the next iteration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import ColumnOrName, as_column
from feedmill.llm.documents import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    join_document_attributes,
)
from feedmill.llm.identifiers import (
    CANDIDATE,
    IDENTIFIER_KINDS,
    is_plausible,
    is_valid,
    context_patterns,
    searches,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, is_seed: boolean, confidence: double>>"
CONTEXT_CHARS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring context patterns during bootstrapping.

    A pattern's confidence is its known values of a kind divided by the sum of all its values and ``prior``.
    An unlabeled value has weight ``unknown_weight`` relative to a negative example. A pattern is trusted
    if it reaches ``min_confidence`` and has at least ``min_support`` known values.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    prior: float = 2.0


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seed rule matches and the candidates that do not overlap them, with offsets and context patterns."""
    text, matches_by_kind = F.col("text"), []
    for kind, (prefilter, regex) in searches().items():
        gaps = F.split(text, regex, -1)
        values = F.regexp_extract_all(text, F.lit(regex), 0)
        segments = F.when(
            text.rlike(prefilter),
            F.arrays_zip(gaps.alias("gap"), values.alias("value")),
        )
        matches_by_kind.append(
            F.struct(F.lit(kind).alias("kind"), segments.alias("pieces"))
        )
    segments = (
        texts.filter(text.rlike(searches()[CANDIDATE][0]))
        .select(*ROW_KEY_COLUMNS, F.inline(F.array(*matches_by_kind)))
        .filter(F.size("pieces") > 1)
        .select(
            *ROW_KEY_COLUMNS, "kind", F.posexplode("pieces").alias("number", "piece")
        )
        .select(
            *ROW_KEY_COLUMNS,
            "kind",
            "number",
            "piece.value",
            F.length("piece.gap").alias("gap"),
            F.left("piece.gap", F.lit(CONTEXT_CHARS)).alias("gap_head"),
            F.right("piece.gap", F.lit(CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
    )

    segment_window = Window.partitionBy(*ROW_KEY_COLUMNS, "kind").orderBy("number")
    start = F.sum(F.col("gap") + F.length("value")).over(segment_window) - F.length(
        "value"
    )
    is_candidate = F.col("kind") == CANDIDATE
    mentions = (
        segments.withColumns(
            {"start": start, "after": F.lead("gap_head").over(segment_window)}
        )
        .filter(F.col("value").isNotNull())
        .withColumn(
            "value",
            F.when(is_candidate, F.rtrim("value", F.lit(".:-()/"))).otherwise(
                F.col("value")
            ),
        )
        .withColumn("end", F.col("start") + F.length("value"))
    )
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS)
    max_seed_end = F.max(F.when(~is_candidate, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(~is_candidate, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter(~(is_candidate & F.col("overlaps")))
        .select(
            *ROW_KEY_COLUMNS,
            "start",
            "end",
            "value",
            is_candidate.alias("is_open"),
            F.when(is_valid(F.col("kind"), F.col("value")), F.col("kind")).alias(
                "kind"
            ),
            context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )


def _discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of the candidates labeled by trusted patterns.

    A match that fails validation lowers its patterns' confidence and is never discovered.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "kind", "is_open"
    ).distinct()
    edges = scratch.store(edges, "pattern_edges")
    weight = F.when(F.col("is_open"), config.unknown_weight).otherwise(1.0)
    pattern_sizes = edges.groupBy("pattern").agg(
        F.sum(weight).alias("size"), F.count("*").alias("n_values")
    )
    pattern_sizes = scratch.store(
        pattern_sizes.filter(F.col("n_values") >= config.min_support), "pattern_sizes"
    )
    candidates = edges.filter("is_open").select("pattern", "value")
    seeds = edges.filter(F.col("kind").isNotNull()).withColumn("confidence", F.lit(1.0))

    discovered = seeds.select("value", "kind", "confidence").limit(0)
    n_discovered = 0
    for _ in range(config.iterations):
        labeled = seeds.unionByName(
            candidates.join(discovered, "value").withColumn("is_open", F.lit(True))
        )
        support = labeled.groupBy("pattern", "kind").agg(
            F.count("*").alias("support"),
            F.sum("confidence").alias("mass"),
            F.sum(1 - weight).alias("settled"),
        )
        trusted_patterns = (
            support.filter(F.col("support") >= config.min_support)
            .join(pattern_sizes, "pattern")
            .withColumn(
                "confidence",
                F.col("mass") / (F.col("size") + F.col("settled") + config.prior),
            )
            .filter(F.col("confidence") >= config.min_confidence)
        )
        trusted_patterns = scratch.store(
            trusted_patterns.select("pattern", "kind", "confidence"), "trusted_patterns"
        )
        votes = candidates.join(trusted_patterns, "pattern").filter(
            is_plausible(F.col("kind"), F.col("value"))
        )
        votes = votes.groupBy("value", "kind").agg(
            (1 - F.product(1 - F.col("confidence"))).alias("confidence")
        )
        best_labels = votes.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = scratch.store(
            best_labels.select("value", "best.kind", "best.confidence"), "discovered"
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered


def _collect_spans(mentions: DataFrame, discovered: DataFrame) -> DataFrame:
    seeds = mentions.filter(F.col("kind").isNotNull()).withColumn(
        "confidence", F.lit(1.0)
    )
    discovered_mentions = (
        mentions.filter("is_open").drop("kind").join(discovered, "value")
    )
    kind_rank = F.array_position(F.array(*map(F.lit, IDENTIFIER_KINDS)), F.col("kind"))
    span = F.struct(
        "kind", "start", "end", (~F.col("is_open")).alias("is_seed"), "confidence"
    )
    ranked_spans = F.sort_array(
        F.collect_list(F.struct(kind_rank.alias("rank"), span.alias("span")))
    )
    return (
        seeds.unionByName(discovered_mentions)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(ranked_spans["span"].alias("spans"))
    )


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans``: the ``kind, start, end, is_seed, confidence`` of each detection, sorted by kind and start.

    Offsets are in code points, and the end is exclusive. Seeds of the same kind never overlap, but
    seeds of different kinds may. All rows are preserved; a null or empty text has no spans. Null and
    duplicate ids do not affect the result, and each distinct value counts once. An existing ``spans``
    column is overwritten. Texts are never truncated, and empty input gives empty output. Only the
    spans remain in shared storage: the extracted values are deleted, even on failure.
    """
    scratch = storage.ScratchSpace()
    try:
        mentions = scratch.store(
            _extract_mentions(select_keyed_texts(docs, id_column, text_column)),
            "mentions",
        )
        doc_spans = storage.materialize(
            _collect_spans(mentions, _discover_identifiers(mentions, config, scratch)),
            "spans",
        )
    finally:
        scratch.free_all()
    empty_spans = F.array().cast(SPANS_TYPE)
    return join_document_attributes(
        docs,
        doc_spans,
        lambda row: {"spans": F.coalesce(row["spans"], empty_spans)},
        id_column,
        text_column,
    )


def redact(text: ColumnOrName, spans: ColumnOrName = "spans") -> Column:
    """Replace each span in ``text`` with its kind in angle brackets, merging overlapping spans."""
    text = as_column(text)
    sorted_spans = F.sort_array(
        F.transform(
            as_column(spans), lambda s: F.struct(s["start"], s["end"], s["kind"])
        )
    )

    def make_state(redacted: Column, position: Column) -> Column:
        return F.struct(redacted.alias("done"), position.cast("int").alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        redacted, position = acc["done"], acc["position"]
        gap = F.substr(text, position + 1, span["start"].cast("int") - position)
        with_placeholder = F.when(
            span["start"] >= position,
            F.concat(redacted, gap, F.lit("<"), span["kind"], F.lit(">")),
        )
        return make_state(
            F.coalesce(with_placeholder, redacted), F.greatest(position, span["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["position"] + 1))

    return F.aggregate(
        sorted_spans, make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
