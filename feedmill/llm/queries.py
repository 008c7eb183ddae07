"""Jobs that run the corpus operators on a data directory with production settings.

Most return one row per input row, with counts and digests in place of long texts and lists.
"""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    packing,
    personal_data,
    pitman_yor,
    suffix_dedup,
    top_k,
    toxicity,
    url_filter,
)
from feedmill.llm.identifiers import IDENTIFIER_KINDS
from feedmill.sources.parquet import load_table
from feedmill.storage import materialize

URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
NEAR_DUPLICATE_SIMILARITY = jaccard_join.JaccardSimilarity(
    shingle_words=3, threshold=Fraction(9, 10)
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SCORING_FOLDS = 5
TOXICITY_FOLDS = 3
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5


def is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as held out, based on the CRC32 of ``doc_id``. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 1, F.lit(False)
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching items."""
    docs, benchmark = (
        load_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule. Falls back to the blocklist patterns."""
    classified = url_filter.classify_urls(
        load_table(spark, data_dir, "pages"),
        URL_RULES,
        fallbacks=url_filter.BLOCKLIST_RULES,
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_digest())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus and with a unigram baseline."""
    scores = pitman_yor.score_documents(
        load_table(spark, data_dir, "documents"), ~is_held_out(SCORING_FOLDS)
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *metric_columns
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated identifier counts by kind and all PII spans, including context matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_identifiers(kind: str) -> Column:
        return (
            F.size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return personal_data.find_personal_data(
        load_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_identifiers, IDENTIFIER_KINDS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by quantised inner product, excluding self-matches."""
    vectors = materialize(
        top_k.quantise(load_table(spark, data_dir, "embeddings")), "quantised"
    )
    return top_k.search(
        top_k.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        N_NEIGHBOURS,
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir``, holding out a third for evaluation."""
    return toxicity.fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    docs = load_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(
        toxicity_model(spark, docs, data_dir), F.col("text")
    )
    predicted = (score >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return docs.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        score.alias("score"),
        predicted,
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each piece of ``docs``, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_and_split(docs, tokenizer_file, EOS_TOKEN_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token training sequences using best-fit bin packing."""
    return packing_plan(load_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are repeated within or across documents."""
    return suffix_dedup.find_repeated_passages(load_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words across documents, and report word counts and removed spans."""
    cleaned = suffix_dedup.drop_repeated_passages(
        load_table(spark, data_dir, "documents")
    )
    removed_spans = F.array_join(
        F.transform(
            "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
        ),
        ",",
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_repeated",
        "n_removed",
        removed_spans.alias("removed"),
        _text_digest(),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    components = jaccard_join.link_similar_documents(
        load_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at a cosine similarity threshold of 0.93, and mark which to keep per cluster."""
    return embedding_dedup.link_near_duplicates(
        load_table(spark, data_dir, "embeddings")
    )
