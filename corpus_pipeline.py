"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Rows with a null id or text are processed like any other
row, text is never truncated, and empty input produces empty output.
The tokenizer is loaded from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from feedmill import storage
from feedmill.llm import decontamination, jaccard_join, line_dedup, queries, toxicity
from feedmill.sources.parquet import load_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels in ``data_dir`` and drop the documents it flags.

    Each row is scored on its text alone, so duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, data_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines that appear in at least five documents, keeping each in one document.

    No document is dropped, even if all its lines are removed, and duplicate rows count as one document.
    ``n_chars`` is updated if it exists as an int or long column.
    """
    # Nest the input columns in a struct to avoid name collisions with the output. The text is passed separately.
    nested_df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "doc_id", "text"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns and docs.schema["n_chars"].dataType in (
        IntegerType(),
        LongType(),
    ):
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        line_dedup.drop_repeated_lines(nested_df)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Documents with no words never match and are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, load_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4096 tokens. Rows are not deduplicated."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each output as Parquet."""
    scratch = storage.ScratchSpace()
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, data_dir), name)
        scratch.free(previous_docs)
    return docs
