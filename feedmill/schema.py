"""Schemas and column mappings for signal records at each stage of the pipeline."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

SPARK_TYPES = {"long": LongType(), "double": DoubleType(), "string": StringType()}


class FieldMapping(NamedTuple):
    """Mapping from a source column and its accepted token type to a curated column and type."""

    source: str
    source_type: str
    target: str
    target_type: str


def mapped_schema(mappings: Iterable[FieldMapping]) -> StructType:
    """Return the schema produced by applying ``mappings``."""
    return StructType(
        [StructField(m.target, SPARK_TYPES[m.target_type]) for m in mappings]
    )


def positional_names(num_columns: int) -> list[str]:
    """Return positional column names (``col0``, ``col1``, ...) for headerless data."""
    return [f"col{position}" for position in range(num_columns)]


# The fields of an exported line, in order, as (header name, curated name, type).
RECORD_FIELDS = (
    ("ID", "id", "long"),
    ("sentiment", "sentiment", "double"),
    ("orgs_bvid", "orgs_bvid", "string"),
    ("sub_signal", "sub_signal", "string"),
    ("source", "source", "string"),
    ("orgs", "orgs", "string"),
    ("corp-ctapproved_exists", "corp_ctapproved_exists", "long"),
    ("title", "title", "string"),
    ("similarityClusterID", "similarity_cluster_id", "string"),
    ("signal", "signal", "string"),
    ("rowKey", "row_key", "string"),
    ("similarityScore", "similarity_score", "double"),
    ("timestamp", "timestamp_text", "string"),
)

HEADER_NAMES = [header for header, _, _ in RECORD_FIELDS]
RAW_COLUMNS = positional_names(len(RECORD_FIELDS))
RECORD_COLUMNS = [name for _, name, _ in RECORD_FIELDS]

# Partition columns of the raw zone: arrival year, month, day and hour.
HOUR_PARTITION_COLUMNS = ["partition_0", "partition_1", "partition_2", "partition_3"]
DAY_PARTITION_COLUMNS = HOUR_PARTITION_COLUMNS[:3]

RECORD_MAPPING = [
    FieldMapping(raw, dtype, name, dtype)
    for raw, (_, name, dtype) in zip(RAW_COLUMNS, RECORD_FIELDS)
]
NUMBER_MAPPING = [m for m in RECORD_MAPPING if m.source_type != "string"]
CURATED_MAPPING = RECORD_MAPPING + [
    FieldMapping(c, "string", c, "string") for c in HOUR_PARTITION_COLUMNS
]
CURATED_SCHEMA = mapped_schema(CURATED_MAPPING)

# The organisation count requires these columns, so they are written even when entirely null.
COUNTED_COLUMNS = ("signal", "orgs_bvid")

EXPORT_SCHEMA = "file_name string, line_no bigint, uploaded_at timestamp, line string"
LANDED_SCHEMA = "file_path string, line_no bigint, landed_at timestamp, line string"
STREAM_SCHEMA = "record_id bigint, shard string, arrived_at timestamp, line string"
COUNTS_SCHEMA = "signal string, orgs_count bigint"
