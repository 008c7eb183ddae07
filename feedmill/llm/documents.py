"""Shared helpers for corpus operators: row keys, batched text functions and intermediate tables.

Cross-document operators shuffle a *row key* (the integer id and a hash of the text) instead of the
text itself. Rows with the same id and text are treated as one document and get the same result.
Rows with the same id but different texts are parts of one document, each with its own result. All
null ids are treated as a single id that sorts after every other.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.columns import named

NULL_ID_SENTINEL = 2**63 - 1
ROW_KEY_COLUMNS = ["doc", "digest"]
ROW_KEY_SCHEMA = "doc long, digest long"
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def _row_key(id_column: str, text_column: str) -> list[Column]:
    return [
        F.coalesce(named(id_column).cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(named(text_column)),
    ]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the row key (``doc``, ``digest``) and ``text``."""
    return docs.select(*_row_key(id_column, text_column), named(text_column)).toDF(
        *ROW_KEY_COLUMNS, "text"
    )


def join_document_attributes(
    docs: DataFrame,
    attrs: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    id_column: str,
    text_column: str,
    distinct: bool = False,
) -> DataFrame:
    """Left join ``attrs`` to ``docs`` on the row key, then add or replace the columns from ``derive_columns``.

    ``attrs`` must have at most one row per key. ``derive_columns`` receives that row as a struct, or
    null if there is no match. ``distinct`` deduplicates by row key. Temporary columns get unique names
    to avoid collisions with the input. ``attrs`` grows with the corpus, so it is never broadcast.
    """
    *keys, packed = (storage.unique_name(name) for name in (*ROW_KEY_COLUMNS, "facts"))
    keyed = docs.withColumns(dict(zip(keys, _row_key(id_column, text_column))))
    joined = keyed.join(
        attrs.select(*ROW_KEY_COLUMNS, F.struct("*")).toDF(*keys, packed).hint("merge"),
        keys,
        "left",
    )
    joined = joined.dropDuplicates(keys) if distinct else joined
    return joined.withColumns(derive_columns(F.col(packed))).drop(*keys, packed)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``chunk_bytes`` of ``text`` to bound task memory."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows produced by applying ``func`` to each chunk of ``df``, which must have a ``text`` column."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def apply_text_udf(
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    text: Column,
    **extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_columns``, returning a ``schema_ddl`` struct per row.

    Only those columns are sent to Python; the rest of each row stays in the JVM.
    """
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(pa.RecordBatch.from_struct_array(batch)):
                yield pa.RecordBatch.from_pydict(func(chunk), schema).to_struct_array()

    udf_input = F.struct(
        text.alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )
    return F.arrow_udf(process_batches, StructType.fromDDL(schema_ddl))(udf_input)


def unpack_struct(struct: Column, schema_ddl: str) -> dict[str, Column]:
    """Map each field name in ``schema_ddl`` to that field of ``struct``, for use with ``withColumns``."""
    return {name: struct[name] for name in StructType.fromDDL(schema_ddl).names}
