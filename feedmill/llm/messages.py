"""Shuffle rows of packed arrays by recipient and stream each group through a handler."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.documents import Columns, arrow_schema


def shuffle_by_recipient(*messages: DataFrame) -> DataFrame:
    """Union the messages, repartition by ``to``, and sort each partition by ``to`` and ``sender``."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), messages
    )
    return combined.repartition("to").sortWithinPartitions("to", "sender")


def map_recipient_groups(
    messages: DataFrame,
    handler: Callable[[Any, Iterator[dict]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each run of rows with the same ``to`` through ``handler``, without buffering the whole group."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for recipient, group in groupby(rows, itemgetter("to")):
            yield from (
                pa.RecordBatch.from_pydict(columns, schema)
                for columns in handler(recipient, group)
            )

    return messages.mapInArrow(process_partition, schema_ddl)
