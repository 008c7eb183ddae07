"""Conversion of string columns to typed columns: field mappings, choice types and all-null fields."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedmill.functions.columns import pushdown_barrier, named, all_non_empty, quoted
from feedmill.functions.tokens import as_type, is_type_mismatch
from feedmill.schema import SPARK_TYPES, FieldMapping

MISMATCH_MODES = ("null", "error", "keep")
SAMPLE_ROWS = 1000

FieldPath = tuple[str, ...]


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select ``columns``, given as names or as an ``{old name: new name}`` mapping."""
    renames = columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    return df.select(*[named(old).alias(new) for old, new in renames.items()])


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null or empty. Whitespace-only values are kept."""
    return df.filter(all_non_empty(*columns))


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the column ``name``, evaluated once per row, and drop rows where it is null."""
    return df.withColumn(name, pushdown_barrier(value)).filter(named(name).isNotNull())


def apply_mapping(
    df: DataFrame,
    mappings: Sequence[FieldMapping | tuple[str, str, str, str]],
    on_mismatch: str = "null",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns using (source, source type, target, target type) mappings.

    A source missing from ``df`` yields a typed null column. The ``carry`` columns pass through
    unchanged and come first. A token that does not match the source type becomes null by default;
    ``on_mismatch='error'`` fails the job, and 'keep' makes a mixed column a struct (see :func:`resolve_choice`).
    """
    mappings = [FieldMapping(*entry) for entry in mappings]
    _validate_mapping(df, mappings, on_mismatch, carry)
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    mappings_to_parse = [
        m for m in mappings if is_string.get(m.source) and m.source_type != "string"
    ]

    def build_column(mapping: FieldMapping) -> Column:
        target_type = SPARK_TYPES[mapping.target_type]
        if mapping.source not in is_string:
            return F.lit(None).cast(target_type)
        source = named(mapping.source)
        if mapping not in mappings_to_parse:
            return source.try_cast(target_type)
        if on_mismatch == "keep":
            return source
        parsed = as_type(source, mapping.source_type).try_cast(target_type)
        if on_mismatch == "null":
            return parsed
        error_message = F.concat(
            F.lit(f"{mapping.source} is not a {mapping.source_type}: "), source
        )
        return F.when(
            is_type_mismatch(source, mapping.source_type), F.raise_error(error_message)
        ).otherwise(parsed)

    mapped_df = df.select(
        *map(named, carry), *[build_column(m).alias(m.target) for m in mappings]
    )
    if on_mismatch == "keep":
        return resolve_choice(
            mapped_df, {m.target: m.source_type for m in mappings_to_parse}
        )
    return mapped_df


def _validate_mapping(
    df: DataFrame,
    mappings: Sequence[FieldMapping],
    on_mismatch: str,
    carry: Sequence[str],
) -> None:
    if on_mismatch not in MISMATCH_MODES:
        raise ValueError(
            f"on_mismatch must be one of {MISMATCH_MODES}, not {on_mismatch!r}"
        )
    target_counts = Counter(
        name.lower() for name in [*carry, *(m.target for m in mappings)]
    )
    if duplicates := sorted(name for name, count in target_counts.items() if count > 1):
        raise ValueError(f"the mapping repeats the targets {duplicates}")
    if unknown_types := {
        t for m in mappings for t in (m.source_type, m.target_type)
    } - set(SPARK_TYPES):
        raise ValueError(f"the mapping has the unknown types {sorted(unknown_types)}")
    if not {m.source for m in mappings} & set(df.columns):
        raise ValueError(f"none of the mapping's sources is among {df.columns}")


def as_choice(token: Column, number_type: str) -> Column:
    """Return a struct holding the token as a number, falling back to string; null if it is null or empty."""
    number = as_type(token, number_type)
    choice = F.struct(
        number.alias(number_type), F.when(number.isNull(), token).alias("string")
    )
    return F.when(all_non_empty(token), choice)


def resolve_choice(df: DataFrame, number_types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns in ``{column: 'long' or 'double'}`` without losing values.

    A column with both numeric and non-numeric tokens becomes a struct with one field per type, of
    which each row sets one. Single-type columns stay scalar. Detection takes one pass over the data.
    """
    return df.withColumns(build_choice_columns(df, number_types))


def build_choice_columns(
    df: DataFrame, number_types: Mapping[str, str]
) -> dict[str, Column]:
    """Build the replacement expression for each column that :func:`resolve_choice` changes."""
    if not number_types:
        return {}
    type_flags = df.agg(
        *[
            F.struct(
                F.bool_or(as_type(named(name), dtype).isNotNull()),
                F.bool_or(is_type_mismatch(named(name), dtype)),
            )
            for name, dtype in number_types.items()
        ]
    ).first()
    resolved = {}
    for (name, dtype), (has_numbers, has_strings) in zip(
        number_types.items(), type_flags
    ):
        if not has_strings:
            resolved[name] = as_type(named(name), dtype)
        elif has_numbers:
            resolved[name] = as_choice(named(name), dtype)
    return resolved


def choice_fields(
    df: DataFrame, column: str, number_type: str
) -> tuple[Column, Column]:
    """Return the numeric and string values of a resolved column, whether it is a struct or a scalar."""
    value = named(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, StructType):
        return value[number_type], value["string"]
    if isinstance(data_type, StringType):
        return F.lit(None).cast(number_type), F.when(all_non_empty(value), value)
    return value, F.lit(None).cast("string")


def leaf_fields(schema: StructType, parent: FieldPath = ()) -> Iterator[FieldPath]:
    """Yield the path of every non-struct column and nested field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_fields(field.dataType, (*parent, field.name))
        else:
            yield (*parent, field.name)


def nested_column(path: FieldPath) -> Column:
    return F.col(".".join(map(quoted, path)))


def _find_null_fields(df: DataFrame, fields: Sequence[FieldPath]) -> list[FieldPath]:
    """Return the ``fields`` that are null in every row, or an empty list if ``df`` is empty."""
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *[F.count(nested_column(path)) for path in fields]
    ).first()
    return [
        path for path, count in zip(fields, non_null_counts) if n_rows and not count
    ]


def drop_null_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns and struct fields that are null in every row, except those in ``keep``.

    Empty strings and NaN count as values, and no rows are dropped. A sample of the first rows usually
    rules out most fields, so only the remaining candidates are scanned in full. An all-null input is
    returned unchanged, since a table needs at least one column.
    """
    candidates, is_full_scan = find_candidate_null_fields(df, keep)
    return drop_fields(
        df,
        (
            candidates
            if is_full_scan or not candidates
            else _find_null_fields(df, candidates)
        ),
    )


def find_candidate_null_fields(
    df: DataFrame, keep: Sequence[str] = ()
) -> tuple[list[FieldPath], bool]:
    """Return the fields outside ``keep`` that are all null in a sample, and whether it covered every row."""
    fields = [path for path in leaf_fields(df.schema) if path[0] not in keep]
    sample = df.select(*[nested_column(path).isNull() for path in fields]).take(
        SAMPLE_ROWS
    )
    return [
        path
        for i, path in enumerate(fields)
        if sample and all(row[i] for row in sample)
    ], len(sample) < SAMPLE_ROWS


def drop_fields(df: DataFrame, fields: Sequence[FieldPath]) -> DataFrame:
    """Drop the given columns and struct fields. Return ``df`` unchanged if no columns would remain."""
    remaining_columns = _prune_columns(df.schema, set(fields), ())
    return df.select(*remaining_columns) if fields and remaining_columns else df


def _prune_columns(
    schema: StructType, paths_to_drop: set[FieldPath], parent: FieldPath
) -> list[Column]:
    remaining_columns = []
    for field in schema:
        path = (*parent, field.name)
        if isinstance(field.dataType, StructType):
            if children := _prune_columns(field.dataType, paths_to_drop, path):
                remaining_columns.append(
                    F.when(nested_column(path).isNotNull(), F.struct(*children)).alias(
                        field.name
                    )
                )
        elif path not in paths_to_drop:
            remaining_columns.append(nested_column(path).alias(field.name))
    return remaining_columns
