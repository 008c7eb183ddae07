"""Type inference for string columns."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.functions.tokens import TOKEN_TYPES, inferred_type, infer_token_type

CLASS_COUNTS = [f"n_{name}" for name in TOKEN_TYPES]


def type_from_counts() -> Column:
    """Return the type inferred from the ``n_long``, ``n_double`` and ``n_string`` columns."""
    return inferred_type(*map(F.col, CLASS_COUNTS))


@cache
def _token_class_column(column: str, position: int) -> Column:
    return infer_token_type(named(column)).alias(f"class_{position}")


def _group_by_token_classes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> GroupedData:
    return df.select(
        *by, *map(_token_class_column, columns, range(len(columns)))
    ).groupBy(*by)


def count_token_classes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return an additive ``tally`` array per group: the row count, then each column's token counts by type."""
    count_exprs = [
        f"count_if(class_{i} = '{name}')"
        for i in range(len(columns))
        for name in TOKEN_TYPES
    ]
    return _group_by_token_classes(df, columns, by).agg(
        F.expr(f"array(count(*), {', '.join(count_exprs)})").alias("tally")
    )


def infer_types(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Infer the types of string ``columns`` from their token type counts, grouped by ``by``.

    Returns one row per group and column: ``column_name``, ``position``, ``n_rows``, ``n_long``,
    ``n_double``, ``n_string`` and ``inferred_type``. There is no sampling, so the result does not
    depend on file order. Requires a single scan and shuffles only the counts.
    """
    columns = [c for c in df.columns if c not in by] if columns is None else columns
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col(f"class_{position}") == token_type).alias(count_alias)
                for token_type, count_alias in zip(TOKEN_TYPES, CLASS_COUNTS)
            ],
        )
        for position, name in enumerate(columns)
    ]
    return (
        _group_by_token_classes(df, columns, by)
        .agg(F.array(*profiles).alias("profiles"))
        .select(*by, F.inline("profiles"))
        .withColumn("inferred_type", type_from_counts())
    )


def plain_type(type_name: str) -> str:
    """Return the token type that can represent every value of the given inferred type."""
    return type_name if type_name in TOKEN_TYPES else "string"


def number_type(type_name: str) -> str | None:
    """Return the numeric type in an inferred scalar or choice type, or None if there is none."""
    return next((name for name in ("long", "double") if name in type_name), None)
