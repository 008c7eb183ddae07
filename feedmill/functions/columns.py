"""Small helpers for building column expressions."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote an identifier so it can contain dots, hyphens or only digits."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    # A backslash before '{' prevents Spark from substituting ${...} variables in directory names.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def as_column(value: ColumnOrName) -> Column:
    return named(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_non_empty(*values: ColumnOrName) -> Column:
    """Return true where no value is null or ''. Whitespace-only strings count as non-empty."""
    return all_of(as_column(value) != "" for value in values)


def empty_as_null(value: ColumnOrName) -> Column:
    return F.when(all_non_empty(value), as_column(value))


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return F.translate(as_column(text), string.ascii_lowercase, string.ascii_uppercase)


def line_size_bytes(line: ColumnOrName) -> Column:
    """Return the size of a line in UTF-8 bytes, including the line terminator."""
    return F.octet_length(as_column(line)).cast("long") + 1


def text_digest(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle and compare instead of the full text."""
    return F.unhex(F.sha2(as_column(text), 256))


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter pushed through the projection, but never
    pushes down filters on generator output. An expensive expression is thus evaluated once per row.
    """
    return F.explode(F.array(value))
