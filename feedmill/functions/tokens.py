"""Type inference and strict casting for text tokens.

Tokens are validated by regex before casting, because a cast alone also accepts ' 1', '007', '1d' and
'NaN', and would convert identifiers and non-numeric text into numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_TYPES = ("long", "double", "string")

_INTEGER_PATTERN = r"(?:0|[1-9][0-9]*+)"
_EXPONENT_PATTERN = r"[eE][+-]?[0-9]++"
_LONG_PATTERN = rf"\A[+-]?{_INTEGER_PATTERN}\z"
_DOUBLE_PATTERN = rf"\A[+-]?(?:(?:{_INTEGER_PATTERN}\.[0-9]*+|\.[0-9]++)(?:{_EXPONENT_PATTERN})?|{_INTEGER_PATTERN}{_EXPONENT_PATTERN})\z"


def as_long(token: Column) -> Column:
    """Cast ``token`` to long if it is a 64-bit integer without leading zeros, otherwise return null."""
    return F.when(token.rlike(_LONG_PATTERN), token.try_cast("long"))


def as_double(token: Column) -> Column:
    """Cast ``token`` to double if it is a long or a number with a decimal point or exponent, otherwise return null."""
    return F.when(
        token.rlike(_DOUBLE_PATTERN) | as_long(token).isNotNull(),
        token.try_cast("double"),
    )


def as_type(token: Column, declared_type: str) -> Column:
    """Cast ``token`` to 'long', 'double' or 'string', or return null if it is invalid for that type."""
    if declared_type not in TOKEN_TYPES:
        raise ValueError(f"a token is one of {TOKEN_TYPES}, not {declared_type!r}")
    if declared_type == "string":
        return token
    return as_long(token) if declared_type == "long" else as_double(token)


def is_type_mismatch(token: Column, declared_type: str) -> Column:
    """Return true where ``token`` is non-empty and cannot be cast to ``declared_type``."""
    return (token != "") & as_type(token, declared_type).isNull()


def infer_token_type(token: Column) -> Column:
    """Infer the type of ``token`` as 'long', 'double' or 'string'. Null and empty tokens yield null."""
    # Every number starts with a character from '+' to '9', so alphabetic tokens skip both regex checks.
    return (
        F.when(token >= ":", "string")
        .when(as_long(token).isNotNull(), "long")
        .when(token.rlike(_DOUBLE_PATTERN), "double")
        .when(token != "", "string")
    )


def inferred_type(n_long: Column, n_double: Column, n_string: Column) -> Column:
    """Infer a column's type from its per-type token counts.

    Longs mixed with doubles widen to double, numbers mixed with strings yield a choice type, and a
    column with no tokens is 'void'.
    """
    numeric_type = F.when(n_double > 0, "double").when(n_long > 0, "long")
    choice_type = F.concat(F.lit("choice<"), numeric_type, F.lit(",string>"))
    return F.when(n_string > 0, F.coalesce(choice_type, F.lit("string"))).otherwise(
        F.coalesce(numeric_type, F.lit("void"))
    )
