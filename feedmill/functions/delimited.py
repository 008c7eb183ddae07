"""Regex-based parsing of delimited lines.

Spark's CSV reader silently repairs malformed quoting, cannot distinguish quoted from unquoted empty
fields without a sentinel value, and stops counting fields once columns are pruned. A feed must
account for every line, so lines are split by a single regular expression that runs in generated code.

The parsing expressions are built as SQL strings so that jobs and catalog views can share them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from feedmill.functions.columns import sql_literal


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for splitting a line into fields.

    A field that starts with ``quote`` ends at the next quote that is not doubled. Any other field ends
    at the next ``sep``. Backslashes are literal, and leading and trailing spaces are stripped only if
    ``trim`` is set. A line is *malformed* if a quoted field is unterminated, or is followed by anything
    other than ``sep`` or the end of the line.
    """

    sep: str = ";"
    quote: str = '"'
    trim: bool = False

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or len(self.quote) != 1 or self.sep == self.quote:
            raise ValueError("sep and quote must be two different single characters")

    def _patterns(self) -> tuple[str, str, str, str]:
        # These patterns never backtrack, so long fields cannot overflow the stack. Java runs an atomic
        # group around a repeated character as a tight loop, which it does not do for '*+'.
        sep = re.escape(self.sep)
        quote = re.escape(self.quote)
        quoted_prefix = f"{quote}(?>[^{quote}]*)(?:{quote}{quote}(?>[^{quote}]*))*+"
        unquoted = f"[^{quote}{sep}](?>[^{sep}]*)"
        return sep, quote, quoted_prefix, unquoted

    def split_sql(self, line: str) -> str:
        """Build SQL that splits ``line`` into raw fields for :meth:`value_sql`.

        A malformed field yields a single quote character. Most quoted fields contain plain text and are
        unquoted during extraction. Only those that are empty or contain a quote keep their quotes.
        """
        sep, quote, quoted_prefix, unquoted = self._patterns()
        quoted_content = rf"(?<={quote})(?>[^{quote}]+)(?={quote}(?:{sep}|\z))"
        verbatim = (
            rf"(?<={sep})(?:{unquoted}|{quoted_prefix}{quote}(?={sep}|\z)|{quote}|)"
        )
        field_pattern = rf"\G{sep}{quote}?({quoted_content}|{verbatim}){quote}?"
        return f"regexp_extract_all(concat({sql_literal(self.sep)}, {line}), {sql_literal(field_pattern)}, 1)"

    def field_count_sql(self, raw_fields: str) -> str:
        """Build SQL that counts the fields from :meth:`split_sql`, yielding null for a malformed line."""
        return f"CASE WHEN NOT array_contains({raw_fields}, {sql_literal(self.quote)}) THEN size({raw_fields}) END"

    def value_sql(self, raw_field: str) -> str:
        """Build SQL that unquotes and unescapes a raw field. An empty field is null if unquoted and '' if quoted."""
        quote = sql_literal(self.quote)
        inner = f"substring({raw_field}, 2, length({raw_field}) - 2)"
        value = f"""CASE WHEN startswith({raw_field}, {quote}) THEN replace({inner}, {sql_literal(self.quote * 2)}, {quote})
            WHEN {raw_field} <> '' THEN {raw_field} END"""
        return f"trim({value})" if self.trim else value

    def has_width(self, line: Column, field_count: int) -> Column:
        """Check whether ``line`` is well formed and has ``field_count`` fields, without extracting them."""
        sep, quote, quoted_prefix, unquoted = self._patterns()
        field_pattern = f"(?>{quoted_prefix}{quote}|{unquoted}|)"
        return line.rlike(
            rf"\A{field_pattern}(?:{sep}{field_pattern}){{{field_count - 1}}}+\z"
        )

    def ends_inside_quotes(self, line: Column) -> Column:
        """Check whether ``line`` is well formed except for an unterminated quote in its last field."""
        sep, quote, quoted_prefix, unquoted = self._patterns()
        return line.rlike(
            rf"\A(?:(?>{quoted_prefix}{quote}|{unquoted}|){sep})*+{quoted_prefix}\z"
        )

    def is_header(
        self, line: Column, names: Sequence[str], ignore_case: bool = False
    ) -> Column:
        """Check whether the fields of ``line`` exactly match ``names``, each optionally quoted."""
        return line.rlike(self.header_pattern(names, ignore_case))

    def header_pattern(self, names: Sequence[str], ignore_case: bool = False) -> str:
        field_patterns = []
        quote = re.escape(self.quote)
        padding = " *" if self.trim else ""
        for name in names:
            alternatives = [
                quote
                + padding
                + re.escape(name.replace(self.quote, self.quote * 2))
                + padding
                + quote
            ]
            if name and self.sep not in name and not name.startswith(self.quote):
                alternatives.append(padding + re.escape(name) + padding)
            field_patterns.append("(?:" + "|".join(alternatives) + ")")
        flags = "(?i)" if ignore_case else ""
        return rf"{flags}\A{re.escape(self.sep).join(field_patterns)}\z"


FEED_DIALECT = Dialect()
