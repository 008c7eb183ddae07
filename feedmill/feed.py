"""Feed configuration: line parsing rules and source-to-target field mappings."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.functions.delimited import FEED_DIALECT, Dialect
from feedmill.operators.mapping import apply_mapping, as_choice, build_choice_columns
from feedmill.operators.parsing import HEADER_MODES, malformed_lines, parse_rows
from feedmill.schema import (
    CURATED_MAPPING,
    HEADER_NAMES,
    FieldMapping,
    positional_names,
)


@dataclass(frozen=True)
class Classifier:
    """Rules for identifying records and headers in a delimited feed.

    A record is a non-header line that is well formed in ``dialect`` and has as many fields as ``header``.

    ``header_mode`` determines which lines are headers: any line that exactly matches the header names
    ('unknown'), the first line in each file with that field count ('present'), or none ('absent').
    An empty ``header`` matches any field count. Single-column data requires ``allow_single_column``.
    """

    header: Sequence[str] = tuple(HEADER_NAMES)
    dialect: Dialect = FEED_DIALECT
    ignore_header_case: bool = False
    header_mode: str = "unknown"
    allow_single_column: bool = True

    def __post_init__(self) -> None:
        if self.header_mode not in HEADER_MODES:
            raise ValueError(
                f"header_mode must be one of {HEADER_MODES}, not {self.header_mode!r}"
            )

    @property
    def columns(self) -> list[str]:
        return positional_names(len(self.header))

    def fitted_to(self, field_count: int | None) -> "Classifier | None":
        """Return a classifier for data whose most common field count is ``field_count``, or None if incompatible."""
        if (
            not field_count
            or (self.header and field_count != len(self.header))
            or (field_count == 1 and not self.allow_single_column)
        ):
            return None
        if self.header:
            return self
        mode = "present" if self.header_mode == "present" else "absent"
        return replace(
            self, header=tuple(positional_names(field_count)), header_mode=mode
        )

    @property
    def header_pattern(self) -> str:
        """Regex that matches header lines."""
        if self.header_mode == "present":
            raise ValueError(
                "a first line cannot be told by its text; register such files with crawl_targets"
            )
        if self.header_mode == "absent":
            return r"\A(?!)"
        return self.dialect.header_pattern(self.header, self.ignore_header_case)

    def records(self, lines_df: DataFrame) -> DataFrame:
        return parse_rows(
            lines_df.filter(~F.col("line").rlike(self.header_pattern)),
            len(self.header),
            self.dialect,
        )

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        return malformed_lines(lines_df, len(self.header), self.dialect)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Classifier":
        settings = json.loads(text)
        dialect = Dialect(**settings.pop("dialect", {}))
        return cls(tuple(settings.pop("header", HEADER_NAMES)), dialect, **settings)


@dataclass(frozen=True)
class Curation:
    """Field mapping and type mismatch policy for curated records.

    ``on_mismatch`` controls how invalid tokens in a numeric field are handled: 'null', 'keep'
    (as a struct) or 'error'.
    """

    mapping: Sequence[FieldMapping] = tuple(CURATED_MAPPING)
    on_mismatch: str = "null"

    def apply(self, records_df: DataFrame) -> DataFrame:
        """Apply the field mapping. With 'keep', only mixed-type columns become structs."""
        return apply_mapping(records_df, self.mapping, self.on_mismatch)

    def fitted_to(self, records_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return :meth:`apply` for repeated reads of ``records_df``, detecting mixed-type columns only once."""
        if self.on_mismatch != "keep":
            return self.apply
        choice_columns = build_choice_columns(
            self._as_texts(records_df), self._number_types
        )
        return lambda df: self._as_texts(df).withColumns(choice_columns)

    def apply_to_part(self, records_df: DataFrame) -> DataFrame:
        """Like :meth:`apply`, but with a stable schema across batches: 'keep' makes every numeric column a struct."""
        if self.on_mismatch != "keep":
            return self.apply(records_df)
        choice_columns = {
            name: as_choice(named(name), source_type)
            for name, source_type in self._number_types.items()
        }
        return self._as_texts(records_df).withColumns(choice_columns)

    def _as_texts(self, records_df: DataFrame) -> DataFrame:
        return apply_mapping(
            records_df,
            [
                (source, "string", target, "string")
                for source, _, target, _ in self.mapping
            ],
        )

    @property
    def _number_types(self) -> dict[str, str]:
        return {
            target: source_type
            for _, source_type, target, _ in self.mapping
            if source_type != "string"
        }

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Curation":
        settings = json.loads(text)
        return cls(
            tuple(
                FieldMapping(*entry)
                for entry in settings.pop("mapping", CURATED_MAPPING)
            ),
            **settings,
        )
