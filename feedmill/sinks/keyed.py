"""A primary-key table backed by plain Parquet.

Spark cannot safely overwrite files that it is reading, and rewriting a large table for each small
upsert is too slow for streaming. Each upsert is therefore written to a new directory and committed
by a small version file that references it. Commits are atomic: readers never see a partial version.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedmill import storage
from feedmill.functions.columns import any_of, named
from feedmill.session import empty_dataframe

DELETED = "_deleted"
_VERSION = "_version"


class TableMismatchError(ValueError):
    """A table or its incoming rows do not match the declared schema or keys."""


class KeyViolationError(ValueError):
    """A write was rejected because of null, empty or duplicate keys."""


class KeyedTable:
    """A merge-on-read table at ``path``, created if it does not exist. Assumes a single writer.

    The table consists of a base directory and later change directories, which are merged at read time.
    When there are more than ``max_changes`` change directories, they are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_changes = max_changes
        self._versions = storage.Journal(spark, f"{path}/versions")
        if not self.keys or not set(self.keys) <= set(self.schema.names):
            raise TableMismatchError(
                f"the keys {self.keys} must be among {self.schema.names}"
            )

        expected = {"schema": self.schema.simpleString(), "keys": self.keys}
        current = self._current()
        if current is None:
            self._commit(
                {**expected, "version": 0, "base": None, "changes": [], "batch_id": -1}
            )
        elif (actual := {name: current[name] for name in expected}) != expected:
            raise TableMismatchError(
                f"{path} was created as {actual}, not as {expected}"
            )

    @property
    def version(self) -> int:
        """The current table version, starting at 0 and incremented by each commit."""
        return self._current()["version"]

    @property
    def last_batch_id(self) -> int:
        """The last committed ``batch_id``, or -1 if there is none. Used to detect replayed batches."""
        return self._current()["batch_id"]

    @property
    def note(self) -> dict:
        """The user metadata attached to the latest commit, or an empty dict if there is none."""
        return self._current().get("note", {})

    def note_of(self, version: int) -> dict:
        return self._versions.entry(version).get("note", {})

    def all_notes(self, fields: str) -> DataFrame:
        """Return each commit's ``version`` and the given ``fields`` of its ``note`` metadata."""
        versions_df = self.spark.read.schema(
            f"version int, note struct<{fields}>"
        ).json(self._versions.folder)
        return versions_df.filter("version > 0").select("version", "note.*")

    def annotate(self, note: dict) -> None:
        """Commit a metadata-only version with a new ``note``."""
        current = self._current()
        self._commit({**current, "version": current["version"] + 1, "note": note})

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._rows_of(self._current())

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the null, empty or duplicate keys in ``df``, with their ``violation`` and ``n_rows``."""
        string_keys = [
            k for k in self.keys if isinstance(self.schema[k].dataType, StringType)
        ]
        violation = (
            F.when(any_of(key.isNull() for key in self._key_columns()), "null_key")
            .when(
                any_of([F.lit(False), *(named(key) == "" for key in string_keys)]),
                "empty_key",
            )
            .when(F.col("n_rows") > 1, "repeated_key")
        )
        return (
            df.groupBy(*self._key_columns())
            .agg(F.count("*").alias("n_rows"))
            .select(*self._key_columns(), violation.alias("violation"), "n_rows")
            .filter(F.col("violation").isNotNull())
        )

    def upsert(
        self,
        df: DataFrame,
        check: bool = True,
        batch_id: int | None = None,
        note: Callable[[], dict] = dict,
    ) -> DataFrame:
        """Upsert ``df`` by primary key and return the upserted rows as stored.

        A row whose optional ``_deleted`` column is true deletes its key instead. ``df`` is
        evaluated once. Nothing is committed unless its keys are valid and unique; ``check=False``
        skips that validation pass for data already grouped by valid keys. The commit also records
        ``batch_id`` and the metadata returned by ``note``, which is called after the rows are written.
        """
        input_schema = df.drop(DELETED).schema
        if _column_types(input_schema) != _column_types(self.schema):
            raise TableMismatchError(
                f"{self.path} holds {self.schema.simpleString()}, not {input_schema.simpleString()}"
            )
        current = self._current()
        version = current["version"] + 1
        is_deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
        folder = self._write(df.withColumn(DELETED, is_deleted), version)
        written_df = self._scan(folder)
        if check and (sample_violations := self.violations(written_df).take(5)):
            raise KeyViolationError(
                f"{self.path} refuses keys such as {sample_violations}"
            )

        if current["base"] is None:
            folders = {"base": folder}
        else:
            folders = {"changes": [*current["changes"], folder]}
        last_batch_id = current["batch_id"] if batch_id is None else batch_id
        state = {
            **current,
            **folders,
            "version": version,
            "batch_id": last_batch_id,
            "note": note(),
        }
        if len(state["changes"]) > self.max_changes:
            compacted_df = self._rows_of(state).withColumn(DELETED, F.lit(False))
            state = {**state, "base": self._write(compacted_df, version), "changes": []}
        self._commit(state)
        return self._live(written_df)

    def _key_columns(self) -> list[Column]:
        return [named(key) for key in self.keys]

    def _current(self) -> dict | None:
        return self._versions.last()

    def _commit(self, state: dict) -> None:
        self._versions.append(state, state["version"])

    def _write(self, df: DataFrame, version: int) -> str:
        folder = storage.unique_name(f"v{version}")
        version_column = F.lit(version).cast("long").alias(_VERSION)
        versioned_df = df.select(
            *map(named, self.schema.names), DELETED, version_column
        )
        versioned_df.write.parquet(f"{self.path}/data/{folder}")
        return folder

    def _scan(self, *folders: str) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(DELETED, "boolean").add(_VERSION, "long")
        )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/data/{f}" for f in folders]
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(DELETED)).select(*map(named, self.schema.names))

    def _rows_of(self, state: dict) -> DataFrame:
        if state["base"] is None:
            return empty_dataframe(self.spark, self.schema)
        base_df = self._scan(state["base"])
        if not state["changes"]:
            return self._live(base_df)
        changes_df = latest_df = self._scan(*state["changes"])
        if len(state["changes"]) > 1:
            latest_record = F.max_by(
                F.struct(*map(named, changes_df.columns)), _VERSION
            ).alias("newest")
            latest_df = (
                changes_df.groupBy(*self._key_columns())
                .agg(latest_record)
                .select("newest.*")
            )
        unchanged_df = base_df.join(
            changes_df.select(*self._key_columns()), self.keys, "left_anti"
        )
        return self._live(unchanged_df.unionByName(latest_df))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
