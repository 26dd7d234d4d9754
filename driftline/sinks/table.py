"""Storage-independent interface for target tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from driftline.plans.names import bookkeeping, fold
from driftline.storage import generate_unique_token

RUN_COLUMN = bookkeeping("run")
BATCH_COLUMN = bookkeeping("batch")


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a single append.

    Batch numbers restart at zero for each run, so the number alone is not unique. An ``ordered`` run, such as a stream,
    appends batches in increasing order, so a table only needs to track the latest one.
    """

    run: str
    number: int = 0
    ordered: bool = True

    @classmethod
    def one_off(cls, prefix: str = "append-") -> Batch:
        return cls(prefix + generate_unique_token(), ordered=False)


class Table(Protocol):
    """A target table whose columns are matched by name, case-insensitively."""

    spark: SparkSession
    name: str
    # Whether appends are idempotent, so that replaying a batch creates no duplicates.
    replay_safe: bool

    def exists(self) -> bool: ...

    def create(self, schema: StructType) -> Table:
        """Create the table if it does not exist."""

    def schema(self) -> StructType:
        """Return the current schema without reading any rows."""

    def add_columns(self, fields: Sequence[StructField]) -> StructType:
        """Add any missing columns and return the updated schema."""

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is known to be fully committed, so the caller can skip processing it."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, whose columns must be a subset of the table's, with identical names and types."""

    def read(self) -> DataFrame: ...


def get_current_schema(table: Table) -> StructType:
    """Return the table's schema, or an empty schema if the table does not exist."""
    return table.schema() if table.exists() else StructType()


def build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def find_missing_fields(
    fields: Sequence[StructField] | StructType, schema: StructType
) -> list[StructField]:
    """Return the fields missing from ``schema`` in their original order, comparing names case-insensitively."""
    existing_names = {fold(field.name) for field in schema}
    return [field for field in fields if fold(field.name) not in existing_names]
