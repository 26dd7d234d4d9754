"""Builders for small test DataFrames and streams. All messages are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import VariantType

from driftline.operators.messages import read_messages
from driftline.operators.stored import get_data_fields
from driftline.plans.names import quoted
from driftline.sources.streams import StreamSource
from tests.support import odd_data


def records(spark: SparkSession, *payloads) -> DataFrame:
    """Create one stream record per payload. Bytes and strings are used as is; other values are serialized as JSON."""
    rows = [
        dict(zip(odd_data.RECORD_SCHEMA.names, row))
        for row in odd_data.build_record_rows(payloads)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, odd_data.RECORD_SCHEMA))


def messages(spark: SparkSession, *payloads) -> DataFrame:
    return read_messages(records(spark, *payloads))


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def collect_non_null_cells(df: DataFrame) -> list[dict]:
    """Collect a dict of non-null data columns per row, sorted by ``repr``, with variants decoded to Python values."""
    fields = get_data_fields(df.schema)
    variant_flags = [isinstance(field.dataType, VariantType) for field in fields]
    names = [quoted(field.name) for field in fields]
    columns = (
        to_json(name) if is_variant else name
        for name, is_variant in zip(names, variant_flags)
    )
    row_dicts = [
        {
            field.name: json.loads(value) if is_variant else value
            for field, is_variant, value in zip(fields, variant_flags, row)
            if value is not None
        }
        for row in df.select(*columns).collect()
    ]
    return sorted(row_dicts, key=repr)


def keys(df: DataFrame) -> list[str]:
    return sorted(key for (key,) in df.select("MESSAGEID").collect())


def message(key: str, **attributes) -> dict:
    return {"messageId": key, **attributes}


class FakeStream:
    """A directory-backed streaming source with one Parquet file per batch of records."""

    def __init__(self, base_dir: Path, name: str = "inbox") -> None:
        self.folder = base_dir / name
        self.folder.mkdir()
        self.source = StreamSource(name, str(self.folder))
        self._sent = 0
        self._written_ns = 0

    def send(self, *payloads, seconds_apart: float = 1.5) -> list[tuple]:
        """Write new records to the stream and return them so that tests can simulate redelivery."""
        rows = odd_data.build_record_rows(payloads, self._sent, seconds_apart)
        self._sent += len(rows)
        self.deliver(rows)
        return rows

    def deliver(self, rows: list[tuple]) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        temp_path = self.folder / f"_{name}"
        odd_data.write_table(temp_path, odd_data.RECORD_SCHEMA, rows)
        # Spark orders files by mtime in milliseconds and breaks ties arbitrarily, so keep mtimes at least 1 ms apart.
        self._written_ns = max(
            temp_path.stat().st_mtime_ns, self._written_ns + 1_000_000
        )
        os.utime(temp_path, ns=(self._written_ns, self._written_ns))
        temp_path.rename(self.folder / name)
