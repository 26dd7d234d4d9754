"""Reads records from any Structured Streaming source into a common schema."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from driftline.errors import SettingsError
from driftline.plans.sizing import BATCH_BYTES_PER_CORE
from driftline.storage import SharedPath

RECORD_FIELDS = {
    "seq_num": "string",
    "sub_seq_num": "bigint",
    "partition_key": "string",
    "arrived_at": "timestamp",
    "payload": "binary",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)
# Source metadata of a streaming record: every column except the payload.
ORIGIN_SCHEMA = "stream_name string, seq_num string, sub_seq_num bigint, partition_key string, arrived_at timestamp"


@dataclass(frozen=True)
class StreamSource:
    """A named streaming source. By default, reads Parquet files recursively as they arrive under ``path``.

    Attributes:
        path: Directory or single file, for file-based sources.
        format: Any streaming format on the classpath, such as a message broker connector.
        options: Format-specific options, such as endpoint, region, topic, credentials and rate limits.
        schema: File schema, if the files are not Parquet with the standard record schema.
        fields: SQL expressions for any :data:`RECORD_FIELDS` that the source names differently.
    """

    name: str
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    fields: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_fields = sorted(set(self.fields) - set(RECORD_FIELDS))
        if unknown_fields:
            raise SettingsError(
                "bad_stream",
                f"Stream {self.name!r} maps unknown record fields {unknown_fields}",
            )
        if self.format == "parquet" and not self.path:
            raise SettingsError("bad_stream", f"Stream {self.name!r} needs a path")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of records with a ``stream_name`` column."""
        reader = self._configure(spark.readStream)
        path = self.path
        if path:
            if not {"maxfilespertrigger", "maxbytespertrigger"} & set(
                map(str.lower, self.options)
            ):
                # Apply a default rate limit so a backlog is not processed as a single micro-batch.
                reader.option(
                    "maxBytesPerTrigger",
                    BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
                )
            if SharedPath(spark, path).is_file():
                # Streaming file sources require a directory or glob pattern, so wrap the file name in a glob.
                parent_dir, separator, file_name = path.rpartition("/")
                path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._as_records(reader.load(path))

    def files_since(
        self, spark: SparkSession, modified_after: datetime.datetime
    ) -> list[str]:
        """List the source files modified after the given time, without opening them."""
        reader = self._configure(
            spark.read.option(
                "modifiedAfter", modified_after.isoformat(timespec="seconds")
            )
        )
        return reader.load(self.path).inputFiles()

    def read_files(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        """Read records from files listed by :meth:`files_since`, adding the source path as a ``file`` column."""
        df = self._configure(spark.read).load([unquote(file) for file in files])
        return self._as_records(
            df, df.metadataColumn("_metadata")["file_path"].alias("file")
        )

    def _configure(self, reader):
        reader.format(self.format)
        if self.path:
            reader.option("recursiveFileLookup", True)
        if self.schema or self.format == "parquet":
            reader.schema(self.schema or RECORD_SCHEMA)
        return reader.options(**self.options)

    def _as_records(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        record_columns = (
            expr(self.fields.get(name, name)).cast(data_type).alias(name)
            for name, data_type in RECORD_FIELDS.items()
        )
        return df.select(
            lit(self.name).alias("stream_name"), *record_columns, *extra_columns
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames with the same columns by name, without deduplicating."""
    dfs = list(dfs)
    # Union as a balanced tree because each step re-analyzes the entire plan built so far.
    midpoint = len(dfs) // 2
    return (
        union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))
        if midpoint
        else dfs[0]
    )
