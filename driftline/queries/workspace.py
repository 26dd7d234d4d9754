"""An isolated workspace for the output of a single query run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.plans.sizing import (
    BATCH_BYTES_PER_CORE,
    estimate_size_bytes,
    repartition_if_small,
)
from driftline.queries.dataset import EXPORT_COLUMNS, TRACKING_LAYOUT, DataSet
from driftline.session import session_defaults, get_settings_for_row_width
from driftline.settings import IngestSettings, StreamSettings
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import build_string_schema
from driftline.sources.files import write_archive, write_csv_export
from driftline.sources.replay import Replay
from driftline.sources.streams import StreamSource
from driftline.storage import SharedPath, get_shared_root, generate_unique_token

INITIAL_COLUMNS = build_string_schema("MESSAGEID", "TYPE")


class Workspace:
    """A new directory under ``spark.checkpoint.dir`` and a table name prefix unique to one run.

    The workspace outlives the query because the result is read lazily from its tables.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._prefix = f"driftline_{generate_unique_token()}"
        self.folder = get_shared_root(spark) / self._prefix
        self.table_dir = (self.folder / "tables").uri
        self.progress_dir = (self.folder / "progress").uri

    def table(self, name: str) -> CatalogTable:
        """Return a handle to a table in this workspace. The table need not exist yet."""
        return CatalogTable(
            self.spark,
            f"{self._prefix}_{name}",
            f"{self.table_dir}/{self._prefix}_{name}",
        )

    def target(self) -> CatalogTable:
        """Create an empty target table with :data:`INITIAL_COLUMNS`."""
        return self.table("events").create(INITIAL_COLUMNS)

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a Parquet directory and read it back."""
        with session_defaults(self.spark, get_settings_for_row_width(len(df.columns))):
            df.write.parquet((self.folder / name).uri)
        return self.spark.read.schema(df.schema).parquet((self.folder / name).uri)

    def archive(self, dataset: DataSet) -> SharedPath:
        """Restore the dataset's archive as text files, one directory per day."""
        write_archive(dataset.archive(), self.folder / "archive")
        return self.folder / "archive"

    def export(self, dataset: DataSet) -> SharedPath:
        """Restore the dataset's export as CSV files."""
        write_csv_export(
            repartition_if_small(dataset.export_lines()),
            EXPORT_COLUMNS,
            self.folder / "export",
        )
        return self.folder / "export"

    def replay(self, name: str, records_df: DataFrame, slices: int) -> Replay:
        """Create a replay in arrival order."""
        return Replay(name, records_df, self.folder / name, slices)

    def replay_in_batches(
        self, name: str, records_df: DataFrame, at_least: int
    ) -> Replay:
        """Create a replay in arrival order, with slices no larger than the target batch size."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.replay(
            name,
            records_df,
            max(at_least, math.ceil(estimate_size_bytes(records_df) / batch_bytes)),
        )

    def replay_as_stored(self, name: str, records_df: DataFrame, slices: int) -> Replay:
        """Create a replay in Parquet row order, in which redelivered records arrive late."""
        indexed_df = records_df.withColumn(
            "row_no", records_df.metadataColumn("_metadata")["row_index"]
        )
        return Replay(name, indexed_df, self.folder / name, slices, along=col("row_no"))

    def stream_settings(self, *sources: StreamSource) -> StreamSettings:
        return StreamSettings(
            app_name="watch",
            sources=sources,
            start_at="earliest",
            progress_dir=self.progress_dir,
        )

    def ingest_settings(
        self, table: str, *sources: StreamSource, **changes
    ) -> IngestSettings:
        """Build settings that ingest recorded tracking messages into a table, starting from the earliest."""
        defaults = {
            "app_name": "ingest",
            "start_at": "earliest",
            "layout": TRACKING_LAYOUT,
        }
        directories = {"table_dir": self.table_dir, "progress_dir": self.progress_dir}
        return IngestSettings(
            table=table, sources=sources, **defaults | directories | changes
        )
