"""The input dataset for the queries: a directory with one ``<name>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from driftline.functions.variants import parse_json_strict
from driftline.operators.messages import read_messages, read_objects
from driftline.plans.layout import Layout
from driftline.plans.sizing import repartition_if_small
from driftline.sources.streams import RECORD_SCHEMA, StreamSource, union_all

WEB, APP, PARTNER = STREAMS = ("web_records", "app_records", "partner_records")
GAME_STREAM = "game_records"

# The standard layout for tracking messages, a version with one schema per batch, and a version for the
# staged batch, whose column names are lowercase.
TRACKING_LAYOUT = Layout.parse("context,properties")
TRACKING_PER_BATCH_LAYOUT = Layout.parse("context,properties", mixed_paths="whole")
STAGED_LAYOUT = Layout.parse("context,properties", key="messageid")
# Game messages have three objects with dynamic keys: items, players and experiments.
GAME_TRACKING_LAYOUT = Layout.parse(
    "context,properties",
    keep_whole=(
        "properties.inventory",
        "properties.match.scores",
        "context.experiments",
    ),
)

# The subset of the tracking message schema needed for page view reports.
PAGE_VIEW_SCHEMA = """
    messageId string, type string, userId string,
    context struct<locale: string, page: struct<path: string>, screen: struct<width: bigint>>
"""

# Columns of the loaded table that store variants as JSON strings.
JSON_TEXT_COLUMNS = (
    "traits",
    "context_locale",
    "properties_revenue",
    "properties_gift",
    "properties_products",
)

EXPORT_COLUMNS = (
    "messageid",
    "type",
    "event",
    "userid",
    "context_page_path",
    "context_page_title",
    "context_screen_width",
)


@dataclass(frozen=True)
class DataSet:
    """Reader for the recorded streams, archive, loaded table, export and related settings."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(RECORD_SCHEMA)
            if name in (*STREAMS, GAME_STREAM)
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def stream(self, name: str) -> StreamSource:
        """Return a streaming source that reads a recorded stream in place."""
        return StreamSource(name, self.path(name))

    def records(self, *streams: str) -> DataFrame:
        """Union the records of the given streams into one batch, adding a ``stream_name`` column."""
        return union_all(
            self.table(name).select(lit(name).alias("stream_name"), "*")
            for name in streams
        )

    def messages(self, *streams: str, for_typing: bool = False) -> DataFrame:
        return read_messages(
            repartition_if_small(self.records(*streams)), for_typing=for_typing
        )

    def objects(self, *streams: str, for_typing: bool = False) -> DataFrame:
        return read_objects(
            repartition_if_small(self.records(*streams)), for_typing=for_typing
        )

    def archive(self) -> DataFrame:
        """Read the archived lines as records with a ``text`` column."""
        return self.table("archive_lines").withColumnRenamed("line", "text")

    def loaded_with_variants(self) -> DataFrame:
        """Read the loaded table, parsing its JSON columns as variants. Invalid JSON becomes a string variant."""
        return self.table("loaded_messages").withColumns(
            {
                name: coalesce(parse_json_strict(col(name)), col(name).cast("variant"))
                for name in JSON_TEXT_COLUMNS
            }
        )

    def export_lines(self) -> DataFrame:
        """Read the export lines, skipping each file's header."""
        return self.table("export_lines").filter(col("line_no") != 1)
