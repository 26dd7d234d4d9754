"""Readers and writers for JSON Lines archives and CSV exports."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from driftline.functions.text import is_blank
from driftline.plans.names import sql_name
from driftline.storage import SharedPath

ARCHIVE_DATE = "archive_date"

# Exports double-quote fields where needed and escape quotes with a backslash.
_CSV_DIALECT = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into a ``text`` column so it can be loaded like a streaming record."""
    return (
        spark.read.text(path).withColumn("text", make_valid_utf8("value")).drop("value")
    )


def write_archive(records_df: DataFrame, archive_dir: SharedPath) -> None:
    """Write each record's ``text`` as a single line, partitioned by ``archive_date``."""
    # JSON treats tabs and line breaks alike: whitespace between values, invalid inside strings.
    single_line = regexp_replace("text", r"[\r\n]", "\t")
    records_df.select(ARCHIVE_DATE, single_line).write.partitionBy(ARCHIVE_DATE).text(
        archive_dir.uri
    )


def list_archive_partitions(archive_dir: SharedPath) -> dict[datetime.date, SharedPath]:
    """Return the archive's partition directories keyed by date, in ascending order."""
    return {
        datetime.date.fromisoformat(path.name.partition("=")[2]): path
        for path in archive_dir.folders(f"{ARCHIVE_DATE}=*")
    }


def read_csv_export(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with headers into string columns, preserving whitespace and treating empty fields as null.

    If ``columns`` is given, fields are matched by position. Otherwise, column names come from the header.
    """
    schema = columns and StructType(
        [StructField(name, StringType()) for name in columns]
    )
    return spark.read.csv(path, schema=schema, header=True, **_CSV_DIALECT)


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV records from the ``line`` column, producing the same output as :func:`read_csv_export`."""
    schema = ", ".join(f"{sql_name(name)} string" for name in columns)
    non_blank_df = lines_df.filter(~is_blank(col("line")))
    return non_blank_df.select(
        from_csv("line", schema, _CSV_DIALECT).alias("record")
    ).select("record.*")


def write_csv_export(
    lines_df: DataFrame, columns: Sequence[str], output_dir: SharedPath
) -> None:
    """Write preformatted CSV records from the ``line`` column to one file per task, each with a header row."""
    header = lit(",".join(columns).upper())
    is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    with_header_df = lines_df.select(
        when(is_first_row, array(header, "line"))
        .otherwise(array("line"))
        .alias("lines")
    )
    with_header_df.select(explode("lines")).write.option("maxRecordsPerFile", 0).text(
        output_dir.uri
    )
