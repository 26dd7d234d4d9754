"""Audit counts for reconciling every record in a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lag,
    unix_seconds,
    zeroifnull,
)

from driftline.functions.text import is_blank
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, utc_date, window_start
from driftline.functions.variants import text_at
from driftline.operators.messages import is_malformed
from driftline.plans.layout import Layout
from driftline.sinks.catalog import CatalogTable
from driftline.streaming.job import MicroBatch

COUNT_COLUMNS = ("records", "blank", "malformed", "keyless", "loaded")
_SCHEMA = "batch_start timestamp, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)


@dataclass(frozen=True)
class Ledger:
    """A step that writes each batch's record counts per arrival-time interval. Creates its table if missing."""

    table: CatalogTable
    key: str = Layout.key
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS

    def __post_init__(self) -> None:
        self.table.create(_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        keyed_objects = F.filter(
            "objects", lambda item: text_at(item, self.key).isNotNull()
        )
        counts = (
            batch.records.withColumn("keyed", zeroifnull(array_size(keyed_objects)))
            .groupBy(
                window_start("arrived_at", self.interval_seconds).alias("batch_start")
            )
            .agg(
                count("*").alias("records"),
                count_if(col("objects").isNull() & is_blank(col("text"))).alias(
                    "blank"
                ),
                count_if(is_malformed()).alias("malformed"),
                F.sum(zeroifnull(array_size("objects")) - col("keyed")).alias(
                    "keyless"
                ),
                F.sum("keyed").alias("loaded"),
            )
        )
        self.table.append(counts, batch.id)

    def statement(self) -> DataFrame:
        """Return counts per non-empty interval. ``idle_before`` counts the empty intervals since the previous one."""
        intervals = (
            self.table.read()
            .groupBy("batch_start")
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        intervals = intervals.withColumn("day", utc_date("batch_start"))
        # Partition the lag window by day so that only one row per day needs a global sort.
        days = intervals.groupBy("day").agg(F.max("batch_start").alias("last_start"))
        days = days.select(
            "day",
            lag("last_start").over(Window.orderBy("day")).alias("last_before_day"),
        )
        prev_start_in_day = lag("batch_start").over(
            Window.partitionBy("day").orderBy("batch_start")
        )
        gap_seconds = unix_seconds("batch_start") - unix_seconds(
            coalesce(prev_start_in_day, "last_before_day")
        )
        idle_intervals = zeroifnull(
            (gap_seconds / self.interval_seconds).cast("bigint") - 1
        )
        return intervals.join(days, "day").select(
            "batch_start", *COUNT_COLUMNS, idle_intervals.alias("idle_before")
        )
