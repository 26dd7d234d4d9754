"""Recovery scenarios that stop, crash and restart the streaming job to show that no record is lost or duplicated."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, substring_index

from driftline.errors import DriftlineError
from driftline.operators.stored import (
    get_lineage_columns,
    get_text_column,
    get_text_columns,
)
from driftline.queries.dataset import APP, WEB, DataSet
from driftline.queries.workspace import Workspace
from driftline.sinks.table import RUN_COLUMN
from driftline.streaming.ingest import IngestJob
from driftline.streaming.job import MicroBatch


class SimulatedCrash(DriftlineError):
    """Raised to deliberately fail a job in a recovery scenario."""


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start one application three times: with half of the traffic available, with all of it, and with no new data.

    The final table must match that of an uninterrupted run. Returns one row per message, with the
    ``start_no`` that loaded it and a column that first appears after the restart.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    replay = workspace.replay(WEB, DataSet(spark, data_dir).table(WEB), slices=2)
    for start_no in (1, 2, 3):
        replay.release()
        IngestJob(
            spark,
            workspace.ingest_settings(
                table.name, replay.source, labels={"start_no": start_no}
            ),
        ).drain()
    events = table.read()
    return events.select(
        *get_lineage_columns(events, start_no="int"),
        *get_text_columns(
            events,
            "messageid",
            "type",
            "context_page_path",
            "context_consent_groups_ads_granted",
        ),
    )


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new application at the latest position halfway through the traffic and return the rows it loads.

    The backlog is skipped. Part of the second half arrives while the application is running and the
    rest while it is stopped. Both parts are loaded, because only the first start seeks to the end
    of the stream.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    replay = workspace.replay(WEB, DataSet(spark, data_dir).table(WEB), slices=4)
    settings = workspace.ingest_settings(
        table.name, replay.source, start_at="latest", lineage=["seq_num", "sub_seq_num"]
    )
    replay.release(2)
    with IngestJob(spark, settings).unpaced() as query:
        replay.feed(query, 1)
    replay.release()
    IngestJob(spark, settings).drain()
    events = table.read()
    return events.select(
        *get_lineage_columns(events, seq_num="string", sub_seq_num="bigint"),
        *get_text_columns(events, "messageid", "type", "context_page_path"),
    )


def stream_replay_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a run between appending a batch and committing its checkpoint, restart it, and add a second run.

    Returns row counts per run and key, which must match the input: the replayed batch is not
    written twice, and the second run's batch 0 does not overwrite the first run's.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.target()
    replay = workspace.replay_as_stored(WEB, dataset.table(WEB), slices=2)
    web_settings = workspace.ingest_settings(table.name, replay.source, app_name="web")

    def simulate_crash(batch: MicroBatch) -> None:
        raise SimulatedCrash(f"Planned crash after appending {batch.id}")

    failing_job = IngestJob(spark, web_settings)
    failing_job.steps.append(simulate_crash)
    replay.release()
    with suppress(SimulatedCrash):
        failing_job.drain()
    with IngestJob(spark, web_settings).unpaced() as query:
        replay.feed(query)
    IngestJob(
        spark,
        workspace.ingest_settings(table.name, dataset.stream(APP), app_name="app"),
    ).drain()

    events = table.read()
    return events.groupBy(
        substring_index(RUN_COLUMN, "@", 1).alias("run_id"),
        *get_text_columns(events, "messageid"),
    ).agg(
        count("*").alias("copies"),
        count(get_text_column(events, "userid")).alias("with_user"),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each web stream record exactly once, restarting the job between batches.

    Records are deduplicated by their sequence numbers, so a message resent by its producer is still
    loaded again. Returns one row per loaded message, with its record's sequence numbers and its
    ``position`` in that record.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    replay = workspace.replay_as_stored(
        WEB, DataSet(spark, data_dir).table(WEB), slices=3
    )
    lineage_types = {"seq_num": "string", "sub_seq_num": "bigint", "position": "int"}
    settings = workspace.ingest_settings(
        table.name, replay.source, drop_redeliveries=True, lineage=list(lineage_types)
    )
    for _ in range(3):
        replay.release()
        IngestJob(spark, settings).drain()
    events = table.read()
    return events.select(
        *get_lineage_columns(events, **lineage_types),
        *get_text_columns(events, "messageid", "type", "context_page_path"),
    )
