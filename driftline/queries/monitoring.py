"""Queries over the streaming job's monitoring and audit outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.messages import parse_records
from driftline.plans.sizing import repartition_batch
from driftline.queries.dataset import APP, PARTNER, WEB, DataSet
from driftline.queries.workspace import Workspace
from driftline.sinks.table import Batch
from driftline.streaming.ingest import IngestJob
from driftline.streaming.job import StreamJob
from driftline.streaming.ledger import Ledger
from driftline.streaming.monitor import LagMonitor
from driftline.streaming.preview import Preview
from driftline.streaming.registry import SchemaRegistry

# Replay duration and number of deliveries, regardless of the original recording's length.
_PLAYING_SECONDS, _DELIVERIES = 14, 28


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web stream and return loaded and skipped counts per interval.

    ``records``, ``blank`` and ``malformed`` count records; ``loaded`` and ``keyless`` count the
    objects in them. ``idle_before`` is the number of empty intervals before this one, which reveals
    outages.
    """
    workspace = Workspace(spark)
    ledger = Ledger(workspace.table("ledger"))
    source = DataSet(spark, data_dir).stream(WEB)
    IngestJob(
        spark,
        workspace.ingest_settings(
            workspace.target().name, source, ledger_table=ledger.table.name
        ),
    ).drain()
    return ledger.statement()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web and app streams and return the quarantined records.

    A record that is not a JSON object or array of objects is ``malformed``. An object without a key
    is reported as ``no_key`` with its ``position``. Both retain the record's ``raw`` text so they
    can be repaired.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    quarantine = workspace.table("quarantine")
    sources = dataset.stream(WEB), dataset.stream(APP)
    IngestJob(
        spark,
        workspace.ingest_settings(
            workspace.target().name, *sources, quarantine_table=quarantine.name
        ),
    ).drain()
    return quarantine.read().select(
        "stream_name", "seq_num", "sub_seq_num", "position", "reason", "raw"
    )


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten records of each interval without ingesting the web stream.

    ``place`` numbers the records in stream order. Records are shown in full, including malformed
    ones, since those matter most when debugging a producer.
    """
    workspace = Workspace(spark)
    preview = Preview(workspace.table("preview"))
    StreamJob(
        spark,
        workspace.stream_settings(DataSet(spark, data_dir).stream(WEB)),
        [preview],
    ).drain()
    return preview.read()


def stream_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and JSON type seen in the partner stream, restarting the job halfway through.

    Each entry has its ``occurrences`` and first and last seen times, which show when a producer
    started or stopped sending it. Objects without a key are included.
    """
    workspace = Workspace(spark)
    registry = SchemaRegistry(workspace.table("registry"))
    replay = workspace.replay(
        PARTNER, DataSet(spark, data_dir).table(PARTNER), slices=2
    )
    settings = workspace.stream_settings(replay.source)

    def parse_batch(records: DataFrame, batch: Batch) -> DataFrame:
        return parse_records(repartition_batch(records), for_typing=True)

    for _ in range(2):
        replay.release()
        StreamJob(spark, settings, [registry], parse_batch).drain()
    return registry.read()


def stream_keep_up_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay web traffic at high speed against a job with a five-second trigger and return per-batch lag metrics.

    Records arrive without backpressure. Each batch reports its ``records``, its duration, whether it exceeded the
    trigger interval (``too_slow``), and the backlog at completion in records and seconds of traffic. A job that
    keeps up here has headroom at the original traffic rate.
    """
    workspace = Workspace(spark)
    replay = workspace.replay_in_batches(
        WEB, DataSet(spark, data_dir).table(WEB), at_least=_DELIVERIES
    )
    metrics_table = workspace.table("readings")
    settings = workspace.ingest_settings(
        workspace.target().name,
        replay.source_by_slice,
        monitor_table=metrics_table.name,
    )
    with IngestJob(spark, settings).paced() as query:
        replay.play(query, _PLAYING_SECONDS)
    return (
        LagMonitor(metrics_table, settings.sources, settings.interval_seconds)
        .read()
        .drop("run_id", "finished_at")
    )
