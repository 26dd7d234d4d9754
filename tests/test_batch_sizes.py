"""Tests that task count grows with batch size while task size stays bounded. All messages are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from driftline import IngestJob
from driftline.operators.stored import filled_by_column
from driftline.plans import sizing
from driftline.queries import all_queries, ingestion
from driftline.queries.dataset import WEB, DataSet
from driftline.sources.replay import Replay
from driftline.session import session_defaults
from driftline.storage import cached
from driftline.streaming import job
from driftline.streaming.ledger import Ledger
from tests.support import odd_data
from tests.support.build import message
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = all_queries()
RECORDS, TASK_BYTES = 4000, 2048
# Each key is a SHA-256 digest, so it cannot be compressed below 32 bytes.
RECORDS_PER_TASK = TASK_BYTES // 32


@pytest.fixture(scope="module")
def backlog_dir(tmp_path_factory) -> str:
    """Write a stream backlog as a single Parquet row group, which cannot be divided across file splits."""
    data_dir = tmp_path_factory.mktemp("backlog")
    keys = (sha256(str(index).encode()).hexdigest() for index in range(RECORDS))
    rows = odd_data.build_record_rows(
        [message(key, type="page" if key < "8" else "track") for key in keys], 0, 0.01
    )
    odd_data.write_table(data_dir / f"{WEB}.parquet", odd_data.RECORD_SCHEMA, rows)
    return str(data_dir)


@pytest.fixture
def blocks(monkeypatch) -> list[int]:
    """Capture the row count of each partition a streaming job caches, with task sizes scaled down for testing."""
    partition_sizes = []

    @contextmanager
    def cached_spy(records_df: DataFrame) -> Iterator[DataFrame]:
        with cached(records_df):
            partition_sizes.extend(
                size
                for _, size in records_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            yield records_df

    monkeypatch.setattr(sizing, "BATCH_BYTES_PER_TASK", TASK_BYTES)
    monkeypatch.setattr(sizing, "_MIN_TASK_INPUT", TASK_BYTES // 2)
    monkeypatch.setattr(job, "cached", cached_spy)
    return partition_sizes


@pytest.fixture
def records_per_split(spark, monkeypatch) -> Iterator[int]:
    """Yield the maximum records per scan task, with split size scaled down and independent of the core count."""
    monkeypatch.setattr(sizing, "BATCH_BYTES_PER_TASK", 4 * TASK_BYTES)
    with session_defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
        # A split reads whole row groups, which can double its size.
        yield 8 * RECORDS_PER_TASK


def test_monitored_job_caches_backlog_in_small_partitions(spark, backlog_dir, blocks):
    metrics = QUERIES["stream_keep_up_monitor"](spark, backlog_dir).collect()
    assert sum(row.records for row in metrics) == sum(blocks) == RECORDS
    assert max(blocks) <= RECORDS_PER_TASK


def test_deduplicated_records_are_cached_in_small_partitions(
    spark, work, backlog_dir, blocks
):
    table = work.target()
    source = DataSet(spark, backlog_dir).stream(WEB)
    IngestJob(
        spark, work.ingest_settings(table.name, source, drop_redeliveries=True)
    ).drain()
    assert table.read().count() == sum(blocks) == RECORDS
    assert max(blocks) <= RECORDS_PER_TASK


def test_small_and_unknown_size_batches_are_not_repartitioned(spark):
    small_df = spark.range(10)
    unknown_size_df = spark.createDataFrame(small_df.rdd, small_df.schema)
    assert (
        sizing.repartition_batch(small_df) is small_df
        and sizing.repartition_batch(unknown_size_df) is unknown_size_df
    )


def test_restart_caches_backlog_in_small_partitions(spark, backlog_dir, blocks):
    assert (
        QUERIES["stream_restart"](spark, backlog_dir).count() == sum(blocks) == RECORDS
    )
    assert max(blocks) <= RECORDS_PER_TASK


def test_fan_out_routes_read_small_partitions(spark, backlog_dir, blocks):
    table_stats = (
        QUERIES["stream_fan_out"](spark, backlog_dir)
        .filter("column_name = 'MESSAGEID'")
        .collect()
    )
    assert sum(row.table_rows for row in table_stats) == sum(blocks) == RECORDS
    assert max(blocks) <= RECORDS_PER_TASK


def test_ledger_processes_large_file_in_small_partitions(spark, backlog_dir, blocks):
    entries = QUERIES["stream_batch_ledger"](spark, backlog_dir).collect()
    assert sum(entry.loaded for entry in entries) == sum(blocks) == RECORDS
    assert max(blocks) <= RECORDS_PER_TASK


def test_replay_splits_large_row_group(spark, work, backlog_dir, monkeypatch):
    task_bytes = 16 * TASK_BYTES
    monkeypatch.setattr(sizing, "BATCH_BYTES_PER_TASK", task_bytes)
    records_df = DataSet(spark, backlog_dir).table(WEB)
    replay = work.replay(WEB, records_df, slices=2)
    replay.release(2)
    replayed_df = spark.read.parquet(replay.source.path, recursiveFileLookup=True)
    assert_same_rows(replayed_df, collect_rows(records_df))
    footers = [
        pq.read_metadata(urlparse(file).path) for file in replayed_df.inputFiles()
    ]
    row_group_sizes = [
        footer.row_group(index).num_rows
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert max(row_group_sizes) <= task_bytes // 32


def test_fan_out_replays_large_input_as_small_files(
    spark, backlog_dir, tmp_path, monkeypatch
):
    backlog_table = pq.read_table(f"{backlog_dir}/{WEB}.parquet")
    pq.write_table(
        backlog_table, tmp_path / f"{WEB}.parquet", row_group_size=RECORDS_PER_TASK
    )
    task_bytes = 16 * TASK_BYTES
    file_row_counts = {}
    original_release = Replay.release

    def release_spy(replay: Replay) -> None:
        original_release(replay)
        files = spark.read.parquet(
            replay.source.path, recursiveFileLookup=True
        ).inputFiles()
        file_row_counts.update(
            {file: pq.read_metadata(urlparse(file).path).num_rows for file in files}
        )

    monkeypatch.setattr(sizing, "BATCH_BYTES_PER_TASK", task_bytes)
    monkeypatch.setattr(Replay, "release", release_spy)
    table_stats = (
        QUERIES["stream_fan_out"](spark, str(tmp_path))
        .filter("column_name = 'MESSAGEID'")
        .collect()
    )
    assert (
        sum(row.table_rows for row in table_stats)
        == sum(file_row_counts.values())
        == RECORDS
    )
    assert max(file_row_counts.values()) <= task_bytes // 32


def test_stream_scans_replay_slices_in_small_tasks(
    spark, work, backlog_dir, records_per_split
):
    replay = work.replay(WEB, DataSet(spark, backlog_dir).table(WEB), slices=2)
    partition_sizes = []

    def collect_partition_sizes(batch: job.MicroBatch) -> None:
        partition_sizes.extend(
            size
            for _, size in batch.records.groupBy(spark_partition_id()).count().collect()
        )

    stream_job = job.StreamJob(
        spark,
        work.stream_settings(replay.source),
        [collect_partition_sizes],
        lambda records, batch: records,
    )
    with stream_job.unpaced() as query:
        replay.feed(query)
    assert sum(partition_sizes) == RECORDS
    assert max(partition_sizes) <= records_per_split
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_fan_out_tables_are_counted_in_small_tasks(
    spark, backlog_dir, records_per_split, monkeypatch
):
    monkeypatch.setattr(
        ingestion,
        "filled_by_column",
        partial(filled_by_column, task=spark_partition_id()),
    )
    task_stats = (
        QUERIES["stream_fan_out"](spark, backlog_dir)
        .filter("column_name = 'MESSAGEID'")
        .collect()
    )
    assert sum(row.table_rows for row in task_stats) == RECORDS
    assert max(row.table_rows for row in task_stats) <= records_per_split


def test_ledger_caches_raw_text_only_for_unparsed_records(spark, work, tmp_path):
    payloads = [message("a"), [message("b"), {"type": "page"}], "[]", None, " ", "{"]
    odd_data.write_table(
        tmp_path / f"{WEB}.parquet",
        odd_data.RECORD_SCHEMA,
        odd_data.build_record_rows(payloads, 0, 0),
    )
    ledger = Ledger(work.table("ledger"))
    source = DataSet(spark, str(tmp_path)).stream(WEB)
    cached_texts = []
    ingest_job = IngestJob(
        spark,
        work.ingest_settings(
            work.target().name, source, ledger_table=ledger.table.name
        ),
    )
    ingest_job.steps.append(
        lambda batch: cached_texts.extend(
            batch.records.select("text").dropna().collect()
        )
    )
    ingest_job.drain()
    counts_df = ledger.statement().select(
        "records", "blank", "malformed", "keyless", "loaded"
    )
    assert_same_rows(counts_df, [(6, 2, 1, 1, 2)])
    assert_same_rows(cached_texts, [(" ",), ("{",)])
