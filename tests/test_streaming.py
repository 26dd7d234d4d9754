"""Tests for the streaming job across micro-batches, crashes and restarts."""

from __future__ import annotations

import json
import logging
import os
import shutil
from contextlib import suppress
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from driftline import CatalogTable, IngestJob, Layout, Loader, StreamSource
from driftline.errors import (
    DottedNameError,
    MissingKeyError,
    NameCollisionError,
    TableStateError,
)
from driftline.jobs import versions
from driftline.jobs.compaction import file_statistics
from driftline.sinks.table import RUN_COLUMN
from driftline.streaming.fleet import drain_all
from driftline.streaming.ledger import Ledger
from driftline.streaming.monitor import FileBacklog, LagMonitor, compute_offset_lag
from driftline.streaming.registry import SchemaRegistry
from tests.support import odd_data
from tests.support.broker import Topic
from tests.support.build import FakeStream, collect_non_null_cells, keys, message
from tests.support.compare import assert_same_rows, get_query_plan


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(batch) -> None:
    raise SimulatedCrash


@pytest.fixture
def inbox(tmp_path) -> FakeStream:
    return FakeStream(tmp_path)


@pytest.fixture
def job(spark, work, inbox):
    """Return a factory for jobs that read the inbox. Each call simulates a restart of the same application."""
    table_name = work.table("events").name

    def create_job(*sources: StreamSource, **overrides) -> IngestJob:
        return IngestJob(
            spark,
            work.ingest_settings(table_name, *sources or [inbox.source], **overrides),
        )

    return create_job


def limit_to_one_file_per_trigger(inbox: FakeStream) -> StreamSource:
    return replace(inbox.source, options={"maxBytesPerTrigger": "1"})


def drain_until_crash(job: IngestJob) -> None:
    job.steps.append(crash)
    with suppress(SimulatedCrash):
        job.drain()


def test_schema_evolves_while_job_runs_on_interval_trigger(job, inbox):
    ingest_job = job(interval_seconds=1)
    query = ingest_job.start()
    try:
        for payload in (
            message("a", context={"os": "v1"}),
            message("b", context={"os": {"name": "v2"}}),
        ):
            inbox.send(payload)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_non_null_cells(ingest_job.table.read()) == [
        {"MESSAGEID": "a", "CONTEXT_OS": "v1"},
        {"MESSAGEID": "b", "CONTEXT_OS_NAME": "v2"},
    ]


def test_empty_and_malformed_batches_append_nothing(job, inbox):
    for payloads in ([message("a")], [], ["junk", None]):
        inbox.send(*payloads)
        job().drain()
    assert (keys(job().table.read()), len(job().table.partitions())) == (["a"], 1)


def test_start_at_latest_skips_backlog_only_on_first_run(job, inbox):
    for key in ("backlog", "later"):
        inbox.send(message(key))
        job(start_at="latest").drain()
    assert keys(job().table.read()) == ["later"]


def test_batch_replay_is_idempotent_for_all_outputs(job, work, inbox):
    ledger = Ledger(work.table("ledger"))
    registry = SchemaRegistry(work.table("registry"))
    quarantine = work.table("quarantine")
    monitor = work.table("monitor")
    output_settings = {
        "ledger_table": ledger.table.name,
        "registry_table": registry.table.name,
        "quarantine_table": quarantine.name,
        "monitor_table": monitor.name,
        "drop_redeliveries": True,
    }
    first_batch = inbox.send(message("a"), "junk")
    drain_until_crash(job(**output_settings))
    inbox.deliver(first_batch)
    job(**output_settings).drain()

    assert keys(job().table.read()) == ["a"]
    assert_same_rows(
        ledger.statement().select("records", "malformed", "loaded"), [(2, 1, 1)]
    )
    assert_same_rows(registry.read().select("path", "occurrences"), [("/messageId", 1)])
    assert_same_rows(quarantine.read().select("raw"), [("junk",)])
    assert_same_rows(monitor.read().select("records"), [(2,), (0,)])


def test_quarantine_does_not_cache_text_of_fully_loaded_records(job, work, inbox):
    quarantine = work.table("quarantine")
    cached_texts = []
    mixed = json.dumps([message("b"), {"messageid": "c"}])
    null_key = json.dumps({"messageId": None})
    inbox.deliver(
        inbox.send(
            message("a"),
            [message(""), message("a")],
            [],
            None,
            " ",
            b"junk\xff",
            mixed,
            null_key,
        )
    )
    ingest_job = job(quarantine_table=quarantine.name)
    ingest_job.steps.append(
        lambda batch: cached_texts.extend(
            batch.records.select("text").dropna().collect()
        )
    )
    ingest_job.drain()

    assert keys(ingest_job.read()) == sorted(["", "a", "a", "b"] * 2)
    expected_rejects = [
        (None, "malformed", "junk\ufffd"),
        (1, "no_key", mixed),
        (0, "no_key", null_key),
    ]
    assert_same_rows(
        quarantine.read().select("position", "reason", "raw"), expected_rejects * 2
    )
    assert_same_rows(cached_texts, [(" ",), ("junk\ufffd",), (mixed,), (null_key,)] * 2)


def test_batch_without_rejects_writes_no_quarantine_files(job, work, inbox):
    quarantine = work.table("quarantine")
    for payloads in ([], [message("a"), None, " ", []]):
        inbox.send(*payloads)
        job(quarantine_table=quarantine.name).drain()
    assert (keys(job().read()), quarantine.read().inputFiles()) == (["a"], [])


def test_type_mismatch_is_quarantined_with_raw_text(job, work, inbox):
    quarantine = work.table("quarantine")
    mismatched_payload = json.dumps(message("a", count=1.7))
    work.table("events").create("MESSAGEID string, COUNT bigint")
    inbox.send(mismatched_payload)
    job(quarantine_table=quarantine.name, on_misfit="quarantine").drain()
    assert_same_rows(
        quarantine.read().select("reason", "raw"), [("misfit", mismatched_payload)]
    )


def test_clearing_cache_after_each_step_does_not_change_results(spark, job, inbox):
    counts = []

    def recount_from_lineage(batch) -> None:
        spark.catalog.clearCache()
        counts.append(batch.records.count())

    first_batch = inbox.send(message("a"))
    job(drop_redeliveries=True).drain()
    inbox.deliver(first_batch + inbox.send(message("b")))
    uncached_job = job(drop_redeliveries=True)
    uncached_job.steps = [
        step_fn
        for step in uncached_job.steps
        for step_fn in (step, recount_from_lineage)
    ]
    uncached_job.drain()
    assert (keys(uncached_job.table.read()), counts) == (["a", "b"], [1, 1, 1])


@pytest.mark.usefixtures("either_join")
def test_upsert_is_idempotent_on_replay_and_ignores_stale_messages(job, inbox):
    stale_records = FakeStream(inbox.folder.parent, "elsewhere").send(
        message("a", type="older", context={"x": 1})
    )
    inbox.send(
        message("b", type="replaced"), message("a", type="replaced", context={"x": 2})
    )
    job(mode="upsert").drain()
    inbox.send(message("a", type="latest"))
    drain_until_crash(job(mode="upsert"))
    inbox.deliver(stale_records)
    job(mode="upsert").drain()
    expected = [
        {"MESSAGEID": "a", "TYPE": "latest"},
        {"MESSAGEID": "b", "TYPE": "replaced"},
    ]
    assert collect_non_null_cells(job(mode="upsert").read()) == expected
    job(mode="upsert").merge_batches()
    assert collect_non_null_cells(job().table.read()) == expected


def test_superseded_rows_stay_hidden_until_compaction_removes_them(job, inbox):
    expected = [
        {"MESSAGEID": "a", "TYPE": "latest"},
        {"MESSAGEID": "b", "TYPE": "kept"},
    ]
    first_batch = inbox.send(message("a", type="replaced"), message("b", type="kept"))
    job(mode="upsert", merge_every=1).drain()
    inbox.deliver(first_batch + inbox.send(message("a", type="latest")))
    job(mode="upsert").drain()
    with mock.patch.object(
        CatalogTable, "replace", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        job(mode="upsert").merge_batches()
    assert collect_non_null_cells(job(mode="upsert").read()) == expected
    job(mode="upsert").merge_batches()
    assert (
        collect_non_null_cells(job().table.read())
        == collect_non_null_cells(job(mode="upsert").read())
        == expected
    )


@pytest.mark.parametrize("table_rows", [100, 1000])
def test_upsert_writes_only_batch_rows_regardless_of_table_size(
    spark, job, inbox, table_rows
):
    upsert_job = job(mode="upsert")
    upsert_job.table.append(
        spark.range(table_rows).selectExpr("string(id) AS MESSAGEID")
    )
    old_files = set(upsert_job.table.read().inputFiles())
    inbox.send(*map(message, ["7", "7", "99", "new"]))
    upsert_job.drain()
    df = upsert_job.table.read()
    assert old_files < set(df.inputFiles())
    assert (
        df.filter(df[RUN_COLUMN] == upsert_job.run_id).count(),
        upsert_job.read().count(),
    ) == (3, table_rows + 1)


def test_mostly_streamed_table_is_scanned_once_for_versions_and_once_for_rows(
    job, inbox
):
    inbox.send(message("a"), message("b"))
    upsert_job = job(mode="upsert")
    upsert_job.drain()
    with mock.patch.object(versions, "fits_broadcast") as mock_fits_broadcast:
        plan = get_query_plan(upsert_job.read().select("MESSAGEID"))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert sorted("seq_num" in scan for scan in scans) == [False, True]
    mock_fits_broadcast.assert_not_called()


@pytest.mark.parametrize("with_ledger", [False, True])
def test_upsert_caches_records_only_if_another_step_reads_them(
    job, work, inbox, monkeypatch, with_ledger
):
    cache_states, original_unpack = [], Loader.unpack

    def spy_unpack(loader, parsed_df):
        cache_states.append(parsed_df.is_cached)
        return original_unpack(loader, parsed_df)

    monkeypatch.setattr(Loader, "unpack", spy_unpack)
    inbox.send(
        message("a", type="replaced"),
        "junk",
        None,
        {"messageId": None},
        message("a", type="latest"),
    )
    upsert_job = job(
        mode="upsert", ledger_table=work.table("ledger").name if with_ledger else None
    )
    upsert_job.drain()
    assert (collect_non_null_cells(upsert_job.read()), cache_states) == (
        [{"MESSAGEID": "a", "TYPE": "latest"}],
        [with_ledger],
    )


def test_small_upsert_into_large_table_uses_broadcast_semi_join(spark, job, inbox):
    upsert_job = job(mode="upsert")
    upsert_job.table.append(spark.range(10_000).selectExpr("string(id) AS MESSAGEID"))
    inbox.send(message("7"))
    upsert_job.drain()
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(upsert_job.read())


@pytest.mark.parametrize("mostly_fresh", [False, True])
def test_upsert_preserves_null_keys_and_duplicates_of_unmatched_keys(
    spark, job, inbox, monkeypatch, mostly_fresh
):
    monkeypatch.setattr(versions, "_is_mostly_fresh", lambda table, df: mostly_fresh)
    unchanged_rows = [
        (None, "old"),
        (None, "old"),
        ("twice", "old"),
        ("twice", "old"),
        ("bare", None),
    ]
    superseded_rows = [("a", "old"), ("a", "old"), ("", "old")]
    existing_df = spark.createDataFrame(
        unchanged_rows + superseded_rows, "MESSAGEID string, TYPE string"
    )
    upsert_job = job(mode="upsert")
    upsert_job.table.add_columns(existing_df.schema.fields[1:])
    upsert_job.table.append(existing_df.coalesce(2))
    records = inbox.send(
        message("a"),
        message("", type="new"),
        message("b", type="new"),
        {"messageId": None},
        None,
        "",
    )
    upsert_job.drain()
    inbox.deliver(records)
    upsert_job.drain()

    expected = [*unchanged_rows, ("a", None), ("", "new"), ("b", "new")]
    assert_same_rows(upsert_job.read().select("MESSAGEID", "TYPE"), expected)
    upsert_job.merge_batches()
    assert_same_rows(upsert_job.table.read().select("MESSAGEID", "TYPE"), expected)


def test_auto_compaction_limits_partitions_and_files_without_losing_state(
    job, work, inbox
):
    ledger = Ledger(work.table("ledger"))
    ingest_job = job(
        ledger_table=ledger.table.name, drop_redeliveries=True, merge_every=3
    )
    records = []
    with ingest_job.unpaced() as query:
        for key in "abcde":
            records += inbox.send(message(key))
            query.processAllAvailable()
        inbox.deliver(records)
        query.processAllAvailable()
    assert keys(ingest_job.table.read()) == list("abcde")
    assert_same_rows(ledger.statement().groupBy().sum("loaded"), [(5,)])
    file_counts = [
        [row.files for row in file_statistics(table).collect()]
        for table in ingest_job.catalog_tables()
    ]
    assert file_counts == [[1, 1]] * 3


def test_fan_out_routes_by_case_sensitive_type_and_is_idempotent_on_replay(job, inbox):
    inbox.send(
        message("a", type="page", n=1),
        message("b", type="Page"),
        message("c", type=5),
        message("d"),
    )
    drain_until_crash(job(mode="fan_out"))
    inbox.send(message("e", type="page"))
    job(mode="fan_out").drain()
    tables = job(mode="fan_out").routed_tables()
    keys_by_route = {route: keys(table.read()) for route, table in tables.items()}
    assert keys_by_route == {None: ["c", "d"], "Page": ["b"], "page": ["a", "e"]}
    assert [
        route for route, table in tables.items() if "N" in table.schema().names
    ] == ["page"]


def test_schema_is_inferred_per_interval_across_batch_boundaries_and_crashes(
    job, work, inbox
):
    mismatches = work.table("aside")
    overrides = {
        "new_columns": "inferred",
        "exact_kinds": True,
        "on_misfit": "aside",
        "misfit_table": mismatches.name,
    }
    overrides["layout"] = Layout.parse("context", mixed_paths="whole")
    for key, n, os_value in (
        ("a", 1, {"name": "x"}),
        ("b", 1.5, "y"),
        ("c", "2", {"name": "z"}),
    ):
        inbox.send(message(key, n=n, context={"os": os_value}), seconds_apart=3)
    drain_until_crash(job(limit_to_one_file_per_trigger(inbox), **overrides))
    for _ in range(2):
        job(limit_to_one_file_per_trigger(inbox), **overrides).drain()
    assert collect_non_null_cells(job().table.read()) == [
        {"MESSAGEID": "a", "CONTEXT_OS": '{"name":"x"}', "N": 1.0},
        {"MESSAGEID": "b", "CONTEXT_OS": "y", "N": 1.5},
        {"MESSAGEID": "c", "CONTEXT_OS_NAME": "z"},
    ]
    assert_same_rows(
        mismatches.read().selectExpr("message_key", "column_name", "to_json(value)"),
        [("c", "N", '"2"')],
    )


def test_rejoin_joins_rows_per_interval_across_batch_boundaries(job, inbox):
    for index in range(3):
        inbox.send(message("a", type=index, context={"n": index}), seconds_apart=3)
        job(mode="rejoin").drain()
    pairs = [
        (row["TYPE"], row["CONTEXT_N"])
        for row in collect_non_null_cells(job().table.read())
    ]
    assert_same_rows(pairs, [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)])


class TestStrictMode:
    @pytest.mark.parametrize("rate_limited", [False, True])
    def test_joins_and_infers_types_per_interval_regardless_of_rate_limit(
        self, job, inbox, rate_limited
    ):
        for n in (1, "two", 3, 4, 5.5, 6):
            inbox.send(message("a", context={"n": n}), seconds_apart=2)
        strict_job = job(
            limit_to_one_file_per_trigger(inbox) if rate_limited else inbox.source,
            mode="strict",
        )
        strict_job.drain()
        result_df = strict_job.table.read().selectExpr("to_json(CONTEXT_N)")
        assert_same_rows(
            result_df, zip(['"1"', '"two"', '"3"'] * 3 + ["4.0", "5.5"] * 2 + ["6"])
        )

    def test_out_of_order_record_is_assigned_to_its_interval_within_allowed_lateness(
        self, job, inbox
    ):
        rows = odd_data.build_record_rows(
            [message("a", context={"n": n}) for n in (1, 2.5, 3, 4, 5)], seconds_apart=4
        )
        for index in (0, 2, 1, 4, 3):
            inbox.deliver([rows[index]])
        strict_job = job(
            limit_to_one_file_per_trigger(inbox), mode="strict", lateness_seconds=4
        )
        strict_job.drain()
        result_df = strict_job.table.read().selectExpr("to_json(CONTEXT_N)")
        assert_same_rows(result_df, zip(["1.0", "2.5"] * 2 + ["3", "4", "5"]))

    def test_intervals_before_failure_are_loaded_exactly_once(self, job, inbox):
        inbox.send(
            message("before"),
            "junk",
            message("after"),
            message("last"),
            seconds_apart=10,
        )
        for _ in range(2):
            with pytest.raises(MissingKeyError):
                job(mode="strict").drain()
        assert keys(job().table.read()) == ["before"]

    def test_widens_types_joins_duplicate_keys_and_adds_corrupt_record_column(
        self, job, inbox
    ):
        first = message("a", n=1, context={"os": "v1"})
        second = message("a", n=1.5, context={"os": {"name": "v2"}})
        inbox.send(
            first, second | {"_metadata": 1, "properties": {"p": 1}}, {"n": 2}, "junk"
        )
        strict_job = job(mode="strict", layout=Layout.as_typed("context, properties"))
        strict_job.drain()
        result_df = strict_job.table.read()
        assert {"_CORRUPT_RECORD", "PROPERTIES"} <= set(
            result_df.columns
        ) and "_METADATA" not in result_df.columns
        pairs = [
            (row["N"], row["CONTEXT_OS"]) for row in collect_non_null_cells(result_df)
        ]
        assert_same_rows(
            pairs,
            [(n, os_value) for n in (1.0, 1.5) for os_value in ("v1", '{"name":"v2"}')],
        )

    @pytest.mark.parametrize(
        ("content", "error"),
        [
            (message("a", context={"geo.city": 1}), DottedNameError),
            (message("a", context={"a": 1}, context_a=2), NameCollisionError),
            (message("a", userId=1, userid=2), NameCollisionError),
            ("junk", MissingKeyError),
        ],
    )
    def test_schema_violation_fails_job(self, job, inbox, content, error):
        inbox.send(content)
        with pytest.raises(error):
            job(mode="strict").drain()


def test_any_streaming_format_can_be_mapped_to_records(job, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "1.json").write_text(
        json.dumps(message("é")) + "\n\n", encoding="utf-8"
    )
    fields = {
        "payload": "value",
        "seq_num": "NULL",
        "sub_seq_num": "0",
        "partition_key": "NULL",
        "arrived_at": "now()",
    }
    text_job = job(
        StreamSource("lines", str(tmp_path / "lines"), format="text", fields=fields)
    )
    text_job.drain()
    assert keys(text_job.table.read()) == ["é"]
    with pytest.raises(PySparkException, match="without a seq_num"):
        job(*text_job.settings.sources, app_name="once", drop_redeliveries=True).drain()


def test_broker_source_starts_from_latest_offset(spark, job, work, tmp_path):
    topic = Topic(spark, tmp_path)
    monitor = work.table("readings")
    for key in ("backlog", "later"):
        topic.send(message(key))
        job(topic.source, start_at="latest", monitor_table=monitor.name).drain()
    assert keys(job().table.read()) == ["later"]
    assert_same_rows(
        LagMonitor(monitor, [topic.source], 5)
        .read()
        .select("records", "backlog_records"),
        [(1, 0)],
    )


def test_offset_lag_is_summed_across_partitions():
    assert (
        compute_offset_lag(
            {"topic": {"0": 5, "1": 7}}, {"topic": {"0": 9, "1": 7, "2": 3}}
        )
        == 7
    )
    assert compute_offset_lag({"logOffset": 1}, None) == 0


def test_preview_logs_ten_records_per_batch(job, inbox, caplog):
    inbox.send(*(message(f"m{index}") for index in range(12)))
    with caplog.at_level(logging.INFO, "driftline"):
        job(preview=True).drain()
    logged_messages = [
        json.loads(record.args[-1])
        for record in caplog.records
        if record.name.startswith("driftline")
    ]
    assert logged_messages == [message(f"m{index}") for index in range(10)]


def test_checkpoint_without_target_table_raises_error(spark, job, inbox):
    inbox.send(message("a"))
    job().drain()
    spark.sql(f"DROP TABLE {job().table.name}")
    with pytest.raises(TableStateError):
        job()


def test_batches_are_not_treated_as_replays_after_checkpoint_deletion(
    job, inbox, tmp_path
):
    inbox.send(message("a"))
    job(progress_dir=str(tmp_path)).drain()
    (offsets_dir,) = tmp_path.rglob("offsets")
    shutil.rmtree(offsets_dir.parent)
    inbox.send(message("b"))
    job(progress_dir=str(tmp_path)).drain()
    assert keys(job().table.read()) == ["a", "a", "b"]


def test_file_backlog_reads_new_files_once_and_skips_old_files(spark, inbox):
    inbox.send(*map(message, "abc"))
    # Deliberately invalid Parquet, so any attempt to read the file fails.
    (inbox.folder / "old.parquet").write_text("not Parquet")
    os.utime(inbox.folder / "old.parquet", (0, odd_data.timestamp_at(-1).timestamp()))
    backlog = FileBacklog(spark, inbox.source)
    assert backlog.waiting_after(odd_data.timestamp_at(0)) == [
        (2, odd_data.timestamp_at(3))
    ]
    (inbox.folder / "0.parquet").write_text("not Parquet")
    inbox.send(message("d"))
    assert backlog.waiting_after(odd_data.timestamp_at(0)) == [
        (2, odd_data.timestamp_at(3)),
        (1, odd_data.timestamp_at(4.5)),
    ]
    assert backlog.waiting_after(odd_data.timestamp_at(3)) == [
        (1, odd_data.timestamp_at(4.5))
    ]


def test_failing_application_does_not_stop_other_applications(spark, job, inbox):
    inbox.send(message("a"))
    failing_job = job(app_name="failing")
    healthy_job = job(app_name="healthy")
    failing_job.steps.insert(0, crash)
    with pytest.raises(SimulatedCrash):
        drain_all(spark, [failing_job, healthy_job])
    assert keys(healthy_job.table.read()) == ["a"]
