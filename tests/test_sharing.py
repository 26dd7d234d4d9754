"""Tests for applications that drain the same stream concurrently. All messages here are synthetic."""

from __future__ import annotations

import threading
from dataclasses import replace

import pytest
from pyspark.sql.functions import udf

from driftline import IngestJob, Layout, StreamSource
from driftline.streaming.fleet import drain_all
from tests.support.build import FakeStream, collect_non_null_cells, keys, message
from tests.support.compare import assert_same_rows


@pytest.fixture
def inbox(tmp_path) -> FakeStream:
    return FakeStream(tmp_path)


@pytest.fixture
def application(spark, work, inbox):
    """Return a factory for jobs that load one file per batch into the named application's own table."""

    def create_job(
        name: str, source: StreamSource = inbox.source, **overrides
    ) -> IngestJob:
        rate_limited_source = replace(source, options={"maxFilesPerTrigger": "1"})
        return IngestJob(
            spark,
            work.ingest_settings(
                work.table(name).name, rate_limited_source, app_name=name, **overrides
            ),
        )

    return create_job


def synchronize_first_batch(*jobs: IngestJob) -> tuple[IngestJob, ...]:
    """Add a barrier that blocks each job in its first batch until all jobs reach theirs, even if one starts slowly."""
    barrier = threading.Barrier(len(jobs), timeout=120)
    seen_runs = set()

    def wait_on_first_batch(batch) -> None:
        if batch.id.run not in seen_runs:
            seen_runs.add(batch.id.run)
            barrier.wait()

    for job in jobs:
        job.steps.insert(0, wait_on_first_batch)
    return jobs


def test_applications_sharing_stream_read_each_record_once_and_apply_own_layouts(
    spark, application, inbox
):
    read_count = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted", udf(lambda payload: read_count.add(1) or payload, "binary")
    )
    source = replace(inbox.source, fields={"payload": "counted(payload)"})
    first_records = inbox.send(
        message("a", context={"os": "v1"}), {"messageId": None}, None, "", "junk"
    )
    inbox.send()
    inbox.deliver(first_records)
    flat_job = application("flat", source)
    nested_job = application("whole", source, layout=Layout())
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    drain_all(spark, synchronize_first_batch(flat_job, nested_job))

    assert (
        collect_non_null_cells(flat_job.read())
        == [{"MESSAGEID": "a", "CONTEXT_OS": "v1"}] * 2
    )
    assert (
        collect_non_null_cells(nested_job.read())
        == [{"MESSAGEID": "a", "CONTEXT": {"os": "v1"}}] * 2
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert read_count.value == 2 * len(first_records)


def test_applications_at_different_offsets_do_not_share_batches(
    spark, application, inbox
):
    inbox.send(message("backlog"))
    application("late", start_at="latest").drain()
    inbox.send(message("new"))
    latest_job = application("late")
    earliest_job = application("early")
    drain_all(spark, synchronize_first_batch(latest_job, earliest_job))
    assert (keys(latest_job.read()), keys(earliest_job.read())) == (
        ["new"],
        ["backlog", "new"],
    )


def test_applications_with_different_field_mappings_or_quarantine_settings_are_isolated(
    spark, work, application, inbox
):
    inbox.send(message("a"), "junk")
    quarantine = work.table("quarantine")
    default_job = application("plain")
    quarantine_job = application("careful", quarantine_table=quarantine.name)
    mapped_source = replace(
        inbox.source, fields={"payload": """replace(string(payload), '"a"', '"b"')"""}
    )
    mapped_job = application("mapped", mapped_source)
    drain_all(spark, synchronize_first_batch(default_job, mapped_job, quarantine_job))
    assert [keys(job.read()) for job in (default_job, quarantine_job, mapped_job)] == [
        ["a"],
        ["a"],
        ["b"],
    ]
    assert_same_rows(quarantine.read().select("raw"), [("junk",)])


def test_failed_application_does_not_stop_others_and_resumes_from_failed_batch(
    spark, application, inbox
):
    for key in "ab":
        inbox.send(message(key))
    failing_job = application("failing")
    healthy_job = application("healthy")
    failing_job.steps.insert(0, lambda batch: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        drain_all(spark, synchronize_first_batch(failing_job, healthy_job))
    assert (keys(failing_job.read()), keys(healthy_job.read())) == ([], ["a", "b"])

    drain_all(spark, [application("failing"), application("healthy")])
    assert keys(failing_job.read()) == keys(healthy_job.read()) == ["a", "b"]
