"""Run one ingest job per row of a settings table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from driftline.errors import SettingsError
from driftline.plans.layout import Layout
from driftline.plans.sizing import collect_bounded
from driftline.settings import IngestSettings, parse_interval
from driftline.sources.streams import StreamSource
from driftline.streaming.job import StreamJob
from driftline.streaming.sharing import SharedBatchCache
from driftline.threads import run_in_parallel

STATUS_OK = "ok"
MAX_APPLICATIONS = 10_000


@dataclass(frozen=True)
class Application:
    """One row of the settings table. ``status`` is ``"ok"`` or the error code of the first failed check."""

    name: str
    status: str
    settings: IngestSettings | None = None


def validate_applications(
    settings_df: DataFrame,
    streams: Mapping[str, StreamSource],
    tables: Collection[str],
    **shared_settings,
) -> list[Application]:
    """Validate manually entered settings against the known streams and tables. Invalid rows do not affect other rows.

    Args:
        settings_df: String columns ``app_name``, ``stream_name``, ``batch_interval``, ``cols`` and ``table_name``.
        shared_settings: Additional :class:`IngestSettings` arguments applied to every application.
    """

    def parse_settings(row: Row) -> IngestSettings:
        if row.stream_name not in streams:
            raise SettingsError("bad_stream", f"There is no stream {row.stream_name!r}")
        interval = parse_interval(row.batch_interval)
        layout = Layout.parse(row.cols)
        if row.table_name not in tables:
            raise SettingsError("no_table", f"There is no table {row.table_name!r}")
        return IngestSettings(
            app_name=row.app_name,
            sources=[streams[row.stream_name]],
            interval_seconds=interval,
            layout=layout,
            table=row.table_name,
            **shared_settings,
        )

    applications = []
    for row in collect_bounded(settings_df, MAX_APPLICATIONS, "applications"):
        try:
            applications.append(
                Application(row.app_name, STATUS_OK, parse_settings(row))
            )
        except SettingsError as error:
            applications.append(Application(row.app_name, error.code))
    return applications


def drain_all(spark: SparkSession, jobs: Sequence[StreamJob]) -> None:
    """Drain jobs in parallel. A failed job does not stop the others; its error is raised after all jobs finish.

    Jobs with the same sources are started consecutively and share a cache, so common batches are read and parsed once.
    """
    sources = [job.settings.sources for job in jobs]
    group_by_job = {job: sources.index(job.settings.sources) for job in jobs}
    caches = {
        group: SharedBatchCache()
        for group, size in Counter(group_by_job.values()).items()
        if size > 1
    }
    run_in_parallel(
        spark,
        lambda job: job.drain(caches.get(group_by_job[job])),
        sorted(jobs, key=group_by_job.get),
    )
