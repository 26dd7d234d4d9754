"""Tests that backfills, redrives and table rewrites can be interrupted and safely rerun."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftline import Batch, CatalogTable, Layout, Loader
from driftline.jobs.backfill import backfill_by_day, insert_missing
from driftline.jobs.compaction import compact, file_statistics, find_orphan_files
from driftline.jobs.handover import deliver_pending_records
from driftline.jobs.reflatten import reflatten
from driftline.jobs.repair import REMOVED, remove_duplicates
from driftline.jobs.retype import rescued_column_name, retype_columns
from driftline.queries.dataset import WEB, DataSet
from driftline.sinks.table import BATCH_COLUMN
from driftline.storage import SharedPath, generate_unique_token
from tests.support import build
from tests.support.build import collect_non_null_cells, keys, message
from tests.support.compare import assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def simulate_crash_in_method(method_name: str):
    return mock.patch.object(CatalogTable, method_name, side_effect=SimulatedCrash)


def simulate_crash_after_statements(spark, count: int, sql_fragment: str):
    """Patch `spark.sql` to run `count` statements containing `sql_fragment` and crash on the next match."""
    original_sql = spark.sql
    match_counter = itertools.count()

    def run_or_crash(statement: str):
        if sql_fragment in statement and next(match_counter) == count:
            raise SimulatedCrash
        return original_sql(statement)

    return mock.patch.object(spark, "sql", run_or_crash)


def test_backfill_skips_already_loaded_days(spark, work, tmp_path):
    archive = SharedPath(spark, str(tmp_path))
    loader = Loader(work.table("events"))
    for day in (1, 2):
        (tmp_path / f"archive_date=2025-03-0{day}").mkdir()
        (tmp_path / f"archive_date=2025-03-0{day}" / "lines.txt").write_text(
            json.dumps(message(f"day-{day}"))
        )
        assert backfill_by_day(archive, loader) == [dt.date(2025, 3, day)]
    assert keys(loader.table.read()) == ["day-1", "day-2"]


def test_insert_missing_is_idempotent(spark, work):
    loader = Loader(work.target())
    loader.load_records(build.records(spark, message("a", type="loaded")))
    payloads = (
        message("a", type="archived"),
        message("b", type="first"),
        message("b", type="second"),
    )
    archived_df = build.messages(spark, *payloads)
    for _ in range(2):
        insert_missing(archived_df, loader, order=["arrived_at"])
    assert collect_non_null_cells(loader.table.read()) == [
        {"MESSAGEID": "a", "TYPE": "loaded"},
        {"MESSAGEID": "b", "TYPE": "first"},
    ]


def test_shard_positions_advance_only_after_records_are_delivered(spark, work, odd_dir):
    dataset = DataSet(spark, str(odd_dir))
    positions = work.table("positions").create_from(dataset.table("shard_positions"))
    outbox = work.table("outbox")
    shards_df = dataset.table("shard_ranges").filter(col("stream_name") == WEB)

    def deliver_pending() -> int:
        return (
            deliver_pending_records(dataset.records(WEB), shards_df, positions, outbox)
            .agg(F.sum("pending"))
            .first()[0]
        )

    with simulate_crash_in_method("append"), pytest.raises(SimulatedCrash):
        deliver_pending()
    assert_same_rows(positions.read(), dataset.table("shard_positions").collect())
    delivered_count = deliver_pending()
    assert (deliver_pending(), outbox.read().count()) == (
        0,
        delivered_count,
    ) and delivered_count > 0


def test_remove_duplicates_archives_removed_rows_and_is_idempotent(spark, work):
    table = work.target()
    removed_table = work.table("removed")
    duplicate = message("a", traits={"n": 1})
    distinct = message("a", traits={"n": 2})
    for batch_number, payloads in enumerate([[duplicate] * 3, [duplicate, distinct]]):
        Loader(table).load_records(
            build.records(spark, *payloads), Batch("run", batch_number, ordered=False)
        )
    assert_same_rows(
        remove_duplicates(table, removed_table, stamp=BATCH_COLUMN).select(
            BATCH_COLUMN, REMOVED
        ),
        [(0, 3), (1, 0)],
    )
    assert_same_rows(
        remove_duplicates(table, removed_table, stamp=BATCH_COLUMN).select(REMOVED),
        [(0,), (0,)],
    )
    assert [row["TRAITS"] for row in collect_non_null_cells(table.read())] == [
        {"n": 1},
        {"n": 2},
    ]
    assert_same_rows(removed_table.read().select(BATCH_COLUMN), [(0,), (0,), (1,)])


@pytest.mark.parametrize("swaps", [0, 1])
def test_remove_duplicates_archives_each_row_once_when_retried_after_crash(
    spark, work, swaps
):
    df = spark.createDataFrame(
        [("a", 1)] * 3 + [("b", 2)] * 2, "MESSAGEID string, day int"
    )
    table = work.table("events").create_from(df, ["day"])
    removed_table = work.table("removed")
    with simulate_crash_after_statements(spark, swaps, "SET LOCATION"), pytest.raises(
        SimulatedCrash
    ):
        remove_duplicates(table, removed_table)
    remove_duplicates(table, removed_table)
    assert (keys(table.read()), keys(removed_table.read())) == (
        ["a", "b"],
        ["a", "a", "b"],
    )


def test_remove_duplicates_works_without_stamp_or_metadata_columns(spark, work):
    table = work.table("events").create_from(
        build.texts(spark, "a", "a", None, None).toDF("MESSAGEID")
    )
    remove_duplicates(table, work.table("removed"))
    assert_same_rows(table.read(), [("a",), (None,)])


def test_compaction_sizes_files_by_bytes_and_preserves_rows(spark, work):
    ids_df = spark.range(0, 9000, numPartitions=12)
    df = ids_df.selectExpr(
        "md5(string(id % 7000)) AS text", "if(id % 90 = 0, 0, 1) AS day"
    )
    table = work.table("events").create_from(df, ["day"])
    compact(table, file_bytes=100_000)
    file_counts = {
        row.partition[0]: row.files for row in file_statistics(table).collect()
    }
    assert file_counts["0"] == 1 < file_counts["1"] < 12
    assert_same_rows(table.read(), df.collect())


def test_compaction_writes_balanced_files_based_on_partition_size(spark, work):
    df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS text", "nullif(id % 2, 0) AS day"
    )
    table = work.table("events").create_from(df, ["day"])
    expected = [
        (row.partition, math.ceil(row.bytes / 80_000))
        for row in compact(table, file_bytes=80_000).collect()
    ]
    assert_same_rows(file_statistics(table).select("partition", "files"), expected)
    rows_per_file = [
        count
        for _, count in table.read()
        .groupBy(col("_metadata.file_path"))
        .count()
        .collect()
    ]
    assert max(rows_per_file) < 1.5 * min(rows_per_file)


def test_compaction_splits_high_row_count_files_without_creating_tiny_files(
    spark, work, monkeypatch
):
    monkeypatch.setattr("driftline.jobs.compaction.FILE_ROWS", 10)
    table = work.table("events").create_from(spark.range(0, 1000, numPartitions=8))
    compact(table, file_bytes=file_statistics(table).first().bytes)
    assert_same_rows(file_statistics(table).select("files", "table_rows"), [(4, 1000)])


def test_compaction_write_plan_has_no_sort(spark, work):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "id % 2 AS day")
    table = work.table("events").create_from(df, ["day"])
    plans = []

    def capture_write_plan(partitions, rows, check) -> None:
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table.name} SELECT * FROM {{rows}}", rows=rows
            )
            .first()
            .plan
        )

    with mock.patch.object(table, "replace", capture_write_plan):
        compact(table)
    assert "WriteFiles" in plans[0] and "Sort " not in plans[0]


@pytest.mark.parametrize("swaps", [0, 1])
def test_managed_table_reads_stay_consistent_when_compaction_is_interrupted(
    spark, swaps
):
    table = CatalogTable(spark, f"managed_{generate_unique_token()}").create(
        "MESSAGEID string"
    )
    batches = [
        Batch(run_id, batch_number)
        for run_id in ("one", "two")
        for batch_number in range(2)
    ]
    for key, batch in zip("abcd", batches):
        table.append(spark.sql(f"SELECT '{key}' AS MESSAGEID"), batch)
    with simulate_crash_after_statements(spark, swaps, "SET LOCATION"), pytest.raises(
        SimulatedCrash
    ):
        compact(table)
    assert keys(spark.newSession().table(table.name)) == list("abcd")
    compact(table)
    assert keys(spark.newSession().table(table.name)) == list("abcd")
    assert [row.files for row in file_statistics(table).collect()] == [1, 1] and all(
        map(table.holds, batches)
    )


def test_retype_columns_is_crash_safe_and_idempotent_and_preserves_batch_history(
    spark, work
):
    table = work.target()
    batch = Batch("run", 4)
    target_types = {"n": "bigint", "locale": "string"}
    Loader(table).load_records(
        build.records(spark, message("a", n="2", locale="de"), message("b", n=1.5)),
        batch,
    )
    original_rows = collect_non_null_cells(table.read())
    with simulate_crash_after_statements(spark, 1, "RENAME TO"), pytest.raises(
        SimulatedCrash
    ):
        retype_columns(table, target_types)
    assert collect_non_null_cells(table.read()) == original_rows
    assert (
        retype_columns(table, target_types),
        retype_columns(table, target_types),
    ) == (["N", "LOCALE"], [])
    retyped_df = table.read().select(
        "MESSAGEID", "N", "LOCALE", rescued_column_name("n")
    )
    assert_same_rows(retyped_df, [("a", 2, "de", None), ("b", None, None, "1.5")])
    assert table.holds(batch)


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_find_orphan_files_returns_only_files_replaced_by_rewrite(
    spark, work, partition_by
):
    df = spark.createDataFrame(
        [("a", "1 %"), ("b", None)], "MESSAGEID string, day string"
    )
    table = work.table("events").create_from(df, partition_by)
    work.table("events_too").create_from(df)
    for _ in range(2):
        table.replace(table.partitions(), table.read())
    assert find_orphan_files(table, dt.timedelta(hours=1)).isEmpty()

    for (path,) in find_orphan_files(table, dt.timedelta(0)).select("path").collect():
        Path(path.removeprefix("file:")).unlink()
    folders = [Path(folder.removeprefix("file:")) for folder in table.folders()]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for folder in folders
            for file in folder.rglob("*.parquet")
        )
        == 2
    )
    assert keys(table.read()) == keys(work.table("events_too").read()) == ["a", "b"]


def test_reflatten_matches_flattening_at_load_time(spark, work):
    payloads = [
        message("a", traits={"plan": "p", "address": {"city": "X"}}),
        message("b", traits="none"),
        message("c"),
    ]
    migrated_table = work.table("migrated")
    reference_table = work.table("flattened")
    Loader(migrated_table).load_records(build.records(spark, *payloads))
    Loader(reference_table, Layout.parse("traits")).load_records(
        build.records(spark, *payloads)
    )
    assert reflatten(migrated_table, "traits") == ["TRAITS_ADDRESS_CITY", "TRAITS_PLAN"]
    assert reflatten(migrated_table, "traits") == []
    assert collect_non_null_cells(migrated_table.read()) == collect_non_null_cells(
        reference_table.read()
    )
