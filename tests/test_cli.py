"""End-to-end CLI tests, from the settings file to the rows in the target table."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql.functions import isnull

from driftline.cli import main
from driftline.jobs.compaction import file_statistics
from driftline.plans.names import bookkeeping
from driftline.queries import all_queries
from tests.support.build import FakeStream, collect_non_null_cells, keys, message


def test_runs_ingest_and_maintenance_commands_from_settings_file(spark, work, tmp_path):
    stream = FakeStream(tmp_path)
    table = work.table("events")
    settings_file = tmp_path / "web.toml"
    settings_file.write_text(f"""
        app_name = "web"
        start_at = "earliest"
        flatten = "context"
        lineage = ["arrived_at"]
        table = "{table.name}"
        quarantine_table = "{work.table("quarantine").name}"
        table_dir = "{work.table_dir}"
        progress_dir = "{work.progress_dir}"

        [[sources]]
        name = "inbox"
        path = "{stream.folder}"
    """)
    partition_dir = tmp_path / "archive" / "archive_date=2025-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "lines.txt").write_text(
        "\n".join(
            map(json.dumps, [message("a", context={"n": 1}), {"message_id": "e"}])
        )
    )

    def run_command(command: str, *args: str) -> None:
        assert main([command, str(settings_file), *args]) == 0

    run_command("check")
    for payloads in (
        [message("a", context={"n": 1})],
        [message("b", traits={"plan": "p"}), {"message_id": "c"}],
        [message("d")],
    ):
        stream.send(*payloads)
        run_command("ingest", "--drain")
    run_command("backfill", str(partition_dir.parent))
    run_command("redrive")
    run_command("merge")
    assert [
        row.files
        for row in file_statistics(table).collect()
        if row.partition[0].startswith("web@")
    ] == [1]
    run_command("compact")
    run_command("repair", work.table("removed").name)
    run_command("reflatten", "traits")
    run_command("retype", "context_n=bigint")
    run_command("leftovers", str(tmp_path / "leftovers"), "--older-than-hours", "0")
    orphan_files = spark.read.text(str(tmp_path / "leftovers")).collect()
    assert orphan_files
    for (path,) in orphan_files:
        Path(path.removeprefix("file:")).unlink()

    assert collect_non_null_cells(table.read()) == [
        {"MESSAGEID": "a", "CONTEXT_N": 1},
        {"MESSAGEID": "b", "TRAITS_PLAN": "p"},
        {"MESSAGEID": "c", "MESSAGE_ID": "c"},
        {"MESSAGEID": "d"},
        {"MESSAGEID": "e", "MESSAGE_ID": "e"},
    ]
    assert keys(table.read().filter(isnull(bookkeeping("arrived_at")))) == ["a", "e"]


def test_invalid_settings_exit_with_single_line_error(tmp_path, capsys):
    (tmp_path / "web.json").write_text('{"app_name": "web", "table": "events"}')
    assert main(["ingest", str(tmp_path / "web.json")]) == 1
    assert (
        capsys.readouterr().err
        == "driftline: An application needs one or more streams with different names\n"
    )


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        main(["query", "flatten_one", str(odd_dir), "--output", str(tmp_path / "flat")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "flat")).count() == 5
