"""Tests for restarting an application in a new process, using an embedded Hive metastore persisted on disk."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import driftline
from tests.support.build import FakeStream, message

SUBPROCESS_ENV = os.environ | {
    "PYTHONPATH": os.pathsep.join(
        [str(Path(driftline.__file__).parents[1]), *sys.path]
    ),
    # These JVMs are too short-lived to benefit from the optimizing JIT compiler.
    "JAVA_TOOL_OPTIONS": os.environ.get("JAVA_TOOL_OPTIONS", "")
    + " -XX:TieredStopAtLevel=1",
}

DRAIN_AND_LIST_SCRIPT = """
from pyspark.sql import SparkSession
from driftline.cli import main

assert main(["ingest", "web.toml", "--drain"]) == main(["merge", "web.toml"]) == 0
rows = SparkSession.active().sql("SELECT concat(MESSAGEID, string(CONTEXT_N)) FROM events WHERE driftline_batch >= 0")
print(len(SparkSession.active().table("events").inputFiles()), "files")
print(*sorted(text for (text,) in rows.collect()))
"""


def test_restart_recovers_table_checkpoint_and_journal(tmp_path):
    inbox = FakeStream(tmp_path)
    (tmp_path / "web.toml").write_text(f"""
        app_name = "web"
        start_at = "earliest"
        flatten = "context"
        drop_redeliveries = true
        table = "events"
        table_dir = "{tmp_path / "tables"}"
        sources = [{{ name = "inbox", path = "{inbox.folder}", options = {{ maxFilesPerTrigger = "1" }} }}]

        [spark]
        "spark.master" = "local[2]"
        "spark.ui.enabled" = "false"
        "spark.sql.shuffle.partitions" = "2"
        "spark.sql.catalogImplementation" = "hive"
        "spark.checkpoint.dir" = "{tmp_path / "shared"}"
    """)

    def run_process() -> list[str]:
        result = subprocess.run(
            [sys.executable, "-c", DRAIN_AND_LIST_SCRIPT],
            cwd=tmp_path,
            env=SUBPROCESS_ENV,
            capture_output=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr.decode()[-3000:]
        return result.stdout.decode().splitlines()

    first_records = inbox.send(message("a", context={"n": 1}))
    assert run_process()[-1] == "a1"
    inbox.send(message("b", context={"n": 2, "new": True}))
    inbox.deliver(first_records)
    inbox.send(message("c", context={"n": 3}))
    # Each process has compacted its own batches into one file.
    assert run_process()[-2:] == ["2 files", "a1 b2 c3"]
