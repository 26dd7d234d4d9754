"""A fake message broker: a streaming source that is read by offset rather than by listing files."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from driftline import StreamSource


class Topic:
    """A topic backed by a JSON Lines file, with a streaming data source that emits each message and its offset."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self._log = log_path = base_dir / "topic.log"

        # Define these classes locally so they are pickled by value and Spark workers don't need to import them.
        class Reader(DataSourceStreamReader):
            def initialOffset(self) -> dict:
                return {"line": 0}

            def latestOffset(self) -> dict:
                return {"line": len(log_path.read_text().splitlines())}

            def partitions(self, start: dict, end: dict) -> list[InputPartition]:
                return [InputPartition(slice(start["line"], end["line"]))]

            def read(self, partition: InputPartition):
                yield from list(enumerate(log_path.read_text().splitlines()))[
                    partition.value
                ]

        class Broker(DataSource):
            def schema(self) -> str:
                return "offset bigint, value string"

            def streamReader(self, schema) -> Reader:
                return Reader()

        spark.dataSource.register(Broker)
        fields = {
            "payload": "value",
            "seq_num": "offset",
            "sub_seq_num": "0",
            "partition_key": "NULL",
        }
        self.source = StreamSource(
            "topic", format="Broker", fields=fields | {"arrived_at": "now()"}
        )

    def send(self, payload: dict) -> None:
        with self._log.open("a") as log_file:
            print(json.dumps(payload), file=log_file)
