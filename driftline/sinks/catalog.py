"""Tables in Spark's catalog."""

from __future__ import annotations

import dataclasses
import json
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from driftline.errors import TableStateError
from driftline.plans.names import sql_name, sql_string
from driftline.session import session_defaults, get_settings_for_row_width
from driftline.sinks.run_log import RunMarker, Phase, RunLog
from driftline.sinks.table import BATCH_COLUMN, RUN_COLUMN, Batch, find_missing_fields
from driftline.storage import SharedPath, generate_unique_token

# Partition column values as strings. An unpartitioned table has a single partition, ().
Partition = tuple[str, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_MARKER = ".version-"
# The Hive metastore has no variant type, so adding a variant column requires a Spark-managed schema from the start.
_SKIP_HIVE_METADATA = "skipHiveMetadata"
# Distinguishes a table from an earlier one at the same location, whose run logs must be ignored.
_TABLE_ID_PROPERTY = "driftline.id"
_V2_TABLE_UNSUPPORTED_ERROR = "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE"
_MAX_ALTER_ATTEMPTS = 5
# Adding a column is a read-modify-write of the catalog schema, so it must be serialized across threads.
_ALTER_LOCK = threading.Lock()


class CatalogTable:
    """A table in the session's catalog, created at ``location`` or, by default, in the warehouse directory.

    A table is *replay-safe* if it is partitioned by run and batch. Each batch is then staged in a new directory,
    so failed writes leave no partial rows, replayed batches are skipped, and multiple runs can append concurrently.
    Batches of an ordered run share a partition, named after the first batch, until it is closed: renaming the
    run's marker commits a batch, and its files are then moved into the partition. All other tables, regardless of
    format or catalog, use a plain insert.

    No method deletes or overwrites data files. :func:`~driftline.jobs.compaction.find_orphan_files` lists the
    files orphaned by rewrites.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._new_location = location

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(
        self,
        schema: StructType | str,
        *,
        replay_safe: bool = True,
        partition_by: Sequence[str] = (),
    ) -> CatalogTable:
        """Create an empty Parquet table from a schema or DDL string, if it does not already exist."""
        schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = list(schema)
        if replay_safe:
            fields += find_missing_fields(
                [
                    StructField(RUN_COLUMN, StringType()),
                    StructField(BATCH_COLUMN, LongType()),
                ],
                schema,
            )
            partition_by = [*partition_by, RUN_COLUMN, BATCH_COLUMN]
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({_columns_ddl(fields)}) USING parquet"
        statement += f" OPTIONS ({_SKIP_HIVE_METADATA} true)"
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
        if self._new_location:
            SharedPath(self.spark, self._new_location).make_folder()
            statement += f" LOCATION {sql_string(self._new_location)}"
        self.spark.sql(
            f"{statement} TBLPROPERTIES ('{_TABLE_ID_PROPERTY}' = '{generate_unique_token()}')"
        )
        return self

    def create_from(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Create the table from a DataFrame. The table must not already exist."""
        options = {_SKIP_HIVE_METADATA: True} | (
            {"path": self._new_location} if self._new_location else {}
        )
        with session_defaults(
            df.sparkSession, get_settings_for_row_width(len(df.columns))
        ):
            df.write.saveAsTable(
                self.name,
                format="parquet",
                partitionBy=list(partition_by) or None,
                **options,
            )
        return self

    def schema(self) -> StructType:
        if not self._details:
            return self.read().schema
        # A full refresh would compare the table with every cached plan, which is quadratic in the column count.
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().invalidateCachedTable(
            session_state.sqlParser().parseTableIdentifier(self.name)
        )
        return self.spark.table(self.name).schema

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Refresh and read the table, optionally filtered to the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.filter(self._lies_in(partitions, df.schema))

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_property(self, name: str, value: str) -> None:
        with _ALTER_LOCK:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({sql_string(name)} = {sql_string(value)})"
            )

    def add_columns(self, fields: Sequence[StructField]) -> StructType:
        """Add columns in one statement. Columns already added by a concurrent writer are left unchanged."""
        missing_fields = list(fields)
        with _ALTER_LOCK:
            for _ in range(_MAX_ALTER_ATTEMPTS):
                try:
                    if missing_fields:
                        self.spark.sql(
                            f"ALTER TABLE {self.name} ADD COLUMNS ({_columns_ddl(missing_fields)})"
                        )
                except AnalysisException:
                    if len(find_missing_fields(missing_fields, self.schema())) == len(
                        missing_fields
                    ):
                        raise
                # Re-reading the schema also detects a lost update caused by a writer in another process.
                schema = self.schema()
                missing_fields = find_missing_fields(fields, schema)
                if not missing_fields:
                    return schema
        raise TableStateError(
            f"Other writers keep {self.name} from gaining {[field.name for field in missing_fields]}"
        )

    @cached_property
    def partition_columns(self) -> list[str]:
        return self._details.get("partition_columns", [])

    @property
    def replay_safe(self) -> bool:
        return self.partition_columns[-2:] == [RUN_COLUMN, BATCH_COLUMN]

    def folders(self) -> list[str]:
        """List all directories the table has been written to. Each rewrite of an unpartitioned table adds one."""
        parent, name = self._first_location()
        return [
            folder.uri
            for folder in parent.folders(f"{name}*")
            if folder.name.partition(_VERSION_MARKER)[0] == name
        ]

    def partitions(self) -> list[Partition]:
        if not self.partition_columns:
            return [()]
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(map(_parse_partition_value, row[0].split("/")))
            for row in partition_rows
        ]

    def closed_partitions(self, run_prefix: str = "") -> list[Partition]:
        """Close and return the partitions of runs matching ``run_prefix`` (all by default) for safe rewriting.

        In a replay-safe table, closed partitions receive no more rows because later batches start new partitions.
        """
        if not self.replay_safe:
            return self.partitions()
        self.finish_appends()
        partitions = [
            partition
            for partition in self.partitions()
            if partition[-2].startswith(run_prefix)
        ]
        self._close(partitions)
        return partitions

    def ordered_runs(self) -> list[str]:
        """List runs that appended batches in increasing order, as streams do. Only replay-safe tables track this."""
        return (
            [run_log.run for run_log in RunLog.all_in(self._logs)]
            if self.replay_safe
            else []
        )

    def finish_appends(self) -> None:
        """Recover batches committed just before a crash by moving their remaining staged files into place."""
        for run_log in RunLog.all_in(self._logs) if self.replay_safe else ():
            self._settled(run_log)

    def partition_of_row(self) -> Column:
        """Return an array column named ``partition`` with the :data:`Partition` of each row from :meth:`read`."""
        return expr(self._partition_sql).alias("partition")

    def holds(self, batch: Batch) -> bool:
        """Return whether a batch is known to be committed. Only replay-safe tables track this."""
        if not self.replay_safe:
            return False
        if batch.ordered:
            marker = self._settled(RunLog(self._logs, batch.run))
            return marker is not None and batch.number <= marker.last
        spec = (
            f"{RUN_COLUMN} = {sql_string(batch.run)}, {BATCH_COLUMN} = {batch.number:d}"
        )
        return bool(
            self.spark.sql(f"SHOW PARTITIONS {self.name} PARTITION ({spec})").head()
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.replay_safe:
            self._insert(df)
            return
        batch = batch or Batch.one_off()
        if self.holds(batch):
            return
        batch_dir = (
            self._location() / f"batch-{batch.number:06d}-{generate_unique_token()}"
        )
        partition_dirs = self._write(df, batch_dir, self.partition_columns[:-2])
        if not batch.ordered:
            self._add_partitions(partition_dirs, batch.run, batch.number)
            return
        run_log = RunLog(self._logs, batch.run)
        committed = False
        while not committed:
            marker = self._settled(run_log)
            first_batch = (
                marker.first if marker and marker.phase == Phase.OPEN else batch.number
            )
            committed = run_log.advance(
                marker,
                RunMarker(batch.number, Phase.ADDING, first_batch, batch_dir.name),
            )
        self._settled(run_log)
        batch_dir.delete()

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the contents of some :meth:`closed_partitions` with ``df``, which may be derived from them.

        All rows are first written to a new directory, and ``validate`` can reject the output by
        raising. Each partition is then swapped atomically in the catalog, so a failure at any point
        leaves it with either all old or all new data. Writers to a table that is not replay-safe must
        be paused during the rewrite, or their rows are orphaned in the old directory.
        """
        self._close(partitions)
        if self.partition_columns:
            output_dir = self._location() / f"rewrite-{generate_unique_token()}"
        else:
            parent, name = self._first_location()
            output_dir = parent / f"{name}{_VERSION_MARKER}{generate_unique_token()}"
        partition_dirs = self._write(df, output_dir, self.partition_columns)
        if validate is not None:
            validate(
                self.spark.read.load(
                    output_dir.uri, format=self._details["provider"], schema=df.schema
                )
            )
        empty_partitions = [
            partition for partition in partitions if partition not in partition_dirs
        ]
        for index, partition in enumerate(empty_partitions):
            partition_dirs[partition] = output_dir / f"emptied-{index}"
            partition_dirs[partition].make_folder()
        for partition, path in partition_dirs.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._clause(partition)} SET LOCATION {sql_string(path.uri)}"
            )

    def replace_whole(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``, whose column types may differ. Writers must be paused meanwhile.

        The catalog cannot change a column's type, so the data is written to a new table that is then swapped in by
        renaming. The old table is kept as ``<name>_former_<token>``; its rename is rolled back if the swap fails.
        """
        parent, folder_name = self._first_location()
        token = generate_unique_token()
        location = parent / f"{folder_name}{_VERSION_MARKER}{token}"
        new_table = CatalogTable(self.spark, f"{self.name}_next_{token}", location.uri)
        new_table.create_from(df, self.partition_columns)
        for run_log in RunLog.all_in(self._logs):
            RunLog(new_table._logs, run_log.run).advance(
                None, dataclasses.replace(run_log.mark(), phase=Phase.CLOSED)
            )

        backup_name = f"{self.name}_former_{token}"
        self._rename(self.name, backup_name)
        try:
            self._rename(new_table.name, self.name)
        except Exception:
            self._rename(backup_name, self.name)
            raise
        finally:
            del self._details

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    @property
    def _logs(self) -> SharedPath:
        return (
            self._location()
            / f"_runs{self._details.get('table_properties', {}).get(_TABLE_ID_PROPERTY, '')}"
        )

    def _close(self, partitions: Collection[Partition]) -> None:
        keys_to_close = {partition[-2:] for partition in partitions}
        for run_log in RunLog.all_in(self._logs) if self.replay_safe else ():
            while (
                (marker := self._settled(run_log))
                and marker.phase == Phase.OPEN
                and (run_log.run, str(marker.first)) in keys_to_close
            ):
                run_log.advance(marker, dataclasses.replace(marker, phase=Phase.CLOSED))

    def _settled(self, run_log: RunLog) -> RunMarker | None:
        """Move any staged files of a run's last batch into place and return its marker. Any caller may do the move."""
        while (marker := run_log.mark()) and marker.phase == Phase.ADDING:
            staging_dir = self._location() / marker.staging
            target_dir = self._home(run_log, marker.first)
            try:
                partition_dirs = self._move_files(staging_dir, target_dir)
                if marker.first == marker.last or len(self.partition_columns) > 2:
                    self._add_partitions(partition_dirs, run_log.run, marker.first)
            except Py4JJavaError:
                # The batch's original writer may have finished concurrently and removed the staging directory.
                if run_log.mark() == marker:
                    raise
            run_log.advance(marker, dataclasses.replace(marker, phase=Phase.OPEN))
        return marker

    def _home(self, run_log: RunLog, first_batch: int) -> SharedPath:
        return (
            self._location()
            / f"{run_log.logs.name.lstrip('_')}-{run_log.safe_name}-{first_batch:06d}"
        )

    def _move_files(
        self, staging_dir: SharedPath, target_dir: SharedPath
    ) -> dict[Partition, SharedPath]:
        partition_dirs = {}
        for values, source_dir in _list_partition_dirs(
            staging_dir, len(self.partition_columns) - 2
        ).items():
            partition_dirs[values] = SharedPath(
                self.spark,
                target_dir.uri + source_dir.uri.removeprefix(staging_dir.uri),
            )
            partition_dirs[values].make_folder()
            for name in source_dir.names("part-*"):
                (source_dir / name).move_unless_gone(partition_dirs[values] / name)
        return partition_dirs

    def _add_partitions(
        self, partition_dirs: dict[Partition, SharedPath], run: str, batch_number: int
    ) -> None:
        clauses = [
            f"{self._clause((*values, run, str(batch_number)))} LOCATION {sql_string(path.uri)}"
            for values, path in partition_dirs.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _insert(self, df: DataFrame) -> None:
        input_columns = set(df.columns)
        select_exprs = (
            (
                sql_name(field.name)
                if field.name in input_columns
                else f"CAST(NULL AS {_type_sql(field.dataType)})"
            )
            for field in self.schema()
        )
        aligned_df = df.selectExpr(*select_exprs)
        # A streaming micro-batch has its own session, which caches the old schema.
        df.sparkSession.catalog.refreshTable(self.name)
        with session_defaults(
            df.sparkSession, get_settings_for_row_width(len(df.columns))
        ):
            aligned_df.write.insertInto(self.name)

    def _write(
        self, df: DataFrame, output_dir: SharedPath, partition_by: Sequence[str]
    ) -> dict[Partition, SharedPath]:
        with session_defaults(
            df.sparkSession, get_settings_for_row_width(len(df.columns))
        ):
            df.write.save(
                output_dir.uri,
                format=self._details["provider"],
                partitionBy=list(partition_by) or None,
            )
        return _list_partition_dirs(output_dir, len(partition_by))

    def _lies_in(self, partitions: Collection[Partition], schema: StructType) -> str:
        """Build a SQL predicate from simple partition column comparisons, so the metastore can prune partitions."""

        def build_in_predicate(name: str, values: Sequence[str]) -> str:
            data_type = _type_sql(schema[name].dataType)
            literals = [
                f"CAST({sql_string(value)} AS {data_type})"
                for value in values
                if value != _NULL_PARTITION
            ]
            conditions = [f"IN ({', '.join(literals)})"] * bool(literals) + [
                "IS NULL"
            ] * (_NULL_PARTITION in values)
            return (
                "("
                + " OR ".join(
                    f"{sql_name(name)} {condition}" for condition in conditions
                )
                + ")"
            )

        values_by_prefix = defaultdict(list)
        for partition in partitions:
            values_by_prefix[partition[:-1]] += partition[-1:]
        predicates = (
            " AND ".join(
                map(
                    build_in_predicate,
                    self.partition_columns,
                    [*([value] for value in prefix), trailing_values],
                )
            )
            or "true"
            for prefix, trailing_values in values_by_prefix.items()
        )
        return " OR ".join(predicates) or "false"

    def _clause(self, partition: Partition) -> str:
        values = (
            "NULL" if value == _NULL_PARTITION else sql_string(value)
            for value in partition
        )
        spec = ", ".join(
            f"{sql_name(name)} = {value}"
            for name, value in zip(self.partition_columns, values)
        )
        return f"PARTITION ({spec})" if partition else ""

    @property
    def _partition_sql(self) -> str:
        value_exprs = (
            f"coalesce(CAST({sql_name(name)} AS string), '{_NULL_PARTITION}')"
            for name in self.partition_columns
        )
        return f"CAST(array({', '.join(value_exprs)}) AS array<string>)"

    def _location(self) -> SharedPath:
        if "location" not in self._details:
            raise TableStateError(
                f"The catalog of {self.name} manages its storage itself"
            )
        return SharedPath(self.spark, self._details["location"])

    def _first_location(self) -> tuple[SharedPath, str]:
        """Return the parent path and directory name of the table's original location."""
        location = self._location()
        return location.parent, location.name.partition(_VERSION_MARKER)[0]

    @cached_property
    def _details(self) -> dict:
        try:
            return json.loads(
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").head()[0]
            )
        except AnalysisException as error:
            if error.getCondition() != _V2_TABLE_UNSUPPORTED_ERROR:
                raise
            return {}


def _list_partition_dirs(
    root_dir: SharedPath, depth: int
) -> dict[Partition, SharedPath]:
    partition_dirs: dict[Partition, SharedPath] = {(): root_dir}
    for _ in range(depth):
        partition_dirs = {
            (*values, _parse_partition_value(child.name)): child
            for values, path in partition_dirs.items()
            for child in path.folders("*=*")
        }
    return partition_dirs


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{sql_name(field.name)} {_type_sql(field.dataType)}" for field in fields
    )


def _type_sql(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{_columns_ddl(data_type.fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{_type_sql(data_type.keyType)}, {_type_sql(data_type.valueType)}>"
    return data_type.simpleString()
