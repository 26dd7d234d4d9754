"""JDBC sink for tables in a SQL database."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from driftline.errors import TableStateError
from driftline.plans.names import bookkeeping, fold, is_bookkeeping, sql_name
from driftline.plans.sizing import create_local_dataframe
from driftline.session import WIDE_ROW_SETTINGS, session_defaults
from driftline.sinks.table import BATCH_COLUMN, RUN_COLUMN, Batch, find_missing_fields
from driftline.storage import generate_unique_token

# Partition column for parallel JDBC reads. Rows are distributed evenly across _NUM_SLOTS values.
_SLOT_COLUMN = bookkeeping("slot")
_NUM_SLOTS = 1024
_METADATA_COLUMNS = {
    RUN_COLUMN: "VARCHAR(512)",
    BATCH_COLUMN: "BIGINT",
    _SLOT_COLUMN: "INTEGER",
}
_DONE_COLUMN = bookkeeping("done")
_COMMIT_COLUMNS = {
    RUN_COLUMN: "VARCHAR(512) NOT NULL",
    BATCH_COLUMN: "BIGINT NOT NULL",
    _DONE_COLUMN: "INTEGER",
}
_MAX_WRITE_ATTEMPTS = 3
_COUNT_CHUNK_SIZE = 200
_NO_PARTITION = -1

# Spark types that map directly to a standard SQL type.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """Connection settings and text and JSON type mappings for a database.

    Attributes:
        url: JDBC URL, including any required warehouse, database or role.
        properties: Spark JDBC options and connection properties, such as ``user`` and ``password``.
        schema: Database schema containing the table. Defaults to the connection's schema.
        json_type: SQL type for added columns, either a semi-structured type or a long text type.
        text_type: SQL type for plain text columns.
        text_columns: Columns to treat as plain text when ``json_type`` and ``text_type`` are the same.
        connections: Maximum number of connections per read or write.
        bulk_format: Native Spark connector to use for appends instead of JDBC inserts.
            It receives the table name as ``dbtable`` and JSON columns as strings.
        bulk_options: Static options for the bulk connector.
        column_map_option: Writer option that receives the column mapping for each append, formatted as
            ``Map(A -> A, B -> B)``. Required for connectors that match columns by position.
        bookkeeping: Whether to tag rows with their run and batch, which makes appends idempotent. If disabled,
            no metadata columns or commit table are created, and appends never read or delete existing rows.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    json_type: str = "CLOB"
    text_type: str = "CLOB"
    text_columns: Sequence[str] = ("MESSAGEID", "TYPE")
    connections: int = 8
    bulk_format: str | None = None
    bulk_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_map_option: str | None = None
    bookkeeping: bool = True


class DatabaseTable:
    """A database table that executors append to in parallel. JSON columns are exposed as variants.

    With ``bookkeeping`` enabled, a small ``<name>_COMMITS`` table tracks started and committed batches. Appends query
    the target's rows only after a crash or task failure, either of which can leave a partial or duplicated batch.
    Such a batch is deleted and rewritten.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str) -> None:
        self.spark = spark
        self.database = database
        self.replay_safe = database.bookkeeping
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )
        self._quoted = self._dialect.quoteIdentifier
        self._plain_name = name
        self._commits_name = f"{name}_COMMITS"
        self.name, self._commits = self._qualified(name), self._qualified(
            self._commits_name
        )

    def exists(self) -> bool:
        return self._has_table(self._plain_name)

    def create(self, schema: StructType) -> DatabaseTable:
        """Create the table if it does not exist, along with any required metadata columns and commit table."""
        metadata_columns = _METADATA_COLUMNS if self.replay_safe else {}
        self._create(
            self._plain_name,
            {column.name: self._sql_type(column) for column in schema}
            | metadata_columns,
        )
        if self.replay_safe:
            primary_key = f"PRIMARY KEY ({self._quoted(RUN_COLUMN)}, {self._quoted(BATCH_COLUMN)})"
            self._create(self._commits_name, _COMMIT_COLUMNS, primary_key)
            for name in metadata_columns.keys() - set(map(fold, self.schema().names)):
                self._execute(
                    self._dialect.getAddColumnQuery(
                        self.name, name, metadata_columns[name]
                    )
                )
        return self

    def schema(self) -> StructType:
        jdbc_schema = self._reader().load().schema
        with self._statement() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            sql_types = [
                metadata.getColumnTypeName(index)
                for index in range(1, len(jdbc_schema) + 1)
            ]
        return StructType(
            [
                StructField(
                    column.name,
                    (
                        VariantType()
                        if self._is_json(column.name, sql_type)
                        else column.dataType
                    ),
                )
                for column, sql_type in zip(jdbc_schema, sql_types)
            ]
        )

    def add_columns(self, fields: Sequence[StructField]) -> StructType:
        """Add columns using a single connection. Ignore a failure only if another writer already added the column."""
        with self._statement() as statement:
            for column in fields:
                alter_sql = self._dialect.getAddColumnQuery(
                    self.name, column.name, self._sql_type(column)
                )
                try:
                    statement.executeUpdate(alter_sql)
                except Py4JJavaError:
                    if find_missing_fields([column], self.schema()):
                        raise
        return self.schema()

    def holds(self, batch: Batch) -> bool:
        committed_filter = f"{self._of_batch(batch, '>=' if batch.ordered else '=')} AND {self._quoted(_DONE_COLUMN)} = 1"
        return (
            self.replay_safe
            and self._count(f"{self._commits} WHERE {committed_filter}") > 0
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        serialized_df = serialize_variants(df)
        if not self.replay_safe:
            self._insert(serialized_df)
            return
        batch = batch or Batch.one_off()
        if self.holds(batch):
            return
        slot = pmod(monotonically_increasing_id(), lit(_NUM_SLOTS)).cast("int")
        tagged_df = serialized_df.withColumns(
            {
                RUN_COLUMN: lit(batch.run),
                BATCH_COLUMN: lit(batch.number).cast("bigint"),
                _SLOT_COLUMN: slot,
            }
        )

        batch_filter = self._of_batch(batch)
        if self._count(f"{self._commits} WHERE {batch_filter}"):
            self._execute(f"DELETE FROM {self.name} WHERE {batch_filter}")
        else:
            run_literal = self._dialect.compileValue(batch.run)
            self._execute(
                f"INSERT INTO {self._commits} VALUES ({run_literal}, {batch.number:d}, 0)"
            )
        self._insert_once(tagged_df, f"{self.name} WHERE {batch_filter}")
        self._execute(
            f"UPDATE {self._commits} SET {self._quoted(_DONE_COLUMN)} = 1 WHERE {batch_filter}"
        )
        if batch.ordered:
            self._execute(
                f"DELETE FROM {self._commits} WHERE {self._of_batch(batch, '<')}"
            )

    def read(self) -> DataFrame:
        """Read the table. Without ``bookkeeping``, parallel reads require partitioning options in ``properties``."""
        reader = self._reader()
        connections = self.database.connections
        if self.replay_safe:
            reader.options(
                partitionColumn=_SLOT_COLUMN,
                lowerBound=0,
                upperBound=_NUM_SLOTS,
                numPartitions=connections,
            )
        df = reader.load()
        return df.selectExpr(
            *(_build_select_expr(column, "try_parse_json") for column in self.schema())
        )

    def filled_by_column(self) -> DataFrame:
        """Return the non-null count (``filled``) and ``table_rows`` per ``column_name``, computed in the database."""
        names, column_stats = self.schema().names, []
        for start in range(0, len(names), _COUNT_CHUNK_SIZE):
            chunk = names[start : start + _COUNT_CHUNK_SIZE]
            count_exprs = (
                f"COUNT(CASE WHEN {self._quoted(name)} IS NOT NULL THEN 1 END)"
                for name in chunk
            )
            row_count, *non_null_counts = self._numbers(
                ["COUNT(*)", *count_exprs], self.name
            )
            column_stats += [
                (name, count, row_count) for name, count in zip(chunk, non_null_counts)
            ]
        return create_local_dataframe(
            self.spark,
            column_stats,
            DataType.fromDDL("column_name string, filled long, table_rows long"),
        )

    def _insert_once(self, df: DataFrame, from_clause: str) -> None:
        """Insert rows, verifying the stored row count only if a task may have run, and so committed, twice."""
        for _ in range(_MAX_WRITE_ATTEMPTS):
            if (
                _run_and_check_single_attempt(self.spark, lambda: self._insert(df))
                or self._count(from_clause) == df.count()
            ):
                return
            self._execute(f"DELETE FROM {from_clause}")
        raise TableStateError(f"Failing tasks keep doubling rows in {self.name}")

    def _insert(self, df: DataFrame) -> None:
        database = self.database
        if database.bulk_format:
            writer = df.write.format(database.bulk_format).options(
                **database.bulk_options, dbtable=self.name
            )
        else:
            writer = df.write.format("jdbc").options(
                **self._options() | {"numPartitions": database.connections}
            )
        if database.column_map_option:
            writer.option(
                database.column_map_option,
                f"Map({', '.join(f'{name} -> {name}' for name in df.columns)})",
            )
        with session_defaults(df.sparkSession, WIDE_ROW_SETTINGS):
            writer.mode("append").save()

    def _qualified(self, name: str) -> str:
        return ".".join(
            self._quoted(part) for part in (self.database.schema, name) if part
        )

    def _has_table(self, name: str) -> bool:
        with self._statement() as statement:
            connection = statement.getConnection()
            schema = self.database.schema or connection.getSchema()
            with closing(
                connection.getMetaData().getTables(None, schema, name, None)
            ) as tables:
                # getTables treats the name as a LIKE pattern, where "_" is a wildcard, so check for an exact match.
                return any(
                    tables.getString("TABLE_NAME") == name
                    for _ in iter(tables.next, False)
                )

    def _create(
        self, name: str, column_types: Mapping[str, str], *constraints: str
    ) -> None:
        if not self._has_table(name):
            definitions = [
                f"{self._quoted(column)} {sql_type}"
                for column, sql_type in column_types.items()
            ]
            self._execute(
                f"CREATE TABLE {self._qualified(name)} ({', '.join([*definitions, *constraints])})"
            )

    def _is_json(self, name: str, sql_type: str) -> bool:
        is_text = is_bookkeeping(name) or fold(name) in map(
            fold, self.database.text_columns
        )
        return (
            not is_text
            and sql_type.upper()
            == self.database.json_type.partition("(")[0].strip().upper()
        )

    def _sql_type(self, column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            return self.database.text_type
        return _SQL_TYPES.get(column.dataType.simpleString(), self.database.json_type)

    def _of_batch(self, batch: Batch, operator: str = "=") -> str:
        run_literal = self._dialect.compileValue(batch.run)
        return f"{self._quoted(RUN_COLUMN)} = {run_literal} AND {self._quoted(BATCH_COLUMN)} {operator} {batch.number:d}"

    def _options(self) -> dict[str, str]:
        return {
            **self.database.properties,
            "url": self.database.url,
            "dbtable": self.name,
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options())

    def _count(self, from_clause: str) -> int:
        return self._numbers(["COUNT(*)"], from_clause)[0]

    def _numbers(self, aggregates: Sequence[str], from_clause: str) -> list[int]:
        with self._statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {from_clause}"
            )
            result_set.next()
            return [
                result_set.getLong(index) for index in range(1, len(aggregates) + 1)
            ]

    def _execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a raw JDBC statement via Spark's connection factory, since the data source cannot alter tables."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.database.url, self.name, jvm.PythonUtils.toScalaMap(self._options())
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(_NO_PARTITION)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def serialize_variants(df: DataFrame) -> DataFrame:
    """Serialize variant columns to JSON strings for writing to a database."""
    has_variants = any(isinstance(column.dataType, VariantType) for column in df.schema)
    return (
        df.selectExpr(*(_build_select_expr(column, "to_json") for column in df.schema))
        if has_variants
        else df
    )


def _run_and_check_single_attempt(
    spark: SparkSession, action: Callable[[], None]
) -> bool:
    """Run an action and return whether every task is known to have run exactly once."""
    sc = spark.sparkContext
    job_tag = f"write-{generate_unique_token()}"
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    try:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
    except Py4JJavaError:
        return False
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    speculation_enabled = (
        sc.getConf().get("spark.speculation", "false").lower() == "true"
    )
    may_have_retried = any(
        not stage or stage.numFailedTasks or stage.currentAttemptId for stage in stages
    )
    return bool(stages) and not speculation_enabled and not may_have_retried


def _build_select_expr(column: StructField, variant_function: str) -> str:
    name = sql_name(column.name)
    return (
        f"{variant_function}({name}) AS {name}"
        if isinstance(column.dataType, VariantType)
        else name
    )
