"""Queries that run each ingestion mode on recorded traffic and read back the target table."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from driftline.errors import SettingsError
from driftline.functions.variants import as_number
from driftline.operators.stored import (
    get_data_fields,
    filled_by_column,
    count_non_null_columns,
    compute_leaf_stats,
    get_stored_column,
    get_lineage_columns,
    get_text_column,
    get_text_columns,
)
from driftline.plans.layout import Layout
from driftline.plans.names import fold
from driftline.plans.sizing import (
    collect_bounded,
    create_local_dataframe,
    limit_split_size,
)
from driftline.queries.dataset import (
    APP,
    GAME_STREAM,
    GAME_TRACKING_LAYOUT,
    JSON_TEXT_COLUMNS,
    PAGE_VIEW_SCHEMA,
    STREAMS,
    TRACKING_PER_BATCH_LAYOUT,
    WEB,
    DataSet,
)
from driftline.queries.workspace import INITIAL_COLUMNS, Workspace
from driftline.session import is_single_process
from driftline.sinks.database import Database, DatabaseTable
from driftline.sinks.table import BATCH_COLUMN, RUN_COLUMN, build_string_schema
from driftline.sources.streams import union_all
from driftline.streaming.fleet import Application, drain_all, validate_applications
from driftline.streaming.ingest import IngestJob
from driftline.threads import run_in_parallel

# Prefix of the session settings for the target database: url, table, and connection properties.
DATABASE_SETTINGS_PREFIX = "spark.driftline.database."

_MAX_CATALOG_COLUMNS = 1_000_000
_SPLITS_PER_PARTITION = 8


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web stream into a table that starts with two columns and return selected columns.

    Runs the job as in production. The result is read back from the table, one row per message:
    a few columns as strings, the revenue as a number, and ``filled``, the row's count of non-null
    values across all table columns.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    IngestJob(
        spark,
        workspace.ingest_settings(table.name, DataSet(spark, data_dir).stream(WEB)),
    ).drain()
    events = table.read()
    return events.select(
        *get_text_columns(events, "messageid", "type", "event", "userid"),
        *get_text_columns(
            events, "context_page_path", "context_page_title", "context_campaign_name"
        ),
        as_number(get_text_column(events, "properties_revenue")).alias(
            "properties_revenue"
        ),
        count_non_null_columns(events).alias("filled"),
    )


def stream_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web and app streams, whose schemas barely overlap, into one table with one job.

    Both sources share a checkpoint. Returns one row per message with its source ``stream_name``.
    Columns populated only by the other stream are null.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.target()
    settings = workspace.ingest_settings(
        table.name, dataset.stream(WEB), dataset.stream(APP), lineage=["stream_name"]
    )
    IngestJob(spark, settings).drain()
    events = table.read()
    return events.select(
        *get_lineage_columns(events, stream_name="string"),
        *get_text_columns(events, "messageid", "type", "userid", "context_locale"),
        *get_text_columns(
            events, "context_page_path", "context_device_model", "context_app_build"
        ),
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the web stream in arrival order with schema evolution and list the table's final columns.

    The initial schema includes a lowercase column and a column that is never populated; both are
    left unchanged. Each column is listed with its ``data_type`` and its non-null count,
    ``filled``.
    """
    workspace = Workspace(spark)
    table = workspace.table("events").create(
        build_string_schema("MESSAGEID", "type", "RETIRED")
    )
    replay = workspace.replay(WEB, DataSet(spark, data_dir).table(WEB), slices=3)
    with IngestJob(
        spark, workspace.ingest_settings(table.name, replay.source)
    ).unpaced() as query:
        replay.feed(query)
    return filled_by_column(table.read()).drop("table_rows")


def stream_ingest_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest six declared attributes of the web stream into typed columns, in one pass per batch.

    When the required attributes are known up front, this skips per-batch schema inference and keeps
    the table narrow. Returns the table, one row per message.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    source = DataSet(spark, data_dir).stream(WEB)
    IngestJob(
        spark, workspace.ingest_settings(table.name, source, declared=PAGE_VIEW_SCHEMA)
    ).drain()
    events = table.read()
    return events.select(
        *get_text_columns(
            events, "messageid", "type", "userid", "context_locale", "context_page_path"
        ),
        get_stored_column(events, "context_screen_width")
        .cast("bigint")
        .alias("context_screen_width"),
    )


def stream_ingest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the game stream, whose objects have dynamic keys, and compute totals for every leaf in the table.

    The layout stores each such object unflattened in one column, so the table stays narrow however many keys arrive.
    Returns one row per column and nested ``path``.
    """
    workspace = Workspace(spark)
    table = workspace.table("events").create(build_string_schema("MESSAGEID"))
    replay = workspace.replay(
        GAME_STREAM, DataSet(spark, data_dir).table(GAME_STREAM), slices=3
    )
    with IngestJob(
        spark,
        workspace.ingest_settings(
            table.name, replay.source, layout=GAME_TRACKING_LAYOUT
        ),
    ).unpaced() as query:
        replay.feed(query)
    return compute_leaf_stats(table.read(), "MESSAGEID")


def stream_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the app stream, inferring each column's type from the first interval that populates it.

    Later values of an incompatible type are set to null and preserved in a side table. Returns one row per column
    with its ``first_batch``, non-null count (``filled``) and type mismatch count (``misfits``).
    """
    workspace = Workspace(spark)
    table = workspace.table("events")
    mismatch_table = workspace.table("misfits").create(
        "batch_start timestamp, message_key string, column_name string, value variant"
    )
    replay = workspace.replay_in_batches(
        APP, DataSet(spark, data_dir).table(APP), at_least=1
    )
    type_options = {
        "new_columns": "inferred",
        "exact_kinds": True,
        "on_misfit": "aside",
        "misfit_table": mismatch_table.name,
    }
    settings = workspace.ingest_settings(
        table.name,
        replay.source_by_slice,
        layout=TRACKING_PER_BATCH_LAYOUT,
        lineage=["batch_start"],
        **type_options,
    )
    with IngestJob(spark, settings).unpaced() as query:
        replay.feed(query)

    # The job does not create the table if there are no messages.
    events = table.create(build_string_schema("MESSAGEID")).read()
    (batch_start,) = get_lineage_columns(events, batch_start="timestamp")
    mismatches = mismatch_table.read().select(
        "batch_start", "column_name", lit(1).alias("misfit")
    )
    batch_counts = filled_by_column(events, batch_start=batch_start).unionByName(
        mismatches, allowMissingColumns=True
    )
    column_stats = batch_counts.groupBy("column_name").agg(
        F.max("data_type").alias("data_type"),
        F.min(when(coalesce("misfit", "filled") > 0, col("batch_start"))).alias(
            "first_batch"
        ),
        F.sum("filled").alias("filled"),
        count("misfit").alias("misfits"),
    )
    return column_stats.filter(col("first_batch").isNotNull())


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the web stream to one table per message type and list each table's populated columns.

    Each table is far narrower than a combined one. Messages without a string type share a table, with a null ``type``.
    """
    workspace = Workspace(spark)
    replay = workspace.replay(WEB, DataSet(spark, data_dir).table(WEB), slices=2)
    settings = workspace.ingest_settings(
        workspace.table("events").name, replay.source, mode="fan_out", route_by="type"
    )
    job = IngestJob(spark, settings)
    with job.unpaced() as query:
        replay.feed(query)
    route_stats = (
        filled_by_column(table.read())
        .select(lit(route).cast("string").alias("type"), "*")
        .drop("data_type")
        for route, table in job.routed_tables().items()
    )
    # Input splits are planned at scan time, so materialize the counts while the split size limit applies.
    with limit_split_size(spark):
        return workspace.write_and_read(
            "columns", union_all(route_stats).filter(col("filled") > 0)
        )


def stream_ingest_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web stream in rejoin mode, where k copies of a key within an interval produce k^2 rows.

    Each row combines the unflattened attributes of one copy with the flattened attributes of another,
    matching a loader that uses a self-join. ``batch_start`` is the interval in which both arrived.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    IngestJob(
        spark,
        workspace.ingest_settings(
            table.name, DataSet(spark, data_dir).stream(WEB), mode="rejoin"
        ),
    ).drain()
    events = table.read()
    return events.select(
        *get_lineage_columns(events, batch_start="timestamp"),
        *get_text_columns(events, "messageid", "sentat", "userid", "context_page_path"),
        as_number(get_text_column(events, "properties_revenue")).alias(
            "properties_revenue"
        ),
    )


def stream_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each stream in strict mode, one interval at a time, and report which streams load successfully.

    Failed intervals are logged and skipped, as after a restart. ``outcome`` is ``completed`` if there are no
    ``failed_batches``, otherwise ``failed``, with the first failure's ``error`` and ``detail``. The other columns
    describe the table written by the successful ``batches``.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    layout = Layout.as_typed("context,properties")

    def ingest_and_summarize(stream: str) -> DataFrame:
        table = workspace.table(stream).create(INITIAL_COLUMNS)
        failure_table = workspace.table(f"{stream}_failures")
        replay = workspace.replay_in_batches(stream, dataset.table(stream), at_least=1)
        strict_options = {
            "mode": "strict",
            "layout": layout,
            "failure_table": failure_table.name,
            "lineage": ["batch_start"],
        }
        settings = workspace.ingest_settings(
            table.name, replay.source_by_slice, app_name=stream, **strict_options
        )
        with IngestJob(spark, settings).unpaced() as query:
            replay.feed(query)

        events = table.read()
        stream_name_col = lit(stream).alias("stream_name")
        table_stats = events.agg(
            stream_name_col,
            count_distinct(*get_lineage_columns(events, batch_start="timestamp")).alias(
                "batches"
            ),
            count("*").alias("table_rows"),
            count_distinct("MESSAGEID").alias("message_ids"),
            lit(len(get_data_fields(events.schema))).alias("table_columns"),
            lit("_CORRUPT_RECORD" in events.columns).alias("has_corrupt_column"),
        )
        first_failure = min_by(struct("error", "detail"), "batch_start")
        n_failed, error, detail = (
            failure_table.read()
            .agg(count("*"), first_failure["error"], first_failure["detail"])
            .first()
        )
        return table_stats.select(
            "stream_name",
            lit("failed" if n_failed else "completed").alias("outcome"),
            lit(error).cast("string").alias("error"),
            lit(detail).cast("string").alias("detail"),
            lit(n_failed).cast("bigint").alias("failed_batches"),
            *table_stats.columns[1:],
        )

    return union_all(run_in_parallel(spark, ingest_and_summarize, STREAMS))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the web stream into a copy of the loaded table and label each row as kept, updated or inserted.

    Each streamed key ends up with one row, from its latest message in stream order, even if messages
    arrive out of order. Rows for other keys are unchanged, including duplicates.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    existing_df = dataset.loaded_with_variants()
    # Deleting a superseded row rewrites its partition, so partition by size rather than by day.
    partition_columns = {
        RUN_COLUMN: lit("import"),
        BATCH_COLUMN: floor(spark_partition_id() / _SPLITS_PER_PARTITION),
    }
    table = workspace.table("events").create_from(
        existing_df.withColumns(partition_columns), [RUN_COLUMN, BATCH_COLUMN]
    )

    replay = workspace.replay_as_stored(WEB, dataset.table(WEB), slices=3)
    job = IngestJob(
        spark,
        workspace.ingest_settings(
            table.name, replay.source, mode="upsert", on_misfit="null"
        ),
    )
    with job.unpaced() as query:
        replay.feed(query)

    events = job.read()
    projected_df = events.select(
        *get_text_columns(
            events, "messageid", "userid", "context_page_path", "context_campaign_name"
        ),
        as_number(get_text_column(events, "properties_revenue")).alias(
            "properties_revenue"
        ),
        (col(RUN_COLUMN) == "import").alias("is_old"),
    )
    existing_keys = (
        existing_df.select("messageid").distinct().withColumn("action", lit("updated"))
    )
    upserted_df = (
        projected_df.filter("NOT is_old")
        .join(existing_keys, "messageid", "left")
        .fillna({"action": "inserted"})
    )
    merged_df = (
        projected_df.filter("is_old")
        .withColumn("action", lit("kept"))
        .unionByName(upserted_df)
    )
    return merged_df.selectExpr(
        "messageid", "action", "* EXCEPT (messageid, action, is_old)"
    )


def stream_ingest_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every application in the settings table, run the valid ones concurrently, and summarize each.

    An invalid application writes nothing, and its ``status`` is the code of its first failed check.
    Valid applications are ``ok`` and each write to a dedicated table, which the counts describe.
    ``whole_context`` counts the rows in which ``context`` was not flattened.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    table_schemas = _get_table_schemas(dataset.table("target_columns"))
    applications = validate_applications(
        dataset.table("job_settings"),
        {name: dataset.stream(name) for name in STREAMS},
        table_schemas,
        start_at="earliest",
        progress_dir=workspace.progress_dir,
    )

    def create_job(index: int, application: Application) -> IngestJob:
        table = workspace.table(f"events_{index}").create(
            table_schemas[application.settings.table]
        )
        return IngestJob(spark, replace(application.settings, table=table.name))

    valid_apps = [application for application in applications if application.settings]
    jobs = [
        create_job(index, application) for index, application in enumerate(valid_apps)
    ]
    drain_all(spark, jobs)

    def summarize_job(application: Application, job: IngestJob) -> DataFrame:
        events = job.table.read()
        return events.agg(
            lit(application.name).alias("app_name"),
            lit(application.status).alias("status"),
            count("*").alias("table_rows"),
            count_distinct(get_text_column(events, "messageid")).alias("message_ids"),
            count(get_text_column(events, "context")).alias("whole_context"),
            lit(
                len(get_data_fields(events.schema))
                - len(table_schemas[application.settings.table])
            ).alias("added_columns"),
        )

    schema = DataType.fromDDL(
        "app_name string, status string, table_rows bigint, message_ids bigint, whole_context bigint, added_columns int"
    )
    invalid_apps = [
        (application.name, application.status)
        for application in applications
        if not application.settings
    ]
    return union_all(
        [
            create_local_dataframe(spark, invalid_apps, schema),
            *map(summarize_job, valid_apps, jobs),
        ]
    )


def stream_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web stream into a SQL database table and count the loaded rows by message type.

    The database is configured by the session settings under :data:`DATABASE_SETTINGS_PREFIX`. The default
    is an embedded Derby database in the workspace, which requires a single-process session.
    """
    workspace = Workspace(spark)
    database, table_name = _resolve_database_target(workspace)
    table = DatabaseTable(spark, database, table_name).create(INITIAL_COLUMNS)
    IngestJob(
        spark,
        workspace.ingest_settings(
            table_name, DataSet(spark, data_dir).stream(WEB), database=database
        ),
    ).drain()
    events = table.read()
    return events.groupBy(*get_text_columns(events, "type")).agg(
        count("*").alias("table_rows"),
        count_distinct("MESSAGEID").alias("message_ids"),
        count(get_text_column(events, "context_campaign_name")).alias("with_campaign"),
        count(get_text_column(events, "properties_revenue")).alias("with_revenue"),
    )


def warehouse_mapped_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the web stream, one interval at a time, to a database table seeded from the loaded table.

    Each append supplies its own column mapping, and no bookkeeping columns are added. Returns one row per final column
    with when it was added (``added_at``), how many mappings included it (``maps``), and counts from the database.
    See :func:`stream_to_database` for the database configuration.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    existing_df = dataset.table("loaded_messages")
    text_columns = [
        name
        for name, data_type in existing_df.dtypes
        if data_type == "string" and name not in JSON_TEXT_COLUMNS
    ]
    database, name = _resolve_database_target(workspace)
    database = replace(
        database,
        text_columns=text_columns,
        bookkeeping=False,
        column_map_option="columnmap",
    )
    table = DatabaseTable(spark, database, name)
    seed_df = existing_df.toDF(*map(str.upper, existing_df.columns))
    if not table.exists():
        table.create(seed_df.schema).append(seed_df)

    replay = workspace.replay_in_batches(WEB, dataset.table(WEB), at_least=1)
    append_log = workspace.table("appends")
    mapped_options = {
        "mode": "mapped",
        "database": database,
        "on_misfit": "null",
        "append_log_table": append_log.name,
    }
    with IngestJob(
        spark, workspace.ingest_settings(name, replay.source_by_slice, **mapped_options)
    ).unpaced() as query:
        replay.feed(query)

    mapping_stats = (
        append_log.read()
        .groupBy("column_name")
        .agg(
            F.min(when(col("added"), col("batch_start"))).alias("added_at"),
            count("*").alias("maps"),
        )
    )
    column_stats = (
        table.filled_by_column()
        .join(mapping_stats, "column_name", "left")
        .fillna({"maps": 0})
    )
    return column_stats.select(
        "column_name", "added_at", "maps", "filled", "table_rows"
    )


def _resolve_database_target(workspace: Workspace) -> tuple[Database, str]:
    """Return the configured database and table name, defaulting to an embedded database and a generated name."""
    options = {
        key.removeprefix(DATABASE_SETTINGS_PREFIX): value
        for key, value in workspace.spark.conf.getAll.items()
        if key.startswith(DATABASE_SETTINGS_PREFIX)
    }
    table_name = options.pop("table", workspace.table("events").name.upper())
    if url := options.pop("url", None):
        return Database(url, options), table_name
    return Database(_embedded_database_url(workspace), connections=2), table_name


def _embedded_database_url(workspace: Workspace) -> str:
    folder_uri = urlparse(workspace.folder.qualified_uri())
    if folder_uri.scheme != "file" or not is_single_process(workspace.spark):
        raise SettingsError(
            "no_database",
            f"Name a database that all executors can reach in {DATABASE_SETTINGS_PREFIX}url",
        )
    workspace.folder.make_folder()
    # Derby would otherwise write its log to the working directory.
    workspace.spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder_uri.path}/derby.log"
    )
    return f"jdbc:derby:{folder_uri.path}/database;create=true"


def _get_table_schemas(catalog: DataFrame) -> dict[str, StructType]:
    """Return an all-variant schema per catalog table, keeping the first of any case-insensitive duplicate columns."""
    catalog_columns = catalog.select("table_name", "ordinal", "column_name")
    fields_by_table: dict[str, dict[str, StructField]] = defaultdict(dict)
    for table, _, name in sorted(
        collect_bounded(catalog_columns, _MAX_CATALOG_COLUMNS, "columns in the catalog")
    ):
        fields_by_table[table].setdefault(fold(name), StructField(name, VariantType()))
    return {
        table: StructType(list(fields.values()))
        for table, fields in fields_by_table.items()
    }
