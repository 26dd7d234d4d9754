"""Shared DataFrame helpers for the operators.

Operators that add columns to their input overwrite columns of the same name and leave all others unchanged. Their
temporary columns never collide with the caller's.

When rows are joined to an aggregate on a potentially skewed key, the aggregate is persisted first. This lets adaptive
query execution split the skewed key across tasks, which it cannot do while a join shares a shuffle with an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.llm.blocks import BLOCK_BYTES, slices_by_size, value_lengths
from driftline.plans.sizing import create_local_dataframe
from driftline.session import session_defaults
from driftline.storage import materialize, scratch_folder, generate_unique_token

WORD = r"[^\x20\x09-\x0D]+"

# Composite document key. The text hash only matters when an id is null or duplicated.
KEY = ["doc_id", "text_hash"]

# Clean up shuffle files as soon as a result is written instead of waiting for garbage collection.
_STORE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Store = Callable[[DataFrame], DataFrame]


def key_columns(id_col: str, text_col: str) -> list[Column]:
    return [col(id_col).alias("doc_id"), xxhash64(text_col).alias("text_hash")]


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the :data:`KEY` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        *key_columns(id_col, text_col), coalesce(text_col, lit("")).alias("text")
    )


def key_schema(keyed_df: DataFrame) -> str:
    """Return the DDL schema of the :data:`KEY` columns, using the input's ``doc_id`` type."""
    return f"doc_id {keyed_df.schema['doc_id'].dataType.simpleString()}, text_hash long"


def left_join_by_key(
    docs: DataFrame, lookup_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per :data:`KEY`. Unmatched rows get nulls."""
    value_cols = [name for name in lookup_df.columns if name not in KEY]
    left_hash, right_id, right_hash, struct_col = (
        f"work_{generate_unique_token()}" for _ in range(4)
    )
    right = lookup_df.select(*KEY, struct(*value_cols)).toDF(
        right_id, right_hash, struct_col
    )
    condition = col(id_col).eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    joined = docs.withColumn(left_hash, xxhash64(text_col)).join(
        right, condition, "left"
    )
    return unpack(joined.drop(left_hash, right_id, right_hash), struct_col)


def unpack(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    output_ddl: str,
    func: Callable,
    max_block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to Arrow arrays of the ``inputs``.

    ``func`` is called on blocks in which the first input has at most ``max_block_size`` bytes or elements. Only the
    ``inputs`` leave the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in slices_by_size(value_lengths(columns[0]), max_block_size):
                yield _to_record_batch(
                    func(*(column[block] for column in columns)), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so that pushing down a filter on an output does not duplicate the computation.
    udf = arrow_udf(run, schema).asNondeterministic()
    struct_col = f"work_{generate_unique_token()}"
    return unpack(df.withColumn(struct_col, udf(struct(*inputs))), struct_col)


def map_batches(df: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` with a generator that yields sequences of columns in ``output_ddl`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(run, output_ddl)


def make_table_builder(output_ddl: str) -> Callable[..., pa.Table]:
    """Return a function that builds an Arrow table from columns given in ``output_ddl`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))
    return lambda *columns: pa.Table.from_batches(
        [_to_record_batch(columns, arrow_schema)]
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that persists a DataFrame as Parquet in shared storage, where it survives executor loss.

    The tables are deleted when the ``with`` block exits, so any result used afterwards must be materialized.
    """
    with scratch_folder(spark) as folder:

        def store(df: DataFrame) -> DataFrame:
            path = (folder / generate_unique_token()).uri
            with session_defaults(spark, _STORE_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **sum_cols: str
) -> DataFrame:
    """Add inclusive cumulative sums over a global ordering. Each keyword maps an output name to the column to sum.

    Rows are range-partitioned and summed in parallel. Only the per-partition totals are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = partitioned.groupBy("range_no").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    rows = sorted(totals.collect())
    prefix_sums = [
        accumulate((row[name] for row in rows), initial=0) for name in sum_cols
    ]
    offsets = create_local_dataframe(
        df.sparkSession,
        list(zip((row.range_no for row in rows), *prefix_sums)),
        totals.schema,
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(column).over(window)
        for name, column in sum_cols.items()
    }
    return (
        partitioned.join(broadcast(offsets), "range_no")
        .withColumns(running_totals)
        .drop("range_no")
    )


def in_fold_zero(id_col: str, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id, cast to a string, is divisible by ``n_folds``. False for null ids."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)
