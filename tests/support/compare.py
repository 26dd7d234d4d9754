"""Helpers for comparing results as multisets of rows and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of Python values. Converting via Arrow keeps timestamps timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual = Counter(
        map(
            _to_hashable,
            (
                collect_rows(actual)
                if isinstance(actual, (DataFrame, pa.Table))
                else actual
            ),
        )
    )
    expected = Counter(map(_to_hashable, expected))
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows such as {unexpected[:3]}, {len(missing)} missing such as {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    # Round to 12 significant digits because floating-point sums depend on summation order.
    return float(f"{value:.12g}") if isinstance(value, float) else value
