"""Infer Spark types for the paths in a batch, for tables that use typed columns instead of variants."""

from __future__ import annotations

import functools
import operator
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    inline,
    lit,
    struct,
    to_variant_object,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from driftline.functions.variants import elements, value_at
from driftline.operators.discovery import discover_paths
from driftline.plans.layout import Layout
from driftline.plans.names import Path, bookkeeping, assign_field_names
from driftline.plans.types import PathTypes, TypeFlags, widen_type

_PLAIN_TYPES = {
    "map": MapType(StringType(), VariantType()),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "string": StringType(),
    None: StringType(),
}
# A stored struct needs at least one field.
_PLACEHOLDER_STRUCT = StructType([StructField(bookkeeping("nothing"), BooleanType())])


class InferredTypes:
    """Infer Spark types at any depth from the typed ``paths`` that :func:`discover_paths` found in ``messages``.

    Each level of array nesting requires a pass over the messages. Empty strings never widen a top-level column.
    If ``keep_empty_strings`` is set, they widen nested fields and array elements to string so they are preserved.
    """

    def __init__(
        self, messages: DataFrame, paths: PathTypes, keep_empty_strings: bool = True
    ) -> None:
        self._messages = messages
        self._paths = paths
        self._keep_empty_strings = keep_empty_strings
        self._children: dict[Path, list[Path]] = defaultdict(list)
        for path in paths:
            self._children[path[:-1]].append(path)

    def common_type(self, paths: Sequence[Path]) -> DataType:
        """Return the narrowest type that can hold the values of all given paths."""
        kind = widen_type(self._seen(paths))
        if kind == "struct":
            return self._object_type(paths)
        if kind == "array":
            element_paths = [
                (self._slots[path],) for path in paths if path in self._slots
            ]
            return ArrayType(self._elements._inner_type(element_paths))
        return _PLAIN_TYPES[kind]

    def _seen(self, paths: Sequence[Path]) -> TypeFlags:
        return functools.reduce(
            operator.or_,
            (self._paths.get(path, TypeFlags(0)) for path in paths),
            TypeFlags(0),
        )

    def _inner_type(self, paths: Sequence[Path]) -> DataType:
        widen_to_string = (
            self._keep_empty_strings and TypeFlags.EMPTY_STRING in self._seen(paths)
        )
        return StringType() if widen_to_string else self.common_type(paths)

    def _object_type(self, paths: Sequence[Path]) -> DataType:
        member_paths: dict[str, list[Path]] = defaultdict(list)
        for path in paths:
            for child in self._children[path]:
                member_paths[child[-1]].append(child)
        fields = [
            StructField(field_name, self._inner_type(member_paths[name]))
            for name, field_name in assign_field_names(member_paths).items()
        ]
        return StructType(fields) if fields else _PLACEHOLDER_STRUCT

    @functools.cached_property
    def _slots(self) -> dict[Path, str]:
        array_paths = (
            path for path, flags in self._paths.items() if widen_type(flags) == "array"
        )
        return {path: str(index) for index, path in enumerate(array_paths)}

    @functools.cached_property
    def _elements(self) -> InferredTypes:
        """Infer the element types of all arrays in one pass by wrapping each element as ``{slot: element}``."""
        arrays = [
            struct(
                lit(slot).alias("slot"),
                elements(value_at(col("message"), path)).alias("items"),
            )
            for path, slot in self._slots.items()
        ]
        elements_df = (
            self._messages.select(inline(array(*arrays)))
            .select("slot", explode("items").alias("item"))
            .select(to_variant_object(create_map("slot", "item")).alias("message"))
        )
        paths = discover_paths(elements_df, Layout(drop=()), with_types=True)
        return InferredTypes(elements_df, paths, self._keep_empty_strings)
