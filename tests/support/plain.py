"""Pure-Python reference implementation of record and message parsing. Shares no code with the library."""

from __future__ import annotations

import datetime as dt
import functools
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
TRACKING_FIELDS = ("context", "properties")


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str

    @property
    def is_integer(self) -> bool:
        return self.text.lstrip("-").isdigit()


@dataclass(frozen=True)
class Item:
    """A parsed JSON object and its source record."""

    record: dict
    position: int
    elements: int
    body: dict

    @property
    def key(self) -> str | None:
        return self.text("messageId")

    @property
    def batch(self) -> dt.datetime:
        return get_batch_start(self.record)

    @property
    def order(self) -> tuple:
        return (*order_of(self.record), self.position)

    def get(self, path: str):
        names = path.split(".")
        return functools.reduce(
            lambda node, name: node.get(name) if isinstance(node, dict) else None,
            names,
            self.body,
        )

    def text(self, path: str) -> str | None:
        return to_text(self.get(path))

    def texts(self, *paths: str) -> tuple:
        return tuple(map(self.text, paths))

    def origin(self, *columns: str) -> tuple:
        return tuple(self.record[column] for column in columns)


class InMemoryDataset:
    """Reads the tables of a dataset as lists of dictionaries."""

    def __init__(self, folder: Path) -> None:
        self.folder = Path(folder)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def records(self, *tables: str) -> list[dict]:
        return [
            {**row, "stream_name": table, "text": _decode_payload(row)}
            for table in tables
            for row in self.rows(table)
        ]

    def objects(self, *tables: str) -> list[Item]:
        return [
            item
            for record in self.records(*tables)
            for item in parse_record_items(record, record["text"])
        ]

    def messages(self, *tables: str) -> list[Item]:
        return [item for item in self.objects(*tables) if item.key is not None]


INVALID_JSON = object()


def parse(text: str | None):
    try:
        return json.loads(
            text or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return INVALID_JSON


def parse_json_objects(text: str | None) -> list[dict] | None:
    value = parse(text)
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(entry, dict) for entry in objects) else None


def parse_record_items(record: dict, text: str | None) -> list[Item]:
    objects = parse_json_objects(text) or []
    return [
        Item(record, position, len(objects), body)
        for position, body in enumerate(objects)
    ]


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(" \t\r\n")


def is_malformed(text: str | None) -> bool:
    return not is_blank(text) and parse_json_objects(text) is None


def get_batch_start(record: dict) -> dt.datetime:
    arrived_at = record["arrived_at"]
    return arrived_at.replace(second=arrived_at.second // 5 * 5, microsecond=0)


def order_of(record: dict) -> tuple:
    return len(record["seq_num"]), record["seq_num"], record["sub_seq_num"]


def get_json_type(value) -> str:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        int: "number",
        bool: "boolean",
    }
    return "null" if value is None else json_types[type(value)]


def json_text(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(name)}:{json_text(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json_text(value)


def to_decimal(value) -> Decimal | None:
    """Convert a number or numeric string to a Decimal. Return None for any other value."""
    text = to_text(value) or ""
    return Decimal(text) if NUMBER_PATTERN.fullmatch(text) else None


def to_float(value) -> float | None:
    decimal_value = to_decimal(value)
    return None if decimal_value is None else float(decimal_value)


def to_integer(value) -> int | None:
    return (
        int(value.text) if isinstance(value, JsonNumber) and value.is_integer else None
    )


def instant_of(value) -> dt.datetime | None:
    try:
        return (
            dt.datetime.fromisoformat(value)
            if isinstance(value, str) and TIMESTAMP_PATTERN.fullmatch(value)
            else None
        )
    except ValueError:
        return None


def fits_64_bits(number) -> bool:
    return -(2**63) <= number < 2**63


def infer_type(values) -> str | None:
    values = [value for value in values if value is not None and value != ""]
    json_types = {get_json_type(value) for value in values}
    if json_types == {"number"}:
        integers = [to_integer(value) for value in values]
        if None in integers or any(abs(integer) >= 10**38 for integer in integers):
            return "double"
        return "bigint" if all(map(fits_64_bits, integers)) else "decimal"
    if len(json_types) == 1:
        return json_types.pop().replace("object", "struct")
    return "string" if json_types else None


def infer_schema(values) -> tuple:
    """Infer the common type of the values, along with the schemas of their struct fields or array elements."""
    data_type = infer_type(values) or "string"
    if data_type == "struct":
        values_by_field = group_by_key(
            field
            for value in values
            if value
            for field in value.items()
            if field[1] is not None
        )
        return data_type, {
            name: infer_schema(field_values)
            for name, field_values in values_by_field.items()
        }
    return data_type, (
        infer_schema([element for value in values if value for element in value])
        if data_type == "array"
        else None
    )


def matches_schema(value, schema: tuple) -> bool:
    data_type, child_schema = schema
    if value is None or data_type == "string":
        return True
    if data_type == "struct" and isinstance(value, dict):
        return all(
            child is None
            or name in child_schema
            and matches_schema(child, child_schema[name])
            for name, child in value.items()
        )
    if data_type == "array" and isinstance(value, list):
        return all(matches_schema(element, child_schema) for element in value)
    numeric_types = ["bigint", "decimal", "double"]
    return infer_type([value]) in (
        numeric_types[: numeric_types.index(data_type) + 1]
        if data_type in numeric_types
        else [data_type]
    )


def iter_nested_fields(body: dict, parent_path: tuple = ()):
    for name, value in body.items():
        yield (*parent_path, name), value
        if isinstance(value, dict):
            yield from iter_nested_fields(value, (*parent_path, name))


def get_leaf_fields(body: dict):
    fields = (
        (path, value)
        for path, value in iter_nested_fields(body)
        if path[0] != "_metadata"
    )
    return [
        (path, value)
        for path, value in fields
        if get_json_type(value) not in ("null", "object")
    ]


def extract_column_values(
    body: dict, flatten=TRACKING_FIELDS, whole=frozenset(), parent_path: tuple = ()
):
    """Yield (path, value) for each non-null column value. Paths in `whole` are not flattened."""
    for name, value in body.items():
        path = (*parent_path, name)
        if (
            isinstance(value, dict)
            and path[0] in flatten
            and path not in whole
            and path != ("_metadata",)
        ):
            yield from extract_column_values(value, flatten, whole, path)
        elif value is not None and path != ("_metadata",):
            yield path, value


def pointer_of(path: tuple) -> str:
    return "".join("/" + name.replace("~", "~0").replace("/", "~1") for name in path)


def column_of(path: tuple) -> str:
    return "_".join(path).replace(".", "_").upper()


def row_of(item: Item, flatten=TRACKING_FIELDS, whole=frozenset()) -> dict:
    """Flatten a message into a row, omitting nulls. On a column collision, use the first path in JSON Pointer order."""
    cells = sorted(
        extract_column_values(item.body, flatten, whole),
        key=lambda cell: pointer_of(cell[0]),
        reverse=True,
    )
    return {column_of(path): value for path, value in cells} | {
        "MESSAGEID": item.body["messageId"]
    }


def mixed_paths(items: list[Item]) -> set[tuple]:
    fields = (field for item in items for field in iter_nested_fields(item.body))
    types_by_path = group_by_key(
        (path, get_json_type(value)) for path, value in fields if value is not None
    )
    return {
        path
        for path, json_types in types_by_path.items()
        if "object" in json_types and len(set(json_types)) > 1
    }


def flatten_batch(items: list[Item], flatten=TRACKING_FIELDS) -> list[dict]:
    """Flatten a batch into rows, leaving paths with both object and non-object values unflattened."""
    mixed_type_paths = mixed_paths(items)
    return [row_of(item, flatten, mixed_type_paths) for item in items]


def get_columns_as_text(row: dict, *columns: str) -> tuple:
    return tuple(to_text(row.get(column.upper())) for column in columns)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def parse_csv_fields(line: str, width: int) -> tuple:
    fields = re.findall(r'(?:^|,)(?:"((?:\\"|[^"])*)"|([^,]*))', "x," + line)[1:]
    values = [
        quoted.replace('\\"', '"') or unquoted or None for quoted, unquoted in fields
    ]
    return tuple((values + [None] * width)[:width])


def _decode_payload(row: dict) -> str | None:
    if "line" in row:
        return row["line"]
    return None if row["payload"] is None else row["payload"].decode("utf-8", "replace")
