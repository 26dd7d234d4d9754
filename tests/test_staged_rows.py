"""Tests for queries over the staged batch, using hand-written expected rows."""

from __future__ import annotations

from driftline.queries import flattening
from tests.support.compare import assert_same_rows
from tests.support.odd_data import timestamp_at

TOP_LEVEL_FIELDS = {
    "messageid": "s1",
    "type": "track",
    "event": " Paid ",
    "accountid": -(2**63),
    "sentat": timestamp_at(0.12),
}
SPARSE_TOP_LEVEL_FIELDS = {"messageid": "s1", "sentat": timestamp_at(0)}
TRAITS = {"address": {"city": "Å"}, "plan": "null"}
CONTEXT = {
    "device": {"model": "P", "os": {"name": "N"}},
    "page": {"path": "/", "title": ""},
    "tags": ["a", None],
}
PROPERTIES = {
    "gift": True,
    "products": [{"count": 2, "sku": "k"}],
    "quantity": 0,
    "revenue": 0.1 + 0.2,
}
FLAT_CONTEXT = {
    "context_device_model": "P",
    "context_device_os_name": "N",
    "context_page_path": "/",
    "context_page_title": "",
    "context_tags": ["a", None],
}
FLAT_PROPERTIES = {
    "properties_gift": True,
    "properties_products": [{"count": 2, "sku": "k"}],
    "properties_quantity": 0,
    "properties_revenue": 0.1 + 0.2,
}
FLAT_EMPTY_ARRAYS = {"context_tags": [], "properties_products": []}
FLAT_ROW_WITH_NULL_ELEMENTS = {
    "messageid": "",
    "context_tags": [None],
    "properties_products": [None],
    "properties_revenue": 1e21,
}
KEY_ONLY_ROW = {"messageid": "S1"}


def assert_rows(actual_df, *expected: dict) -> None:
    """Assert that the DataFrame matches the expected rows, ignoring null columns and null struct fields."""

    def drop_null_fields(value):
        is_struct = isinstance(value, dict)
        return (
            {
                name: drop_null_fields(child)
                for name, child in value.items()
                if child is not None
            }
            if is_struct
            else value
        )

    assert_same_rows(
        zip(map(drop_null_fields, actual_df.toArrow().to_pylist())), zip(expected)
    )


def test_flatten_one(spark, odd_dir):
    full_row = (
        TOP_LEVEL_FIELDS | FLAT_CONTEXT | {"properties": PROPERTIES, "traits": TRAITS}
    )
    sparse_row = SPARSE_TOP_LEVEL_FIELDS | {
        "context_tags": [],
        "properties": {"products": []},
        "traits": {},
    }
    null_elements_row = {
        "messageid": "",
        "context_tags": [None],
        "properties": {"products": [None], "revenue": 1e21},
    }
    assert_rows(
        flattening.flatten_one(spark, odd_dir),
        full_row,
        full_row,
        sparse_row,
        null_elements_row,
        KEY_ONLY_ROW,
    )


def test_flatten_two(spark, odd_dir):
    full_row = TOP_LEVEL_FIELDS | FLAT_CONTEXT | FLAT_PROPERTIES | {"traits": TRAITS}
    sparse_row = SPARSE_TOP_LEVEL_FIELDS | FLAT_EMPTY_ARRAYS | {"traits": {}}
    assert_rows(
        flattening.flatten_two(spark, odd_dir),
        full_row,
        full_row,
        sparse_row,
        FLAT_ROW_WITH_NULL_ELEMENTS,
        KEY_ONLY_ROW,
    )


def test_flatten_loose_list(spark, odd_dir):
    full_row = TOP_LEVEL_FIELDS | {
        "context": CONTEXT,
        "properties": PROPERTIES,
        "traits_address_city": "Å",
        "traits_plan": "null",
    }
    sparse_row = SPARSE_TOP_LEVEL_FIELDS | {
        "context": {"tags": []},
        "properties": {"products": []},
    }
    null_elements_row = {
        "messageid": "",
        "context": {"tags": [None]},
        "properties": {"products": [None], "revenue": 1e21},
    }
    assert_rows(
        flattening.flatten_loose_list(spark, odd_dir),
        full_row,
        full_row,
        sparse_row,
        null_elements_row,
        KEY_ONLY_ROW,
    )


def test_flatten_duplicate_keys(spark, odd_dir):
    full_fields = TOP_LEVEL_FIELDS | {"traits": TRAITS}
    sparse_fields = SPARSE_TOP_LEVEL_FIELDS | {"traits": {}}
    flat_fields = FLAT_CONTEXT | FLAT_PROPERTIES
    joined_rows = (
        [full_fields | flat_fields] * 4
        + [full_fields | FLAT_EMPTY_ARRAYS] * 2
        + [sparse_fields | flat_fields] * 2
        + [sparse_fields | FLAT_EMPTY_ARRAYS]
    )
    assert_rows(
        flattening.flatten_duplicate_keys(spark, odd_dir),
        *joined_rows,
        FLAT_ROW_WITH_NULL_ELEMENTS,
        KEY_ONLY_ROW,
    )


def test_variant_roundtrip(spark, odd_dir):
    full_row = (
        "s1",
        -(2**63),
        timestamp_at(0.12),
        "N",
        "a",
        0.1 + 0.2,
        True,
        1,
        "k",
        True,
    )
    sparse_row = ("s1", None, timestamp_at(0), None, None, None, None, 0, None, True)
    null_elements_row = ("", None, None, None, None, 1e21, None, 1, None, True)
    empty_values = (None,) * 8 + (False,)
    expected = [
        full_row,
        full_row,
        sparse_row,
        null_elements_row,
        ("S1", *empty_values),
        (None, *full_row[1:]),
        (None, *empty_values),
    ]
    assert_same_rows(flattening.variant_roundtrip(spark, odd_dir), expected)
