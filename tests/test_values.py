"""Tests for decoding bytes and casting JSON values to Spark types. The corrupted bytes are synthetic test data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json
from pyspark.sql.types import DataType

from driftline.functions.fitting import convert, fit
from driftline.functions.variants import parse_json_strict
from driftline.operators.compare import as_strings
from driftline.operators.messages import (
    decode_records,
    parse_records,
    read_messages,
    get_rejected_items,
)
from tests.support import build
from tests.support.compare import collect_rows

UTF8_EDGE_CASE_BYTES = st.lists(
    st.sampled_from(b"a\x00\x80\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"), max_size=6
).map(bytes)

EXPECTED_CASTS = {
    "bigint": {
        "7": 7,
        '"7"': 7,
        "7.0": 7,
        "1e2": 100,
        "1.7": None,
        "true": None,
        '"007"': None,
        str(2**63): None,
    },
    "tinyint": {"127": 127, "128": None},
    "decimal(5,2)": {"1.25": Decimal("1.25"), "1.255": None, "1000": None},
    "double": {"1.5": 1.5, '"1.5"': 1.5, '"NaN"': None, '"1.5 EUR"': None, "[1]": None},
    "boolean": {"true": True, '"false"': False, "1": None, '"yes"': None},
    "string": {
        '"a"': "a",
        "5": "5",
        '{"b": [1, null]}': '{"b":[1,null]}',
        "null": None,
    },
    "date": {
        '"2024-02-29"': dt.date(2024, 2, 29),
        '"2023-02-29"': None,
        '"2024"': None,
    },
    "timestamp": {
        '"2024-02-29T12:00:00.5+01:00"': dt.datetime(
            2024, 2, 29, 11, 0, 0, 500_000, dt.UTC
        ),
        '"2024-02-29T12:00:00"': None,
        "1709208000": None,
    },
    "array<int>": {"[]": [], '[1, null, "2"]': [1, None, 2], "[1.5]": None, "1": None},
    "map<string,int>": {'{"a": 1}': [("a", 1)], '{"a": "x"}': None},
    "struct<n: int, inner: struct<s: string>>": {
        '{"n": 1, "inner": {"s": 2}, "unknown": null}': {"n": 1, "inner": {"s": "2"}},
        "{}": {"n": None, "inner": None},
        '{"N": 1}': None,
        '{"inner": {"unknown": 1}}': None,
        '{"inner": "flat"}': None,
    },
}


@settings(max_examples=5, deadline=None)
@given(st.lists(UTF8_EDGE_CASE_BYTES, min_size=50, max_size=100))
def test_invalid_utf8_is_replaced_per_unicode_standard(spark, payloads):
    decoded_df = decode_records(build.records(spark, *payloads)).select("text")
    assert collect_rows(decoded_df) == [
        (payload.decode("utf-8", "replace"),) for payload in payloads
    ]


@pytest.mark.parametrize("data_type", EXPECTED_CASTS)
def test_value_is_cast_only_if_lossless(spark, data_type):
    cast_col = fit(parse_json("text"), DataType.fromDDL(data_type))
    assert (
        dict(
            collect_rows(
                build.texts(spark, *EXPECTED_CASTS[data_type]).select("text", cast_col)
            )
        )
        == EXPECTED_CASTS[data_type]
    )


def test_converting_to_wider_struct_preserves_timestamps(spark):
    df = spark.sql(
        "SELECT named_struct('at', TIMESTAMP '2025-01-02 03:04:05Z') AS source"
    )
    widened_col = convert(
        col("source"),
        df.schema["source"].dataType,
        DataType.fromDDL("at timestamp, n int"),
    )
    assert collect_rows(df.select(widened_col)) == [
        ({"at": dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.UTC), "n": None},)
    ]


def test_strict_json_parsing_rejects_trailing_text(spark):
    expected = {
        " 12 ": True,
        "null": True,
        "12 EUR": False,
        "1,2": False,
        "1],[2": False,
        "1,0]": False,
        "": False,
    }
    parsed_df = build.texts(spark, *expected).select(
        "text", parse_json_strict(col("text")).isNotNull()
    )
    assert dict(collect_rows(parsed_df)) == expected


def test_every_object_is_parsed_as_message_or_rejected(spark):
    mixed = [{"messageId": 5}, {"messageId": None}, {"messageId": ""}]
    records_df = build.records(
        spark,
        mixed,
        {"messageid": "case"},
        [{"messageId": "a"}, 1],
        '{"cut',
        "[]",
        " ",
        None,
    )
    assert collect_rows(
        read_messages(records_df).select("position", "message_key")
    ) == [(0, "5"), (2, "")]
    assert collect_rows(
        get_rejected_items(parse_records(records_df)).select("position", "reason")
    ) == [
        (1, "no_key"),
        (0, "no_key"),
        (None, "malformed"),
        (None, "malformed"),
    ]


def test_string_conversion_uses_utc_and_preserves_nulls(spark):
    df = spark.sql("""
        SELECT TIMESTAMP '2025-01-02 03:04:05.120Z' AS `sent.at`, TIMESTAMP '2025-01-02 03:04:05Z' AS whole,
            false AS gift, CAST(NULL AS array<int>) AS absent, array('a', NULL) AS tags,
            named_struct('plan', CAST(NULL AS string)) AS traits
    """)
    assert as_strings(df).first().asDict() == {
        "sent.at": "2025-01-02 03:04:05.12",
        "whole": "2025-01-02 03:04:05",
        "gift": "false",
        "absent": None,
        "tags": '["a",null]',
        "traits": '{"plan":null}',
    }
