"""A small dataset of hand-written and random edge cases. All data is synthetic, including the corrupted payloads."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import random_data

# Start shortly before midnight so that batches span two dates.
START_TIME = dt.datetime(2025, 3, 8, 23, 59, 30, tzinfo=dt.UTC)

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
RECORD_SCHEMA = pa.schema(
    {
        "seq_num": TEXT,
        "sub_seq_num": LONG,
        "partition_key": TEXT,
        "arrived_at": TIME,
        "payload": pa.binary(),
    }
)


def timestamp_at(seconds: float) -> dt.datetime:
    return START_TIME + dt.timedelta(seconds=seconds)


def nested(depth: int, leaf=1) -> dict:
    return {"d": nested(depth - 1, leaf) if depth > 1 else leaf}


def encode_payload(payload) -> bytes | None:
    """Encode strings as UTF-8 and other values as JSON. Bytes and None are returned unchanged."""
    if payload is None or isinstance(payload, bytes):
        return payload
    return (payload if isinstance(payload, str) else json.dumps(payload)).encode()


def build_record_rows(
    payloads, start_index: int = 0, seconds_apart: float = 1.5
) -> list[tuple]:
    """Build ordered stream records. Sequence numbers gain a digit at index 5."""
    return [
        (
            str(10**40 - 5 + index),
            0,
            f"visitor-{index % 7}",
            timestamp_at(index * seconds_apart),
            encode_payload(payload),
        )
        for index, payload in enumerate(payloads, start_index)
    ]


def write_table(path: Path, schema: pa.Schema, rows: list) -> None:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


BLANK_PAYLOADS = [None, "", " \t\r\n"]
INVALID_PAYLOADS = [
    *BLANK_PAYLOADS,
    "[]",
    "42",
    "null",
    '"ok"',
    "[1]",
    '[{"messageId":"x"},null]',
    '[{"messageId":"y"},{',
    "\x0c",
]
INVALID_UTF8_PAYLOADS = [
    b"\x1f\x8b\x08\xff\xfe",
    b'{"messageId":"bad-\xed\xa0\x80-\xf0\x9f\x98","type":"\xc3"}',
]
FORTY_DIGIT_INTEGER = int("1" * 40)

WEB = [
    {
        "messageId": "a",
        "type": "page",
        "sentAt": "2025-03-08T23:59:00Z",
        "context": {"page": {"path": "/1"}, "old": 1},
    },
    {
        "messageId": "a",
        "userId": 7,
        "sentAt": "2025-03-09T05:29:00.25+05:30",
        "properties": {"revenue": "1.50"},
    },
    {
        "messageId": 12,
        "type": None,
        "context": None,
        "properties": {},
        "traits": {},
        "_metadata": {"relay": "r"},
    },
    {
        "messageId": "12",
        "sentAt": "2025-02-30T00:00:00Z",
        "properties": {"revenue": "12 EUR", "quantity": 1.5},
    },
    {
        "messageId": "",
        "sentAt": 1741478400,
        "context": {"screen": {"width": "1280"}, "locale": ""},
    },
    {"messageId": None, "type": "track"},
    {"message_id": "old-style", "context": {"page": {"path": "/old"}}},
    {"messageid": "wrong-case"},
    [
        {"messageId": "b", "event": "first"},
        {},
        {"messageId": "b", "event": "second", "userId": "u"},
    ],
    '\n {"messageId" : "\\u00e9", "context":{"page":{"title":" a, \\"b\\" ","path":"/é"}},\r\n'
    + '"properties":{"revenue":1e2}} ',
    *INVALID_PAYLOADS,
    *INVALID_UTF8_PAYLOADS,
    {
        "messageId": "q1",
        "properties": {"quantity": "3.0", "revenue": 100},
        "context": {"screen": {"width": 1e3}},
    },
    {
        "messageId": "q2",
        "properties": {"quantity": 2**63, "revenue": "100"},
        "context": {"screen": {"width": True}},
    },
    {
        "messageId": "q3",
        "properties": {"quantity": -(2**63), "revenue": True},
        "sentAt": "2025-03-08 23:59:00",
    },
    {
        "messageId": "q4",
        "properties": {
            "quantity": "1.0000000000000000000000000000000000000001",
            "revenue": " 1",
        },
    },
    {
        "messageId": "q5",
        "properties": {"quantity": "007", "revenue": [1]},
        "context": {"screen": {"width": "120e-1"}},
    },
    {
        "messageId": "q6",
        "properties": {"quantity": "", "revenue": None},
        "sentAt": "2025-03-08T24:00:00Z",
    },
    {
        "messageId": "c",
        "context": {
            "campaign": {"name": "spring"},
            "consent": {"groups": {"ads": {"granted": False}}},
        },
    },
    {
        "messageId": "d",
        "context": {"campaign": "none", "page": {}},
        "userId": "x",
        "userid": "y",
        "type": 5,
    },
    {
        "messageId": "loaded-1",
        "context": {"page": {"path": "/new"}},
        "properties": {"note": "n" * 40_000},
    },
    {
        "messageId": "loaded-2",
        "properties": {"products": [{"sku": "s"}], "error": {"code": None}},
    },
    {"messageId": "a", "type": "page", "context": {"page": {"path": "/latest"}}},
    {"messageId": FORTY_DIGIT_INTEGER, "type": "Page"},
    {
        "messageId": FORTY_DIGIT_INTEGER + 1,
        "type": "page ",
        "userId": -FORTY_DIGIT_INTEGER,
        "event": f'"{FORTY_DIGIT_INTEGER}',
    },
]

APP_PAYLOADS = [
    [
        {
            "messageId": "m1",
            "context": {"os": "v1", "app": {"build": 7}, "trace": {"id": 2**63 - 1}},
        },
        {"type": "keyless", "context": {"only": {"here": 1}}},
        {
            "messageId": 2,
            "context": {
                "trace": {"id": 2**63},
                "network": {"wifi": True},
                "device": {"model": "P"},
            },
        },
    ],
    {
        "messageId": "m3",
        "properties": {
            "duration": 5,
            "flags": {},
            "coupon": None,
            "tags": "a",
            "big": 1,
        },
    },
    {
        "messageId": "m4",
        "properties": {"state": nested(14), "big": 10**37, "blank": ""},
        "empty": {"inner": {}},
    },
    {
        "messageId": "m5",
        "traits": {"plan": "a", "Plan": "b"},
        "lists": [[1, 2.5], []],
        "hollow": {},
    },
    *INVALID_PAYLOADS,
    *INVALID_UTF8_PAYLOADS,
    {
        "messageId": "m6",
        "context": {"os": {"name": "N", "version": "2"}, "app": {"build": "7b"}},
    },
    {
        "messageId": "m7",
        "context": {"network": {"wifi": 0}, "trace": {"id": 1 - 10**38}},
        "_metadata": {"queue": 1},
    },
    {
        "messageId": "m8",
        "context": {"trace": {"id": 10**38}},
        "properties": {"duration": 5.0, "tags": ["a", None]},
    },
    {
        "messageId": "m9",
        "context": {"trace": {"id": "5"}},
        "properties": {"cards": [{"n": 1}, {"n": 2.5, "s": "x"}]},
    },
    '{"messageId":"m10","context":{"trace":{"id":12345678901234567890123.0}},"long":12345678901234567890123.00}',
    '{"messageId":"m11","context":{"trace":{"id":5.0}},"text":"\\"12345678901234567890123.0",'
    + '"properties":{"duration":"9"}}',
    {"messageId": "m12", "properties": {"state": nested(9, "leaf"), "big": -(2**63)}},
    {
        "messageId": "m13",
        "n": 1,
        "cube": [[[[1]]]],
        "context": {"trace_id": 7, "app": {"build": FORTY_DIGIT_INTEGER}},
    },
    {
        "messageId": FORTY_DIGIT_INTEGER,
        "n": "",
        "properties": {
            "duration": FORTY_DIGIT_INTEGER,
            "tags": [FORTY_DIGIT_INTEGER, "1"],
        },
    },
    {
        "messageId": "m14",
        "hollow": {"late": 1},
        "traits": {"plan": 1, "Plan": []},
        "lists": [["1"]],
        "empty": {},
    },
    {
        "messageId": "m15",
        "hollow": {"late": None},
        "traits": {"PLAN": "c"},
        "lists": [[None, 7]],
        "cube": [[[[1.0]]]],
    },
]

PARTNER_PAYLOADS = [
    {
        "messageId": "p1",
        "userId": "a",
        "userid": "b",
        "UserID": None,
        "USERID__2": "taken",
    },
    {
        "messageId": "p2",
        "UserID": "c",
        "context": {"geo": {"city": "A"}, "geo.city": "B", "geo_city": "C"},
    },
    {
        "messageId": "p3",
        "context": {"source": "x", "geo": "flat"},
        "context_source": "y",
        "_metadata": {"a": 1},
    },
    {
        "messageId": "p4",
        "properties": {
            "a/b": 1,
            "a~b": 2,
            "a~1b": 3,
            "it`s": 4,
            "q\"'": 5,
            "": 6,
            "${env:HOME}": 7,
        },
    },
    {
        "messageId": "p5",
        "properties": {
            "straße": 1,
            "STRASSE": 2,
            "цена": 3,
            "値段": 4,
            "a b": 5,
            "back\\slash": 6,
        },
    },
    {
        "messageId": "p6",
        "properties": {"_metadata": {"origin": "kept"}, "q\"'": {"deeper": True}},
        "": "nameless",
    },
    {"userId": "no key", "properties": {"list": [{"never": "entered"}]}},
    *INVALID_PAYLOADS,
    *INVALID_UTF8_PAYLOADS,
]

GAME_PAYLOADS = [
    {
        "messageId": "g1",
        "properties": {
            "inventory": {"Axe": 1, "axe": 2.5, "a/b~": None, "": {"d": [1]}},
            "level": 3,
        },
    },
    {
        "messageId": "g2",
        "properties": {
            "inventory": {},
            "match": {"scores": {"p.1": {"points": 4}}, "arena": "A"},
        },
    },
    {
        "messageId": 3,
        "properties": {"inventory": "none", "shop": {"inventory": {"left": 1}}},
        "userid": "u",
    },
    {
        "messageId": "g4",
        "context": {"experiments": nested(9, True), "locale": "de"},
        "userId": 5,
        "traits": {"n": 1},
    },
    {
        "messageId": "g5",
        "properties": {"inventory": {f"item-{index}": index for index in range(300)}},
    },
    {
        "messageId": "g6",
        **dict.fromkeys(map(str, range(300))),
        "properties": dict.fromkeys(map(str, range(300))),
    },
    *INVALID_PAYLOADS,
]


def _build_stream_records(payloads: list) -> list[tuple]:
    rows = build_record_rows(payloads)
    sub_records = [
        (rows[1][0], sub_seq_num, "visitor-1", rows[1][3], rows[1][4])
        for sub_seq_num in range(1, 12)
    ]
    record_after_gap = (
        str(10**41),
        0,
        " Visitor-1",
        timestamp_at(200),
        encode_payload({"messageId": "last"}),
    )
    redelivered = [rows[0], rows[0], rows[5], rows[-1]]
    return [*rows, *sub_records, record_after_gap, *redelivered]


def _build_archive_rows() -> list[tuple]:
    def to_line(payload) -> str | None:
        return (
            None
            if payload is None
            else encode_payload(payload).decode("utf-8", "replace")
        )

    inner_messages = [
        {"messageId": "w1"},
        {"message_id": 5, "context": {"page": {"path": "/w"}}},
        {"no": "key"},
    ]
    daily_payloads = [
        [
            {
                "messageId": "r1",
                "context": {"region": "north", "session": {"token": "t"}},
            },
            {"messageId": "loaded-1"},
        ],
        INVALID_PAYLOADS,
        [
            {"messageId": "r2", "context": {"region": {"code": "N"}}},
            {"messageId": "r1", "context": {"region": ""}},
        ],
        [
            *WEB,
            {
                "messageId": "r3",
                "context": {
                    "region": {"code": "S"},
                    "locale": {"a": [1]},
                    "screen": "wide",
                },
            },
        ],
        [
            json.dumps(json.dumps(inner_messages)),
            json.dumps(json.dumps(json.dumps(inner_messages))),
            '"[]"',
            '" "',
            inner_messages,
        ],
        random_data.generate_payloads(seed=4, count=30),
    ]
    return [
        (day, line_no, dt.date(2025, 3, 1 + day), to_line(payload))
        for day, payloads in enumerate(daily_payloads)
        for line_no, payload in enumerate(payloads, 1)
    ]


def _build_staged_table() -> tuple[pa.Schema, list[dict]]:
    device = pa.struct(
        {"model": TEXT, "os": pa.struct({"name": TEXT, "version": TEXT})}
    )
    page = pa.struct({"path": TEXT, "title": TEXT})
    products = pa.list_(pa.struct({"count": LONG, "sku": TEXT}))
    properties = pa.struct(
        {
            "gift": pa.bool_(),
            "products": products,
            "quantity": LONG,
            "revenue": pa.float64(),
        }
    )
    schema = pa.schema(
        {
            **{
                "messageid": TEXT,
                "type": TEXT,
                "event": TEXT,
                "accountid": LONG,
                "sentat": TIME,
            },
            "context": pa.struct(
                {"device": device, "locale": TEXT, "page": page, "tags": pa.list_(TEXT)}
            ),
            "properties": properties,
            "traits": pa.struct(
                {"address": pa.struct({"city": TEXT, "country": TEXT}), "plan": TEXT}
            ),
            "_metadata": pa.struct({"relay": TEXT, "retries": LONG}),
        }
    )
    full_row = {
        **{
            "messageid": "s1",
            "type": "track",
            "event": " Paid ",
            "accountid": -(2**63),
            "sentat": timestamp_at(0.12),
        },
        "context": {
            "device": {"model": "P", "os": {"name": "N"}},
            "page": {"path": "/", "title": ""},
            "tags": ["a", None],
        },
        "properties": {
            "gift": True,
            "products": [{"count": 2, "sku": "k"}],
            "quantity": 0,
            "revenue": 0.1 + 0.2,
        },
        "traits": {"address": {"city": "Å"}, "plan": "null"},
        "_metadata": {"relay": "r", "retries": 1},
    }
    empty_nested_row = {
        "messageid": "s1",
        "sentat": timestamp_at(0),
        "context": {"tags": []},
        "properties": {"products": []},
        "traits": {},
    }
    null_elements_row = {
        "messageid": "",
        "context": {"tags": [None]},
        "properties": {"products": [None], "revenue": 1e21},
    }
    return schema, [
        full_row,
        full_row,
        empty_nested_row,
        null_elements_row,
        {"messageid": "S1"},
        full_row | {"messageid": None},
        {},
    ]


def _build_loaded_table() -> tuple[pa.Schema, list[dict]]:
    schema = pa.schema(
        {
            **{
                "messageid": TEXT,
                "type": TEXT,
                "event": TEXT,
                "userid": TEXT,
                "sentat": TIME,
                "traits": TEXT,
            },
            **{
                "context_page_path": TEXT,
                "context_page_title": TEXT,
                "context_screen_width": LONG,
            },
            **{
                "context_locale": TEXT,
                "properties_quantity": LONG,
                "properties_revenue": TEXT,
            },
            **{"properties_gift": TEXT, "properties_products": TEXT, "loaded_at": TIME},
        }
    )
    duplicate_row = {
        **{
            "messageid": "loaded-1",
            "type": "page",
            "context_page_title": 'a, "b"',
            "context_screen_width": 7,
        },
        "traits": '{"plan":"Team","seats":3,"topics":[],"address":{"city":"X","country":null}}',
        "properties_products": '[{"sku":"a","count":2,"price":1.5},{"sku":"a","count":"2","price":1},7,{"sku":1}]',
        "properties_gift": "true",
    }
    return schema, [
        *(
            duplicate_row | {"loaded_at": loaded_at}
            for loaded_at in (
                timestamp_at(-7200),
                timestamp_at(-7200),
                timestamp_at(60),
                None,
            )
        ),
        {
            "messageid": "loaded-2",
            "traits": '{"address":"somewhere"}',
            "properties_revenue": '"2.5"',
        },
        {
            "messageid": "loaded-2",
            "traits": "{}",
            "properties_revenue": "3.0",
            "properties_products": '{"sku":"a"}',
        },
        {
            "messageid": "kept-1",
            "userid": "",
            "traits": "null",
            "properties_revenue": " 1e-1 ",
            "context_locale": "",
        },
        {
            "messageid": "kept-2",
            "traits": '{"plan":',
            "properties_revenue": "12 EUR",
            "loaded_at": timestamp_at(0),
        },
        {
            "messageid": "kept-3",
            "traits": "[1]",
            "properties_revenue": '"4"',
            "properties_gift": "null",
        },
        {
            "messageid": "kept-4",
            "event": "E",
            "context_screen_width": 7,
            "properties_products": '[{"sku":"a"}]',
        },
        {
            "messageid": "closed-1",
            "traits": '{"plan":"a"},{"plan":"b"}]',
            "properties_products": '[{"sku":"z"}],0]',
        },
        {
            "messageid": "typed-1",
            "context_locale": '""',
            "properties_revenue": '"1e999"',
            "properties_gift": '"true"',
        },
        {
            "messageid": "t-2",
            "context_locale": '"d\\u00e9"',
            "properties_revenue": "true",
            "properties_gift": " false",
        },
        {"messageid": "a", "context_page_path": "/1", "type": "page"},
        {"messageid": ""},
        {"messageid": ""},
    ]


def _build_export_rows() -> list[tuple]:
    header = "MESSAGEID,TYPE,EVENT,USERID,CONTEXT_PAGE_PATH,CONTEXT_PAGE_TITLE,CONTEXT_SCREEN_WIDTH"
    files = [
        [
            'loaded-1,page,,,,"a, \\"b\\"",7',
            "loaded-2",
            "loaded-2,,,,,,,too,many",
            None,
            "",
            " \t",
            header,
        ],
        [],
        [
            'kept-1,,,""',
            "kept-4,, E,,,,007",
            "kept-3,x",
            "kept-3,y",
            ",page",
            "#note",
            ",,,,,,",
            "a,page,,,/1",
        ],
    ]
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate([header, *lines], 1)
    ]


def _build_settings_rows() -> list[tuple]:
    return [
        ("web/prod %", "web_records", "05", " context ,,properties", "WEB"),
        ("web-whole", "web_records", "5", None, "WEB"),
        (
            "partner",
            "partner_records",
            "30",
            "context,properties,Context,messageid",
            "OTHER",
        ),
        ("no-stream", "WEB_RECORDS", "x", "messageId", None),
        ("zero", "app_records", "0", "context", "WEB"),
        ("padded", "app_records", " 5", "_metadata", None),
        ("key", "app_records", "5", "context, messageId", "WEB"),
        ("no-table", "app_records", "5", "traits", "web"),
        ("blank", None, None, None, None),
    ]


def _build_shard_rows() -> tuple[list[tuple], list[tuple]]:
    min_hash, max_hash = "0" * 32, "f" * 32
    ranges = [
        (
            "web-2",
            "web_records",
            min_hash,
            max_hash,
            timestamp_at(-60),
            timestamp_at(15),
        ),
        (
            "web-1",
            "web_records",
            min_hash,
            "7" + "f" * 31,
            timestamp_at(3),
            timestamp_at(30),
        ),
        ("web-3", "web_records", "8", "zz", timestamp_at(18), None),
        ("web-4", "web_records", min_hash, max_hash, timestamp_at(1000), None),
        ("app-1", "app_records", min_hash, max_hash, timestamp_at(0), None),
    ]
    positions = [
        ("one", "web-2", str(10**40 - 4), 5),
        ("two/x", "web-2", str(10**40 - 4), None),
        ("three", "web-2", None, 3),
        ("one", "web-1", "9" * 60, 0),
        ("one", "web-3", "5", 0),
        ("one", "web-4", None, None),
        ("one", "app-1", None, None),
        ("one", "expired", "1", 0),
    ]
    return ranges, positions


def write(output_dir: Path) -> Path:
    """Write each table in the dataset to a Parquet file in the output directory."""
    ranges, positions = _build_shard_rows()
    target_columns = [
        *(
            ("WEB", 1, "MESSAGEID", "string"),
            ("WEB", 2, "type", "string"),
            ("WEB", 2, "Type", "string"),
        ),
        *(
            ("WEB", 3, "sentAt", "timestamp"),
            ("WEB", 4, "UNFED", "variant"),
            ("OTHER", 1, "userId", "string"),
        ),
    ]
    settings_fields = dict.fromkeys(
        ("app_name", "stream_name", "batch_interval", "cols", "table_name"), TEXT
    )
    shard_fields = dict.fromkeys(
        ("shard_id", "stream_name", "hash_from", "hash_to"), TEXT
    )
    catalog_fields = {
        "table_name": TEXT,
        "ordinal": pa.int32(),
        "column_name": TEXT,
        "data_type": TEXT,
    }
    tables = {
        "web_records": (
            RECORD_SCHEMA,
            _build_stream_records(
                [*WEB, *random_data.generate_payloads(seed=1, count=40)]
            ),
        ),
        "app_records": (
            RECORD_SCHEMA,
            _build_stream_records(
                [*APP_PAYLOADS, *random_data.generate_payloads(seed=2, count=20)]
            ),
        ),
        "partner_records": (
            RECORD_SCHEMA,
            _build_stream_records(
                [*PARTNER_PAYLOADS, *random_data.generate_payloads(seed=3, count=20)]
            ),
        ),
        "game_records": (
            RECORD_SCHEMA,
            _build_stream_records(
                [*GAME_PAYLOADS, *random_data.generate_payloads(seed=5, count=10)]
            ),
        ),
        "archive_lines": (
            {
                "file_id": LONG,
                "line_no": LONG,
                "archive_date": pa.date32(),
                "line": TEXT,
            },
            _build_archive_rows(),
        ),
        "staged_messages": _build_staged_table(),
        "loaded_messages": _build_loaded_table(),
        "export_lines": (
            {"file_id": LONG, "line_no": LONG, "line": TEXT},
            _build_export_rows(),
        ),
        "job_settings": (settings_fields, _build_settings_rows()),
        "target_columns": (catalog_fields, target_columns),
        "shard_ranges": (shard_fields | {"opened_at": TIME, "closed_at": TIME}, ranges),
        "shard_positions": (
            {"app_name": TEXT, "shard_id": TEXT, "seq_num": TEXT, "sub_seq_num": LONG},
            positions,
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir / f"{name}.parquet", pa.schema(schema), rows)
    return output_dir
