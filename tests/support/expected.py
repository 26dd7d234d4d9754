"""Brute-force reference implementations that compute expected query results. Each function is named after its query."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal

from tests.support import plain
from tests.support.plain import (
    InMemoryDataset,
    column_of,
    group_by_key,
    get_json_type,
    to_float,
    pointer_of,
    row_of,
    to_text,
    get_columns_as_text,
)

WEB, APP, PARTNER = STREAMS = ("web_records", "app_records", "partner_records")
ARCHIVE = "archive_lines"
EXPORTED_COLUMNS = (
    "messageid",
    "type",
    "event",
    "userid",
    "context_page_path",
    "context_page_title",
    "context_screen_width",
)


def stream_ingest(data: InMemoryDataset):
    output_columns = (
        "messageid",
        "type",
        "event",
        "userid",
        "context_page_path",
        "context_page_title",
        "context_campaign_name",
    )
    for row in map(row_of, data.messages(WEB)):
        yield *get_columns_as_text(row, *output_columns), to_float(
            row.get("PROPERTIES_REVENUE")
        ), len(row)


def stream_fan_in(data: InMemoryDataset):
    output_columns = (
        "userid",
        "context_locale",
        "context_page_path",
        "context_device_model",
        "context_app_build",
    )
    for item in data.messages(WEB, APP):
        yield item.record["stream_name"], *get_columns_as_text(
            row_of(item), "messageid", "type", *output_columns
        )


def stream_drift(data: InMemoryDataset):
    non_null_counts = _count_non_null_by_column(map(row_of, data.messages(WEB)))
    for name in ("MESSAGEID", "type", "RETIRED"):
        yield name, "string", non_null_counts.pop(name.upper(), 0)
    for name, count in non_null_counts.items():
        yield name, "variant", count


def stream_ingest_declared(data: InMemoryDataset):
    return [row[:-1] for row in load_declared_schema(data, WEB)]


def stream_ingest_wide(data: InMemoryDataset):
    unflattened_paths = {
        ("properties", "inventory"),
        ("properties", "match", "scores"),
        ("context", "experiments"),
    }
    leaves = group_by_key(
        ((path[0], pointer_of(path[1:])), (item.key, value))
        for item in data.messages("game_records")
        for path, value in plain.get_leaf_fields(
            row_of(item, whole=unflattened_paths) | {"MESSAGEID": item.key}
        )
    )
    for column_and_pointer, entries in leaves.items():
        numbers = [
            to_float(value) for _, value in entries if get_json_type(value) == "number"
        ]
        yield *column_and_pointer, len(entries), min(key for key, _ in entries), (
            sum(numbers) if numbers else None
        )


def stream_ingest_inferred(data: InMemoryDataset):
    initial_schemas, match_counts = {}, Counter()
    for batch, items in sorted(
        group_by_key((item.batch, item) for item in data.messages(APP)).items()
    ):
        unflattened_paths = plain.mixed_paths(items)
        cells = (
            cell
            for item in items
            for cell in plain.extract_column_values(item.body, whole=unflattened_paths)
        )
        for name, values in group_by_key(
            (column_of(path), value) for path, value in cells
        ).items():
            initial_schemas.setdefault(name, (plain.infer_schema(values), batch))
        for row in plain.flatten_batch(items):
            match_counts.update(
                (name, plain.matches_schema(value, initial_schemas[name][0]))
                for name, value in row.items()
            )
    return [
        (name, schema[0], batch, match_counts[name, True], match_counts[name, False])
        for name, (schema, batch) in initial_schemas.items()
    ]


def stream_fan_out(data: InMemoryDataset):
    routed_items = (
        (
            message_type if isinstance(message_type := item.get("type"), str) else None,
            item,
        )
        for item in data.messages(WEB)
    )
    for route, items in group_by_key(routed_items).items():
        yield from (
            (route, name, count, len(items))
            for name, count in _count_non_null_by_column(map(row_of, items)).items()
        )


def warehouse_mapped_append(data: InMemoryDataset):
    existing_rows = data.rows("loaded_messages")
    items = data.messages(WEB)
    non_null_counts = Counter(
        name.upper()
        for row in existing_rows
        for name, value in row.items()
        if value is not None
    )
    parsers = _COLUMN_PARSERS | {"LOADED_AT": plain.instant_of}
    cells = [
        (name, value, item.batch)
        for item in items
        for name, value in row_of(item).items()
    ]
    non_null_counts.update(
        name
        for name, value, _ in cells
        if name not in parsers or parsers[name](value) is not None
    )
    batches_by_column = group_by_key((name, batch) for name, _, batch in cells)
    initial_columns = set(map(str.upper, existing_rows[0]))
    for name in initial_columns | set(batches_by_column):
        added_at = None if name in initial_columns else min(batches_by_column[name])
        yield name, added_at, len(
            set(batches_by_column.get(name, ()))
        ), non_null_counts[name], len(existing_rows) + len(items)


def stream_ingest_rejoin(data: InMemoryDataset):
    def select_fields(item: plain.Item, flattened: bool) -> dict:
        return {
            name: value
            for name, value in item.body.items()
            if (name in plain.TRACKING_FIELDS) == flattened
        }

    for (batch, key), items in group_by_key(
        ((item.batch, item.key), item) for item in data.messages(WEB)
    ).items():
        for left, right in itertools.product(items, items):
            row = row_of(
                replace(
                    left, body=select_fields(left, False) | select_fields(right, True)
                )
            )
            text_values = get_columns_as_text(
                row, "sentat", "userid", "context_page_path"
            )
            yield batch, key, *text_values, to_float(row.get("PROPERTIES_REVENUE"))


def strict_intervals(data: InMemoryDataset, stream: str) -> list[Counter | str]:
    """For each batch interval in order, return the row count per key or the name of the error strict mode raises."""

    def infer_column_paths(values: list, path: tuple) -> list[tuple]:
        if plain.infer_type(values) != "struct":
            return [path]
        values_by_field = group_by_key(
            field for value in values if value for field in value.items()
        )
        child_paths = [
            column
            for name, field_values in values_by_field.items()
            for column in infer_column_paths(field_values, (*path, name))
        ]
        return (
            child_paths
            if not path or path[0] in plain.TRACKING_FIELDS
            else [path] * bool(child_paths)
        )

    def evaluate_batch(records: list[dict]) -> Counter | str:
        items = [
            item
            for record in records
            for item in plain.parse_record_items(record, record["text"])
        ]
        # An array of objects that contains a null produces no rows, but Spark's reader still infers their columns.
        values = [plain.parse(record["text"]) for record in records]
        arrays = [
            value if isinstance(value, list) else [value]
            for value in values
            if value is not plain.INVALID_JSON
        ]
        bodies = [
            body
            for array in arrays
            if plain.infer_type(array) == "struct"
            for body in array
        ]
        columns = [
            path
            for path in infer_column_paths([{}, *bodies], ())
            if path[0] != "_metadata"
        ]
        if any(
            re.search("[.`]", "".join(path))
            for path in columns
            if path[0] in plain.TRACKING_FIELDS
        ):
            return "DottedNameError"
        if ("messageId",) not in columns:
            return "MissingKeyError"
        if len(set(map(column_of, columns))) < len(columns):
            return "NameCollisionError"
        return Counter(item.key for item in items if item.key is not None)

    intervals = group_by_key(
        (plain.get_batch_start(record), record) for record in data.records(stream)
    )
    return [evaluate_batch(intervals[start]) for start in sorted(intervals)]


def stream_upsert(data: InMemoryDataset):
    existing_rows = data.rows("loaded_messages")
    latest_by_key = _latest(data)
    existing_keys = {row["messageid"] for row in existing_rows}
    for row in existing_rows:
        if row["messageid"] not in latest_by_key:
            parsed_revenue = plain.parse(row["properties_revenue"])
            revenue = (
                None
                if parsed_revenue is plain.INVALID_JSON
                else to_float(parsed_revenue)
            )
            yield row["messageid"], "kept", row["userid"], row[
                "context_page_path"
            ], None, revenue
    for key, item in latest_by_key.items():
        row = row_of(item)
        text_values = get_columns_as_text(
            row, "userid", "context_page_path", "context_campaign_name"
        )
        yield key, (
            "updated" if key in existing_keys else "inserted"
        ), *text_values, to_float(row.get("PROPERTIES_REVENUE"))


def stream_ingest_configured(data: InMemoryDataset):
    columns_by_table = group_by_key(
        (row["table_name"], row["column_name"].upper())
        for row in data.rows("target_columns")
    )
    for app in data.rows("job_settings"):
        checks = {
            "bad_stream": app["stream_name"] not in STREAMS,
            "bad_interval": not re.fullmatch("[0-9]+", app["batch_interval"] or "")
            or not int(app["batch_interval"]),
            "key_flattened": "messageId" in _parse_flatten_columns(app),
            "no_table": app["table_name"] not in columns_by_table,
        }
        if any(checks.values()):
            yield app["app_name"], next(
                status for status, failed in checks.items() if failed
            ), None, None, None, None
            continue
        items = data.messages(app["stream_name"])
        non_null_counts = _count_non_null_by_column(
            row_of(item, _parse_flatten_columns(app)) for item in items
        )
        added_columns = set(non_null_counts) - set(columns_by_table[app["table_name"]])
        yield app["app_name"], "ok", len(items), len(
            {item.key for item in items}
        ), non_null_counts["CONTEXT"], len(added_columns)


def stream_to_database(data: InMemoryDataset):
    for message_type, rows in group_by_key(
        (to_text(row.get("TYPE")), row) for row in map(row_of, data.messages(WEB))
    ).items():
        non_null_counts = _count_non_null_by_column(rows)
        keys = {to_text(row["MESSAGEID"]) for row in rows}
        yield message_type, len(rows), len(keys), non_null_counts[
            "CONTEXT_CAMPAIGN_NAME"
        ], non_null_counts["PROPERTIES_REVENUE"]


def stream_restart(data: InMemoryDataset):
    is_before_midpoint = _make_before_midpoint_filter(data)
    output_columns = (
        "messageid",
        "type",
        "context_page_path",
        "context_consent_groups_ads_granted",
    )
    for item in data.messages(WEB):
        yield 1 if is_before_midpoint(item) else 2, *get_columns_as_text(
            row_of(item), *output_columns
        )


def stream_start_latest(data: InMemoryDataset):
    is_before_midpoint = _make_before_midpoint_filter(data)
    for item in data.messages(WEB):
        if not is_before_midpoint(item):
            text_values = get_columns_as_text(
                row_of(item), "messageid", "type", "context_page_path"
            )
            yield *item.origin("seq_num", "sub_seq_num"), *text_values


def stream_replay_idempotent(data: InMemoryDataset):
    for run, stream in (("web", WEB), ("app", APP)):
        for key, rows in group_by_key(
            (item.key, row_of(item)) for item in data.messages(stream)
        ).items():
            yield run, key, len(rows), _count_non_null_by_column(rows)["USERID"]


def stream_drop_redeliveries(data: InMemoryDataset):
    for item in {item.order: item for item in data.messages(WEB)}.values():
        yield *item.order[1:], *get_columns_as_text(
            row_of(item), "messageid", "type", "context_page_path"
        )


def stream_batch_ledger(data: InMemoryDataset):
    previous_batch = None
    for batch, records in sorted(
        group_by_key(
            (plain.get_batch_start(record), record) for record in data.records(WEB)
        ).items()
    ):
        texts = [record["text"] for record in records]
        keys = [
            item.key
            for record in records
            for item in plain.parse_record_items(record, record["text"])
        ]
        unparsed_counts = sum(map(plain.is_blank, texts)), sum(
            map(plain.is_malformed, texts)
        )
        idle_intervals = (
            int((batch - previous_batch).total_seconds()) // 5 - 1
            if previous_batch
            else 0
        )
        yield batch, len(records), *unparsed_counts, keys.count(None), len(
            keys
        ) - keys.count(None), idle_intervals
        previous_batch = batch


def stream_quarantine(data: InMemoryDataset):
    for record in data.records(WEB, APP):
        record_id = (record["stream_name"], record["seq_num"], record["sub_seq_num"])
        text = record["text"]
        if plain.is_malformed(text):
            yield *record_id, None, "malformed", text
        for item in plain.parse_record_items(record, text):
            if item.key is None:
                yield *record_id, item.position, "no_key", text


def stream_preview(data: InMemoryDataset):
    for batch, records in group_by_key(
        (plain.get_batch_start(record), record) for record in data.records(WEB)
    ).items():
        for row_number, record in enumerate(
            sorted(records, key=plain.order_of)[:10], 1
        ):
            yield batch, row_number, record["seq_num"], record["sub_seq_num"], record[
                "text"
            ]


def stream_schema_registry(data: InMemoryDataset):
    fields = _iter_message_fields(data.objects(PARTNER))
    arrival_times = group_by_key(
        ((pointer_of(path), get_json_type(value)), item.record["arrived_at"])
        for item, path, value in fields
    )
    for (path, json_type), times in arrival_times.items():
        yield path, json_type, len(times), min(times), max(times)


def text_replay(data: InMemoryDataset):
    for row in plain.flatten_batch(data.messages(ARCHIVE), ["context"]):
        properties = row.get("PROPERTIES")
        revenue = (
            to_float(properties.get("revenue"))
            if isinstance(properties, dict)
            else None
        )
        yield *get_columns_as_text(
            row, "messageid", "event", "context_page_path", "context_session_token"
        ), revenue, len(row)


def archive_backfill(data: InMemoryDataset):
    items_by_date = group_by_key(
        (item.record["archive_date"], item) for item in data.messages(ARCHIVE)
    )
    dates_by_column = group_by_key(
        (name, day)
        for day, items in items_by_date.items()
        for row in plain.flatten_batch(items)
        for name in row
    )
    for name, dates in dates_by_column.items():
        yield name, "string" if name in ("MESSAGEID", "TYPE") else "variant", len(
            dates
        ), min(dates), max(dates)


def backfill_missing(data: InMemoryDataset):
    seen_keys = {row["messageid"] for row in data.rows("loaded_messages")}
    lineage_columns = ("archive_date", "file_id", "line_no")
    for item in sorted(
        data.messages(ARCHIVE),
        key=lambda item: (*item.origin(*lineage_columns), item.position),
    ):
        if item.key not in seen_keys:
            seen_keys.add(item.key)
            yield item.key, *item.origin(*lineage_columns), *get_columns_as_text(
                row_of(item), "type", "userid", "context_page_path"
            )


def evolve_append(data: InMemoryDataset):
    existing_rows = [
        {name.upper(): value for name, value in row.items()}
        for row in data.rows("loaded_messages")
    ]
    staged_rows = [
        row for row in data.rows("staged_messages") if row["messageid"] is not None
    ]
    new_rows = [
        {column_of(path): value for path, value in plain.extract_column_values(row)}
        for row in staged_rows
    ]
    non_null_counts = Counter(
        name
        for row in existing_rows + new_rows
        for name, value in row.items()
        if value is not None
    )
    column_types = {"SENTAT": "timestamp", "LOADED_AT": "timestamp"}
    column_types |= {"CONTEXT_SCREEN_WIDTH": "bigint", "PROPERTIES_QUANTITY": "bigint"}
    for name in existing_rows[0]:
        yield name, column_types.get(name, "string"), False, non_null_counts[name], len(
            existing_rows + new_rows
        )
    device_columns = (
        "CONTEXT_DEVICE_MODEL",
        "CONTEXT_DEVICE_OS_NAME",
        "CONTEXT_DEVICE_OS_VERSION",
    )
    for name in ("ACCOUNTID", "CONTEXT_TAGS", *device_columns):
        yield name, "variant", True, non_null_counts[name], len(
            existing_rows + new_rows
        )


def concurrent_evolve(data: InMemoryDataset):
    stream_counts, archive_counts = (
        _count_non_null_by_column(plain.flatten_batch(data.messages(table)))
        for table in (WEB, ARCHIVE)
    )
    return [
        (name, stream_counts[name], archive_counts[name])
        for name in stream_counts + archive_counts
    ]


def load_inferred_types(data: InMemoryDataset):
    for name, values in group_by_key(
        cell for row in plain.flatten_batch(data.messages(APP)) for cell in row.items()
    ).items():
        data_type = plain.infer_type(values) or "string"
        nullified_count = 0 if data_type == "string" else values.count("")
        yield name, data_type, len(values) - nullified_count, nullified_count


def load_typed_columns(data: InMemoryDataset):
    for item in data.messages(WEB):
        row = row_of(item)
        typed_values = {
            name: parser(row.get(name)) for name, parser in _COLUMN_PARSERS.items()
        }
        invalid_columns = ",".join(
            sorted(
                name
                for name, value in typed_values.items()
                if name in row and value is None
            )
        )
        yield (
            (item.key, invalid_columns, None, None, None)
            if invalid_columns
            else (item.key, None, *typed_values.values())
        )


def load_declared_schema(data: InMemoryDataset, table: str = ARCHIVE):
    string_fields = (
        "messageId",
        "type",
        "userId",
        "context.locale",
        "context.page.path",
    )
    declared_paths = [
        tuple(path.split(".")) for path in (*string_fields, "context.screen.width")
    ]
    for item in data.messages(table):
        width = plain.to_integer(item.get("context.screen.width"))
        undeclared_count = sum(
            all(path[: len(prefix)] != prefix for prefix in declared_paths)
            for path, _ in plain.get_leaf_fields(item.body)
        )
        yield *item.texts(*string_fields), (
            width if width is not None and plain.fits_64_bits(width) else None
        ), undeclared_count


def load_suffixed_collisions(data: InMemoryDataset):
    non_null_counts = Counter(
        path
        for item in data.messages(PARTNER)
        for path, _ in plain.extract_column_values(item.body)
    )
    paths_by_column = group_by_key(
        (column_of(path), path) for path in sorted(non_null_counts, key=pointer_of)
    )
    for base_name, paths in paths_by_column.items():
        suffixed_names = [
            f"{base_name}__{suffix}"
            for suffix in range(2, 100)
            if f"{base_name}__{suffix}" not in paths_by_column
        ]
        for name, path in zip([base_name, *suffixed_names], paths):
            yield name, pointer_of(path), non_null_counts[path]


def quarantine_redrive(data: InMemoryDataset):
    for record in data.records(ARCHIVE):
        content = plain.parse(record["text"])
        is_double_encoded = isinstance(content, str)
        for item in plain.parse_record_items(
            record, content if is_double_encoded else record["text"]
        ):
            key = item.text("message_id") if item.key is None else item.key
            if key is not None and (is_double_encoded or item.key is None):
                source_position = *item.origin("file_id", "line_no"), item.position
                yield *source_position, (
                    "unwrapped" if is_double_encoded else "rekeyed"
                ), key, item.text("context.page.path")


def json_bigint(data: InMemoryDataset):
    for item in data.messages(APP):
        trace_id = plain.to_integer(item.get("context.trace.id"))
        fits_decimal = trace_id is not None and abs(trace_id) < 10**38
        yield (
            (item.key, Decimal(trace_id), not plain.fits_64_bits(trace_id))
            if fits_decimal
            else (item.key, None, None)
        )


def record_envelope(data: InMemoryDataset):
    for record in data.records(WEB):
        yield None, record["partition_key"], record["seq_num"], str(
            record["sub_seq_num"]
        ), record["text"]


def decode_payload(data: InMemoryDataset):
    records_by_id = group_by_key(
        ((row["stream_name"], row["seq_num"], row["sub_seq_num"]), row)
        for row in data.records(*STREAMS)
    )
    for record_id, deliveries in records_by_id.items():
        payload = deliveries[0]["payload"]
        text = deliveries[0]["text"]
        metrics = (
            (None, None, None)
            if payload is None
            else (len(payload), len(text), text.encode() == payload)
        )
        yield *record_id, len(deliveries), *metrics


def shard_assign(data: InMemoryDataset):
    shards = data.rows("shard_ranges")
    for record in data.records(*STREAMS):
        metadata = (
            record[name]
            for name in ("stream_name", "seq_num", "sub_seq_num", "partition_key")
        )
        yield *metadata, _hash_partition_key(record), _find_shard(record, shards)


def shard_throughput(data: InMemoryDataset):
    shards = data.rows("shard_ranges")
    records_by_shard = group_by_key(
        ((record["stream_name"], _find_shard(record, shards)), record)
        for record in data.records(*STREAMS)
    )
    for shard, records in records_by_shard.items():
        batches = group_by_key(
            (plain.get_batch_start(record), len(record["payload"] or b""))
            for record in records
        ).values()
        yield *shard, len(records), sum(map(sum, batches)), max(map(len, batches)), max(
            map(sum, batches)
        )


def resume_from_positions(data: InMemoryDataset):
    shards = [
        shard for shard in data.rows("shard_ranges") if shard["stream_name"] == WEB
    ]
    positions_by_shard = group_by_key(
        (_find_shard(record, shards), plain.order_of(record))
        for record in data.records(WEB)
    )
    for checkpoint in data.rows("shard_positions"):
        if any(shard["shard_id"] == checkpoint["shard_id"] for shard in shards):
            positions, seq_num, sub_seq_num = (
                set(positions_by_shard.get(checkpoint["shard_id"], [])),
                checkpoint["seq_num"],
                checkpoint["sub_seq_num"],
            )
            checkpoint_position = (
                ()
                if seq_num is None
                else (
                    len(seq_num),
                    seq_num,
                    float("inf") if sub_seq_num is None else sub_seq_num,
                )
            )
            pending = [
                position for position in positions if position > checkpoint_position
            ]
            new_position = max(pending)[1:] if pending else (seq_num, sub_seq_num)
            yield checkpoint["app_name"], checkpoint["shard_id"], len(positions) - len(
                pending
            ), len(pending), *new_position


def json_array_records(data: InMemoryDataset):
    for item in data.messages(APP):
        yield *item.order[1:], item.elements, *item.texts(
            "messageId", "type", "context.device.model"
        )


def json_widened_values(data: InMemoryDataset):
    for item in data.messages(APP):
        duration = item.get("properties.duration")
        text_values = item.texts(
            "context.app.build", "context.network.wifi", "context.os", "properties.tags"
        )
        yield item.key, (
            to_float(duration) if get_json_type(duration) == "number" else None
        ), *text_values


def dedup_latest(data: InMemoryDataset):
    key_counts = Counter(item.key for item in data.messages(WEB))
    for key, item in _latest(data).items():
        yield key, *item.origin("seq_num", "sub_seq_num"), *item.texts(
            "sentAt", "context.page.path"
        ), key_counts[key]


def duplicate_causes(data: InMemoryDataset):
    for key, items in group_by_key(
        (item.key, item) for item in data.messages(WEB)
    ).items():
        send_count, counts_by_batch = len({item.order for item in items}), Counter(
            item.batch for item in items
        )
        if len(items) > 1:
            self_join_count = sum(count**2 for count in counts_by_batch.values())
            yield key, len(items), send_count - 1, len(items) - send_count, len(
                counts_by_batch
            ), self_join_count


def json_infer_types(data: InMemoryDataset, stream: str = APP):
    values = group_by_key(
        (path, value) for _, path, value in _iter_message_fields(data.objects(stream))
    )

    def describe_nested_fields(parent: tuple) -> list[tuple]:
        rows = []
        for path in (path for path in values if path[:-1] == parent):
            data_type = plain.infer_type(values[path]) or "string"
            child_rows = describe_nested_fields(path) if data_type == "struct" else []
            if child_rows or data_type != "struct":
                rows += [
                    (
                        pointer_of(path),
                        data_type,
                        sum(value is not None for value in values[path]),
                    ),
                    *child_rows,
                ]
        return rows

    return describe_nested_fields(())


def batch_type_changes(data: InMemoryDataset):
    values = group_by_key(
        ((item.batch, path), value)
        for item, path, value in _iter_message_fields(data.objects(APP))
    )
    last_type = {}
    for batch, path in sorted(values):
        if data_type := plain.infer_type(values[batch, path]):
            if last_type.get(path, data_type) != data_type:
                yield batch, pointer_of(path), last_type[path], data_type
            last_type[path] = data_type


def type_conflicts(data: InMemoryDataset):
    fields = (
        field
        for field in _iter_message_fields(data.objects(*STREAMS))
        if field[2] is not None
    )
    occurrences_by_path = group_by_key(
        (path, (get_json_type(value), item.record["stream_name"]))
        for item, path, value in fields
    )
    for path, occurrences in occurrences_by_path.items():
        type_counts = Counter(json_type for json_type, _ in occurrences)
        if len(type_counts) > 1:
            counts = (
                type_counts[json_type]
                for json_type in ("object", "array", "string", "number", "boolean")
            )
            yield pointer_of(path), *counts, len(
                {stream for _, stream in occurrences}
            ), "object" in type_counts


def flatten_all_leaves(data: InMemoryDataset):
    for item in data.messages(APP, PARTNER):
        for path, value in plain.get_leaf_fields(item.body):
            json_type = get_json_type(value)
            yield (
                *(
                    item.record["stream_name"],
                    item.key,
                    pointer_of(path),
                    "_".join(path).replace(".", "_"),
                    json_type,
                ),
                to_text(value) if json_type in ("string", "boolean") else None,
                to_float(value) if json_type == "number" else None,
                len(value) if json_type == "array" else None,
            )


def flatten_width_report(data: InMemoryDataset):
    paths_by_attribute = group_by_key(
        ((item.record["stream_name"], attribute), paths)
        for item in data.messages(*STREAMS)
        for attribute, paths in group_by_key(
            (path[0], path) for path, _ in plain.get_leaf_fields(item.body)
        ).items()
    )
    for (stream, attribute), message_paths in paths_by_attribute.items():
        leaves = [path for paths in message_paths for path in paths]
        width = len(set(leaves))
        depth = max(map(len, leaves))
        yield stream, attribute, len(message_paths), width, depth, len(leaves), len(
            leaves
        ) / (len(message_paths) * width)


def name_collisions(data: InMemoryDataset):
    message_paths = [
        {path for path, _ in plain.extract_column_values(item.body)}
        for item in data.messages(PARTNER)
    ]
    for name, paths in group_by_key(
        (column_of(path), path) for path in set().union(*message_paths)
    ).items():
        cause = (
            "case"
            if len({pointer_of(path).upper() for path in paths}) == 1
            else "flatten"
        )
        for path in paths if len(paths) > 1 else ():
            matching_path_sets = [
                path_set for path_set in message_paths if path in path_set
            ]
            collision_count = sum(
                len(path_set.intersection(paths)) > 1 for path_set in matching_path_sets
            )
            yield pointer_of(path), name, cause, len(
                matching_path_sets
            ), collision_count


def drift_report(data: InMemoryDataset):
    seen_columns = set()
    for batch, items in sorted(
        group_by_key((item.batch, item) for item in data.messages(WEB)).items()
    ):
        non_null_counts = _count_non_null_by_column(map(row_of, items))
        types_by_column = group_by_key(
            (column_of(path), get_json_type(value))
            for item in items
            for path, value in plain.extract_column_values(item.body)
        )
        for name in seen_columns | set(non_null_counts):
            status = (
                "absent"
                if name not in non_null_counts
                else "present" if name in seen_columns else "new"
            )
            type_names = ",".join(sorted(set(types_by_column.get(name, ())))) or None
            yield batch, name, status, non_null_counts[name], non_null_counts[
                name
            ] / len(items), type_names
        seen_columns |= set(non_null_counts)


def schema_diff(data: InMemoryDataset):
    for app in data.rows("job_settings"):
        if app["stream_name"] in STREAMS:
            non_null_counts = _count_non_null_by_column(
                row_of(item, _parse_flatten_columns(app))
                for item in data.messages(app["stream_name"])
            )
            columns = (
                row
                for row in data.rows("target_columns")
                if row["table_name"] == app["table_name"]
            )
            target_columns = group_by_key(
                (row["column_name"].upper(), (row["ordinal"], row["column_name"]))
                for row in columns
            )
            for name in {*non_null_counts, *target_columns}:
                status = (
                    "new"
                    if name not in target_columns
                    else "matched" if name in non_null_counts else "unfed"
                )
                yield app["app_name"], name, status, min(
                    target_columns.get(name, [(0, None)])
                )[1], non_null_counts[name]


def csv_scan(data: InMemoryDataset):
    lines = (row["line"] for row in data.rows("export_lines") if row["line_no"] != 1)
    return [
        plain.parse_csv_fields(line, len(EXPORTED_COLUMNS))
        for line in lines
        if not plain.is_blank(line)
    ]


def replay_golden_check(data: InMemoryDataset):
    actual = [
        get_columns_as_text(row_of(item, ["context"]), *EXPORTED_COLUMNS)
        for item in data.messages(ARCHIVE)
    ]
    expected = csv_scan(data)
    unmatched_count = len(set(actual) - set(expected))
    return [(len(actual), len(expected), unmatched_count, unmatched_count == 0)]


def except_distinct(data: InMemoryDataset):
    return set(_get_exported_rows(data)) - set(csv_scan(data))


def frame_diff(data: InMemoryDataset):
    left = Counter(_get_exported_rows(data))
    right = Counter(csv_scan(data))
    for row in left + right:
        if left[row] != right[row]:
            yield *row, left[row], right[row], (
                "left" if left[row] > right[row] else "right"
            )


def keyed_cell_diff(data: InMemoryDataset):
    left, right = (
        group_by_key((row[0], row) for row in set(rows))
        for rows in (_get_exported_rows(data), csv_scan(data))
    )
    for key in left:
        if key is not None and len(left[key]) == len(right.get(key, ())) == 1:
            yield from (
                (key, *cell)
                for cell in zip(EXPORTED_COLUMNS, *left[key], *right[key])
                if cell[1] != cell[2]
            )


def load_reconcile(data: InMemoryDataset):
    archive_counts = Counter(item.key for item in data.messages(ARCHIVE))
    loaded_counts = Counter(row["messageid"] for row in data.rows("loaded_messages"))
    for key in archive_counts + loaded_counts:
        if loaded_counts[key] < archive_counts[key]:
            yield key, archive_counts[key], loaded_counts[key], (
                "short" if loaded_counts[key] else "missing"
            )
        elif loaded_counts[key] > archive_counts[key]:
            yield key, archive_counts[key], loaded_counts[key], (
                "inflated" if archive_counts[key] else "unsourced"
            )


def table_repair(data: InMemoryDataset):
    rows_by_dedup_key = group_by_key(
        (tuple((row | {"loaded_at": None}).values()), row)
        for row in data.rows("loaded_messages")
    )
    for rows in rows_by_dedup_key.values():
        first_loaded_at = min(
            (row["loaded_at"] for row in rows if row["loaded_at"]), default=None
        )
        yield rows[0]["messageid"], rows[0]["sentat"], rows[0][
            "context_page_path"
        ], first_loaded_at, len(rows) - 1


def table_compaction(data: InMemoryDataset):
    rows_by_date = group_by_key(
        (row["loaded_at"] and row["loaded_at"].date(), row)
        for row in data.rows("loaded_messages")
    )
    for day, rows in rows_by_date.items():
        non_null_count = sum(
            value is not None for row in rows for value in row.values()
        )
        hours = {row["loaded_at"] and row["loaded_at"].hour for row in rows}
        yield day, len(rows), len(
            {row["messageid"] for row in rows}
        ), non_null_count, len(hours), 1


def reflatten_loaded_column(data: InMemoryDataset):
    output_columns = (
        "traits_plan",
        "traits_seats",
        "traits_address",
        "traits_address_city",
    )
    for row in data.rows("loaded_messages"):
        traits = plain.parse(row["traits"])
        leaves = (
            plain.get_leaf_fields({"traits": traits})
            if isinstance(traits, dict)
            else []
        )
        flattened_values = get_columns_as_text(
            {column_of(path): value for path, value in leaves}, *output_columns
        )
        yield row["messageid"], (
            None if isinstance(traits, dict) else row["traits"]
        ), *flattened_values, len(leaves)


def retype_variant_columns(data: InMemoryDataset):
    parsers = {
        "context_locale": lambda value: value if isinstance(value, str) else None,
        "properties_revenue": lambda value: (
            to_float(value) if math.isfinite(to_float(value) or 0) else None
        ),
        "properties_gift": lambda value: value if isinstance(value, bool) else None,
    }
    for row in data.rows("loaded_messages"):
        values = {
            name: None if row[name] is None else plain.parse(row[name])
            for name in parsers
        }
        typed_values = {
            name: None if values[name] is plain.INVALID_JSON else parser(values[name])
            for name, parser in parsers.items()
        }
        invalid_values = (
            (
                row[name]
                if typed_values[name] is None and values[name] is not None
                else None
            )
            for name in parsers
        )
        yield row["messageid"], row[
            "loaded_at"
        ], *typed_values.values(), *invalid_values


def variant_kind_census(data: InMemoryDataset):
    def classify_json(text: str | None) -> str:
        value = plain.parse(text)
        if value is plain.INVALID_JSON:
            return "missing" if text is None else "invalid"
        if get_json_type(value) != "number":
            return get_json_type(value)
        return (
            "integer" if Decimal(value.text) == int(Decimal(value.text)) else "fraction"
        )

    for column in (
        "traits",
        "context_locale",
        "properties_revenue",
        "properties_gift",
        "properties_products",
    ):
        type_counts = Counter(
            classify_json(row[column]) for row in data.rows("loaded_messages")
        )
        has_single_type = (
            len(set(type_counts) - {"missing", "null"}) == 1
            and "invalid" not in type_counts
        )
        yield from (
            (column, name, count, has_single_type)
            for name, count in type_counts.items()
        )


def variant_array_items(data: InMemoryDataset):
    distinct_rows = {
        (row["messageid"], row["properties_products"])
        for row in data.rows("loaded_messages")
    }
    arrays = [
        (key, value)
        for key, text in distinct_rows
        if isinstance(value := plain.parse(text), list)
    ]
    items = [
        (key, item) for key, array in arrays for item in array if isinstance(item, dict)
    ]
    items_by_sku = group_by_key(
        (item["sku"] if isinstance(item.get("sku"), str) else None, (key, item))
        for key, item in items
    )
    for sku, entries in items_by_sku.items():
        quantity_price_pairs = [
            (item.get("count"), item.get("price")) for _, item in entries
        ]
        amounts = [
            to_float(quantity) * to_float(price)
            for quantity, price in quantity_price_pairs
            if get_json_type(quantity) == get_json_type(price) == "number"
        ]
        yield sku, len(entries), len({key for key, _ in entries}), (
            sum(amounts) if amounts else None
        )


def _parse_bigint(value) -> int | None:
    decimal_value = plain.to_decimal(value)
    return (
        int(decimal_value)
        if decimal_value is not None
        and plain.fits_64_bits(decimal_value)
        and decimal_value == int(decimal_value)
        else None
    )


_COLUMN_PARSERS = {
    "SENTAT": plain.instant_of,
    "CONTEXT_SCREEN_WIDTH": _parse_bigint,
    "PROPERTIES_QUANTITY": _parse_bigint,
}


def _count_non_null_by_column(rows) -> Counter:
    return Counter(name for row in rows for name in row)


def _iter_message_fields(items):
    return (
        (item, path, value)
        for item in items
        for path, value in plain.iter_nested_fields(item.body)
    )


def _latest(data: InMemoryDataset) -> dict:
    return {
        item.key: item
        for item in sorted(data.messages(WEB), key=lambda item: item.order)
    }


def _parse_flatten_columns(app: dict) -> list[str]:
    return [name.strip() for name in (app["cols"] or "").split(",") if name.strip()]


def _make_before_midpoint_filter(data: InMemoryDataset):
    arrival_times = [row["arrived_at"] for row in data.rows(WEB)]
    earliest = min(arrival_times)
    latest = max(arrival_times)
    return (
        lambda item: item.record["arrived_at"] - earliest
        < latest - item.record["arrived_at"]
    )


def _hash_partition_key(record: dict) -> str:
    return hashlib.md5(record["partition_key"].encode()).hexdigest()


def _find_shard(record: dict, shards: list[dict]) -> str | None:
    hash_key = _hash_partition_key(record)
    arrived_at = record["arrived_at"]
    matches = (
        shard["shard_id"]
        for shard in shards
        if shard["stream_name"] == record["stream_name"]
        and shard["hash_from"] <= hash_key <= shard["hash_to"]
        and shard["opened_at"] <= arrived_at
        and (shard["closed_at"] is None or arrived_at < shard["closed_at"])
    )
    return min(matches, default=None)


def _get_exported_rows(data: InMemoryDataset) -> list[tuple]:
    rows = data.rows("loaded_messages")
    return [
        tuple(
            None if row[name] is None else str(row[name]) for name in EXPORTED_COLUMNS
        )
        for row in rows
    ]
