"""Tests for settings validation before startup. All URLs and passwords here are fake."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from driftline import IngestSettings, Layout, SettingsError

MINIMAL_CONFIG = {
    "app_name": "web",
    "table": "events",
    "sources": [{"name": "web", "path": "/streams/web"}],
}
EXAMPLE_CONFIG_PATHS = sorted((Path(__file__).parents[1] / "examples").glob("*.toml"))


def test_defaults_load_latest_records_every_five_seconds():
    settings = IngestSettings.from_mapping(MINIMAL_CONFIG)
    assert (settings.interval_seconds, settings.start_at, settings.mode) == (
        5,
        "latest",
        "append",
    )
    assert settings.layout == Layout(flatten=(), key="messageId", drop=("_metadata",))


@pytest.mark.parametrize(
    ("typed", "names"),
    [
        (" traits, type,,traits ,", ("traits", "type")),
        ("", ()),
        (["a b", "C"], ("a b", "C")),
    ],
)
def test_flatten_list_is_trimmed_and_deduplicated(typed, names):
    assert (
        IngestSettings.from_mapping(MINIMAL_CONFIG | {"flatten": typed}).layout.flatten
        == names
    )


def test_strict_mode_does_not_trim_flatten_list():
    assert IngestSettings.from_mapping(
        MINIMAL_CONFIG | {"flatten": "a, b", "mode": "strict"}
    ).layout.flatten == ("a", " b")


@pytest.mark.parametrize(
    ("change", "code"),
    [
        ({"flatten": "context, messageId"}, "key_flattened"),
        ({"interval_seconds": "5s"}, "bad_interval"),
        ({"interval_seconds": 0}, "bad_interval"),
        ({"lateness_seconds": -1}, "bad_lateness"),
        ({"sources": []}, "bad_stream"),
        ({"sources": MINIMAL_CONFIG["sources"] * 2}, "bad_stream"),
        ({"sources": [{"name": "web"}]}, "bad_stream"),
        (
            {
                "sources": [
                    {"name": "web", "format": "rate", "fields": {"body": "value"}}
                ]
            },
            "bad_stream",
        ),
        ({"table": ""}, "no_table"),
        ({"mode": "merge"}, "bad_mode"),
        ({"mode": "upsert", "database": {"url": "jdbc:example:db"}}, "bad_mode"),
        (
            {
                "mode": "upsert",
                "on_misfit": "quarantine",
                "quarantine_table": "rejects",
            },
            "bad_mode",
        ),
        ({"lineage": ["seq_no"]}, "bad_lineage"),
        ({"start_at": "yesterday"}, "bad_start_at"),
        ({"on_collision": "rename"}, "bad_on_collision"),
        ({"new_columns": "text"}, "bad_new_columns"),
        ({"on_misfit": "quarantine"}, "no_quarantine"),
        ({"tabel": "typo"}, "bad_settings"),
    ],
)
def test_invalid_settings_raise_with_error_code(change, code):
    with pytest.raises(SettingsError) as exc_info:
        IngestSettings.from_mapping(MINIMAL_CONFIG | change)
    assert exc_info.value.code == code


def test_passwords_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    credentials = {"password": "$WAREHOUSE_PASSWORD"}
    database = {
        "url": "jdbc:example:db",
        "properties": credentials,
        "bulk_options": credentials,
    }
    sources = [{"name": "web", "format": "example", "options": credentials}]
    settings = IngestSettings.from_mapping(
        MINIMAL_CONFIG | {"database": database, "sources": sources}
    )
    assert settings.database.properties == {"password": "made-up"}
    assert (
        settings.database.bulk_options
        == settings.sources[0].options
        == {"password": "made-up"}
    )
    assert "made-up" not in repr(settings)


def test_settings_from_json_file_match_settings_from_mapping(tmp_path):
    (tmp_path / "web.json").write_text(json.dumps(MINIMAL_CONFIG))
    assert IngestSettings.from_file(
        tmp_path / "web.json"
    ) == IngestSettings.from_mapping(MINIMAL_CONFIG)


def test_malformed_or_missing_files_raise_settings_error(tmp_path):
    (tmp_path / "web.toml").write_text("app_name = ")
    for filename in ("web.toml", "absent.toml"):
        with pytest.raises(SettingsError, match=filename):
            IngestSettings.from_file(tmp_path / filename)


@pytest.mark.parametrize("example", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_examples_are_valid(example):
    assert IngestSettings.from_file(example).app_name == example.stem
