"""Load JSON streams and archives with schema drift into wide tables whose schema evolves with the data."""

from driftline.errors import DriftlineError, SettingsError
from driftline.jobs.loader import Loader
from driftline.jobs.versions import current_rows
from driftline.operators.flatten import flatten_messages
from driftline.operators.messages import read_messages
from driftline.operators.nested import flatten_nested
from driftline.plans.layout import Layout
from driftline.settings import IngestSettings
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.database import Database, DatabaseTable
from driftline.sinks.evolve import evolve_append
from driftline.sinks.quarantine import Quarantine
from driftline.sinks.table import Batch
from driftline.sources.streams import StreamSource
from driftline.streaming.ingest import IngestJob

__all__ = [
    "Batch",
    "CatalogTable",
    "Database",
    "DatabaseTable",
    "DriftlineError",
    "IngestJob",
    "IngestSettings",
    "Layout",
    "Loader",
    "Quarantine",
    "SettingsError",
    "StreamSource",
    "current_rows",
    "flatten_messages",
    "flatten_nested",
    "read_messages",
]
