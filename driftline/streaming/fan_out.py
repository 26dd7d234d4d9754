"""Route a stream to separate tables based on the value of a message attribute."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.functions import col, when

from driftline.functions.variants import as_text, type_name, value_at
from driftline.jobs.loader import Loader
from driftline.plans.sizing import create_local_dataframe
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import build_string_schema
from driftline.streaming.job import MicroBatch
from driftline.threads import run_in_parallel

_ROUTES_SCHEMA = build_string_schema("route", "table_name")


@dataclass(frozen=True)
class FanOut:
    """A step that loads each message into the table for its *route*, the string value of its top-level ``attribute``.

    Messages whose attribute is missing or not a string go to the loader's own table. Route tables are created on first
    use and registered in ``routes``, which is created if missing. Paths for all routes are discovered in a single pass,
    then the appends run in parallel. Each append is idempotent.
    """

    loader: Loader
    attribute: str
    routes: CatalogTable
    table_named: Callable[[str], CatalogTable]

    def __post_init__(self) -> None:
        self.routes.create(_ROUTES_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        messages = self.loader.unpack(batch.records)
        value = value_at(col("message"), (self.attribute,))
        route_col = when(type_name(value) == "STRING", as_text(value))
        route_paths = self.loader.discover(messages, route_col)

        # Register routes before creating their tables so a crash cannot leave an unregistered table.
        if new_routes := [
            (route, self._table(route).name)
            for route in route_paths
            if not self._table(route).exists()
        ]:
            self.routes.append(
                create_local_dataframe(
                    self.routes.spark, new_routes, _ROUTES_SCHEMA
                ).coalesce(1),
                batch.id,
            )

        def load_route(route: str | None) -> None:
            table = self._table(route).create(
                build_string_schema(self.loader.layout.key_column)
            )
            loader = replace(self.loader, table=table)
            loader.load_messages(
                messages.filter(route_col.eqNullSafe(route)),
                batch.id,
                paths=route_paths[route],
            )

        run_in_parallel(self.routes.spark, load_route, route_paths)

    def tables(self) -> dict[str | None, CatalogTable]:
        """Return the existing tables keyed by route. ``None`` maps to the table for messages without a route."""
        known_routes = (
            route
            for (route,) in self.routes.read().select("route").distinct().collect()
        )
        return {
            route: table
            for route in (None, *sorted(known_routes))
            if (table := self._table(route)).exists()
        }

    def _table(self, route: str | None) -> CatalogTable:
        if route is None:
            return self.loader.table
        # Catalog names are case-insensitive and allow few characters, so the hash is needed to keep them unique.
        slug = re.sub("[^a-z0-9]+", "_", route.lower())[:24]
        return self.table_named(
            f"{self.loader.table.name}_{slug}_{hashlib.sha256(route.encode()).hexdigest()[:16]}"
        )
