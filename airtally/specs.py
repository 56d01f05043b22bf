"""Per-client configuration: landing location, the files that make up a batch, and the load strategy."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import DATE_FORMATS

# Settings are embedded in query plans as literals, so the number of clients must stay small.
MAX_CLIENTS = 1_000

_SETTING_TYPES = {
    "key_prefix": "string",
    "required_patterns": "array<string>",
    "patterns": "array<string>",
    "required_columns": "map<string, array<string>>",
    "strategy": "string",
}


@dataclass(frozen=True)
class FeedOptions:
    """Options for parsing and transforming a client's rows. The audits report the impact of each default.

    `date_formats` and `single_comma` are passed to `parse_date` and `parse_amount`. `distinct_crm` deduplicates CRM
    keys to prevent join fan-out of sales. `quarantine_unusable` quarantines the beta sales that would otherwise be
    silently dropped.
    """

    date_formats: Sequence[str] = DATE_FORMATS
    single_comma: str = "decimal"
    distinct_crm: bool = False
    quarantine_unusable: bool = False


DEFAULT_OPTIONS = FeedOptions()


@dataclass(frozen=True)
class FeedSpec:
    """Feed configuration for one client.

    A pattern is a lower-case substring of the object key that identifies a file's type. `strategy` is
    "delete_insert" to replace whole dates in gold; any other value upserts individual facts. `transform` names the
    transform that reads the client's files and defaults to the client id.
    """

    client_id: str
    key_prefix: str
    required_patterns: Sequence[str]
    optional_patterns: Sequence[str] = ()
    required_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    strategy: str = "upsert"
    transform: str | None = None
    options: FeedOptions = DEFAULT_OPTIONS

    def __post_init__(self) -> None:
        for name in (self.client_id, *self.patterns):
            if not name or name != name.lower():
                raise ValueError(
                    f"Client ids and file patterns must be lower-case and not empty: {name!r}"
                )

    @property
    def patterns(self) -> list[str]:
        """Required patterns followed by optional ones, without duplicates."""
        return list(dict.fromkeys([*self.required_patterns, *self.optional_patterns]))

    @property
    def transform_name(self) -> str:
        return (self.transform or self.client_id).lower()


class FeedSpecs:
    """Registry of configured clients, accessible from Python and, without a join, from column expressions."""

    def __init__(self, specs: Iterable[FeedSpec]):
        self._by_client = {spec.client_id: spec for spec in specs}
        if len(self._by_client) > MAX_CLIENTS:
            raise ValueError(f"At most {MAX_CLIENTS} clients can be configured")

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a JSON list of objects with the fields of `FeedSpec`. The strategy is case-insensitive."""
        clients = json.loads(text)
        specs = (
            FeedSpec(**{**client, "options": FeedOptions(**client.get("options", {}))})
            for client in clients
        )
        return cls(replace(spec, strategy=spec.strategy.lower()) for spec in specs)

    @classmethod
    def built_in(cls) -> Self:
        """Load the specs for the three sales clients and the ad feed from the bundled `clients.json`."""
        return cls.from_json(
            Path(__file__).with_name("clients.json").read_text(encoding="utf-8")
        )

    @classmethod
    def from_table(cls, feed_configs: DataFrame) -> Self:
        """Load specs from a table with one row per client. Raises rather than truncating above `MAX_CLIENTS`."""
        specs = []
        for row in feed_configs.take(MAX_CLIENTS + 1):
            required_columns = {
                entry.file_type: entry.column_names for entry in row.required_columns
            }
            specs.append(
                FeedSpec(**{**row.asDict(), "required_columns": required_columns})
            )
        return cls(specs)

    def __iter__(self) -> Iterator[FeedSpec]:
        return iter(self._by_client.values())

    def __getitem__(self, client_id: str) -> FeedSpec:
        if client_id not in self._by_client:
            raise ValueError(f"Client {client_id!r} is not configured")
        return self._by_client[client_id]

    @property
    def client_ids(self) -> list[str]:
        return list(self._by_client)

    @property
    def date_clients(self) -> list[str]:
        """Ids of the clients that use the "delete_insert" strategy, whose runs replace whole dates."""
        return [spec.client_id for spec in self if spec.strategy == "delete_insert"]

    def setting(self, name: str) -> Column:
        """The named setting of each row's `client_id`; null for a client that is not configured."""
        settings_json = json.dumps(
            {spec.client_id: getattr(spec, name) for spec in self}
        )
        settings_map = F.from_json(
            F.lit(settings_json), f"map<string, {_SETTING_TYPES[name]}>"
        )
        return F.try_element_at(settings_map, "client_id")
