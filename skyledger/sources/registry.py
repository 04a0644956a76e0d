"""Resolve a topic's message schemas from a schema table or a schema registry service."""

import json
import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import RECORD_SCHEMA_ID, TOPIC
from skyledger.functions.avro import Field
from skyledger.schemas import RECORD_SCHEMA

log = logging.getLogger(__name__)

SUBJECT_SUFFIX = "-value"

_DEFAULT_TYPES = {
    "string": (str,),
    "boolean": (bool,),
    "int": (int,),
    "long": (int,),
    "float": (int, float),
    "double": (int, float),
}

# Messages serialize the record's timestamp as an ISO 8601 string.
RECORD_FIELDS = tuple(
    Field(
        field.name,
        "string" if field.name == "timestamp" else field.dataType.simpleString(),
    )
    for field in RECORD_SCHEMA
)
RECORD_SCHEMA_TEXT = json.dumps(
    {
        "type": "record",
        "name": "Weather",
        "fields": [{"name": field.name, "type": field.type} for field in RECORD_FIELDS],
    }
)


class SchemaVersion(NamedTuple):
    """A registered schema version that contains all observation fields."""

    version: int
    schema_id: int
    fields: tuple[Field, ...]


@dataclass(frozen=True)
class Subject:
    """A topic's supported schema versions, oldest first, with unsupported IDs in ``refused``."""

    topic: str
    versions: tuple[SchemaVersion, ...]
    refused: tuple[int, ...] = ()

    @classmethod
    def of(cls, topic: str, entries: Iterable[tuple[int, int, str]]) -> "Subject":
        """Build from ``(version, schema_id, schema_text)`` entries, logging unsupported schemas."""
        versions, rejected_ids = [], []
        for version, schema_id, schema_text in sorted(entries):
            try:
                versions.append(
                    SchemaVersion(version, schema_id, parse_record_fields(schema_text))
                )
            except ValueError as error:
                log.warning(
                    "schema %d of %s cannot be read: %s", schema_id, topic, error
                )
                rejected_ids.append(schema_id)
        return cls(topic, tuple(versions), tuple(rejected_ids))

    @classmethod
    def as_published(
        cls, topic: str = TOPIC, schema_id: int = RECORD_SCHEMA_ID
    ) -> "Subject":
        """Build the subject for a topic whose only producer is this library."""
        return cls(topic, (SchemaVersion(1, schema_id, RECORD_FIELDS),))

    @property
    def writers(self) -> dict[int, tuple[Field, ...]]:
        """Writer schema fields, keyed by schema ID."""
        return {version.schema_id: version.fields for version in self.versions}

    def version_of(self, schema_id: Column) -> Column:
        """Map a schema ID to its version in this subject, or null if the ID is unknown."""
        pairs = (
            F.lit(value) for v in self.versions for value in (v.schema_id, v.version)
        )
        return F.create_map(*pairs).cast("map<bigint,int>")[schema_id]

    @property
    def latest_fields(self) -> tuple[Field, ...]:
        """The latest version's fields: ``RECORD_SCHEMA`` fields, then others in first-seen order.

        This keeps table column order stable when a new version only reorders its fields.
        """
        registered_names = (
            field.name for version in self.versions for field in version.fields
        )
        field_order = [*RECORD_SCHEMA.names, *registered_names]
        latest = self.versions[-1].fields if self.versions else RECORD_FIELDS
        return tuple(sorted(latest, key=lambda field: field_order.index(field.name)))


def _parse_field(field_def: Mapping[str, Any]) -> Field:
    is_union = isinstance(field_def["type"], list)
    branches = field_def["type"] if is_union else [field_def["type"]]
    types = [
        branch["type"] if isinstance(branch, dict) else branch for branch in branches
    ]
    value_types = [avro_type for avro_type in types if avro_type != "null"]
    if (
        len(value_types) != 1
        or len(types) != 1 + is_union
        or value_types[0] not in _DEFAULT_TYPES
    ):
        raise ValueError(
            f"{field_def['name']} is not a plain or optional text, number or boolean"
        )
    default = field_def.get("default")
    default = default if type(default) in _DEFAULT_TYPES[value_types[0]] else None
    return Field(
        field_def["name"],
        value_types[0],
        default,
        types.index("null") if is_union else None,
    )


def parse_record_fields(schema_text: str) -> tuple[Field, ...]:
    """Parse a flat Avro record schema; raise ``ValueError`` unless it covers ``RECORD_FIELDS``."""
    try:
        fields = tuple(
            _parse_field(field_def) for field_def in json.loads(schema_text)["fields"]
        )
    except (KeyError, TypeError) as error:
        raise ValueError("it is not a record schema") from error
    if missing := [
        field.name for field in RECORD_FIELDS if not any(map(field.reads, fields))
    ]:
        raise ValueError(f"it lacks {', '.join(missing)}")
    return fields


def resolve_schemas(schema_versions: DataFrame, topic: str = TOPIC) -> Subject:
    """Look up a topic's schemas in a table of registered versions."""
    versions_df = schema_versions.filter(F.col("subject") == topic + SUBJECT_SUFFIX)
    versions_df = versions_df.select("version", "schema_id", "schema_text")
    return Subject.of(topic, versions_df.collect())


def _request_json(url: str, payload: Mapping[str, Any] | None = None) -> Any:
    body = None if payload is None else json.dumps(payload).encode()
    request = Request(
        url, body, {"Content-Type": "application/vnd.schemaregistry.v1+json"}
    )
    with urlopen(request, timeout=30) as response:
        return json.load(response)


@dataclass(frozen=True)
class RegistryService:
    """Schema registry REST client that retries when the service or subject is unavailable."""

    url: str
    attempts: int = 30
    pause_seconds: float = 10
    call: Callable[..., Any] = _request_json

    def subject(self, topic: str) -> Subject:
        """Fetch a topic's supported schema versions. Versions are immutable, so they are cached."""
        keys = [(topic, f"/{version}") for version in self._ask(topic)]
        self._fetched.update(
            {key: self._ask(*key) for key in keys if key not in self._fetched}
        )
        versions = (self._fetched[key] for key in keys)
        return Subject.of(
            topic, ((v["version"], v["id"], v["schema"]) for v in versions)
        )

    def register_record(self, topic: str) -> int:
        """Register the observation schema (a no-op if already registered) and return its ID."""
        return self._ask(topic, payload={"schema": RECORD_SCHEMA_TEXT})["id"]

    @cached_property
    def _fetched(self) -> dict[tuple[str, str], Any]:
        return {}

    def _ask(
        self, topic: str, suffix: str = "", payload: Mapping[str, Any] | None = None
    ) -> Any:
        url = f"{self.url.rstrip('/')}/subjects/{quote(topic + SUBJECT_SUFFIX)}/versions{suffix}"
        for _ in range(self.attempts - 1):
            try:
                return self.call(url, payload)
            except OSError as error:
                log.warning("schemas of %s are not available yet: %s", topic, error)
                time.sleep(self.pause_seconds)
        return self.call(url, payload)
