"""Profile the JSON paths and types observed in provider responses."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType

from skyledger.functions.payloads import with_document
from skyledger.operators.feeds import filter_successful, tag_feeds
from skyledger.runtime import stage
from skyledger.schemas import struct_of

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches an object key (captured in full) or a string value (only its quotes are captured).
_STRING_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
# Matches through the next number outside a string, capturing everything before that number.
_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)-?\d[\d.eE+-]*+'

_FIELD_ENTRIES_TYPE = ArrayType(struct_of(path=StringType(), json_type=StringType()))
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}


def profile_json_fields(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return the count and share of responses containing each JSON path and type, per feed.

    Bodies vary far more in values than in structure. Values are masked and identical structures
    are counted in the JVM, so Python only parses one body per structure.
    """
    masked_body = F.regexp_replace(
        F.regexp_replace("body", _STRING_PATTERN, "$1$2$3"), _NUMBER_PATTERN, "$1 0"
    )
    parsed = with_document(filter_successful(tag_feeds(current, history)))
    structures = parsed.where(F.col("document").isNotNull()).groupBy(
        "feed", masked_body.alias("form")
    )
    structures = stage(structures.count(), "forms")
    entries = structures.select(
        "feed",
        "count",
        F.inline(F.arrow_udf(_extract_field_entries, _FIELD_ENTRIES_TYPE)("form")),
    )
    counts = entries.groupBy("feed", "path", "json_type").agg(
        F.sum("count").alias("responses")
    )
    totals = structures.groupBy("feed").agg(F.sum("count").alias("total"))
    share = F.col("responses") / F.col("total")
    return counts.join(totals, "feed").select(*counts.columns, share.alias("share"))


def _extract_field_entries(forms: pa.Array) -> pa.Array:
    entries = [
        sorted(_collect_paths_and_types(json.loads(body))) for body in forms.to_pylist()
    ]
    return pa.array(entries, to_arrow_type(_FIELD_ENTRIES_TYPE))


def _collect_paths_and_types(document: dict) -> set[tuple[str, str]]:
    entries, stack = set(), list(document.items())
    while stack:
        path, value = stack.pop()
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        entries.add(
            (
                path.encode(errors="replace").decode(),
                _JSON_TYPES.get(type(value), "null"),
            )
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return entries
