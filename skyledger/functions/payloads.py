"""Strict parsing of JSON bodies.

A field is accepted only if it has the expected JSON type, an invalid field does not affect the
others, and duplicate keys resolve to the last value. ``from_json`` is the fast path and meets these
rules for bodies that it parses without error. The few remaining bodies are reparsed as ``VARIANT``,
which preserves each field's type and so distinguishes a type mismatch from malformed JSON.
"""

import secrets
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import evaluate_once


class JsonType(NamedTuple):
    """A field's target SQL type, accepted ``VARIANT`` types and post-processing SQL template."""

    sql_type: str
    variant_types: str
    finish: str = "{0}"


STRING = JsonType("string", "STRING")
INT = JsonType("int", "BIGINT")
LONG = JsonType("bigint", "BIGINT")
NUMBER = JsonType("double", "BIGINT|DECIMAL|DOUBLE")
# A number in the 32-bit float range. It stays a double so formulas can use it before narrowing.
FLOAT = NUMBER._replace(finish="if(abs({0}) <= 3.4028235e38, {0}, NULL)")
# Integer epoch seconds of at most ten digits, which rules out millisecond timestamps.
EPOCH = JsonType(
    "bigint", "BIGINT", "timestamp_seconds(if({0} >= 0 AND {0} < 1e10, {0}, NULL))"
)

# Maps column name to type and path. Paths are dot-separated; ``[0]`` selects the first element.
Layout = Mapping[str, tuple[JsonType, str]]

# Both parsers stop after the first JSON value. To detect trailing content, a body is parsed as the
# first element of an array and is valid only if this sentinel is the second. The key is random, so
# senders cannot forge it.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_BODY_WITH_SENTINEL = f"""concat('[', body, ',{{"{_SENTINEL_KEY}":true}}]')"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_document(df: DataFrame, opening_char: str = "{") -> DataFrame:
    """Parse ``body`` into a ``VARIANT`` column named ``document``.

    The result is null unless ``body`` is a single JSON value that starts with ``opening_char``.
    """
    _allow_duplicate_keys(df)
    return df.withColumn(
        "document", evaluate_once(F.expr(_parse_document_sql(opening_char)))
    )


def get_json_field(json_type: JsonType, path: str) -> Column:
    """Return the field of ``document`` at ``path``, or null if it does not match ``json_type``."""
    return F.expr(
        json_type.finish.format(
            _cast_variant_sql(json_type, f"try_variant_get(document, '$.{path}')")
        )
    )


def extract_payload(
    df: DataFrame, layout: Layout, wrapper: str | None = None
) -> DataFrame:
    """Add the ``layout`` columns and a ``well_formed`` flag, true if ``body`` is one JSON object.

    If the field named by ``wrapper`` is an array, paths are resolved against its first element
    instead, and the added ``wrapped`` column is true.
    """
    _allow_duplicate_keys(df)
    use_fast_path = f"parsed.fault IS NULL AND get(parsed.bodies, 1).{_SENTINEL_KEY}"
    select_exprs = [
        f"{layout[name][0].finish.format('payload.' + name)} AS {name}"
        for name in layout
    ]
    if wrapper:
        use_fast_path += f" AND get(parsed.bodies, 0).`{wrapper}` IS NULL"
        select_exprs.append("payload.wrapped")
    payload = f"if({use_fast_path}, {_struct_payload_sql(layout)}, {_variant_payload_sql(layout, wrapper)})"
    return (
        df.withColumn("parsed", _parse_with_schema(layout, wrapper))
        .withColumn("payload", evaluate_once(F.expr(payload)))
        .selectExpr(*df.columns, "payload IS NOT NULL AS well_formed", *select_exprs)
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate JSON keys in this session; otherwise they make the whole ``VARIANT`` null."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_schema(layout: Layout, wrapper: str | None) -> Column:
    # ``from_json`` coerces any value to a string, so strings are read as variants and type-checked.
    leaf_types = {
        path: "variant" if json_type is STRING else json_type.sql_type
        for json_type, path in layout.values()
    }
    leaf_types[_SENTINEL_KEY] = "boolean"
    if wrapper:
        leaf_types[wrapper] = "variant"
    json_sql = f"""if({_starts_with_sql("{")}, concat('{{"bodies":', {_BODY_WITH_SENTINEL}, '}}'), NULL)"""
    return F.from_json(
        F.expr(json_sql),
        f"bodies array<{_struct_type(leaf_types)}>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of field paths to SQL types."""
    children: dict[str, dict[str, str]] = {}
    for path, sql_type in leaf_types.items():
        segment, _, subpath = path.partition(".")
        children.setdefault(segment, {})[subpath] = sql_type
    fields = []
    for segment, child_types in children.items():
        name = segment.removesuffix("[0]")
        sql_type = child_types.get("") or _struct_type(child_types)
        fields.append(
            f"`{name}` {sql_type}" if name == segment else f"`{name}` array<{sql_type}>"
        )
    return f"struct<{', '.join(fields)}>"


def _struct_payload_sql(layout: Layout) -> str:
    fields = []
    for name, (json_type, path) in layout.items():
        value = "get(parsed.bodies, 0)"
        for segment in path.split("."):
            value = f"{value}.`{segment.removesuffix('[0]')}`"
            value = f"get({value}, 0)" if segment.endswith("[0]") else value
        fields.append(
            f"{_cast_variant_sql(json_type, value) if json_type is STRING else value} AS {name}"
        )
    return f"struct(false AS wrapped, {', '.join(fields)})"


def _variant_payload_sql(layout: Layout, wrapper: str | None) -> str:
    entries = "cast(NULL AS array<variant>)"
    if wrapper:
        entries = f"try_variant_get(document, '$.{wrapper}', 'array<variant>')"
    fields = (
        _cast_variant_sql(json_type, f"try_variant_get(root, '$.{path}')")
        + f" AS {name}"
        for name, (json_type, path) in layout.items()
    )
    payload = f"struct({entries} IS NOT NULL AS wrapped, {', '.join(fields)})"
    payload = _let_binding_sql(
        "root", f"if({entries} IS NULL, document, get({entries}, 0))", payload
    )
    return _let_binding_sql(
        "document", _parse_document_sql("{"), f"if(document IS NULL, NULL, {payload})"
    )


def _parse_document_sql(opening_char: str) -> str:
    parsed_array = f"if({_starts_with_sql(opening_char)}, try_parse_json({_BODY_WITH_SENTINEL}), NULL)"
    has_sentinel = f"try_variant_get(marked, '$[1].{_SENTINEL_KEY}', 'boolean')"
    return _let_binding_sql(
        "marked", parsed_array, f"if({has_sentinel}, variant_get(marked, '$[0]'), NULL)"
    )


def _starts_with_sql(character: str) -> str:
    return rf"startswith(trim(LEADING ' \t\r\n' FROM body), '{character}')"


def _cast_variant_sql(json_type: JsonType, variant: str) -> str:
    type_matches = f"schema_of_variant({variant}) RLIKE '^({json_type.variant_types})'"
    return f"if({type_matches}, try_cast({variant} AS {json_type.sql_type}), NULL)"


def _let_binding_sql(name: str, value: str, expression: str) -> str:
    """Build SQL that binds ``value`` to ``name`` within ``expression``.

    The value is evaluated once, and only if the enclosing branch is taken.
    """
    return f"transform(array({value}), {name} -> {expression})[0]"
