"""Tests for parsing provider response bodies. The malformed bodies are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.functions.payloads import EPOCH, FLOAT, INT, STRING, extract_payload
from skyledger.operators.feeds import (
    normalize_current,
    normalize_historical,
    union_feeds,
)
from skyledger.schemas import RECORD_COLUMNS, RESPONSE_SCHEMA
from tests.builders import (
    at,
    make_current_body,
    make_history_body,
    make_response,
    table,
)
from tests.compare import collect_sorted_rows


def responses(spark, bodies):
    return table(
        spark,
        (make_response(n, body) for n, body in enumerate(bodies)),
        RESPONSE_SCHEMA,
    )


def get_validation_errors(normalized_df) -> list[str | None]:
    rows = sorted(collect_sorted_rows(normalized_df, "response_id", "reason", "fields"))
    return [fields or reason for _, reason, fields in rows]


def append_json_members(body: dict, members: str) -> str:
    return f"{json.dumps(body)[:-1]}, {members}}}"


def test_current_and_historical_feeds_normalize_to_same_record(spark):
    observed_at = at(days=-59, hours=1)
    current_df = table(
        spark,
        [make_response(1, make_current_body(), fetched_at=observed_at)],
        RESPONSE_SCHEMA,
    )
    history_df = table(
        spark, [make_response(1, make_history_body(), name="Quận 1")], RESPONSE_SCHEMA
    )
    first, second = collect_sorted_rows(
        union_feeds(current_df, history_df), *RECORD_COLUMNS
    )
    assert first == second
    assert first[:2] == ("Quận 1", observed_at)


def test_body_must_be_exactly_one_json_object(spark):
    valid_body = json.dumps(make_history_body())
    malformed = [
        None,
        "",
        "null",
        "7",
        "<html>",
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    malformed += [
        valid_body + suffix for suffix in ("x", "]", "]}", ",{}", ',"a":1', valid_body)
    ]
    malformed += [valid_body + ',{"end_of_body_5f0c1e":true}']
    malformed += [
        append_json_members(make_history_body(), f'"x": {token}')
        for token in ("NaN", "tru", "01", '"\t"')
    ]
    errors = get_validation_errors(
        normalize_historical(responses(spark, [f"\n\t {valid_body}\r\n", *malformed]))
    )
    assert errors == [None] + ["bad_json"] * len(malformed)


def test_invalid_fields_are_reported_without_affecting_other_fields(spark):
    cases = [
        (make_current_body(temp="30"), "temp,dew_point"),
        (make_current_body(temp="NaN"), "temp,dew_point"),
        (make_current_body(temp=1e39), "temp,dew_point"),
        (make_current_body(temp=-237.7), "dew_point"),
        (make_current_body(humidity=70.0), "humidity,dew_point"),
        (make_current_body(humidity=0), "dew_point"),
        (make_current_body(name=5, visibility=2**31), "district,visibility"),
        (make_current_body(visibility=None, wind=[]), "visibility,wind_speed,wind_deg"),
        (make_current_body(sys={"sunrise": -1, "sunset": 10**10}), "sunrise,sunset"),
        (make_current_body(weather=[]), "weather_main,weather_description,weather_id"),
        (
            make_current_body(
                temp=303, humidity=140, name="", sys={"sunrise": 0, "sunset": 0}
            ),
            None,
        ),
    ]
    bodies, expected = zip(*cases)
    assert get_validation_errors(normalize_current(responses(spark, bodies))) == list(
        expected
    )


def test_non_finite_dew_point_is_rejected_unless_allowed_by_pass_poles(spark):
    readings = [(1e20, 100), (-237.7, 70), (30, 0), (30, 100)]
    responses_df = responses(
        spark, [make_current_body(*reading) for reading in readings]
    )
    assert get_validation_errors(normalize_current(responses_df)) == [
        "dew_point",
        "dew_point",
        "dew_point",
        None,
    ]
    lenient_df = normalize_current(responses_df, pass_poles=True)
    assert get_validation_errors(lenient_df) == [None, "dew_point", "dew_point", None]
    assert lenient_df.filter("dew_point = temp").count() == 2


def test_duplicate_json_key_uses_last_value(spark):
    bodies = [
        append_json_members(make_history_body(), '"humidity": 55'),
        append_json_members(make_history_body(humidity="wet"), '"humidity": 55'),
        append_json_members(make_history_body(), '"humidity": "wet"'),
        append_json_members(
            make_history_body(), '"hum\\u0069dity": null, "Humidity": 55'
        ),
    ]
    actual = collect_sorted_rows(
        normalize_historical(responses(spark, bodies)), "response_id", "humidity"
    )
    assert actual == [(0, 55), (1, 55), (2, None), (3, None)]


def test_status_is_validated_first_and_rejected_rows_retain_body(spark):
    rows = [
        make_response(0, "{", status=None),
        make_response(1, "{}", status=429),
        make_response(2, "{"),
    ]
    normalized_df = normalize_current(table(spark, rows, RESPONSE_SCHEMA))
    actual = collect_sorted_rows(normalized_df, "response_id", "reason", "body")
    assert actual == [
        (0, "no_answer", "{"),
        (1, "bad_status", "{}"),
        (2, "bad_json", "{"),
    ]


def test_configured_name_can_override_provider_name(spark):
    responses_df = table(
        spark,
        [
            make_response(0, make_current_body()),
            make_response(1, make_current_body(), None),
        ],
        RESPONSE_SCHEMA,
    )
    assert collect_sorted_rows(normalize_current(responses_df), "district") == [
        ("Quận 1",),
        ("Quận 1",),
    ]
    renamed_df = normalize_current(responses_df, configured_name=True)
    assert collect_sorted_rows(renamed_df, "district", "fields") == [
        ("Alder", None),
        (None, "district"),
    ]


def test_data_envelope_changes_only_wrapped_flag(spark):
    body = make_history_body()
    responses_df = responses(
        spark, [body, {"data": [body, {}]}, body | {"data": {}}, body | {"data": []}]
    )
    assert [
        error is None
        for error in get_validation_errors(normalize_historical(responses_df))
    ] == [True, False, True, True]
    valid_df = normalize_historical(responses_df, unwrap=True).filter("reason IS NULL")
    assert collect_sorted_rows(valid_df, "response_id", "wrapped") == [
        (0, False),
        (1, True),
        (2, False),
    ]
    assert len(set(collect_sorted_rows(valid_df, *RECORD_COLUMNS))) == 1


JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.integers(-9, 9)
    | st.text()
)
JSON_SCALARS |= st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.just("a"), children),
    max_leaves=4,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=40, max_size=60))
def test_field_types_match_python_json_parser(spark, values):
    field_specs = {
        "text": (STRING, "text"),
        "whole": (INT, "nested.whole"),
        "real": (FLOAT, "list[0].real"),
        "instant": (EPOCH, "instant"),
    }
    body_builders = [
        lambda value: {"text": value},
        lambda value: {"nested": {"whole": value}},
        lambda value: {"list": [{"real": value}, {"real": 1}]},
        lambda value: {"instant": value},
    ]
    type_checks = [
        lambda value: type(value) is str,
        lambda value: type(value) is int and -(2**31) <= value < 2**31,
        lambda value: type(value) in (int, float) and abs(value) <= 3.4028235e38,
        lambda value: type(value) is int and 0 <= value < 10**10,
    ]
    parsed_df = extract_payload(
        responses(spark, [build(v) for v in values for build in body_builders]),
        field_specs,
    )
    actual = parsed_df.selectExpr(
        "text", "whole", "real", "unix_seconds(instant)"
    ).collect()
    for index, row in enumerate(actual):
        value, column = values[index // 4], index % 4
        expected = (
            (float(value) if column == 2 else value)
            if type_checks[column](value)
            else None
        )
        assert row[column] == expected
