"""Generate a small synthetic dataset of edge cases that are rare in real tables.

It includes locations at the poles, across the antimeridian and at identical coordinates, a skewed
district with a third of the rows, low-cardinality values that produce many ties, gaps exactly at
rule thresholds, and deliberately corrupted response bodies and messages.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from skyledger.schemas import TABLE_SCHEMAS
from tests import builders
from tests.builders import (
    at,
    make_current_body,
    frame,
    make_history_body,
    make_message,
    observation,
    make_response,
)

TICK = timedelta(microseconds=1)
CATCH_ALL_DISTRICT = "Đồng Mère"
TOWNS = {
    "Seam": (0.0, 180.0),
    "North": (89.98, 0.0),
    "Zero": (0.0, 0.0),
    "Hill": (45.0, 10.0),
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write every table to ``data_dir``, with its rows shuffled and split across two files."""
    rng = random.Random(seed)
    locations = _generate_locations(rng)
    names = sorted({row["name"] for row in locations if row["name"]})
    history = _generate_observations(rng, names, days=range(18))
    raw = _generate_observations(rng, names[::3], days=[2, 17, 18]) + rng.sample(
        history[-40:], 15
    )
    tables = {
        "locations": locations,
        "location_lists": _generate_location_lists(rng, locations),
        "merged_observations": history,
        "raw_observations": raw,
        "weather_data": [
            *rng.sample(history, 150),
            {"timestamp": at()},
            {"district": "Mute"},
        ],
        "topic_messages": _generate_messages(rng, raw),
        "schema_versions": builders.schema_versions(),
        **_generate_responses(rng, [*names[:5], "Lost", "Unlisted", None]),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(2):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            builders.write_parquet_file(path, shuffled[part::2], TABLE_SCHEMAS[name])


def _generate_locations(rng: random.Random) -> list[dict]:
    rows = [
        (CATCH_ALL_DISTRICT, 0.0003, -0.00001),
        ("dong mere", 45.0, 10.0),
        ("Pole", 90.0, 0.0),
    ]
    rows += [
        ("Far", -60.0, -180.0),
        ("Lost", None, 1.0),
        ("Off", 91.0, 0.0),
        (None, 1.0, 1.0),
    ]
    rows += [("Undefined", math.nan, 0.0)] + [
        (f"Stack {n}", 45.01, 10.01) for n in range(8)
    ]
    for town, (town_lat, town_lon) in TOWNS.items():
        for n in range(9):
            lon_jitter = 180 if town == "North" else 0.05
            lon = (town_lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180
            lat = min(town_lat + rng.uniform(-0.04, 0.04), 90)
            rows.append((f"{town} {n}", round(lat, 4), round(lon, 4)))
    rows += [rows[-1], ("Hill 0", 46.0, 10.0)]
    return [dict(zip(("name", "lat", "lon"), row)) for row in rows]


def _generate_observations(rng: random.Random, names: list[str], days) -> list[dict]:
    def make_random_observation(district, timestamp):
        return observation(
            district,
            timestamp,
            temp=(
                rng.choice(
                    [20.0, 29.25, 30.5, 30.5, 31.0, 39.0, 60.0, -90.0, 303.0, math.nan]
                )
                if rng.random() < 0.3
                else 30.5
            ),
            feels_like=rng.choice([34.0, 35.0, 36.0, 81.0, math.nan]),
            pressure=math.nan if district == "Hill 1" else 1010.0,
            humidity=rng.choice([70] * 20 + [0, 140]),
            wind_speed=rng.choice([0.0, -0.0, 0.49, 0.5, 7.0, -1.0, math.inf]),
            wind_deg=rng.choice([0, 22, 23, 180, 337, 338, 360, 361]),
            weather_main=rng.choice(["Rain", " rain ", "CLEAR", "Éclair", ""]),
            weather_id=rng.choice([199, 200, 300, 599, 600, 800, 800]),
            dew_point=rng.choice([24.0, 30.0, math.nan, -999.0]),
            sunrise=rng.choice(
                [timestamp.isoformat(), "2024-02-29T23:00:00Z", "2024-03-01T06:00"]
            ),
            sunset=rng.choice(
                [(timestamp + timedelta(hours=rng.randrange(2))).isoformat(), "n/a"]
            ),
        )

    rows = []
    offsets = [timedelta(0), timedelta(0), TICK, -TICK, timedelta(minutes=90)]
    for index, district in enumerate([*names, "", "DONG  MERE ", "hill 2", "Hill 3 "]):
        for day in (
            day for day in days if (index % 9 == 1 or day < 3) and rng.random() < 0.8
        ):
            poll_times = (
                at(days=day, hours=3 * slot) for slot in range(8) if rng.random() < 0.85
            )
            rows += [
                make_random_observation(district, poll_time + rng.choice(offsets))
                for poll_time in poll_times
            ]
    for _ in range(len(rows) // 2):
        poll_time = at(days=rng.choice(days[:3]), hours=3 * rng.randrange(8))
        rows.append(
            make_random_observation(
                CATCH_ALL_DISTRICT, poll_time + timedelta(seconds=5 * rng.randrange(70))
            )
        )
    updated_rows = [row | {"temp": 31.0, "clouds": 1} for row in rng.sample(rows, 20)]
    rows += updated_rows + rng.sample(rows, 20)
    for null_columns in (["timestamp"], ["date"], ["timestamp", "date"]):
        rows += [row | dict.fromkeys(null_columns) for row in rng.sample(rows, 3)] * 2
    return rows


def _generate_location_lists(rng: random.Random, locations: list[dict]) -> list[dict]:
    entries = [row for row in locations if row["name"] != "Undefined"][:12] + [
        {"name": "Hill 0", "lat": 1, "lon": 2e1, "note": [1]},
        {"name": " New\n", "lat": -90, "lon": 180},
        {"name": 5, "lat": "1.5", "lon": True},
        {"Name": "Case", "lat": 1.0},
        None,
        7,
        [{"name": "Nested", "lat": 1, "lon": 1}],
    ]
    bodies = [None, "", "[]", "{}", '[{"name": "Cut', "[1] trailing", "null"]
    bodies += [
        " " + json.dumps(rng.choices(entries, k=8), indent=n % 2) for n in range(12)
    ]
    return [
        {"list_id": n, "received_at": at(hours=rng.randrange(3)), "body": body}
        for n, body in enumerate(bodies)
    ]


def _generate_responses(
    rng: random.Random, names: list[str | None]
) -> dict[str, list[dict]]:
    def maybe_corrupt(body: dict):
        text = json.dumps(body)
        mutations = [None, "", "<html>", text[:-9], text + " x", [body]]
        mutations += [{"data": [body]}, {"data": []}]
        mutations += [
            body | {"visibility": value} for value in (None, "9", 9.0, 2**31, True, -1)
        ]
        mutations += [
            body | {"weather": value} for value in ([], body["weather"] * 2, [None], {})
        ]
        mutations += [
            body | {"extra": [[{"k-1": -1.5e3}, 'a": 7'], False, None, {}], "data": 1}
        ]
        return rng.choice(mutations) if rng.random() < 0.25 else body

    def choose_status():
        return rng.choice([200] * 6 + [None, 429, 500])

    delays = [
        timedelta(minutes=m) + ticks * TICK
        for m in (0, 5, 10, 30, 90)
        for ticks in (0, 1)
    ]
    current, history = [], []
    for n in range(300):
        poll_time = at(days=28, hours=3 * rng.randrange(9))
        temp = rng.choice([30, 25.5, 28.25, 61, -237.7, "30"])
        humidity = rng.choice([70] * 8 + [0])
        body = make_current_body(
            temp, humidity, name=rng.choice([CATCH_ALL_DISTRICT, "", "Ａ", "😀", 1])
        )
        fetched_at = poll_time + rng.choice(delays)
        current.append(
            make_response(
                n,
                maybe_corrupt(body),
                rng.choice(names),
                choose_status(),
                poll_time,
                fetched_at,
            )
        )
        dt = int(poll_time.timestamp()) + rng.choice([0, 0, 3600])
        body = make_history_body(dt=rng.choice([dt] * 9 + [0, dt * 1000]), temp=temp)
        fetched_at = at(days=rng.choice([33, 34]))
        history.append(
            make_response(
                n,
                maybe_corrupt(body),
                rng.choice(names),
                choose_status(),
                poll_time,
                fetched_at,
            )
        )
    current.append(
        make_response(300, make_current_body(), names[0], requested_at=at(days=30))
    )
    return {"current_responses": current, "history_responses": history}


def _generate_messages(rng: random.Random, records: list[dict]) -> list[dict]:
    timestamps = [
        "2024-03-03T00:00:00Z",
        "2024-03-10T02:30:00",
        "2024-03-02T23:59:59.5-03:30",
    ]
    timestamps += ["", "soon", "2024", "12:00:00", "2024-02-31T25:61:00+07:00"]
    records = [
        row | {"timestamp": row["timestamp"] or "soon"} for row in records[-120:]
    ]
    records += [observation(timestamp=text) for text in timestamps]
    values = [
        frame(row, rng.choice(list(builders.FIELDS_BY_SCHEMA_ID)))
        for row in records * 2
    ]
    payload = frame(observation())
    values += [
        None,
        b"",
        payload[:4],
        payload[:5],
        payload[:-1],
        payload + b"\xff",
        b"\x01" + payload[1:],
    ]
    values += [frame(observation(), 2), frame(observation(district=b"\xc3"))]
    values += [frame(observation(humidity=2**31)), payload[:5] + b"\x01" + payload[6:]]
    rows, offset = [], 2**32 - 9
    for value in values:
        offset += rng.choice([1, 1, 1, 2, 2**18])
        topic = "weather_topic" if len(rows) % 20 else "other_topic"
        rows.append(
            make_message(
                offset, value, len(rows) // 100, topic, at(hours=rng.randrange(72))
            )
        )
    return rows
