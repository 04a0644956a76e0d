"""Timestamp, local date and polling slot functions.

All functions use epoch microseconds and an explicit time zone, so results do not depend on the
session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.defaults import ZONE

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Polls are scheduled every three hours, starting at midnight UTC+07:00.
SLOT = 3 * HOUR
SLOT_UTC_OFFSET = 7 * HOUR
SLOTS_PER_DAY = DAY // SLOT
# A longer gap between readings indicates a missed poll.
MAX_POLL_GAP = SLOT + SLOT // 2

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_DATETIME_SECOND_PATTERN = rf"{_DATETIME_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?:\d\d|:\d\d(?::\d\d)?)?)"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. ``dt`` must be timezone-aware."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} has no UTC offset")
    return (dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to ``timestamp``, regardless of clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def _wall_clock_micros(timestamp: Column | str, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(timestamp, zone))


def local_date(timestamp: Column | str, zone: str = ZONE) -> Column:
    """Return the calendar date of ``timestamp`` in ``zone``."""
    return F.date_from_unix_date(
        floor_div(_wall_clock_micros(timestamp, zone), DAY).cast("int")
    )


def local_slot_of_day(timestamp: Column | str, zone: str = ZONE) -> Column:
    """Return the three-hour slot (0 to 7) of the local day that contains ``timestamp``."""
    return (F.pmod(_wall_clock_micros(timestamp, zone), F.lit(DAY)) / SLOT).cast("int")


def floor_to_hour(timestamp: Column | str, zone: str = ZONE) -> Column:
    """Truncate to the local hour, which is not a UTC hour in zones with fractional offsets."""
    return add_micros(
        timestamp, -F.pmod(_wall_clock_micros(timestamp, zone), F.lit(HOUR))
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def slot_of(timestamp: Column | str) -> Column:
    """Return the polling slot number of ``timestamp``. Multiples of 8 start a day."""
    return floor_div(F.unix_micros(timestamp) + SLOT_UTC_OFFSET, SLOT)


def time_of_day(slot: Column | str) -> Column:
    """Return the index of a polling slot within its day, from 0 to 7."""
    return F.pmod(slot, F.lit(SLOTS_PER_DAY))


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a polling slot."""
    return F.timestamp_micros(slot * SLOT - SLOT_UTC_OFFSET)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")


def format_iso(timestamp: Column | str, zone: str = ZONE) -> Column:
    """ISO 8601 text with the offset in force in ``zone``, like ``2024-01-02T01:00:00+07:00``.

    The fraction has six digits and is left out when it is zero.
    """
    local_micros = _wall_clock_micros(timestamp, zone)
    fraction = F.pmod(local_micros, F.lit(SECOND))
    offset = (local_micros - F.unix_micros(timestamp)) / SECOND
    offset_seconds = F.abs(offset)
    local_ts = F.timestamp_add(
        "MICROSECOND", local_micros - fraction, F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return F.concat(
        F.replace(local_ts.cast("string"), F.lit(" "), F.lit("T")),
        F.when(fraction > 0, F.concat(F.lit("."), _zero_pad(fraction, 6))).otherwise(
            ""
        ),
        F.when(offset < 0, "-").otherwise("+"),
        F.concat_ws(
            ":",
            _zero_pad(offset_seconds / 3600, 2),
            _zero_pad(offset_seconds / 60 % 60, 2),
            F.when(offset_seconds % 60 > 0, _zero_pad(offset_seconds % 60, 2)),
        ),
    )


def parse_iso(text: Column, zone: str | None = ZONE) -> Column:
    """Parse an ISO 8601 string into a timestamp, returning null if it is invalid.

    Strings without an offset are interpreted in ``zone``, or return null if ``zone=None``. The
    format is validated first because a plain cast also accepts a bare year or time of day.
    """

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    with_seconds = F.overlay(text, F.lit(":00"), 17, 0)
    normalised = F.when(matches(_DATETIME_SECOND_PATTERN + _OFFSET_PATTERN), text)
    normalised = normalised.when(
        matches(_DATETIME_MINUTE_PATTERN + _OFFSET_PATTERN), with_seconds
    )
    if zone is not None:
        normalised = (
            normalised.when(
                matches(_DATETIME_SECOND_PATTERN), F.concat(text, F.lit(f" {zone}"))
            )
            .when(
                matches(_DATETIME_MINUTE_PATTERN), F.concat(text, F.lit(f":00 {zone}"))
            )
            .when(matches(_DATE_PATTERN), F.concat(text, F.lit(f"T00:00:00 {zone}")))
        )
    return normalised.try_cast("timestamp")
