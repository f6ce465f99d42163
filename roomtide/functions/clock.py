"""UTC time arithmetic.

Calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Largest absolute epoch milliseconds value that fits in a timestamp.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
# Some years below the maximum timestamp, so rounding to a window or a day cannot overflow.
END_OF_TIME_MICROS = 9_223_000_000_000_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def micros(span: timedelta) -> int:
    """Return the duration of ``span`` in microseconds."""
    return span // MICROSECOND


def format_interval(span: timedelta) -> str:
    """Format ``span`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(span)} microseconds"


def floor_datetime(dt: datetime, duration: timedelta) -> datetime:
    """Round ``dt`` down to the start of its epoch-aligned period of length ``duration``."""
    return EPOCH + (as_utc(dt) - EPOCH) // duration * duration


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(as_utc(dt) - EPOCH)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down even for negative dividends."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` containing ``ts``."""
    return floor_div(F.unix_micros(ts), micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period of length ``duration`` containing ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def tumbling_window(ts: Column | str, duration: timedelta) -> Column:
    """Return the epoch-aligned ``window`` of ``ts``, a grouping key whose state a watermark can evict."""
    return F.window(ts, format_interval(duration))


def shift_timestamp(ts: Column | str, span: timedelta) -> Column:
    """Shift ``ts`` by ``span`` of elapsed time."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(span))


def timestamp_sequence(start: datetime, count: int, step: timedelta) -> Column:
    """Return an array of ``count`` timestamps beginning at ``start``, spaced ``step`` apart."""
    start_micros = micros(as_utc(start) - EPOCH)
    indices = F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1), F.lit(1))
    return F.transform(
        indices, lambda index: F.timestamp_micros(index * micros(step) + start_micros)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    in_range = millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return F.timestamp_millis(F.when(in_range, millis))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * micros(DAY))


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    epoch_days = F.when(start <= end, F.sequence(F.unix_date(start), F.unix_date(end)))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """Return whether ``ts`` falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(ts)) >= 5


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format ``ts`` in UTC using ``pattern``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    ts_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.date_format(ts_ntz, pattern)


def count_seconds_before(time_text: Column, inclusive: bool = False) -> Column:
    """Count the seconds in a day whose ``HH:mm:ss`` string sorts before ``time_text``.

    For a well-formed time this equals its seconds since midnight. Binary search is used instead
    of parsing so that manually entered values such as ``24:00:00`` or ``9:30`` are ordered exactly
    as in a string comparison. With ``inclusive``, a second equal to ``time_text`` also counts.
    """
    seconds_per_day = DAY // SECOND

    def binary_search_step(count: Column, step: Column) -> Column:
        candidate = count + step - 1
        candidate_text = F.format_string(
            "%02d:%02d:%02d",
            floor_div(candidate, 3600),
            floor_div(candidate, 60) % 60,
            candidate % 60,
        )
        is_before = (
            candidate_text <= time_text if inclusive else candidate_text < time_text
        )
        return F.when(
            (candidate < seconds_per_day) & is_before, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(seconds_per_day.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), binary_search_step)
