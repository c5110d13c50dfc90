"""Timestamp and time window helpers.

All times are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    window,
)

# Match exactly yyyy-MM-dd HH:mm:ss.SSS. Reject year 0000, which is not a valid calendar year.
_TICK_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"
_EPOCH = datetime(1970, 1, 1)

MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class Windows:
    """End-exclusive time windows of ``length`` minutes that start every ``slide`` minutes.

    Windows are aligned to the epoch, shifted by ``offset`` minutes.
    """

    length: int
    slide: int
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.offset < self.slide <= self.length:
            raise ValueError(f"Windows need 0 <= offset < slide <= length, got {self}.")

    @classmethod
    def tumbling(cls, length: int, offset: int = 0) -> "Windows":
        """Create contiguous, non-overlapping windows."""
        return cls(length, length, offset)

    @property
    def overlap(self) -> bool:
        """Whether a timestamp can fall in more than one window."""
        return self.slide < self.length

    def of(self, time: Column | str) -> Column:
        """Return the ``start`` and ``end`` of each window containing ``time``, one per row."""
        durations = (
            f"{count} minutes" for count in (self.length, self.slide, self.offset)
        )
        return window(time, *durations)

    def ends_around(self, minute: Column) -> tuple[Column, Column]:
        """Return the ends of the first and last windows containing ``minute``, in epoch minutes."""
        since_end = pmod(minute - (self.offset + self.length), lit(self.slide))
        since_start = pmod(minute - self.offset, lit(self.slide))
        return minute - since_end + self.slide, minute - since_start + self.length

    def last_end_by(self, minute: int) -> int:
        """Return the latest window end at or before ``minute``, in epoch minutes."""
        return minute - (minute - self.offset - self.length) % self.slide


SLIDING_WINDOWS = Windows(length=10, slide=5)
INTERVAL_WINDOWS = Windows.tumbling(10)
MINUTE_WINDOWS = Windows.tumbling(1)
HOUR_WINDOWS = Windows.tumbling(60)


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr("INTERVAL '1' MINUTE") * count


def time_literal(value: date | datetime) -> Column:
    """Return a date or naive datetime as a timestamp literal, without time zone conversion."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_tick_time(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd HH:mm:ss.SSS, returning null if it is invalid."""
    return when(text.rlike(_TICK_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware timestamp that watermarks require."""
    return timestamp_seconds((time - time_literal(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return time_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the epoch, rounded down."""
    return unix_millis(to_instant(time))


def time_bucket_index(time: Column, bucket_minutes: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_minutes`` containing ``time``."""
    return floor(epoch_minute(time) / bucket_minutes)


def epoch_minute(time: Column) -> Column:
    """Return minutes since the epoch, rounded down."""
    seconds = (time - time_literal(datetime.min)).cast("long")
    return floor(seconds / 60) - (_EPOCH - datetime.min).days * MINUTES_PER_DAY


def from_epoch_minute(minute: Column) -> Column:
    """Return the timestamp at the start of an :func:`epoch_minute`."""
    return time_literal(_EPOCH) + minutes(minute)


def epoch_day(time: Column) -> Column:
    """Return days since the epoch, rounded down."""
    return unix_date(to_date(time))
