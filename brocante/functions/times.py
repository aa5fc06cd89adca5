"""Event-time, date and window helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The feed's time format, yyyy-MM-dd'T'HH:mm:ssX: whole seconds and a zone of Z, ±HH or ±HHMM.
EVENT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"


def parse_event_time(text: Column) -> Column:
    """Parse a feed timestamp, returning null if it is malformed or not a valid date and time.

    A regex check followed by a cast is faster than parsing with a datetime pattern, and does not
    depend on the session's ANSI or legacy-parser settings.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.expr("INTERVAL 1 SECOND") * F.unix_seconds(timestamp)


def format_event_time(timestamp_ntz: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as a feed timestamp, such as ``2026-03-02T09:00:00Z``."""
    whole_seconds = F.substring_index(timestamp_ntz.cast("string"), ".", 1)
    return F.concat(F.replace(whole_seconds, F.lit(" "), F.lit("T")), F.lit("Z"))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def shift_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of ``length`` seconds that start every ``slide`` seconds from the epoch."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(
                f"slide must be positive and at most the length, got {self}"
            )

    @property
    def pane(self) -> int:
        """Pane size in seconds: the longest period whose events all fall in the same windows."""
        return math.gcd(self.length, self.slide)

    def of(self, timestamp: Column | str) -> Column:
        """Return a ``window`` struct column with one row per window containing the timestamp."""
        return F.window(timestamp, f"{self.length} seconds", f"{self.slide} seconds")


# Activity is reported in one-minute windows that start every 30 seconds.
ACTIVITY_WINDOWS = SlidingWindow(length=MINUTE, slide=30)


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
