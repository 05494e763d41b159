"""Arithmetic on ``timestamp_ntz`` that does not depend on the session time zone.

``date_trunc``, ``timestampdiff`` and casts all convert through that zone, which shifts wall-clock
times that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def micros_between(start: str, end: str) -> Column:
    return expr(
        f"bigint(cast({end} - {start} AS decimal(18, 6)) * {MICROS_PER_SECOND})"
    )


def epoch_seconds(timestamp: str) -> Column:
    """Return whole seconds since the Unix epoch, truncated toward zero."""
    return expr(f"bigint({timestamp} - {EPOCH})")


def floor_to_minutes(timestamp: str, minutes: int) -> Column:
    """Round the timestamp down to a multiple of ``minutes``, which must be a divisor of 60."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"minutes must divide 60, got {minutes}")
    time_of_day = f"make_dt_interval(0, hour({timestamp}), minute({timestamp}) - minute({timestamp}) % {minutes})"
    return expr(f"cast(to_date({timestamp}) AS timestamp_ntz) + {time_of_day}")


def to_utc_instant(timestamp: str, offset_days: int = 0) -> Column:
    """Interpret the wall-clock time as UTC, since watermarks only accept the ``timestamp`` type."""
    offset_micros = offset_days * 86_400 * MICROS_PER_SECOND
    return timestamp_micros(micros_between(EPOCH, timestamp) + offset_micros)
