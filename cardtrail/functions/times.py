"""Time arithmetic that preserves wall-clock times regardless of the session time zone."""

from __future__ import annotations

import re
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from cardtrail.functions.columns import named

SECOND = 1_000_000
DAY = 86_400 * SECOND
WEEK = 7 * DAY

# Microseconds per duration unit.
_MICROS_PER_UNIT = {
    "us": 1,
    "ms": 1_000,
    "s": SECOND,
    "min": 60 * SECOND,
    "h": 3_600 * SECOND,
    "d": DAY,
    "w": WEEK,
}
_DURATION_PART_PATTERN = r"(\d+(?:\.\d+)?)\s*(us|ms|s|min|h|d|w)\s*"


def duration_micros(duration: str) -> int:
    """Parse a fixed duration such as ``2d``, ``180s`` or ``1h30min`` into microseconds. A day is always 24 hours."""
    text = duration.strip().lower()
    if not re.fullmatch(f"(?:{_DURATION_PART_PATTERN})+", text):
        raise ValueError(
            f"{duration!r} is not a duration; write a number and one of {', '.join(_MICROS_PER_UNIT)}"
        )
    micros = int(
        sum(
            Fraction(number) * _MICROS_PER_UNIT[unit]
            for number, unit in re.findall(_DURATION_PART_PATTERN, text)
        )
    )
    if micros < 1:
        raise ValueError(f"the duration {duration!r} is shorter than a microsecond")
    return micros


def epoch_micros(df: DataFrame, time_col: str) -> Column:
    """Convert a date or timestamp column of ``df`` to microseconds since the Unix epoch."""
    if isinstance(df.schema[time_col].dataType, TimestampType):
        return F.unix_micros(named(time_col))
    # Casting to a timezone-aware timestamp would shift times that fall in a daylight-saving gap.
    elapsed = named(time_col).cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def micros_to_time_literal(micros: int, time_type: DataType) -> Column:
    """Convert epoch microseconds to a timestamp or date literal. Inverse of ``epoch_micros``."""
    if isinstance(time_type, TimestampType):
        return F.timestamp_micros(F.lit(micros))
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {micros}L * INTERVAL '0.000001' SECOND"
    ).cast(time_type)


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``micros``, counted from the Unix epoch."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def calendar_parts(time: Column) -> dict[str, Column]:
    """Extract the year, month, day of month and weekday (Monday is 0) from a date or timestamp."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "weekday": F.weekday(time),
    }
