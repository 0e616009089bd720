"""Time arithmetic that does not depend on the session time zone.

Timestamps are instants; dates and grid instants are derived from epoch microseconds, so
results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(date: Column, hour: Column) -> Column:
    """Instant of ``date`` at ``hour``:00 UTC."""
    seconds = F.unix_date(date).cast("long") * 86_400 + hour.cast("long") * 3_600
    return F.timestamp_seconds(seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def grid_instants(ts: Column, span_s: int, step_s: int) -> Column:
    """Array of grid instants ``t`` (multiples of ``step_s`` since the epoch, as epoch micros)
    whose trailing window ``(t - span_s, t]`` contains ``ts``.

    Each sample lands in about ``span_s / step_s`` windows; filter samples before exploding.
    """
    if step_s <= 0 or span_s < step_s:
        raise ValueError("need 0 < step <= span")
    step = F.lit(step_s * MICROS_PER_SECOND)
    span = F.lit(span_s * MICROS_PER_SECOND)
    us = F.unix_micros(ts)
    first = us + F.pmod(-us, step)
    return F.sequence(first, us + span - F.lit(1), step)


def micros_to_ts(us: Column) -> Column:
    """Instant from epoch microseconds."""
    return F.timestamp_micros(us)
