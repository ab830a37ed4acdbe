"""Column expressions for timestamps, time zone conversion and report dates.

All results are independent of the session time zone. Spark's casts between timestamps, dates and
strings depend on it, so these expressions operate on epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteyield.settings import DEFAULT_TIMEZONE, LOOKBACK_DAYS, MORNING_RUN_HOUR

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.date_trunc("second", timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, zone))


def format_local_time(timestamp: Column | str, zone: str = DEFAULT_TIMEZONE) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` local time in ``zone``."""
    local_time = F.timestamp_add(
        "SECOND", _local_epoch_seconds(timestamp, zone), F.expr(_NTZ_EPOCH)
    )
    return local_time.cast("string")


def to_local_date(timestamp: Column | str, zone: str = DEFAULT_TIMEZONE) -> Column:
    """Convert a timestamp to its local date in ``zone``."""
    epoch_days = F.floor(_local_epoch_seconds(timestamp, zone) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_instant(
    day: Column | str, zone: str = DEFAULT_TIMEZONE, hour: int = 0
) -> Column:
    """Return the UTC timestamp for local time ``hour`` on ``day`` in ``zone``."""
    local_seconds = (
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
    )
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone)


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ value to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(_NTZ_EPOCH)).cast("decimal(18, 6)")
    )


def daily_run_cutoff(day: Column | str, zone: str = DEFAULT_TIMEZONE) -> Column:
    """Return the time of the daily run for ``day``. Rows loaded at or after it are late."""
    return local_instant(F.date_add(day, 1), zone, MORNING_RUN_HOUR)


def report_window(
    run_time: Column | str,
    zone: str = DEFAULT_TIMEZONE,
    lookback_days: Column | int = LOOKBACK_DAYS,
) -> Column:
    """Return a struct of ``report_date`` and ``lookback_start`` for a run at ``run_time``."""
    run_date = to_local_date(run_time, zone)
    return F.struct(
        F.date_sub(run_date, 1).alias("report_date"),
        F.date_sub(run_date, lookback_days).alias("lookback_start"),
    )


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def date_key(day: Column, compact: bool = False) -> Column:
    """Format a date as ``YYYY-MM-DD``, or as ``YYYYMMDD`` if ``compact``."""
    iso_date = day.cast("string")
    return F.replace(iso_date, F.lit("-")) if compact else iso_date


def parse_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def enclosing_periods(day: Column, grains: tuple[str, ...]) -> Column:
    """Return an array of (``grain``, ``period_start``) structs for the periods containing ``day``.

    Supported grains are ``day``, ``week`` (starting Monday), ``month`` and ``all`` (null start).
    """
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
            )
            for grain in grains
        )
    )
