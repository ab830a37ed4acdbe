"""Business defaults, report periods and the alert rule."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Daily alert defaults: the reporting time zone, the unit divisors for the revenue and cost feeds
# (revenue is in micros), the maximum revenue at which a site still alerts, and the lookback
# window for resolving its domain.
DEFAULT_TIMEZONE = "America/Sao_Paulo"
REVENUE_DIVISOR = 1_000_000.0
COST_DIVISOR = 1.0
MAX_REVENUE = 1.0
LOOKBACK_DAYS = 1

# Local hour at which the daily jobs report on the previous day.
MORNING_RUN_HOUR = 9

# Default number of days covered by a period report.
PERIOD_DAYS = 30


def yesterday(zone: str = DEFAULT_TIMEZONE, now: datetime | None = None) -> date:
    """Return the last complete day in ``zone``. A naive ``now`` is taken to be in that zone."""
    now = now or datetime.now(UTC)
    return (now.astimezone(ZoneInfo(zone)) if now.tzinfo else now).date() - timedelta(
        days=1
    )


@dataclass(frozen=True)
class Period:
    """An inclusive range of report dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return (
            str(self.end) if self.start == self.end else f"{self.start} to {self.end}"
        )

    @classmethod
    def of(cls, start: date | None = None, end: date | None = None) -> Period:
        """Create a period. A single date gives a one-day period; the default is yesterday."""
        end_date = end or start or yesterday()
        return cls(start or end_date, end_date)

    @property
    def key(self) -> str:
        """The key used in report names: ``YYYYMMDD``, or ``YYYYMMDD_YYYYMMDD`` for a range."""
        return "_".join(f"{day:%Y%m%d}" for day in sorted({self.start, self.end}))

    def days(self) -> list[date]:
        """Return every date in the period in ascending order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def with_lookback(self, lookback_days: int) -> Period:
        """Extend the period back to cover a ``lookback_days``-day window ending on each date."""
        start_ordinal = self.start.toordinal() - max(lookback_days - 1, 0)
        return Period(date.fromordinal(max(start_ordinal, 1)), self.end)


@dataclass(frozen=True)
class AlertRule:
    """Criteria for a site's daily alert and settings for reading the cost and revenue feeds."""

    max_revenue: float = MAX_REVENUE
    lookback_days: int = LOOKBACK_DAYS
    exclude_site_zero: bool = True
    zone: str = DEFAULT_TIMEZONE
    cost_divisor: float = COST_DIVISOR
    revenue_divisor: float = REVENUE_DIVISOR

    def __post_init__(self) -> None:
        missing_fields = [
            field.name for field in fields(self) if getattr(self, field.name) is None
        ]
        if missing_fields:
            raise ValueError(f"missing alert settings: {', '.join(missing_fields)}")
        if math.isnan(self.max_revenue):
            raise ValueError("max_revenue must be a number")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if not (self.cost_divisor > 0 and self.revenue_divisor > 0):
            raise ValueError("the divisors must be positive")
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error


DEFAULT_RULE = AlertRule()
WEEK_LOOKBACK_RULE = AlertRule(lookback_days=7)
