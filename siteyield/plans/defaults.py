"""Default dates and parameters for the predefined queries."""

from datetime import date

from siteyield.settings import Period

REPORT_DAY = date(2024, 1, 31)
LAST_30_DAYS = Period.of(REPORT_DAY).with_lookback(30)

# The date range fully covered by the feeds, and the as-of date for querying it.
HISTORY = Period(date(2024, 1, 1), date(2024, 2, 4))
TODAY = date(2024, 2, 5)

# Run dates of the morning checks on the history, continuing until all late rows have arrived.
CHECK_DAYS = Period(date(2024, 1, 2), date(2024, 2, 9))

# Models are trained on data through this date. The last week of the history is held out.
TRAINING_CUTOFF = date(2024, 1, 28)

SELECTION = "1,3,5"
DESTINATION = "alerts"
