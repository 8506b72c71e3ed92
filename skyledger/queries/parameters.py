"""Parameters for the named queries. Operators and jobs receive them as arguments."""

from datetime import UTC, date, datetime

# A fixed reference time keeps query results reproducible.
AS_OF = datetime(2026, 2, 28, 12, 30, tzinfo=UTC)
CITY = "Tessovra"
LAST_DAILY_BUILD = datetime(2026, 2, 26, 6, tzinfo=UTC)
FORECAST_CUTOFF = date(2023, 7, 1)
RAIN_CUTOFF = datetime(2026, 2, 21, tzinfo=UTC)
