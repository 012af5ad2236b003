"""Default dates for the built-in queries.

The jobs themselves take every date as an argument. The built-in queries default to these fixed
dates so that their results are reproducible.
"""

from datetime import date, datetime, timezone

REPORTING_DATE = date(2026, 4, 5)

# The run date at which a backfill or a stream is interrupted and resumed.
RESTART_DATE = date(2026, 4, 3)

# Models are trained on orders before this date and evaluated on orders on or after it.
HOLDOUT_START = date(2026, 1, 1)

FORECAST_START = date(2026, 3, 4)

# Customers last active before this timestamp are erased.
ERASURE_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def or_today(day: date | None) -> date:
    """Return ``day``, or the current UTC date if it is None."""
    return day or datetime.now(timezone.utc).date()
