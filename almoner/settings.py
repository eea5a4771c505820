"""Business rules and dates shared across jobs."""

from datetime import UTC, date, datetime

# Gifts above this amount are treated as data entry errors: stored, but excluded from the clean reports.
OUTLIER_CAP = 100_000

# Plausible ranges (inclusive). Out-of-range values are stored and reported.
AGE_RANGE = (15, 80)
WEEKLY_HOURS_RANGE = (0, 80)

# How the student feed encodes these two values. If a feed uses numeric codes, set those codes here.
MALE = "Male"
DAYTIME = "Daytime"

# A staged feed is stale once its latest load is more than this many days old.
FRESHNESS_THRESHOLD_DAYS = 7

# Fixed as-of date and time for the predefined queries, so that their results are reproducible.
REPORT_DATE = date(2026, 7, 1)
REPORT_TIME = datetime(2026, 7, 1, 12, tzinfo=UTC)

# The predefined loads backfill everything staged before this time, then merge in the rest incrementally.
BACKFILL_END = datetime(2026, 1, 1, tzinfo=UTC)

# Time range of the loads that the predefined withdrawal rolls back (start inclusive, end exclusive).
WITHDRAWN_PERIOD = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC))

# Training cutoff dates for the predefined backtest of the dropout model.
BACKTEST_CUTOFFS = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))
