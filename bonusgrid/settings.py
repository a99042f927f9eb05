"""Retailer-specific defaults. Jobs accept overrides as arguments."""

from datetime import UTC, date, time, timedelta

# The name under which the portal lists the retailer's own offers.
OWN_PROVIDER = "OWN"

# The sales organisation printed on every price sheet, and the prefix of the sheets' file names.
SALES_ORGANISATION = "ORG1"
SHEET_PREFIX = "OWN"

# The business day starts at midnight in this time zone.
BUSINESS_TIME_ZONE = "Europe/Berlin"

# Offers at this rank or better count as top-ranked.
TOP_RANK = 3

# Scheduled time of the daily calculation, and the default backfill lookback period.
RUN_TIME = time(12, tzinfo=UTC)
BACKFILL_PERIOD = timedelta(weeks=1)

# Default dates for the predefined queries.
RUN_DATE = date(2024, 1, 15)
DELIVERY_DATE = date(2024, 1, 16)
