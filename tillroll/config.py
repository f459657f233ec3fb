"""Settings shared by the jobs: business span, extract names and defaults."""

from __future__ import annotations

from datetime import date, timedelta

# First and last day of the business span; the calendar dimension covers it.
BUSINESS_START = date(2022, 1, 1)
BUSINESS_END = date(2023, 12, 31)

# The busiest business day of the span (the 2023 sale day, ISO week 47).
# Report entry points run for this day when the caller gives none.
REPORT_DAY = date(2023, 11, 24)

# Extract names, as they appear in landed file names.
ORDER_LOG = "user_order_log"
ACTIVITY_LOG = "user_activity_log"
RESEARCH = "customer_research"
PRICE_LOG = "price_log"

# The three extracts that must land before a day's checked load may run.
REQUIRED_EXTRACTS = (RESEARCH, ORDER_LOG, ACTIVITY_LOG)

# Staging batch of files whose name carries no business date (the history
# snapshot). A real date keeps the partition addressable by static specs.
HISTORY_BATCH = date(1900, 1, 1)

# Status values, matched exactly: case and spaces are significant.
SHIPPED = "shipped"
REFUNDED = "refunded"

# Value check on distinct customers: expected count and relative tolerance.
EXPECTED_DISTINCT_CUSTOMERS = 3
DISTINCT_CUSTOMERS_TOLERANCE = 0.01


def iso_week_days(day: date) -> tuple[date, date]:
    """Monday and Sunday of the ISO week that contains ``day``."""
    monday = day - timedelta(days=day.isoweekday() - 1)
    return monday, monday + timedelta(days=6)
