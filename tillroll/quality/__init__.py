"""Data-quality checks and the audit log."""

from tillroll.quality.checks import (
    arrivals_by_day,
    day_files,
    distinct_customers,
    distinct_value_check,
    files_arrived,
    log_checks,
    not_null_check,
    primary_key_check,
    truthy,
    within_tolerance,
)

__all__ = [
    "arrivals_by_day",
    "day_files",
    "distinct_customers",
    "distinct_value_check",
    "files_arrived",
    "log_checks",
    "not_null_check",
    "primary_key_check",
    "truthy",
    "within_tolerance",
]
