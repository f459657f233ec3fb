"""Column expressions used across the jobs. All are built-in Spark functions."""

from tillroll.functions.dates import (
    date_key,
    day_file_names,
    file_business_date,
    file_name,
    is_day_file,
    iso_week,
    iso_year_week,
)
from tillroll.functions.money import coalesce_zero, signed_amount

__all__ = [
    "coalesce_zero",
    "date_key",
    "day_file_names",
    "file_business_date",
    "file_name",
    "is_day_file",
    "iso_week",
    "iso_year_week",
    "signed_amount",
]
