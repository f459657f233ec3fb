"""Date keys, ISO weeks and the business dates carried in extract file names.

Landed files carry their business date in the name, in one of two layouts:
``YYYYMMDD_<extract>.csv`` (order increments) and ``YYYY-MM-DD<extract>.csv``
(other landings). The history snapshot carries none.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """Calendar key of a date as the integer ``yyyymmdd``; NULL stays NULL."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def iso_week(day: Column) -> Column:
    """ISO week number, 1 to 53, weeks starting on Monday (no year)."""
    return F.weekofyear(day)


def iso_year_week(day: Column) -> Column:
    """ISO week-year times 100 plus the ISO week, e.g. 202347."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def file_business_date(path: Column) -> Column:
    """Business date in a landed file name, or NULL when the name has none."""
    name = file_name(path)
    compact = F.regexp_extract(name, r"^(\d{8})_", 1)
    dashed = F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.coalesce(
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")),
        F.when(dashed != "", F.try_to_date(dashed, "yyyy-MM-dd")),
    )


def day_file_names(ds: date, extract: str) -> tuple[str, str]:
    """The two names a file of ``extract`` for business day ``ds`` may have."""
    return f"{ds:%Y%m%d}_{extract}.csv", f"{ds:%Y-%m-%d}{extract}.csv"


def is_day_file(path: Column, ds: date, extract: str) -> Column:
    """True when the file name after the last ``/`` is one of ``ds``'s names.

    Written as equality and suffix tests so that Parquet can skip row groups
    on the path column.
    """
    test = F.lit(False)
    for name in day_file_names(ds, extract):
        test = test | (path == name) | path.endswith("/" + name)
    return test
