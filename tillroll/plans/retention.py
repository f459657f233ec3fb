"""The weekly customer-retention mart.

For a week, the mart holds per item and city the row counts and money of the
new, returning and refunded customer segments (see
:mod:`tillroll.operators.segments`). By default the week is an ISO week
number with years pooled, which is how the mart has always been keyed
(``period_id`` 1 to 53). A year-aware mart counts only the ISO year-week of
the day and keys it as ``yyyyww`` (``year_week`` in :func:`retention_rows`).

The mart is partitioned by ``period_id``: a refresh replaces one week and
keeps the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import iso_week, iso_year_week
from tillroll.operators.segments import (
    customer_item_totals,
    customer_periods,
    mart_columns,
    retention_layout,
    segment_measures,
    segment_sums,
)
from tillroll.sinks.tables import (
    Warehouse,
    append,
    ensure_table,
    overwrite_partition,
    switch_partitions,
)


def week_rows(
    fact: DataFrame,
    cal: DataFrame,
    weeks: Iterable[int] | None = None,
    year_week: int | None = None,
) -> DataFrame:
    """Fact rows with a calendar day, keyed by ``period_id``.

    ``weeks`` keeps only those ISO week numbers (any year); ``year_week``
    keeps one ISO year-week and keys it as ``yyyyww``; with neither, every
    week is kept. When ``fact`` is the stored fact, the week test on
    ``sale_date`` prunes its partitions before the calendar join.
    """
    rows = fact.where(F.col("date_id").isNotNull())
    if year_week is not None:
        rows = rows.where(iso_year_week(F.col("sale_date")) == year_week)
    elif weeks is not None:
        rows = rows.where(iso_week(F.col("sale_date")).isin(list(weeks)))
    days = F.broadcast(cal.select("date_id", "week_of_year", "iso_year"))
    joined = rows.join(days, "date_id")
    period = (
        (F.col("iso_year") * 100 + F.col("week_of_year")).cast("int")
        if year_week is not None
        else F.col("week_of_year").cast("int")
    )
    return joined.withColumn("period_id", period)


def retention_rows(
    fact: DataFrame,
    cal: DataFrame,
    weeks: Iterable[int] | None = None,
    year_week: int | None = None,
    merge_segments: bool = False,
) -> DataFrame:
    """Retention mart rows for the chosen weeks, in the mart's column order."""
    return retention_layout(segment_sums(week_rows(fact, cal, weeks, year_week)), merge_segments)


def segment_rows(fact: DataFrame, cal: DataFrame, weeks: Iterable[int]) -> DataFrame:
    """Per segment, item and city of the weeks: money, units and rows."""
    return segment_measures(segment_sums(week_rows(fact, cal, weeks)))


def customer_segments(fact: DataFrame, cal: DataFrame, weeks: Iterable[int] | None = None) -> DataFrame:
    """Per (week, customer): shipped and refunded rows and segment flags."""
    return customer_periods(customer_item_totals(week_rows(fact, cal, weeks)))


def mart_table(wh: Warehouse) -> str:
    """The retention mart, created when absent; stored rows are kept."""
    table = wh.mrt("f_customer_retention")
    ensure_table(
        wh.spark,
        table,
        T.StructType([f for f in schemas.RETENTION.fields if f.name != "period_id"]),
        schemas.RETENTION_PARTITIONS,
    )
    return table


def _fact_and_calendar(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    from tillroll.plans.facts import calendar_table, fact_table

    return wh.spark.table(fact_table(wh)), wh.spark.table(calendar_table(wh))


def refresh_week(
    wh: Warehouse, ds: date, fact: DataFrame | None = None, cal: DataFrame | None = None
) -> str:
    """Replace the stored rows of ``ds``'s week number and keep every other week.

    The week is derived once, from ``ds``; if the fresh computation has no
    rows the week ends empty. Running it twice gives the same table. ``fact``
    and ``cal`` default to the stored fact and calendar.
    """
    table = mart_table(wh)
    week = ds.isocalendar()[1]
    if fact is None:
        fact, cal = _fact_and_calendar(wh)
    switch_partitions(wh, retention_rows(fact, cal, weeks=[week]), table, [week])
    return table


def refresh_weeks(wh: Warehouse, weeks: Iterable[int]) -> str:
    """Recompute several week numbers from the whole fact and replace them.

    Each week keeps its old rows until the new ones are in place.
    """
    weeks = sorted(set(weeks))
    table = mart_table(wh)
    if not weeks:
        return table
    fact, cal = _fact_and_calendar(wh)
    switch_partitions(wh, retention_rows(fact, cal, weeks=weeks), table, weeks)
    return table


def build_all_weeks(
    wh: Warehouse, fact: DataFrame | None = None, cal: DataFrame | None = None
) -> str:
    """Compute every week number at once and store each as its own partition."""
    from tillroll.sinks.tables import overwrite_partitions

    table = mart_table(wh)
    if fact is None:
        fact, cal = _fact_and_calendar(wh)
    overwrite_partitions(retention_rows(fact, cal), table)
    return table


def delete_period(wh: Warehouse, ds: date) -> str:
    """Remove the stored rows of ``ds``'s ISO week number; other weeks stay."""
    table = mart_table(wh)
    week = ds.isocalendar()[1]
    empty = wh.spark.createDataFrame([], schemas.RETENTION).drop("period_id")
    overwrite_partition(empty, table, {"period_id": week})
    return table


def seed_mart(wh: Warehouse, stored: DataFrame) -> str:
    """Load a stored mart (for example an earlier warehouse's rows) into the table."""
    table = mart_table(wh)
    append(stored.select(*mart_columns()), table)
    return table


def read_mart(wh: Warehouse) -> DataFrame:
    return wh.read(mart_table(wh)).select(*mart_columns())
