"""Stored totals from which the retention mart follows new, changed and late files.

Per landed date, the table holds shipped and refunded rows, units and money by week, customer,
item and city. Totals of several dates add up, so a changed file costs its own date's orders and
the totals of the weeks that it touches, not the weeks' whole sales.

The weeks to refresh are noted before the totals change and ticked off after the mart has them.
A run that stops in between is therefore made up for by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.segments import customer_item_totals, retention_layout, sums_of_totals
from tillroll.plans import facts, retention, staging
from tillroll.sinks.tables import Warehouse, append, ensure_table, stored, switch_partitions

_KEYS = ["period_id", "customer_id", "item_id", "city_id"]


def date_totals(wh: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Totals of the orders staged from files of these dates, with ``batch_date``."""
    staged = wh.read(staging.staged_orders_table(wh)).where(F.col("batch_date").isin(list(dates)))
    cal = wh.read(facts.calendar_table(wh))
    rows = retention.week_rows(facts.fact_rows(staged, cal, ["batch_date"]), cal)
    return customer_item_totals(rows, ["batch_date"])


def _table(wh: Warehouse, name: str, columns: str, partitions: tuple[str, ...] = ()) -> str:
    table = wh.mrt(name)
    ensure_table(wh.spark, table, T.StructType.fromDDL(columns), partitions)
    return table


def _weeks(totals: DataFrame) -> set[int]:
    return {r[0] for r in totals.select("period_id").distinct().collect()}


def update_dates(wh: Warehouse, dates: Iterable[date]) -> None:
    """Take over the orders staged for these file dates, and refresh the weeks that change."""
    dates = list(dates)
    fresh = stored(date_totals(wh, dates), "date-totals")
    table = wh.mrt("retention_totals")
    ensure_table(wh.spark, table, T.StructType([f for f in fresh.schema if f.name != "batch_date"]), ("batch_date date",))
    earlier = wh.read(table).where(F.col("batch_date").isin(dates))
    due, done = _table(wh, "retention_weeks_due", "change string, week int"), _table(wh, "retention_weeks_done", "change string")
    change = uuid.uuid4().hex
    noted = [(change, week) for week in sorted(_weeks(fresh) | _weeks(earlier))]
    append(wh.spark.createDataFrame(noted, "change string, week int"), due)
    switch_partitions(wh, fresh, table, dates)
    open_changes = wh.read(due).join(wh.read(done), "change", "left_anti").collect()
    refresh_from_totals(wh, {r["week"] for r in open_changes})
    append(wh.spark.createDataFrame([(c,) for c in {r["change"] for r in open_changes}], "change string"), done)


def refresh_from_totals(wh: Warehouse, weeks: Iterable[int]) -> None:
    """Replace these weeks of the mart by what the stored totals add up to."""
    weeks = sorted(weeks)
    totals = wh.read(wh.mrt("retention_totals")).where(F.col("period_id").isin(weeks))
    measures = [c for c in totals.columns if c not in (*_KEYS, "batch_date")]
    summed = totals.groupBy(*_KEYS).agg(*[F.sum(m).alias(m) for m in measures])
    switch_partitions(wh, retention_layout(sums_of_totals(summed)), retention.mart_table(wh), weeks)
