"""Daily runs and backfills of the whole warehouse.

A daily run is a backfill of one day. Every step replaces what it owns
(staged files, fact days, mart weeks) or appends only what is missing
(dimensions), so re-running a range, or resuming after a stop, leaves the
same tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillroll.plans import dimensions, facts, retention, staging
from tillroll.sinks.tables import Warehouse
from tillroll.sources.extracts import increment_rows, range_rows


def backfill(wh: Warehouse, order_rows: DataFrame, start: date, end: date) -> None:
    """Bring staging, dimensions, the fact and the mart up to date for ``[start, end]``.

    1. Stage the history snapshot if staged orders are empty.
    2. Add the ``status`` column where an older table lacks it.
    3. Stage every increment file whose name date lies in the range (one
       write, replacing those batches).
    4. Append the items, customers and cities that any staged order has and the
       dimensions lack, and the days that the calendar lacks.
    5. Rebuild the fact for each day of the range from all staged orders.
    6. Refresh the retention weeks the range touches.
    """
    staging.bootstrap_history(wh, order_rows)
    staging.add_status_column(wh, [staging.staged_orders_table(wh), facts.fact_table(wh)])
    staging.stage_order_rows(wh, range_rows(increment_rows(order_rows), start, end))
    dimensions.update_dimensions(wh)
    facts.extend_calendar(wh, end)
    facts.build_fact_days(wh, start, end)
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    retention.refresh_weeks(wh, {d.isocalendar()[1] for d in days})


def daily_run(wh: Warehouse, order_rows: DataFrame, ds: date) -> None:
    """The daily entry point: a backfill of the single day ``ds``."""
    staging.bootstrap_history(wh, order_rows)
    staging.add_status_column(wh, [staging.staged_orders_table(wh), facts.fact_table(wh)])
    staging.load_order_increment(wh, order_rows, ds)
    dimensions.update_dimensions(wh)
    facts.extend_calendar(wh, ds)
    facts.build_fact_day(wh, ds)
    retention.refresh_week(wh, ds)


def seed_warehouse(wh: Warehouse, existing: dict[str, DataFrame]) -> None:
    """Load the warehouse state that runs merge into: dimensions and the stored mart."""
    for name in dimensions.DIMENSIONS:
        if name in existing:
            dimensions.seed_dimension(wh, name, existing[name])
    if "f_customer_retention" in existing:
        retention.seed_mart(wh, existing["f_customer_retention"])

