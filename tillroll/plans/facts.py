"""The calendar dimension and the sales fact.

The fact has one row per staged order: the calendar key of the order's day
(NULL when the day is outside the calendar or ``date_time`` is NULL), the
item, customer, city, quantity, the amount negated for refunds, and the
status. It is partitioned by ``sale_date``, the order's day, because
``date_id`` can be NULL and so cannot name the day to replace.

The calendar is broadcast: its size is set by its date range, not by the
orders, so the join never shuffles the fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.config import BUSINESS_END, BUSINESS_START, SHIPPED
from tillroll.functions.dates import date_key
from tillroll.functions.money import signed_amount
from tillroll.sinks.tables import (
    Warehouse,
    append,
    ensure_table,
    overwrite_partitions,
    switch_partitions,
)

FACT_COLUMNS = schemas.names(schemas.FACT_SALES)


def calendar(spark: SparkSession, start: date = BUSINESS_START, end: date = BUSINESS_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: key, date, ISO week and ISO year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_actual")
    )
    return days.select(
        date_key(F.col("date_actual")).alias("date_id"),
        "date_actual",
        F.weekofyear("date_actual").alias("week_of_year"),
        F.extract(F.lit("YEAROFWEEK"), F.col("date_actual")).cast("int").alias("iso_year"),
    )


def calendar_table(wh: Warehouse, start: date = BUSINESS_START, end: date = BUSINESS_END) -> str:
    """The warehouse calendar, built once when absent."""
    table = wh.mrt("d_calendar")
    ensure_table(wh.spark, table, schemas.CALENDAR)
    if wh.spark.table(table).isEmpty():
        append(calendar(wh.spark, start, end), table)
    return table


def extend_calendar(wh: Warehouse, end: date) -> str:
    """Add the days after the last stored one up to ``end``; stored days stay."""
    table = calendar_table(wh)
    last = wh.read(table).agg(F.max("date_actual")).first()[0]
    if last < end:
        append(calendar(wh.spark, last + timedelta(days=1), end), table)
    return table


def fact_rows(staged: DataFrame, cal: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Fact rows of staged orders, with ``sale_date`` for partitioning and the columns ``carry``."""
    days = F.broadcast(cal.select("date_actual", "date_id"))
    joined = staged.join(days, F.to_date(staged["date_time"]) == days["date_actual"], "left")
    return joined.select(
        days["date_id"],
        "item_id",
        "customer_id",
        "city_id",
        "quantity",
        signed_amount(F.col("status"), F.col("payment_amount")).alias("payment_amount"),
        "status",
        F.to_date(staged["date_time"]).alias("sale_date"),
        *carry,
    )


def fact_table(wh: Warehouse) -> str:
    table = wh.mrt("f_sales")
    ensure_table(wh.spark, table, schemas.FACT_SALES, schemas.FACT_SALES_PARTITIONS)
    return table


def _staged_on(wh: Warehouse, start: date | None, end: date | None) -> DataFrame:
    from tillroll.plans.staging import staged_orders_table

    staged = wh.spark.table(staged_orders_table(wh))
    if start is not None:
        # A range on the raw timestamp reaches the Parquet scan, whose
        # row-group statistics skip the rest of each date-sorted batch.
        staged = staged.where(_time_range(start, end))
    return staged


def build_fact_all(wh: Warehouse, staged: DataFrame | None = None) -> str:
    """Build the fact over every staged order, replacing the days it covers.

    ``staged`` defaults to the stored staged orders; a caller holding staged
    rows in a plan can pass them instead.
    """
    table = fact_table(wh)
    cal = wh.spark.table(calendar_table(wh))
    rows = staged if staged is not None else _staged_on(wh, None, None)
    overwrite_partitions(fact_rows(rows, cal), table)
    return table


def build_fact_day(wh: Warehouse, ds: date, staged: DataFrame | None = None) -> str:
    """Build one business day of the fact from staged orders of any file.

    Only the ``ds`` partition is replaced, so a re-run stores one copy and a
    day without orders ends empty. ``staged`` defaults to the stored staged
    orders.
    """
    table = fact_table(wh)
    cal = wh.spark.table(calendar_table(wh))
    day = _staged_on(wh, ds, ds) if staged is None else staged.where(_time_range(ds, ds))
    switch_partitions(wh, fact_rows(day, cal), table, [ds])
    return table


def build_fact_days(wh: Warehouse, start: date, end: date) -> str:
    """Rebuild the fact for every day in ``[start, end]`` and keep other days."""
    table = fact_table(wh)
    cal = wh.spark.table(calendar_table(wh))
    rows = fact_rows(_staged_on(wh, start, end), cal)
    switch_partitions(wh, rows, table, [start + timedelta(days=i) for i in range((end - start).days + 1)])
    return table


LATE_SALES = "date_id int, week_of_year int, stored_rows bigint, added_rows bigint, added_amount decimal(24,2)"


def repair_late_sales(wh: Warehouse) -> DataFrame:
    """Bring the days of the fact up to date that staged orders have more rows for.

    Such rows arrived in a file after their day's run. Only these days are rewritten, and only
    their weeks of the retention mart refreshed. Returns a row per repaired day with what was
    stored and what was added; a second run finds nothing to repair.
    """
    from tillroll.plans import retention
    from tillroll.plans.staging import staged_orders_table

    spark, table = wh.spark, fact_table(wh)
    cal = wh.read(calendar_table(wh))

    def by_day(rows: DataFrame, name: str) -> DataFrame:
        amount = F.coalesce(F.sum("payment_amount"), F.lit(0)).alias(f"{name}_amount")
        dated = rows.where(F.col("date_id").isNotNull())
        return dated.groupBy("sale_date").agg(F.count(F.lit(1)).alias(name), amount)

    staged = by_day(fact_rows(wh.read(staged_orders_table(wh)), cal), "due")
    lacking = (
        staged.join(by_day(wh.read(table), "stored"), "sale_date", "left")
        .withColumn("stored", F.coalesce("stored", F.lit(0)))
        .where("due > stored")
        .select(
            date_key(F.col("sale_date")),
            F.weekofyear("sale_date"),
            "stored",
            F.col("due") - F.col("stored"),
            (F.col("due_amount") - F.coalesce("stored_amount", F.lit(0))).cast("decimal(24,2)"),
            "sale_date",
        )
        .collect()
    )
    days = [r.sale_date for r in lacking]
    if days:
        fresh = fact_rows(wh.read(staged_orders_table(wh)).where(on_days(days)), cal)
        switch_partitions(wh, fresh, table, days)
        retention.refresh_weeks(wh, {d.isocalendar()[1] for d in days})
    return spark.createDataFrame([tuple(r)[:-1] for r in lacking], LATE_SALES)


def rebuild_fact_days(wh: Warehouse, days: list) -> str:
    """Recompute the fact partitions of ``days`` (``None`` is the undated partition).

    A day without staged rows ends empty.
    """
    table = fact_table(wh)
    if not days:
        return table
    cal = wh.spark.table(calendar_table(wh))
    staged = wh.spark.table(staged_orders_table_name(wh))
    dated = sorted(d for d in days if d is not None)
    keep = on_days(dated)
    if len(dated) < len(days):
        keep = keep | F.col("date_time").isNull()
    switch_partitions(wh, fact_rows(staged.where(keep), cal), table, days)
    return table


def _time_range(lo: date, hi: date):
    start = datetime.combine(lo, time()).isoformat(sep=" ")
    stop = datetime.combine(hi + timedelta(days=1), time()).isoformat(sep=" ")
    return (F.col("date_time") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("date_time") < F.lit(stop).cast("timestamp_ntz")
    )


def on_days(days: list[date]):
    """Rows dated on one of ``days``.

    The range from the first to the last day reaches the Parquet scan.
    """
    if not days:
        return F.lit(False)
    return _time_range(min(days), max(days)) & F.to_date("date_time").isin(days)


def staged_orders_table_name(wh: Warehouse) -> str:
    from tillroll.plans.staging import staged_orders_table

    return staged_orders_table(wh)


def build_fact_without_status(wh: Warehouse, staged_table: str) -> str:
    """A fact in the layout that predates the status column.

    Its rows come from orders staged without status, which were all shipped.
    """
    table = wh.mrt("f_sales")
    legacy = T.StructType([f for f in schemas.FACT_SALES.fields if f.name != "status"])
    ensure_table(wh.spark, table, legacy, schemas.FACT_SALES_PARTITIONS)
    cal = wh.spark.table(calendar_table(wh))
    staged = wh.spark.table(staged_table).withColumn("status", F.lit(SHIPPED))
    overwrite_partitions(fact_rows(staged, cal).drop("status"), table)
    return table


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read(fact_table(wh)).select(*FACT_COLUMNS)
