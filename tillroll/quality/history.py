"""Checks over all days and weeks at once: the audit log of every day, the stored mart's weeks."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import (
    ACTIVITY_LOG,
    BUSINESS_END,
    BUSINESS_START,
    DISTINCT_CUSTOMERS_TOLERANCE,
    EXPECTED_DISTINCT_CUSTOMERS,
    ORDER_LOG,
    REQUIRED_EXTRACTS,
)
from tillroll.functions.dates import file_business_date
from tillroll.plans.facts import calendar
from tillroll.quality.checks import arrivals_by_day, falsy_columns, within_tolerance
from tillroll.sinks.tables import Warehouse, append, recreate_table
from tillroll.sources.extracts import read_extract

log = logging.getLogger(__name__)

# Measures of the stored retention mart.
MART_MEASURES = (
    "customers_refunded",
    "new_customers_count",
    "new_customers_revenue",
    "refunded_customer_count",
    "returning_customers_count",
    "returning_customers_revenue",
)


def log_history(rows: DataFrame, days: DataFrame, table_name: str) -> DataFrame:
    """Both checks of a log on each of ``days`` (``check_date``), over the files landed by then.

    A customer counts from the first file that names them, so one pass over the log gives the
    exact number of distinct customers for all days. Files without a date have always landed.
    """
    landed = F.greatest(
        F.coalesce(file_business_date(F.col("source_file")), F.lit(BUSINESS_START)), F.lit(BUSINESS_START)
    )
    per_customer = rows.groupBy("customer_id", landed.alias("landed")).agg(F.count(F.lit(1)).alias("n"))
    unknown = per_customer.where("customer_id IS NULL").select("landed", F.col("n").alias("unknown"), F.lit(0).alias("new"))
    firsts = per_customer.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("landed").alias("landed"))
    new = firsts.select("landed", F.lit(0).alias("unknown"), F.lit(1).alias("new"))
    changes = unknown.union(new).groupBy(F.col("landed").alias("check_date")).agg(
        F.sum("unknown").alias("unknown"), F.sum("new").alias("new")
    )
    # One row per day: a single ordered window over it is cheap.
    so_far = Window.orderBy("check_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.join(changes, "check_date", "left").select(
        "check_date",
        F.coalesce(F.sum("unknown").over(so_far), F.lit(0)).alias("unknown"),
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("customers"),
    )
    enough = within_tolerance(F.col("customers"), EXPECTED_DISTINCT_CUSTOMERS, DISTINCT_CUSTOMERS_TOLERANCE)
    checks = F.array(
        F.struct(
            F.lit(f"{table_name}_isNull").alias("check_name"),
            F.col("unknown").alias("metric"),
            (F.col("unknown") == 0).alias("passed"),
        ),
        F.struct(
            F.lit(f"check_row_count_{table_name}").alias("check_name"),
            F.col("customers").alias("metric"),
            enough.alias("passed"),
        ),
    )
    return sums.select(F.lit(table_name).alias("table_name"), "check_date", F.explode(checks).alias("c")).select(
        "table_name", "check_date", "c.*"
    )


def sensor_history(spark: SparkSession, extracts: dict[str, DataFrame]) -> DataFrame:
    """The ``file_sensor`` check of every required extract on every business day."""
    names = dict(zip(REQUIRED_EXTRACTS, ("research_arrived", "orders_arrived", "activity_arrived"), strict=True))
    found = [F.struct(F.lit(n).alias("table_name"), F.col(c).alias("passed")) for n, c in names.items()]
    arrived = arrivals_by_day(spark, extracts).select(F.col("day").alias("check_date"), F.explode(F.array(*found)).alias("c"))
    return arrived.select(
        "c.table_name",
        "check_date",
        F.lit("file_sensor").alias("check_name"),
        F.col("c.passed").cast("bigint").alias("metric"),
        "c.passed",
    )


def rebuild_audit_log(wh: Warehouse, extracts: dict[str, DataFrame]) -> str:
    """Write the seven checks of every business day, each as that day would have seen the files."""
    days = calendar(wh.spark, BUSINESS_START, BUSINESS_END).select(F.col("date_actual").alias("check_date"))
    parts = [sensor_history(wh.spark, extracts), *[log_history(extracts[n], days, n) for n in (ORDER_LOG, ACTIVITY_LOG)]]
    results = reduce(DataFrame.unionByName, parts).select(
        "table_name",
        "check_name",
        "check_date",
        F.col("metric").cast("bigint").alias("metric"),
        F.when(F.col("passed"), 0).otherwise(1).cast("int").alias("check_result"),
    )
    table = wh.mrt("dq_checks_history")
    recreate_table(wh.spark, table, results.schema)
    append(results, table)
    return table


def dq_audit_backfill(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The audit log of every business day, as its own checks would have filled it."""
    wh = Warehouse.fresh(spark, "audit_history")
    extracts = {name: read_extract(spark, extracts_dir, name) for name in REQUIRED_EXTRACTS}
    return wh.read(rebuild_audit_log(wh, extracts))


def mart_week_checks(spark: SparkSession, mart: DataFrame) -> DataFrame:
    """For each week number of the calendar: which totals of the mart are missing or 0."""
    weeks = calendar(spark).select(F.col("week_of_year").cast("int").alias("period_id")).distinct()
    sums = mart.groupBy("period_id").agg(*[F.sum(m).alias(m) for m in MART_MEASURES])
    failed = falsy_columns(sums.select(*MART_MEASURES).schema)
    checked = weeks.join(sums, "period_id", "left").select("period_id", failed.alias("failed_measures"))
    return checked.withColumn("passed", F.size("failed_measures") == 0)


def check_retention_mart_weeks(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Check the stored mart's weeks, and log those that fail."""
    checked = mart_week_checks(spark, read_extract(spark, extracts_dir, "f_customer_retention"))
    for row in checked.where("NOT passed").orderBy("period_id").collect():  # at most one per week number
        log.warning("retention mart, week %s: %s", row.period_id, ", ".join(row.failed_measures))
    return checked
