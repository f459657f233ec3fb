"""The audit log of data-quality outcomes, and the checked daily load.

Audit rows record table, check, check date and result, where **0 is a pass
and 1 a failure**. The audit table is append-only. A run writes its audit
rows first and raises :class:`ChecksFailed` afterwards, so failures are
always recorded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import ACTIVITY_LOG, ORDER_LOG, PRICE_LOG, REQUIRED_EXTRACTS
from tillroll.quality.checks import files_arrived, log_checks, not_null_check, distinct_value_check
from tillroll.sinks.tables import Warehouse, append, ensure_table, recreate_table
from tillroll.sources.extracts import day_rows


class ChecksFailed(RuntimeError):
    """Raised after the audit rows are written when any check failed."""

    def __init__(self, failed: list[tuple[str, str]]):
        super().__init__("data-quality checks failed: " + ", ".join(f"{t}.{c}" for t, c in failed))
        self.failed = failed


def audit_rows(results: DataFrame, check_date: date) -> DataFrame:
    """Audit rows of check results carrying ``table_name``, ``check_name``, ``passed``."""
    return results.select(
        "table_name",
        "check_name",
        F.lit(check_date).alias("check_date"),
        F.when(F.col("passed"), 0).otherwise(1).cast("int").alias("check_result"),
    )


def audit_table(wh: Warehouse) -> str:
    table = wh.mrt("dq_checks_results")
    ensure_table(wh.spark, table, schemas.AUDIT)
    return table


def record(wh: Warehouse, results: DataFrame, check_date: date, raise_on_failure: bool = True) -> list:
    """Append audit rows for ``results``; raise afterwards if any check failed.

    The results are collected once (a handful of rows, one per check) so that
    the written rows and the raised failure agree.
    """
    rows = audit_rows(results, check_date).collect()
    frame = wh.spark.createDataFrame(rows, schemas.AUDIT)
    append(frame, audit_table(wh))
    failed = [(r["table_name"], r["check_name"]) for r in rows if r["check_result"] == 1]
    if failed and raise_on_failure:
        raise ChecksFailed(failed)
    return rows


def file_sensor_results(
    spark: SparkSession, extracts: dict[str, DataFrame], ds: date
) -> DataFrame:
    """The three ``file_sensor`` checks of a day, as check results."""
    return files_arrived(spark, extracts, ds).select(
        "table_name", F.lit("file_sensor").alias("check_name"), F.col("arrived").alias("passed")
    )


def day_checks(
    spark: SparkSession, extracts: dict[str, DataFrame], ds: date
) -> DataFrame:
    """All seven checks of a day over the whole tables: three file sensors, then
    the NULL and distinct-customer checks of both logs (one scan per log)."""
    return (
        file_sensor_results(spark, extracts, ds)
        .unionByName(log_checks(extracts[ORDER_LOG], ORDER_LOG))
        .unionByName(log_checks(extracts[ACTIVITY_LOG], ACTIVITY_LOG))
    )


def run_day_checks(
    wh: Warehouse, extracts: dict[str, DataFrame], ds: date, raise_on_failure: bool = True
) -> list:
    """Run the seven checks, append their audit rows, raise if any failed."""
    return record(wh, day_checks(wh.spark, extracts, ds), ds, raise_on_failure)


@dataclass
class FailFastReport:
    steps: list[tuple[int, str, str, bool]] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return all(s[3] for s in self.steps)


def run_fail_fast(
    spark: SparkSession, extracts: dict[str, DataFrame], ds: date
) -> FailFastReport:
    """File checks, then the four table checks in order, stopping at the first failure.

    Each step is its own small job so that nothing after a failing step runs.
    """
    report = FailFastReport()
    sensors = file_sensor_results(spark, extracts, ds).collect()
    for r in sensors:
        report.steps.append((1, r["table_name"], r["check_name"], bool(r["passed"])))
    if not report.passed:
        return report
    table_steps = [
        lambda: not_null_check(extracts[ORDER_LOG], ORDER_LOG),
        lambda: not_null_check(extracts[ACTIVITY_LOG], ACTIVITY_LOG),
        lambda: distinct_value_check(extracts[ORDER_LOG], ORDER_LOG),
        lambda: distinct_value_check(extracts[ACTIVITY_LOG], ACTIVITY_LOG),
    ]
    for step, check in enumerate(table_steps, start=2):
        r = check().first()
        report.steps.append((step, r["table_name"], r["check_name"], bool(r["passed"])))
        if not r["passed"]:
            break
    return report


def checked_load(
    wh: Warehouse, extracts: dict[str, DataFrame], ds: date, raise_on_failure: bool = True
) -> list:
    """Gated daily load with audited checks.

    If any required file of ``ds`` is missing, nothing is loaded and only the
    three file-sensor outcomes are audited. Otherwise the day files of all
    four extracts are loaded into emptied staging tables and both logs are
    checked on the loaded rows; all seven outcomes are audited. A failed
    check leaves the loaded rows in place.
    """
    spark = wh.spark
    sensors = file_sensor_results(spark, extracts, ds).collect()
    sensor_frame = spark.createDataFrame(sensors, "table_name string, check_name string, passed boolean")
    if not all(r["passed"] for r in sensors):
        return record(wh, sensor_frame, ds, raise_on_failure)
    loaded = {}
    for name in (*REQUIRED_EXTRACTS, PRICE_LOG):
        rows = day_rows(extracts[name], ds, name)
        table = wh.stg(f"{name}_day")
        recreate_table(spark, table, rows.schema)
        append(rows, table)
        loaded[name] = spark.table(table)
    results = (
        sensor_frame.unionByName(log_checks(loaded[ORDER_LOG], ORDER_LOG))
        .unionByName(log_checks(loaded[ACTIVITY_LOG], ACTIVITY_LOG))
    )
    return record(wh, results, ds, raise_on_failure)


def read_audit(wh: Warehouse) -> DataFrame:
    return wh.read(audit_table(wh)).select(*schemas.names(schemas.AUDIT))
