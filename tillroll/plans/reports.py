"""Report entry points: each takes a session and a folder of extract tables.

Every entry point reads the extract tables under ``extracts_dir`` (one
Parquet table per extract, named after it) and returns its table or report
as a DataFrame. Tables a report is about (staging, the fact, the mart, the
audit log, dimensions) are written into a fresh warehouse under the
session's shared checkpoint folder and read back; inputs it only reads are
derived inside its plan.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import (
    ACTIVITY_LOG,
    BUSINESS_END,
    BUSINESS_START,
    ORDER_LOG,
    PRICE_LOG,
    REPORT_DAY,
    RESEARCH,
    iso_week_days,
)
from tillroll import quality
from tillroll.functions.dates import file_business_date
from tillroll.plans import dimensions, facts, retention, runs, staging
from tillroll.quality import audit
from tillroll.sinks.tables import Warehouse
from tillroll.sources.extracts import read_extract

log = logging.getLogger(__name__)

STAGED_COLUMNS = staging.STAGED_ORDER_COLUMNS


def _orders(spark: SparkSession, extracts_dir: str) -> DataFrame:
    return read_extract(spark, extracts_dir, ORDER_LOG)


def _staged(spark: SparkSession, extracts_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    staging.stage_order_rows(wh, _orders(spark, extracts_dir))
    return wh


def _staged_on(orders: DataFrame, days: list[date]) -> DataFrame:
    """Staged rows of the order lines that have any row on one of ``days``.

    A line's first row decides what is staged, and it may have another date, so
    all rows of such a line are read. All other lines stay out of the shuffles.
    """
    key = ["source_file", "uniq_id"]
    lines = orders.where(facts.on_days(days)).select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return staging.staged_orders(orders.join(lines, same, "left_semi"), staging.FACT_INPUTS, orders)


def _week_fact(
    spark: SparkSession, extracts_dir: str, ds: date, every_year: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Fact rows of ``ds``'s week, or of that week number in every year of the calendar."""
    span = (BUSINESS_END - BUSINESS_START).days + 1
    all_days = [BUSINESS_START + timedelta(days=i) for i in range(span)]
    wanted = slice(1 if every_year else 0, 2)
    days = [d for d in all_days if d.isocalendar()[wanted] == ds.isocalendar()[wanted]]
    cal = facts.calendar(spark)
    return facts.fact_rows(_staged_on(_orders(spark, extracts_dir), days), cal), cal


def _fact_in_flight(spark: SparkSession, extracts_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fact rows derived from the extract in one plan, without storing staging or the fact.

    Reports that only read the fact use this: each would otherwise write every
    staged batch and every fact day before reading one week back.
    """
    cal = facts.calendar(spark)
    staged = staging.staged_orders(_orders(spark, extracts_dir), staging.FACT_INPUTS)
    return facts.fact_rows(staged, cal), cal


# Staging -------------------------------------------------------------------


def load_all_order_files(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Every landed order file, staged: first row per key per file, status defaulted."""
    wh = _staged(spark, extracts_dir, "orders")
    return spark.table(staging.staged_orders_table(wh)).select(*STAGED_COLUMNS)


def load_order_increment(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The order increment named for ``ds``, staged."""
    wh = Warehouse.fresh(spark, "increment")
    orders = _orders(spark, extracts_dir)
    staging.load_order_increment(wh, orders, ds)
    return spark.table(staging.staged_orders_table(wh)).select(*STAGED_COLUMNS)


def bootstrap_order_history(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The history snapshot, bootstrapped into empty staging; a second run adds nothing."""
    wh = Warehouse.fresh(spark, "history")
    orders = _orders(spark, extracts_dir)
    staging.bootstrap_history(wh, orders)
    staging.bootstrap_history(wh, orders)
    return spark.table(staging.staged_orders_table(wh)).select(*STAGED_COLUMNS)


def assign_staging_ids(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Surrogate ids of staged orders loaded into an empty table: exactly 1..n."""
    wh = _staged(spark, extracts_dir, "ids")
    return spark.table(staging.staged_orders_table(wh)).select("id", "source_file", "line_no")


def increment_load_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per landed order file: lines received, rows staged, rows dropped, status defaulted."""
    orders = _orders(spark, extracts_dir)
    lines = orders.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("file_lines"),
        (F.count("status") == 0).alias("status_defaulted"),
    )
    kept = orders.groupBy("source_file").agg(
        # count_distinct ignores NULL; all NULL keys of a file count as one value.
        (F.count_distinct("uniq_id") + F.max(F.col("uniq_id").isNull().cast("int"))).alias(
            "staged_rows"
        )
    )
    return lines.join(kept, "source_file").select(
        "source_file",
        F.col("file_lines").cast("bigint"),
        F.col("staged_rows").cast("bigint"),
        (F.col("file_lines") - F.col("staged_rows")).cast("bigint").alias("dropped_rows"),
        "status_defaulted",
    )


def late_order_rows(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Staged increment rows dated before their file's business day."""
    staged = staging.staged_orders(_orders(spark, extracts_dir), ("date_time",))
    batch = file_business_date(F.col("source_file"))
    late = staged.where(
        F.col("source_file").rlike(r"(^|/)\d{8}_[^/]*$")
        & F.col("date_time").isNotNull()
        & (batch > F.to_date("date_time"))
    )
    return late.select(
        "source_file",
        "line_no",
        "uniq_id",
        F.to_date("date_time").alias("order_date"),
        batch.alias("batch_date"),
        F.datediff(batch, F.to_date("date_time")).alias("days_late"),
    )


def migrate_status_column(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Staged orders after the status migration of tables stored without that column."""
    wh = Warehouse.fresh(spark, "migrate")
    orders = _orders(spark, extracts_dir)
    no_status = staging.files_without_status(orders).where("status_missing").select("source_file")
    legacy = orders.join(no_status, "source_file", "left_semi")
    table = staging.staged_rows_without_status(wh, legacy)
    fact = facts.build_fact_without_status(wh, table)
    staging.add_status_column(wh, [table, fact])
    return spark.table(table).select(*STAGED_COLUMNS)


# Fact ----------------------------------------------------------------------


def build_fact_sales_all_days(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The sales fact over all staged orders, stored by sale day."""
    wh = Warehouse.fresh(spark, "fact")
    facts.build_fact_all(wh, staging.staged_orders(_orders(spark, extracts_dir), staging.FACT_INPUTS))
    return facts.read_fact(wh)


def build_fact_sales_day(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """One business day of the fact."""
    wh = Warehouse.fresh(spark, "factday")
    facts.build_fact_day(wh, ds, _staged_on(_orders(spark, extracts_dir), [ds]))
    return facts.read_fact(wh)


# Dimensions ----------------------------------------------------------------


def _dimension_report(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, name)
    _, key, attributes, _ = dimensions.DIMENSIONS[name]
    columns = (key, *attributes, "date_time")
    staged = staging.staged_orders(_orders(spark, extracts_dir), columns)
    dimensions.seed_dimension(wh, name, read_extract(spark, extracts_dir, name))
    dimensions.update_dimension(wh, name, staged)
    return dimensions.read_dimension(wh, name)


def update_dim_item(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The item dimension after adding items seen in staged orders."""
    return _dimension_report(spark, extracts_dir, "d_item")


def update_dim_customer(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The customer dimension after adding customers seen in staged orders."""
    return _dimension_report(spark, extracts_dir, "d_customer")


def update_dim_city(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The city dimension after adding cities seen in staged orders."""
    return _dimension_report(spark, extracts_dir, "d_city")


# Retention -----------------------------------------------------------------


def customer_retention_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Retention mart rows for ``ds``'s ISO week number, years pooled."""
    fact, cal = _week_fact(spark, extracts_dir, ds)
    return retention.retention_rows(fact, cal, weeks=[ds.isocalendar()[1]])


def customer_retention_year_aware(
    spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY
) -> DataFrame:
    """Retention mart rows for ``ds``'s ISO year-week only, keyed ``yyyyww``."""
    fact, cal = _week_fact(spark, extracts_dir, ds, every_year=False)
    year, week, _ = ds.isocalendar()
    return retention.retention_rows(fact, cal, year_week=year * 100 + week)


def customer_retention_merged_segments(
    spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY
) -> DataFrame:
    """Retention for ``ds``'s week with one row per item and city."""
    fact, cal = _week_fact(spark, extracts_dir, ds)
    return retention.retention_rows(fact, cal, weeks=[ds.isocalendar()[1]], merge_segments=True)


def customer_retention_all_weeks(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Retention mart for every week number, stored one partition per week."""
    wh = Warehouse.fresh(spark, "retall")
    retention.build_all_weeks(wh, *_fact_in_flight(spark, extracts_dir))
    return retention.read_mart(wh)


def _stored_mart(spark: SparkSession, extracts_dir: str, wh: Warehouse) -> None:
    retention.seed_mart(wh, read_extract(spark, extracts_dir, "f_customer_retention"))


def refresh_retention_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The stored mart after refreshing ``ds``'s week; other weeks unchanged."""
    wh = Warehouse.fresh(spark, "refresh")
    _stored_mart(spark, extracts_dir, wh)
    retention.refresh_week(wh, ds, *_week_fact(spark, extracts_dir, ds))
    return retention.read_mart(wh)


def delete_retention_period(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The stored mart after removing ``ds``'s week number."""
    wh = Warehouse.fresh(spark, "delete")
    _stored_mart(spark, extracts_dir, wh)
    retention.delete_period(wh, ds)
    return retention.read_mart(wh)


def _week_customers(spark: SparkSession, extracts_dir: str, ds: date, flag: str) -> DataFrame:
    fact, cal = _week_fact(spark, extracts_dir, ds)
    per_customer = retention.customer_segments(fact, cal, weeks=[ds.isocalendar()[1]])
    return per_customer.where(F.col(flag)).select("customer_id")


def new_customers_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Customers with exactly one shipped sale in ``ds``'s week number."""
    return _week_customers(spark, extracts_dir, ds, "is_new")


def returning_customers_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Customers with more than one shipped sale in ``ds``'s week number."""
    return _week_customers(spark, extracts_dir, ds, "is_returning")


def refunded_customers_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Customers with any refunded sale in ``ds``'s week number."""
    return _week_customers(spark, extracts_dir, ds, "is_refunded")


def segment_measures_week(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Per segment, item and city of ``ds``'s week: money, units and rows."""
    fact, cal = _week_fact(spark, extracts_dir, ds)
    rows = retention.segment_rows(fact, cal, weeks=[ds.isocalendar()[1]])
    return rows.select(
        "segment",
        "item_id",
        "city_id",
        "revenue",
        "quantity",
        "row_count",
    )


def customer_week_segments(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per week number and customer: shipped and refunded rows and segment flags."""
    fact, cal = _fact_in_flight(spark, extracts_dir)
    return retention.customer_segments(fact, cal).withColumnRenamed("period_id", "week_of_year")


# Approximate reports -------------------------------------------------------


def approx_distinct_customers_by_day(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per day (HyperLogLog++, 2% error)."""
    orders = _orders(spark, extracts_dir).where(
        F.col("date_time").isNotNull() & F.col("customer_id").isNotNull()
    )
    return orders.groupBy(F.to_date("date_time").alias("day")).agg(
        F.approx_count_distinct("customer_id", 0.02).alias("approx_customers")
    )


def approx_distinct_buyers_per_item(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Approximate distinct customers who bought each item (shipped rows only)."""
    orders = _orders(spark, extracts_dir).where(
        (F.col("status") == "shipped") & F.col("item_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    return orders.groupBy("item_id").agg(
        F.approx_count_distinct("customer_id", 0.02).alias("approx_buyers")
    )


# Full reloads and appends ---------------------------------------------------

_RELOADS = {
    RESEARCH: schemas.RESEARCH_RELOAD,
    ORDER_LOG: schemas.ORDER_LOG_RELOAD,
    ACTIVITY_LOG: schemas.ACTIVITY_LOG_RELOAD,
}


def _reload_report(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "reload")
    result = staging.reload_table(wh, read_extract(spark, extracts_dir, name), name, _RELOADS[name])
    if not result.loaded:
        log.warning("%s not loaded: %s", name, result.problem)
    return spark.table(wh.stg(name))


def stage_customer_research_full(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Research figures reloaded in full; empty when the id key check fails."""
    return _reload_report(spark, extracts_dir, RESEARCH)


def stage_user_order_log_full(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Order log reloaded in full without dedup; empty when the id key check fails."""
    return _reload_report(spark, extracts_dir, ORDER_LOG)


def stage_user_activity_log_full(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Customer actions reloaded in full; empty when the id key check fails."""
    return _reload_report(spark, extracts_dir, ACTIVITY_LOG)


def full_staging_reload(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The three full reloads, run independently, with one outcome row each."""
    wh = Warehouse.fresh(spark, "fullreload")
    extracts = {n: (read_extract(spark, extracts_dir, n), schema) for n, schema in _RELOADS.items()}
    results = staging.reload_tables(wh, extracts)
    for r in results:
        if not r.loaded:
            log.warning("%s not loaded: %s", r.table_name, r.problem)
    return spark.createDataFrame(
        [(r.table_name, r.input_rows, r.loaded, r.staged_rows) for r in results],
        "table_name string, input_rows bigint, loaded boolean, staged_rows bigint",
    )


def stage_price_log_append(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The price staging table after one append into an empty table."""
    wh = Warehouse.fresh(spark, "prices")
    n = staging.append_extract(wh, read_extract(spark, extracts_dir, PRICE_LOG), PRICE_LOG)
    log.info("%d rows appended to %s", n, PRICE_LOG)
    return spark.table(wh.stg("price_log"))


# Data quality ---------------------------------------------------------------


def _extracts(spark: SparkSession, extracts_dir: str, names=(RESEARCH, ORDER_LOG, ACTIVITY_LOG, PRICE_LOG)):
    return {n: read_extract(spark, extracts_dir, n) for n in names}


def check_files_arrived(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """Whether each of the three required extract files of ``ds`` has landed."""
    return quality.files_arrived(spark, _extracts(spark, extracts_dir), ds)


def files_arrived_all_days(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """For every day of the business span, which required files landed."""
    return quality.arrivals_by_day(spark, _extracts(spark, extracts_dir))


def select_day_files(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The files landed for ``ds`` in all four extracts, with their data lines."""
    return quality.day_files(_extracts(spark, extracts_dir), ds)


def check_not_null_order_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """NULL check on the order log's customer column."""
    return quality.not_null_check(_orders(spark, extracts_dir), ORDER_LOG)


def check_not_null_activity_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """NULL check on the activity log's customer column."""
    return quality.not_null_check(read_extract(spark, extracts_dir, ACTIVITY_LOG), ACTIVITY_LOG)


def count_distinct_customers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Exact distinct customers of the order log and the activity log."""
    frames = [
        read_extract(spark, extracts_dir, name).agg(
            quality.distinct_customers().cast("bigint").alias("distinct_customers")
        ).select(F.lit(name).alias("table_name"), "distinct_customers")
        for name in (ORDER_LOG, ACTIVITY_LOG)
    ]
    return frames[0].unionByName(frames[1])


def check_distinct_customers_order_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Value check: the order log's distinct customers within 3 ± 1%."""
    return quality.distinct_value_check(_orders(spark, extracts_dir), ORDER_LOG)


def check_distinct_customers_activity_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Value check: the activity log's distinct customers within 3 ± 1%."""
    return quality.distinct_value_check(read_extract(spark, extracts_dir, ACTIVITY_LOG), ACTIVITY_LOG)


def check_primary_key_activity_log(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Primary key check on the activity log's id."""
    return quality.primary_key_check(read_extract(spark, extracts_dir, ACTIVITY_LOG), ACTIVITY_LOG)


def check_primary_key_customer_research(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Primary key check on the research figures' id."""
    return quality.primary_key_check(read_extract(spark, extracts_dir, RESEARCH), RESEARCH)


def dq_audit_log(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The audit log after the seven checks of ``ds`` ran over the whole tables."""
    wh = Warehouse.fresh(spark, "audit")
    try:
        audit.run_day_checks(wh, _extracts(spark, extracts_dir), ds)
    except audit.ChecksFailed:
        pass  # the failures are recorded in the audit table returned below
    return audit.read_audit(wh)


def checked_load_run(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The audit log after the gated load of ``ds``."""
    wh = Warehouse.fresh(spark, "checked")
    try:
        audit.checked_load(wh, _extracts(spark, extracts_dir), ds)
    except audit.ChecksFailed:
        pass  # the failures are recorded in the audit table returned below
    return audit.read_audit(wh)


def checks_fail_fast_run(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The checks of ``ds`` that ran before the first failure, in order."""
    report = audit.run_fail_fast(spark, _extracts(spark, extracts_dir), ds)
    return spark.createDataFrame(
        report.steps, "step int, table_name string, check_name string, passed boolean"
    )


# Daily runs and backfills -----------------------------------------------------


def _seeded(spark: SparkSession, extracts_dir: str, label: str) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    runs.seed_warehouse(
        wh,
        {
            n: read_extract(spark, extracts_dir, n)
            for n in ("d_item", "d_customer", "d_city", "f_customer_retention")
        },
    )
    return wh


def daily_marts_run(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The stored fact after the daily run of ``ds``, run twice in a row."""
    wh = _seeded(spark, extracts_dir, "daily")
    orders = _orders(spark, extracts_dir)
    runs.daily_run(wh, orders, ds)
    runs.daily_run(wh, orders, ds)
    return facts.read_fact(wh)


def backfill_marts_range(spark: SparkSession, extracts_dir: str, ds: date = REPORT_DAY) -> DataFrame:
    """The stored fact after backfilling the ISO week of ``ds``."""
    start, end = iso_week_days(ds)
    wh = _seeded(spark, extracts_dir, "backfill")
    orders = _orders(spark, extracts_dir)
    runs.backfill(wh, orders, start, end)
    return facts.read_fact(wh)
