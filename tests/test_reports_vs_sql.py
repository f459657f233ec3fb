"""Report entry points against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows

from tillroll.plans import reference_sql as ref
from tillroll.plans import reports

CASES = [
    (reports.load_all_order_files, ref.STAGED_ORDERS_SQL),
    (reports.load_order_increment, ref.DAY_INCREMENT_SQL),
    (reports.late_order_rows, ref.LATE_ROWS_SQL),
    (reports.increment_load_report, ref.FILE_LOAD_REPORT_SQL),
    (reports.build_fact_sales_all_days, ref.SALES_FACT_SQL),
    (reports.build_fact_sales_day, ref.SALES_FACT_DAY_SQL),
    (reports.update_dim_customer, ref.DIM_CUSTOMER_SQL),
    (reports.update_dim_item, ref.DIM_ITEM_SQL),
    (reports.customer_week_segments, ref.CUSTOMER_WEEK_SEGMENTS_SQL),
    (reports.files_arrived_all_days, ref.ARRIVALS_BY_DAY_SQL),
    (reports.select_day_files, ref.DAY_FILES_SQL),
    (reports.count_distinct_customers, ref.DISTINCT_CUSTOMERS_SQL),
    (reports.check_primary_key_activity_log, ref.ACTIVITY_LOG_KEY_CHECK_SQL),
    (reports.full_staging_reload, ref.FULL_RELOAD_SQL),
    (reports.dq_audit_log, ref.AUDIT_LOG_SQL),
    (reports.checks_fail_fast_run, ref.FAIL_FAST_SQL),
    (reports.backfill_marts_range, ref.SALES_FACT_WEEK_FILES_SQL),
]


# The copy with NULLs, repeated rows and repeated keys runs every case; the
# smallest scale runs the staging, fact and retention core.
CORE = {"load_all_order_files", "build_fact_sales_all_days", "customer_retention_week",
        "customer_retention_all_weeks", "update_dim_customer", "dq_audit_log"}
RUNS = [("odd", c) for c in CASES] + [("sf0.001", c) for c in CASES if c[0].__name__ in CORE]


@pytest.mark.parametrize("scale,case", RUNS, ids=[f"{s}-{c[0].__name__}" for s, c in RUNS])
def test_report_matches_sql(spark, scale, case):
    report, sql = case
    folder = data_dir(scale)
    assert_same_rows(rows_of(report(spark, folder)), sql_rows(duck(folder), sql))


def test_staging_ids_are_one_to_n(spark):
    rows = reports.assign_staging_ids(spark, data_dir("sf0.001")).collect()
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))


def test_approximate_distinct_counts_within_error(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    exact = dict(con.execute(ref.DISTINCT_CUSTOMERS_BY_DAY_SQL).fetchall())
    approx = {r[0]: r[1] for r in reports.approx_distinct_customers_by_day(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.20 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    exact = dict(con.execute(ref.DISTINCT_BUYERS_PER_ITEM_SQL).fetchall())
    approx = {r[0]: r[1] for r in reports.approx_distinct_buyers_per_item(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.20 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
