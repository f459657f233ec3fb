"""Sales reports and check histories: against SQL on the same tables, and on small made-up orders."""

from __future__ import annotations
from datetime import date

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows
from orders_fixture import GOLDEN_WEEK, order_rows

from tillroll.plans import reference_sql, sales_reports, staging
from tillroll.quality import history

CASES = [
    (sales_reports.customer_cohorts, sales_reports.COHORTS_SQL),
    (sales_reports.monthly_net_sales, sales_reports.MONTHLY_SALES_SQL),
    (sales_reports.orders_counted_twice, sales_reports.COUNTED_TWICE_SQL),
    (sales_reports.activity_to_orders, sales_reports.ACTIVITY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, report, sql):
    folder = data_dir("odd")
    expected = sql_rows(duck(folder), reference_sql.over_sales(sql))
    assert_same_rows(rows_of(report(spark, folder)), expected)


def test_each_day_sees_only_the_files_landed_by_then(spark):
    orders = order_rows(spark, GOLDEN_WEEK[:4], "history/h/user_order_log.csv").union(
        order_rows(spark, GOLDEN_WEEK[5:9], "increments/a/20220103_user_order_log.csv")
    )
    days = spark.createDataFrame([(date(2022, 1, d),) for d in (1, 2, 3, 4)], "check_date date")
    got = {(r["check_date"].day, r["check_name"][:5]): (r["metric"], r["passed"]) for r in history.log_history(orders, days, "user_order_log").collect()}
    # The history names customers 1 and 2; the later file adds 3 and 4 and a row without one.
    for day, customers, unknown in ((1, 2, 0), (2, 2, 0), (3, 4, 1), (4, 4, 1)):
        assert got[day, "check"] == (customers, False)
        assert got[day, "user_"] == (unknown, unknown == 0)


def test_audit_history_ends_with_the_whole_tables(spark):
    found = history.dq_audit_backfill(spark, data_dir("sf0.001"))
    assert found.count() == 5110
    con, last = duck(data_dir("sf0.001")), found.where("check_date = DATE'2023-12-31'")
    metrics = {r["check_name"]: r["metric"] for r in last.collect()}
    for name in ("user_order_log", "user_activity_log"):
        want = con.execute(f"SELECT count(DISTINCT customer_id), count(*) - count(customer_id) FROM {name}").fetchone()
        assert (metrics[f"check_row_count_{name}"], metrics[f"{name}_isNull"]) == want


def test_mart_weeks_name_their_missing_totals(spark):
    columns = "period_id int, " + ", ".join(f"{m} int" for m in history.MART_MEASURES)
    mart = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1), (2, 1, 1, 0, 1, 1, None), (2, 1, -1, 0, 1, 1, None), (60, *[0] * 6)], columns)
    got = {r["period_id"]: r for r in history.mart_week_checks(spark, mart).collect()}
    assert sorted(got) == list(range(1, 53))
    assert got[1]["passed"] and got[1]["failed_measures"] == []
    assert got[2]["failed_measures"] == ["new_customers_count", "new_customers_revenue", "returning_customers_revenue"]
    assert got[3]["failed_measures"] == list(history.MART_MEASURES)
