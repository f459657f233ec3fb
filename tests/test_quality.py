"""Data-quality checks seen to pass and to fail, and the audit log."""

from __future__ import annotations

from datetime import date

import pytest
from orders_fixture import GOLDEN_WEEK, order_rows
from pyspark.sql import functions as F

from tillroll.quality import audit, checks
from tillroll.sinks.tables import Warehouse

DS = date(2022, 5, 6)


def test_truthy(spark):
    cases = [
        (spark.createDataFrame([(1, True)], "a int, b boolean"), True),
        (spark.createDataFrame([(1, 0)], "a int, b int"), False),
        (spark.createDataFrame([(None,)], "a int"), False),
        (spark.createDataFrame([], "a int"), False),
    ]
    for df, expected in cases:
        assert checks.truthy(df).first()["passed"] is expected


def test_value_tolerance(spark):
    flags = []
    for n in (2, 3, 4):
        rows = spark.range(n).select(F.col("id").alias("customer_id"))
        flags.append(0 if checks.distinct_value_check(rows, "t").first()["passed"] else 1)
    assert flags == [1, 0, 1]


def test_primary_key_and_null_checks(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, None), (None, 6)], "id bigint, customer_id bigint")
    pk = checks.primary_key_check(rows, "t").first()
    assert (pk["null_ids"], pk["repeated_ids"], pk["passed"]) == (1, 1, False)
    nn = checks.not_null_check(rows, "t").first()
    assert (nn["null_rows"], nn["passed"]) == (1, False)
    assert checks.not_null_check(rows.limit(0), "t").first()["passed"] is True


def _extracts(spark, with_activity: bool):
    orders = order_rows(spark, GOLDEN_WEEK, "increments/a/20220506_user_order_log.csv")
    research = spark.createDataFrame(
        [("landing/r/2022-05-06customer_research.csv",)], "source_file string"
    )
    activity_file = "landing/x/2022-05-06user_activity_log.csv" if with_activity else "landing/x/2022-05-05user_activity_log.csv"
    activity = spark.createDataFrame([(1, 1, activity_file)], "id bigint, customer_id bigint, source_file string")
    prices = spark.createDataFrame([(1, "a", 1.0, "landing/p/2022-05-06price_log.csv")],
                                   "item_id int, item_name string, price double, source_file string")
    return {
        "user_order_log": orders,
        "customer_research": research,
        "user_activity_log": activity,
        "price_log": prices,
    }


def test_gated_load_with_a_missing_file_loads_nothing(spark):
    wh = Warehouse.fresh(spark, "t")
    with pytest.raises(audit.ChecksFailed):
        audit.checked_load(wh, _extracts(spark, with_activity=False), DS)
    rows = sorted((r["table_name"], r["check_name"], r["check_result"]) for r in audit.read_audit(wh).collect())
    assert rows == [
        ("customer_research", "file_sensor", 0),
        ("user_activity_log", "file_sensor", 1),
        ("user_order_log", "file_sensor", 0),
    ]
    assert not spark.catalog.tableExists(wh.stg("user_order_log_day").replace("`", ""))


def test_gated_load_audits_seven_checks_then_raises(spark):
    wh = Warehouse.fresh(spark, "t")
    with pytest.raises(audit.ChecksFailed) as failure:
        audit.checked_load(wh, _extracts(spark, with_activity=True), DS)
    rows = {(r["table_name"], r["check_name"]): r["check_result"] for r in audit.read_audit(wh).collect()}
    assert len(rows) == 7
    # The order file has a row without customer and more than three customers.
    assert rows[("user_order_log", "user_order_log_isNull")] == 1
    assert rows[("user_order_log", "check_row_count_user_order_log")] == 1
    assert rows[("user_activity_log", "user_activity_log_isNull")] == 0
    assert ("user_order_log", "user_order_log_isNull") in failure.value.failed


def test_fail_fast_stops_at_first_failure(spark):
    report = audit.run_fail_fast(spark, _extracts(spark, with_activity=True), DS)
    assert [s[0] for s in report.steps] == [1, 1, 1, 2]
    assert report.steps[-1][2] == "user_order_log_isNull" and report.steps[-1][3] is False
