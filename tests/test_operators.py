"""Operators and column functions on small rows built here."""

from __future__ import annotations

from datetime import date
from orders_fixture import order_rows
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, file_business_date, is_day_file, iso_week
from tillroll.operators.dedup import keep_first
from tillroll.plans import staging


def test_keep_first_per_key_nulls_are_one_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), ("b", 2, 2), ("a", 3, 3), (None, 4, 4), (None, 5, 5)],
        "k string, line int, amount int",
    )
    got = sorted(r["amount"] for r in keep_first(df, ["k"], ["line"]).collect())
    assert got == [1, 2, 4]


def test_staging_keeps_first_line_per_file_and_defaults_status(spark):
    no_status = [
        ("a", "2022-05-02 09:00:00", 1, 1, 10, 1, "1.00", None),
        ("a", "2022-05-02 10:00:00", 1, 1, 10, 1, "2.00", None),
    ]
    with_status = [
        ("a", "2022-05-03 09:00:00", 1, 1, 10, 1, "3.00", "shipped"),
        ("b", "2022-05-03 09:00:00", 1, 1, 10, 1, "4.00", None),
    ]
    rows = order_rows(spark, no_status, "increments/x/20220502_user_order_log.csv").unionByName(
        order_rows(spark, with_status, "increments/y/20220503_user_order_log.csv", first_id=10)
    )
    # The first file delivered twice: the same lines again.
    rows = rows.unionByName(order_rows(spark, no_status, "increments/x/20220502_user_order_log.csv"))
    got = sorted(
        (r["source_file"][-27:-19], str(r["payment_amount"]), r["status"], str(r["batch_date"]))
        for r in staging.staged_orders(rows).collect()
    )
    assert got == [
        ("20220502", "1.00", "shipped", "2022-05-02"),
        ("20220503", "3.00", "shipped", "2022-05-03"),
        ("20220503", "4.00", None, "2022-05-03"),
    ]


def test_file_dates_and_weeks(spark):
    df = spark.createDataFrame(
        [
            ("increments/ab/20231124_user_order_log.csv",),
            ("landing/cd/2023-11-24user_activity_log.csv",),
            ("history/ef/user_order_log.csv",),
            ("landing/gh/20231340_user_order_log.csv",),
        ],
        "p string",
    )
    got = [
        (r[0], r[1], r[2])
        for r in df.select(
            file_business_date(F.col("p")),
            is_day_file(F.col("p"), date(2023, 11, 24), "user_order_log"),
            is_day_file(F.col("p"), date(2023, 11, 24), "user_activity_log"),
        ).collect()
    ]
    assert got == [
        (date(2023, 11, 24), True, False),
        (date(2023, 11, 24), False, True),
        (None, False, False),
        (None, False, False),
    ]
    row = spark.range(1).select(
        iso_week(F.lit(date(2022, 1, 1))), date_key(F.lit(date(2023, 11, 24)))
    ).first()
    assert tuple(row) == (52, 20231124)


def test_day_filters_merge_consecutive_days(spark):
    from datetime import datetime

    from tillroll.plans.facts import on_days

    days = [date(2022, 5, 2), date(2022, 5, 3), date(2022, 5, 9)]
    rows = spark.createDataFrame(
        [(datetime(2022, 5, d, h),) for d in range(1, 11) for h in (0, 23)], "date_time timestamp_ntz"
    )
    got = sorted({r[0].day for r in rows.where(on_days(days)).collect()})
    assert got == [2, 3, 9]
