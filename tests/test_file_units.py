"""Each landed file is stored once: several files a day, re-runs, stopped runs, odd columns."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from itertools import permutations

import pytest
from orders_fixture import GOLDEN_WEEK, order_rows
from pyspark.sql import functions as F

from tillroll.plans import comparisons, facts, retention, runs, staging
from tillroll.sinks.tables import Warehouse, append
from tillroll.streaming import ingest

DAY = "2022050{}_user_order_log.csv"


def _staged(wh):
    rows = wh.read(staging.staged_orders_table(wh)).collect()
    return sorted((r["source_file"], r["line_no"], r["id"], r["status"]) for r in rows)


def test_two_files_of_one_day_both_stay(spark):
    files = [
        order_rows(spark, GOLDEN_WEEK[:2], "increments/a/" + DAY.format(6)),
        order_rows(spark, GOLDEN_WEEK[2:5], "increments/b/" + DAY.format(6), first_id=10),
    ]
    for order in permutations(files):
        wh = Warehouse.fresh(spark, "t")
        for rows in (*order, order[0]):
            staging.stage_order_rows(wh, rows)
        got = _staged(wh)
        assert len(got) == 5 and len({row[2] for row in got}) == 5


def test_a_status_on_a_dropped_resend_shows_that_the_file_has_statuses(spark):
    line = GOLDEN_WEEK[0]
    rows = order_rows(spark, [(*line[:7], None), (*line[:7], "refunded")])
    assert [r["status"] for r in staging.staged_orders(rows).collect()] == [None]


def test_a_run_after_the_stored_calendar_extends_it(spark):
    wh = Warehouse.fresh(spark, "t")
    line = ("n1", "2024-01-05 10:00:00", 1, 1, 10, 1, "5.00", "shipped")
    rows = order_rows(spark, [line], "increments/a/20240105_user_order_log.csv")
    runs.daily_run(wh, rows, date(2024, 1, 5))
    assert [r["date_id"] for r in facts.read_fact(wh).collect()] == [20240105]
    assert retention.read_mart(wh).count() == 1


def test_an_append_with_an_unknown_column_fails(spark):
    wh = Warehouse.fresh(spark, "t")
    prices = spark.createDataFrame([(1, 2.5, "EUR")], "item_id int, price double, currency string")
    assert staging.append_extract(wh, prices, "price_log") == 1
    assert wh.read(wh.stg("price_log")).columns == ["item_id", "price", "currency"]
    with pytest.raises(ValueError, match="colour"):
        append(prices.withColumn("colour", F.lit("red")), wh.stg("price_log"))


def test_one_failing_reload_leaves_the_others(spark):
    wh = Warehouse.fresh(spark, "t")
    schema = spark.createDataFrame([], "id bigint, quantity bigint").schema
    good = spark.createDataFrame([(1, "2"), (2, "3")], "id bigint, quantity string")
    bad = good.withColumn("quantity", F.lit("many"))
    results = staging.reload_tables(wh, {"first": (bad, schema), "second": (good, schema)})
    assert [(r.table_name, r.loaded, r.staged_rows) for r in results] == [("first", False, 0), ("second", True, 2)]
    assert wh.read(wh.stg("first")).count() == 0


def test_activity_files_of_one_day_are_each_added_once(spark):
    wh = Warehouse.fresh(spark, "t")
    landing, checkpoint = tempfile.mkdtemp(prefix="run-"), wh.scratch_path("checkpoint")
    schema = "id bigint, date_time timestamp_ntz, action_id int, customer_id bigint, quantity bigint, source_file string"
    when = datetime(2024, 2, 1)
    for name in ("a", "b", "a"):
        path = f"landing/{name}/2024-02-01user_activity_log.csv"
        rows = spark.createDataFrame([(1, when, 3, 7, 1, path), (1, when, 3, 7, 1, path)], schema)
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.with_landing_path(ingest.file_stream(spark, landing, rows.schema))
        ingest.run_available(stream, ingest.activity_handler(wh), checkpoint)
    assert ingest.read_staged_activity(wh).count() == 4


def test_comparison_reports(spark, tmp_path):
    folder = str(tmp_path)
    order_rows(spark, GOLDEN_WEEK).write.parquet(f"{folder}/user_order_log.parquet")
    prices = [(10, 50.0, 2), (10, 60.0, 2), (10, 70.0, 4), (20, float("nan"), 1), (20, 9.0, 6)]
    spark.createDataFrame(
        [(i, "x", p, f"landing/p/2022-05-0{d}price_log.csv") for i, p, d in prices],
        "item_id int, item_name string, price double, source_file string",
    ).write.parquet(f"{folder}/price_log.parquet")
    got = {r["item_id"]: tuple(r)[1:] for r in comparisons.paid_vs_list_price(spark, folder).collect()}
    # Item 10: one unit at 60, two at 60, then single units at 70.
    assert {k: (a, b, float(c), d) for k, (a, b, c, d) in got.items()} == {
        10: (5, 0, 214.0, 60 + 120 + 70 + 70 + 70),
        20: (0, 1, 0.0, 0.0),
        30: (0, 1, 0.0, 0.0),
    }
    cal = facts.calendar(spark)
    rows = staging.staged_orders(order_rows(spark, GOLDEN_WEEK))
    mart = retention.retention_rows(facts.fact_rows(rows, cal), cal)
    mart.write.parquet(f"{folder}/f_customer_retention.parquet")
    assert comparisons.retention_mart_drift(spark, folder).count() == 0
    spark.createDataFrame(
        [(1, datetime(2022, 5, 2, 8), 5, 1, 4, None), (1, datetime(1970, 1, 1), 5, 1, 4, None)],
        "id bigint, date_id timestamp_ntz, category_id int, geo_id int, sales_qty int, sales_amt decimal(14,2)",
    ).write.parquet(f"{folder}/customer_research.parquet")
    both = {(r["date_id"], r["city_id"]): tuple(map(float, tuple(r)[2:])) for r in comparisons.research_vs_sales(spark, folder).collect()}
    assert both[20220502, 1] == (4.0, 0.0, 1.0, 100.0) and both[20220506, 2] == (0.0, 0.0, 1.0, 9.0)
    assert (19700101, 1) not in both and (20220506, None) in both
