"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

from datetime import date

from conftest import data_dir

from orders_fixture import GOLDEN_WEEK, order_rows

from tillroll.plans import facts, reports, retention, staging
from tillroll.sinks.tables import Warehouse
from tillroll.sources.extracts import day_rows, range_rows, read_extract


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_aggregates_map_side(spark):
    rows = read_extract(spark, data_dir("sf0.001"), "user_order_log")
    plan = plan_of(staging.staged_orders(rows))
    assert "partial_min" in plan
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_fact_joins_calendar_by_broadcast_without_shuffle(spark):
    rows = read_extract(spark, data_dir("sf0.001"), "user_order_log")
    staged = rows.drop("id")
    plan = plan_of(facts.fact_rows(staged, facts.calendar(spark)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_retention_prunes_fact_partitions_and_stays_in_the_jvm(spark):
    wh = Warehouse.fresh(spark, "plan")
    facts.build_fact_all(wh, staging.staged_orders(read_extract(spark, data_dir("sf0.001"), "user_order_log")))
    fact, cal = spark.table(facts.fact_table(wh)), spark.table(facts.calendar_table(wh))
    df = retention.retention_rows(fact, cal, weeks=[47])
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(sale_date" in plan
    assert "weekofyear(sale_date" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_count_if" in plan or "partial_sum" in plan


def test_day_fact_pushes_time_range_to_the_scan(spark):
    wh = Warehouse.fresh(spark, "plan")
    staging.stage_order_rows(wh, read_extract(spark, data_dir("sf0.001"), "user_order_log"))
    staged = facts._staged_on(wh, date(2023, 11, 24), date(2023, 11, 24))
    plan = plan_of(staged.select("date_time"))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in plan


def test_day_file_filter_reaches_the_scan(spark):
    rows = read_extract(spark, data_dir("sf0.001"), "user_order_log")
    plan = plan_of(day_rows(rows, date(2023, 11, 24), "user_order_log").select("source_file"))
    assert "PushedFilters" in plan and "StringEndsWith" in plan


def test_week_report_keeps_other_weeks_out_of_the_dedup(spark):
    plan = plan_of(reports.customer_retention_week(spark, data_dir("sf0.001")))
    assert "LeftSemi" in plan and "GreaterThanOrEqual(date_time" in plan
    assert "first_name" not in plan


def test_files_of_a_date_range_are_named_to_the_scan(spark, capsys):
    rows = range_rows(read_extract(spark, data_dir("sf0.001"), "user_order_log"), date(2023, 11, 20), date(2023, 11, 26))
    rows.select("quantity").explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "In(source_file" in pushed and "20231124_user_order_log.csv" in pushed


def test_the_date_in_a_file_name_is_read_once_per_file(spark):
    rows = order_rows(spark, GOLDEN_WEEK, "increments/a/20220506_user_order_log.csv")
    plan = staging.staged_orders(rows)._jdf.queryExecution().optimizedPlan()
    # What comes after the join with the files works on every row.
    assert "regexp_extract" in plan.toString()
    assert "regexp_extract" not in plan.toString().split("Aggregate")[0]
