"""Warehouse writes: partition replacement, migrations and re-runnable jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from orders_fixture import GOLDEN_WEEK, order_rows
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import facts, retention, runs, staging
from tillroll.sinks.tables import (
    Warehouse,
    add_column_default,
    append,
    ensure_table,
    overwrite_partition,
    switch_partitions,
)


def _mart_row(week, item, count=1):
    return (count, Decimal("1.00"), 0, Decimal("0.00"), 0, Decimal("0.00"), week, "week", item, 1)


def test_refresh_clears_an_empty_week_and_keeps_others(spark):
    wh = Warehouse.fresh(spark, "t")
    stored = spark.createDataFrame([_mart_row(18, 1), _mart_row(19, 2), _mart_row(19, 2)], schemas.RETENTION)
    retention.seed_mart(wh, stored)
    # No facts at all: week 18 recomputes to no rows.
    facts.fact_table(wh)
    retention.refresh_week(wh, date(2022, 5, 6))
    rows = sorted(tuple(r) for r in retention.read_mart(wh).collect())
    assert rows == [_mart_row(19, 2), _mart_row(19, 2)]


def test_delete_period_twice(spark):
    wh = Warehouse.fresh(spark, "t")
    stored = spark.createDataFrame([_mart_row(47, 1), _mart_row(46, 2)], schemas.RETENTION)
    retention.seed_mart(wh, stored)
    retention.delete_period(wh, date(2023, 11, 24))
    retention.delete_period(wh, date(2023, 11, 24))
    assert [tuple(r) for r in retention.read_mart(wh).collect()] == [_mart_row(46, 2)]


def test_static_overwrite_replaces_one_partition(spark):
    wh = Warehouse.fresh(spark, "t")
    table = wh.mrt("p")
    ensure_table(spark, table, schemas.D_ITEM, ("d date",))
    append(spark.createDataFrame([(1, "a", date(2022, 1, 1)), (2, "b", date(2022, 1, 2))], "item_id int, item_name string, d date"), table)
    overwrite_partition(spark.createDataFrame([(3, "c")], "item_id int, item_name string"), table, {"d": date(2022, 1, 1)})
    assert sorted(r["item_id"] for r in wh.read(table).collect()) == [2, 3]


def test_a_stopped_switch_leaves_old_or_new_rows(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "t")
    table = wh.mrt("p")
    kind = "item_id int, item_name string, d date"
    days = [date(2022, 1, i) for i in range(1, 5)]
    ensure_table(spark, table, schemas.D_ITEM, ("d date",))
    append(spark.createDataFrame([(1, "old", d) for d in days] + [(1, "old", None)], kind), table)
    new = spark.createDataFrame([(2, "new", d) for d in days[1:]] + [(2, "new", None)], kind)

    def stored() -> dict:
        return {r["d"]: r["item_name"] for r in wh.read(table).collect()}

    done, run = [], spark.sql

    def stop_in_the_middle(text: str):
        if "SET LOCATION" in text:
            done.append(text)
            if len(done) == 3:
                raise RuntimeError("stopped")
        return run(text)

    monkeypatch.setattr(spark, "sql", stop_in_the_middle)
    with pytest.raises(RuntimeError):
        switch_partitions(wh, new, table, days[1:])
    monkeypatch.undo()
    assert stored() == {None: "old", days[0]: "old", days[1]: "new", days[2]: "new", days[3]: "old"}
    # A day without new rows ends empty; undated rows are a partition, too.
    switch_partitions(wh, new, table, [*days, None])
    assert stored() == {None: "new"} | dict.fromkeys(days[1:], "new")
    append(spark.createDataFrame([(3, "more", days[0])], kind), table)
    assert stored()[days[0]] == "more"


def test_late_sales_are_added_to_their_days(spark):
    wh = Warehouse.fresh(spark, "t")
    staging.stage_order_rows(wh, order_rows(spark, GOLDEN_WEEK))
    facts.build_fact_all(wh)
    retention.build_all_weeks(wh)
    late = [("l1", "2022-05-03 08:00:00", 1, 9, 10, 1, "3.00", "refunded"), ("l2", None, 1, 9, 10, 1, "1.00", "shipped"),
            ("l3", "2022-06-01 08:00:00", 1, 9, 10, 1, None, "shipped")]
    staging.stage_order_rows(wh, order_rows(spark, late, "increments/q/20220610_user_order_log.csv"))
    found = sorted(map(tuple, facts.repair_late_sales(wh).collect()))
    assert found == [(20220503, 18, 1, 1, Decimal("-3.00")), (20220601, 22, 0, 1, Decimal("0.00"))]
    assert facts.repair_late_sales(wh).count() == 0
    assert {r["period_id"] for r in retention.read_mart(wh).collect()} == {18, 19, 22}
    mart = Counter(map(tuple, retention.read_mart(wh).collect()))
    facts.build_fact_all(wh)
    retention.build_all_weeks(wh)
    assert mart == Counter(map(tuple, retention.read_mart(wh).collect()))


def test_status_migration_is_repeatable(spark):
    wh = Warehouse.fresh(spark, "t")
    rows = order_rows(spark, [(u, t, c, k, i, q, a, None) for u, t, c, k, i, q, a, _ in GOLDEN_WEEK[:3]])
    table = staging.staged_rows_without_status(wh, rows)
    assert "status" not in spark.table(table).columns
    assert add_column_default(spark, table, "status", "string", "shipped")
    assert not add_column_default(spark, table, "status", "string", "shipped")
    later = order_rows(spark, [("z", "2022-05-10 10:00:00", 1, 1, 1, 1, "1.00", None)],
                       "increments/q/20220510_user_order_log.csv")
    staged_later = staging.staged_orders(later).withColumn("status", F.lit(None).cast("string")).withColumn("id", F.lit(99).cast("bigint"))
    append(staged_later, table)
    got = sorted((r["uniq_id"], r["status"]) for r in wh.read(table).collect())
    assert got == [("u01", "shipped"), ("u02", "shipped"), ("u03", "shipped"), ("z", None)]


def test_increment_load_twice_stores_one_copy_and_same_key_in_later_file_kept(spark):
    wh = Warehouse.fresh(spark, "t")
    day1 = order_rows(spark, GOLDEN_WEEK[:2], "increments/a/20220502_user_order_log.csv")
    day2 = order_rows(spark, GOLDEN_WEEK[:1], "increments/b/20220503_user_order_log.csv", first_id=50)
    rows = day1.unionByName(day2)
    for _ in range(2):
        staging.load_order_increment(wh, rows, date(2022, 5, 2))
        staging.load_order_increment(wh, rows, date(2022, 5, 3))
    got = sorted((r["uniq_id"], r["batch_date"]) for r in wh.read(staging.staged_orders_table(wh)).collect())
    assert got == [("u01", date(2022, 5, 2)), ("u01", date(2022, 5, 3)), ("u02", date(2022, 5, 2))]
    ids = [r["id"] for r in wh.read(staging.staged_orders_table(wh)).collect()]
    assert len(set(ids)) == len(ids)


def test_bootstrap_only_into_empty_staging(spark):
    wh = Warehouse.fresh(spark, "t")
    hist = order_rows(spark, GOLDEN_WEEK[:4], "history/h/user_order_log.csv")
    assert staging.bootstrap_history(wh, hist)
    assert not staging.bootstrap_history(wh, hist)
    rows = wh.read(staging.staged_orders_table(wh)).collect()
    assert len(rows) == 4 and {r["status"] for r in rows} == {"shipped"}


def test_daily_run_twice_changes_nothing(spark):
    wh = Warehouse.fresh(spark, "t")
    rows = order_rows(spark, GOLDEN_WEEK, "increments/a/20220506_user_order_log.csv")
    runs.daily_run(wh, rows, date(2022, 5, 6))
    first = sorted(map(str, facts.read_fact(wh).collect()))
    mart_first = sorted(map(str, retention.read_mart(wh).collect()))
    runs.daily_run(wh, rows, date(2022, 5, 6))
    assert sorted(map(str, facts.read_fact(wh).collect())) == first
    assert sorted(map(str, retention.read_mart(wh).collect())) == mart_first
    assert len(first) == 5
