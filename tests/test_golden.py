"""Hand-derived results of the sales fact and the retention mart on small rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from orders_fixture import EARLIER_YEAR, GOLDEN_WEEK, order_rows
from pyspark.sql import functions as F

from tillroll.plans import facts, retention, staging

DS = date(2022, 5, 6)  # ISO week 18


def _fact(spark, lines):
    staged = staging.staged_orders(order_rows(spark, lines))
    cal = facts.calendar(spark, date(2021, 1, 1), date(2022, 12, 31))
    return facts.fact_rows(staged, cal), cal


def _d(x):
    return Decimal(x)


def test_fact_for_one_day(spark):
    fact, _ = _fact(spark, GOLDEN_WEEK)
    got = sorted(
        (tuple(r) for r in fact.where(F.col("sale_date") == DS).drop("sale_date").collect()),
        key=str,
    )
    expected = sorted(
        [
            (20220506, 10, 1, 1, 1, _d("-100.00"), "refunded"),
            (20220506, 20, 3, 1, 3, _d("-30.00"), "refunded"),
            (20220506, 30, 4, None, 1, _d("7.00"), "shipped"),
            (20220506, 10, None, 2, 1, _d("9.00"), "shipped"),
            (20220506, 10, 5, 2, 1, _d("11.00"), None),
        ],
        key=str,
    )
    assert got == expected


def _mart(rows):
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_retention_week_layout(spark):
    fact, cal = _fact(spark, GOLDEN_WEEK)
    got = _mart(retention.retention_rows(fact, cal, weeks=[18]))
    expected = sorted(
        [
            (1, _d("100.00"), 2, _d("100.00"), 1, _d("-100.00"), 18, "week", 10, 1),
            (0, _d("0.00"), 1, _d("25.50"), 0, _d("0.00"), 18, "week", 20, 1),
            (0, _d("0.00"), 0, _d("0.00"), 1, _d("-30.00"), 18, "week", 20, 1),
            (1, _d("7.00"), 0, _d("0.00"), 0, _d("0.00"), 18, "week", 30, None),
            (0, _d("0.00"), 0, _d("0.00"), 1, _d("-7.00"), 18, "week", 30, None),
            (1, _d("0.00"), 0, _d("0.00"), 0, _d("0.00"), 18, "week", 40, 2),
        ],
        key=str,
    )
    assert got == expected


def test_same_week_number_in_another_year_pools(spark):
    fact, cal = _fact(spark, GOLDEN_WEEK + [EARLIER_YEAR])
    got = [r for r in _mart(retention.retention_rows(fact, cal, weeks=[18])) if r[8] == 10]
    expected = sorted(
        [
            (0, _d("0.00"), 4, _d("208.00"), 0, _d("0.00"), 18, "week", 10, 1),
            (0, _d("0.00"), 0, _d("0.00"), 1, _d("-100.00"), 18, "week", 10, 1),
        ],
        key=str,
    )
    assert got == expected


def test_year_aware_week_ignores_other_year(spark):
    fact, cal = _fact(spark, GOLDEN_WEEK + [EARLIER_YEAR])
    got = _mart(retention.retention_rows(fact, cal, year_week=202218))
    assert {r[6] for r in got} == {202218}
    item10 = [r for r in got if r[8] == 10]
    assert item10 == [(1, _d("100.00"), 2, _d("100.00"), 1, _d("-100.00"), 202218, "week", 10, 1)]


def test_merged_segments_one_row_per_key(spark):
    fact, cal = _fact(spark, GOLDEN_WEEK)
    got = _mart(retention.retention_rows(fact, cal, weeks=[18], merge_segments=True))
    keys = [(r[8], r[9]) for r in got]
    assert len(keys) == len(set(keys)) == 4
    item20 = [r for r in got if r[8] == 20][0]
    assert item20[:6] == (0, _d("0.00"), 1, _d("25.50"), 1, _d("-30.00"))


def test_row_outside_calendar_is_in_fact_not_in_retention(spark):
    lines = [("x1", "2030-01-02 10:00:00", 1, 1, 10, 1, "5.00", "shipped")]
    fact, cal = _fact(spark, lines)
    rows = fact.collect()
    assert len(rows) == 1 and rows[0]["date_id"] is None
    assert retention.retention_rows(fact, cal).count() == 0


def test_negative_refund_turns_positive(spark):
    lines = [("r1", "2022-05-02 10:00:00", 1, 1, 10, 2, "-5.00", "refunded")]
    fact, _ = _fact(spark, lines)
    row = fact.first()
    assert row["payment_amount"] == _d("5.00") and row["quantity"] == 2
