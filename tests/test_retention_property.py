"""Retention against a brute-force statement of its rules, on random small orders."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.plans import facts, retention

FACT_SCHEMA = (
    "date_id int, item_id int, customer_id bigint, city_id int, quantity bigint, "
    "payment_amount decimal(14,2), status string, sale_date date"
)
START = date(2022, 1, 3)


def _brute_force(rows, week):
    week_rows = [r for r in rows if r[0] is not None and r[7].isocalendar()[1] == week]
    shipped = defaultdict(int)
    refunded = set()
    for r in week_rows:
        if r[2] is None:
            continue
        if r[6] == "shipped":
            shipped[r[2]] += 1
        if r[6] == "refunded":
            refunded.add(r[2])
    segs = {"new": defaultdict(list), "ret": defaultdict(list), "ref": defaultdict(list)}
    for r in week_rows:
        c, key = r[2], (r[1], r[3])
        if c is None:
            continue
        if r[6] == "shipped" and shipped[c] == 1:
            segs["new"][key].append(r[5])
        if r[6] == "shipped" and shipped[c] > 1:
            segs["ret"][key].append(r[5])
        if r[6] == "refunded" and c in refunded:
            segs["ref"][key].append(r[5])

    def fig(vals):
        return len(vals), sum((v for v in vals if v is not None), Decimal("0.00"))

    out = []
    for key, vals in segs["new"].items():
        n = fig(vals)
        if key[0] is not None and key[1] is not None:
            r_ = fig(segs["ret"].get(key, []))
            f_ = fig(segs["ref"].get(key, []))
            out.append((n[0], n[1], r_[0], r_[1], f_[0], f_[1], week, "week", *key))
        else:
            out.append((n[0], n[1], 0, Decimal("0.00"), 0, Decimal("0.00"), week, "week", *key))
    for key, vals in segs["ret"].items():
        if key in segs["new"] and key[0] is not None and key[1] is not None:
            continue
        r_ = fig(vals)
        out.append((0, Decimal("0.00"), r_[0], r_[1], 0, Decimal("0.00"), week, "week", *key))
    for key, vals in segs["ref"].items():
        if key in segs["new"] and key[0] is not None and key[1] is not None:
            continue
        f_ = fig(vals)
        out.append((0, Decimal("0.00"), 0, Decimal("0.00"), f_[0], f_[1], week, "week", *key))
    return sorted(out, key=str)


row = st.tuples(
    st.integers(0, 20),                                     # day offset: weeks 1 to 4
    st.one_of(st.none(), st.integers(1, 3)),                # item
    st.one_of(st.none(), st.integers(1, 4)),                # customer
    st.one_of(st.none(), st.integers(1, 2)),                # city
    st.one_of(st.none(), st.decimals(-50, 50, places=2)),   # amount
    st.sampled_from(["shipped", "refunded", "Shipped", "refunded ", None, "pending"]),
    st.booleans(),                                          # outside the calendar
)


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(row, max_size=40), partitions=st.sampled_from(["1", "3", "8"]))
def test_retention_matches_brute_force(spark, rows, partitions):
    fact = []
    for off, item, cust, city, amount, status, outside in rows:
        day = START + timedelta(days=off)
        date_id = None if outside else day.year * 10000 + day.month * 100 + day.day
        fact.append((date_id, item, cust, city, 1, amount, status, day))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(fact, FACT_SCHEMA).repartition(int(partitions))
        cal = facts.calendar(spark, START, START + timedelta(days=30))
        for week in (1, 2, 3):
            got = sorted((tuple(r) for r in retention.retention_rows(df, cal, weeks=[week]).collect()), key=str)
            assert got == _brute_force(fact, week)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
