"""Customer segments and the weekly retention layout.

Within a period (an ISO week number, years pooled, or an ISO year-week), a
customer with exactly one ``shipped`` row is *new*, with more than one is
*returning*, and with any ``refunded`` row is *refunded*; statuses match
exactly and the counts are rows, not distinct items. The segments are the
shipped rows of new customers, the shipped rows of returning customers and
the refunded rows of refunded customers.

Plan: the week rows are first aggregated per (period, customer, item, city).
That pre-aggregation is two-phase, so a very active customer is reduced
map-side, and it bounds each customer's rows by the number of item and city
pairs. Only then does a window over (period, customer) total the customer's
shipped and refunded rows. A second aggregation per (period, item, city)
gives each segment's rows, money and units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import REFUNDED, SHIPPED
from tillroll.functions.money import coalesce_zero

_MONEY = "decimal(24,2)"


def customer_item_totals(week_rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per (period_id, customer, item, city) and ``carry``: shipped and refunded rows, money, units.

    ``week_rows`` needs ``period_id``, ``customer_id``, ``item_id``,
    ``city_id``, ``status``, ``payment_amount`` and ``quantity``. Rows without
    a customer belong to no segment and are left out. Sums over only NULLs
    stay NULL.
    """
    shipped = F.col("status") == SHIPPED
    refunded = F.col("status") == REFUNDED
    return (
        week_rows.where(F.col("customer_id").isNotNull())
        .groupBy("period_id", "customer_id", "item_id", "city_id", *carry)
        .agg(
            F.count_if(shipped).alias("shipped_rows"),
            F.sum(F.when(shipped, F.col("payment_amount"))).alias("shipped_amount"),
            F.sum(F.when(shipped, F.col("quantity"))).alias("shipped_quantity"),
            F.count_if(refunded).alias("refunded_rows"),
            F.sum(F.when(refunded, F.col("payment_amount"))).alias("refunded_amount"),
            F.sum(F.when(refunded, F.col("quantity"))).alias("refunded_quantity"),
        )
    )


def with_customer_totals(totals: DataFrame) -> DataFrame:
    """Add each customer's shipped and refunded rows over the whole period."""
    customer = Window.partitionBy("period_id", "customer_id")
    return totals.withColumn(
        "customer_shipped", F.sum("shipped_rows").over(customer)
    ).withColumn("customer_refunded", F.sum("refunded_rows").over(customer))


def customer_periods(totals: DataFrame) -> DataFrame:
    """One row per (period, customer): shipped and refunded rows and the segment flags."""
    per_customer = totals.groupBy("period_id", "customer_id").agg(
        F.sum("shipped_rows").alias("shipped_rows"),
        F.sum("refunded_rows").alias("refunded_rows"),
    )
    return per_customer.select(
        "period_id",
        "customer_id",
        "shipped_rows",
        "refunded_rows",
        (F.col("shipped_rows") == 1).alias("is_new"),
        (F.col("shipped_rows") > 1).alias("is_returning"),
        (F.col("refunded_rows") > 0).alias("is_refunded"),
    )


def _segment_sums(labelled: DataFrame) -> DataFrame:
    is_new = F.col("customer_shipped") == 1
    is_returning = F.col("customer_shipped") > 1
    is_refunded = F.col("customer_refunded") > 0

    def rows(flag: Column, col: str) -> Column:
        return F.sum(F.when(flag, F.col(col)).otherwise(F.lit(0)))

    def total(flag: Column, col: str) -> Column:
        return F.sum(F.when(flag, F.col(col)))

    return labelled.groupBy("period_id", "item_id", "city_id").agg(
        rows(is_new, "shipped_rows").alias("new_rows"),
        total(is_new, "shipped_amount").cast(_MONEY).alias("new_revenue"),
        total(is_new, "shipped_quantity").alias("new_quantity"),
        rows(is_returning, "shipped_rows").alias("returning_rows"),
        total(is_returning, "shipped_amount").cast(_MONEY).alias("returning_revenue"),
        total(is_returning, "shipped_quantity").alias("returning_quantity"),
        rows(is_refunded, "refunded_rows").alias("refunded_rows"),
        total(is_refunded, "refunded_amount").cast(_MONEY).alias("refunded_revenue"),
        total(is_refunded, "refunded_quantity").alias("refunded_quantity"),
    )


def segment_sums(week_rows: DataFrame) -> DataFrame:
    """Per (period, item, city): rows, money and units of each of the three segments.

    A group with no row of a segment has 0 rows for it; its money and units
    are NULL when the segment is absent or sums only NULLs.
    """
    return sums_of_totals(customer_item_totals(week_rows))


def sums_of_totals(totals: DataFrame) -> DataFrame:
    """As :func:`segment_sums`, from totals by period, customer, item and city."""
    return _segment_sums(with_customer_totals(totals))


def segment_measures(sums: DataFrame) -> DataFrame:
    """One row per segment and (period, item, city) that has rows of that segment."""
    segments = F.array(
        *[
            F.when(
                F.col(f"{s}_rows") > 0,
                F.struct(
                    F.lit(s).alias("segment"),
                    F.col(f"{s}_revenue").alias("revenue"),
                    F.col(f"{s}_quantity").alias("quantity"),
                    F.col(f"{s}_rows").alias("row_count"),
                ),
            )
            for s in ("new", "returning", "refunded")
        ]
    )
    present = F.filter(segments, lambda s: s.isNotNull())
    return sums.select("period_id", "item_id", "city_id", F.inline(present))


def _mart_row(sums_prefixes: tuple[str, ...]) -> Column:
    def figure(s: str, kind: str) -> Column:
        if s in sums_prefixes:
            col = F.col(f"{s}_rows") if kind == "rows" else coalesce_zero(F.col(f"{s}_revenue"))
        else:
            col = F.lit(0)
        return col.cast("bigint" if kind == "rows" else _MONEY)

    return F.struct(
        figure("new", "rows").alias("new_customers_count"),
        figure("new", "money").alias("new_customers_revenue"),
        figure("returning", "rows").alias("returning_customers_count"),
        figure("returning", "money").alias("returning_customers_revenue"),
        figure("refunded", "rows").alias("refunded_customer_count"),
        figure("refunded", "money").alias("customers_refunded"),
    )


_MART_COLUMNS = [
    "new_customers_count",
    "new_customers_revenue",
    "returning_customers_count",
    "returning_customers_revenue",
    "refunded_customer_count",
    "customers_refunded",
    "period_id",
    "period_name",
    "item_id",
    "city_id",
]


def retention_layout(sums: DataFrame, merge_segments: bool = False) -> DataFrame:
    """Lay segment sums out as retention mart rows, zero-filled.

    By default the segments share a row only when the (item, city) group has a
    new segment and neither key is NULL; otherwise each present segment gets a
    row of its own. This is the row layout of two full outer joins of the
    returning and refunded segments against the new segment's keys, where a
    NULL key never matches. With ``merge_segments`` every group gets exactly
    one row holding all three segments.
    """
    if merge_segments:
        sums = sums.where(F.col("new_rows") + F.col("returning_rows") + F.col("refunded_rows") > 0)
        rows = F.array(_mart_row(("new", "returning", "refunded")))
    else:
        shared = (F.col("new_rows") > 0) & F.col("item_id").isNotNull() & F.col("city_id").isNotNull()
        apart = F.filter(
            F.array(
                *[
                    F.when(F.col(f"{s}_rows") > 0, _mart_row((s,)))
                    for s in ("new", "returning", "refunded")
                ]
            ),
            lambda r: r.isNotNull(),
        )
        rows = F.when(shared, F.array(_mart_row(("new", "returning", "refunded")))).otherwise(apart)
    laid = sums.select("period_id", "item_id", "city_id", F.inline(rows))
    return laid.withColumn("period_name", F.lit("week")).select(*_MART_COLUMNS)


def mart_columns() -> list[str]:
    return list(_MART_COLUMNS)
