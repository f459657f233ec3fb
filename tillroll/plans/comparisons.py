"""Reports that set two sources of the warehouse side by side."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import BUSINESS_END, BUSINESS_START, ORDER_LOG, PRICE_LOG, RESEARCH, SHIPPED
from tillroll.functions.dates import date_key, file_business_date
from tillroll.plans import facts, retention, staging
from tillroll.sinks.tables import Warehouse
from tillroll.sources.extracts import increment_rows, read_extract

_MEASURES = {
    "new_customers_count": "bigint",
    "new_customers_revenue": "decimal(24,2)",
    "returning_customers_count": "bigint",
    "returning_customers_revenue": "decimal(24,2)",
    "refunded_customer_count": "bigint",
    "customers_refunded": "decimal(24,2)",
}


def retention_mart_drift(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Where the stored retention mart differs from the order log: fresh minus stored.

    A week that appears here is due for a refresh.
    """
    orders = read_extract(spark, extracts_dir, ORDER_LOG)
    cal = facts.calendar(spark)
    fact = facts.fact_rows(staging.staged_orders(orders, staging.FACT_INPUTS), cal)
    keys = ["period_id", "item_id", "city_id"]
    fresh = retention.retention_rows(fact, cal).select(*keys, *_MEASURES)
    stored = read_extract(spark, extracts_dir, "f_customer_retention")
    negated = stored.select(*keys, *[(-F.col(m)).alias(m) for m in _MEASURES])
    sums = fresh.union(negated).groupBy(*keys).agg(
        *[F.sum(m).cast(kind).alias(m) for m, kind in _MEASURES.items()]
    )
    return sums.where(" OR ".join(f"{m} <> 0" for m in _MEASURES))


def paid_vs_list_price(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per item: what customers paid, and what the list prices of those days come to.

    Sales are summed per item and day first, so the search for each day's latest
    price goes over days, not over order lines.
    """
    orders = read_extract(spark, extracts_dir, ORDER_LOG)
    sold = (
        staging.staged_orders(orders, ("item_id", "date_time", "quantity", "payment_amount"))
        .where(F.col("status") == SHIPPED)
        .dropna(subset=["item_id", "date_time", "quantity", "payment_amount"])
        .groupBy("item_id", F.to_date("date_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("payment_amount").alias("paid"),
        )
    )
    prices = (
        read_extract(spark, extracts_dir, PRICE_LOG)
        .where("item_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
        .groupBy("item_id", file_business_date(F.col("source_file")).alias("day"))
        .agg(F.max("price").alias("price"))
        .where("day IS NOT NULL")
    )
    both = sold.unionByName(prices, allowMissingColumns=True)
    # On a day with both, the price row comes first.
    so_far = Window.partitionBy("item_id").orderBy("day", F.col("lines").isNotNull())
    priced = both.withColumn("list_price", F.last("price", ignorenulls=True).over(so_far)).where(
        "lines IS NOT NULL"
    )
    has_price = F.col("list_price").isNotNull()

    def total(value: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return priced.groupBy("item_id").agg(
        total(F.when(has_price, F.col("lines")), "bigint").alias("priced_lines"),
        total(F.when(~has_price, F.col("lines")), "bigint").alias("unpriced_lines"),
        total(F.when(has_price, F.col("paid")), "decimal(24,2)").alias("paid_amount"),
        total(F.col("units") * F.col("list_price"), "double").alias("list_amount"),
    )


def research_vs_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Research figures beside shipped sales, per day and city."""
    research = read_extract(spark, extracts_dir, RESEARCH).select(
        F.to_date("date_id").alias("day"),
        F.col("geo_id").alias("city_id"),
        F.col("sales_qty").alias("research_qty"),
        F.col("sales_amt").alias("research_amount"),
    )
    orders = read_extract(spark, extracts_dir, ORDER_LOG)
    columns = ("date_time", "city_id", "quantity", "payment_amount")
    sales = staging.staged_orders(orders, columns).where(F.col("status") == SHIPPED).select(
        F.to_date("date_time").alias("day"),
        "city_id",
        F.col("quantity").alias("sold_qty"),
        F.col("payment_amount").alias("sold_amount"),
    )
    kinds = {
        "research_qty": "bigint",
        "research_amount": "decimal(24,2)",
        "sold_qty": "bigint",
        "sold_amount": "decimal(24,2)",
    }
    both = research.unionByName(sales, allowMissingColumns=True)
    return (
        both.where(F.col("day").between(F.lit(BUSINESS_START), F.lit(BUSINESS_END)))
        .groupBy(date_key(F.col("day")).alias("date_id"), "city_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(k).alias(c) for c, k in kinds.items()])
    )


def extended_calendar(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The calendar of 2022, extended to the latest business day of an order increment."""
    wh = Warehouse.fresh(spark, "calendar")
    facts.calendar_table(wh, BUSINESS_START, date(2022, 12, 31))
    orders = increment_rows(read_extract(spark, extracts_dir, ORDER_LOG))
    last = orders.agg(F.max(file_business_date(F.col("source_file")))).first()[0]
    if last is not None:
        facts.extend_calendar(wh, last)
    return wh.read(facts.calendar_table(wh)).select("date_id", "date_actual", "week_of_year")
