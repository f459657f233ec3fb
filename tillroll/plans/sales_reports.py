"""Reports on sales over the whole order log: cohorts, months, repeated lines and activity.

Each takes a session and a folder of extract tables. The SQL beside a report states the
same result over the sales fact (``fact``), staged orders (``staged``) and the extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import ACTIVITY_LOG, BUSINESS_END, BUSINESS_START, ORDER_LOG, REFUNDED, SHIPPED
from tillroll.functions.money import signed_amount
from tillroll.operators.dimensions import new_members
from tillroll.plans import facts, staging
from tillroll.plans.dimensions import DIMENSIONS
from tillroll.sources.extracts import read_extract


def _sales(spark: SparkSession, extracts_dir: str, *statuses: str) -> DataFrame:
    """Fact rows of these statuses on days of the calendar."""
    staged = staging.staged_orders(read_extract(spark, extracts_dir, ORDER_LOG), staging.FACT_INPUTS)
    rows = facts.fact_rows(staged, facts.calendar(spark))
    return rows.where(F.col("date_id").isNotNull() & F.col("status").isin(*statuses))


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def _total(value: Column, kind: str = "decimal(24,2)") -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


COHORTS_SQL = """
WITH sold AS (
    SELECT customer_id, CAST(date_trunc('week', sale_date) AS DATE) AS week, payment_amount
    FROM fact WHERE status = 'shipped' AND date_id IS NOT NULL AND customer_id IS NOT NULL
), firsts AS (SELECT customer_id, min(week) AS cohort_week FROM sold GROUP BY customer_id)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later,
       (SELECT count(*) FROM firsts f WHERE f.cohort_week = firsts.cohort_week) AS cohort_customers,
       count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(24,2)) AS revenue
FROM sold JOIN firsts USING (customer_id) GROUP BY cohort_week, week"""


def customer_cohorts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per week of first purchase and week since: customers who bought, and for how much.

    Sales are summed per customer and week first, so a busy customer's window is short.
    """
    sold = _sales(spark, extracts_dir, SHIPPED).where("customer_id IS NOT NULL")
    weekly = sold.groupBy("customer_id", _monday(F.col("sale_date")).alias("week")).agg(
        F.sum("payment_amount").alias("paid")
    )
    first = F.min("week").over(Window.partitionBy("customer_id"))
    found = (
        weekly.withColumn("cohort_week", first)
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("customers"), _total(F.col("paid")).alias("revenue"))
    )
    # Every customer of a cohort bought in its first week.
    everyone = F.first("customers").over(Window.partitionBy("cohort_week").orderBy("week"))
    return found.select(
        "cohort_week",
        F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        everyone.alias("cohort_customers"),
        "customers",
        "revenue",
    )


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, city_id, city_name, item_id, item_name,
       CAST(coalesce(sum(quantity) FILTER (WHERE status = 'shipped'), 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'shipped'), 0) AS DECIMAL(24,2)) AS sold_amount,
       CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(24,2)) AS refunded_amount,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(24,2)) AS net_amount
FROM fact LEFT JOIN items USING (item_id) LEFT JOIN cities USING (city_id)
WHERE date_id IS NOT NULL AND status IN ('shipped', 'refunded')
GROUP BY ALL"""


def monthly_net_sales(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Sales, refunds and net sales per month, city and item, with the dimensions' names."""
    month = F.date_trunc("month", "sale_date").cast("date").alias("month")
    shipped, refunded = (F.col("status") == s for s in (SHIPPED, REFUNDED))
    sums = _sales(spark, extracts_dir, SHIPPED, REFUNDED).groupBy(month, "city_id", "item_id").agg(
        _total(F.when(shipped, F.col("quantity")), "bigint").alias("sold_quantity"),
        _total(F.when(shipped, F.col("payment_amount"))).alias("sold_amount"),
        _total(F.when(refunded, F.col("payment_amount"))).alias("refunded_amount"),
        _total(F.col("payment_amount")).alias("net_amount"),
    )
    orders = staging.staged_orders(
        read_extract(spark, extracts_dir, ORDER_LOG), ("date_time", "city_id", "city_name", "item_id", "item_name")
    )
    for name in ("d_city", "d_item"):
        _, key, attributes, prefer_named = DIMENSIONS[name]
        stored = read_extract(spark, extracts_dir, name).select(key, *attributes)
        members = stored.union(new_members(orders, stored, key, attributes, prefer_named))
        sums = sums.join(members, key, "left")
    return sums.select(
        "month", "city_id", "city_name", "item_id", "item_name",
        "sold_quantity", "sold_amount", "refunded_amount", "net_amount",
    )


COUNTED_TWICE_SQL = """
WITH lines AS (
    SELECT uniq_id, source_file, status,
           coalesce(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END, 0) AS amount,
           row_number() OVER (PARTITION BY uniq_id ORDER BY
               regexp_extract(source_file, '(\\d{8})_[^/]*$', 1) DESC, source_file DESC) AS age
    FROM staged WHERE uniq_id IS NOT NULL
)
SELECT uniq_id, count(*) AS files, CAST(sum(amount) AS DECIMAL(24,2)) AS fact_amount,
       min(status) FILTER (WHERE age = 1) AS last_status,
       CAST(sum(amount) FILTER (WHERE age = 1) AS DECIMAL(14,2)) AS last_amount,
       CAST(sum(amount) FILTER (WHERE age > 1) AS DECIMAL(24,2)) AS excess_amount
FROM lines GROUP BY uniq_id HAVING count(*) > 1"""


def orders_counted_twice(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Order lines that several files sent, with the money that the fact counts too much.

    The last version is the one from the file with the latest business date.
    """
    orders = read_extract(spark, extracts_dir, ORDER_LOG)
    amount = F.coalesce(signed_amount(F.col("status"), F.col("payment_amount")), F.lit(0)).cast("decimal(14,2)")
    lines = staging.staged_orders(orders, ("payment_amount",)).where("uniq_id IS NOT NULL")
    found = (
        lines.withColumn("amount", amount)
        .groupBy("uniq_id")
        .agg(
            # Staging keeps one row per key and file.
            F.count(F.lit(1)).alias("files"),
            F.sum("amount").cast("decimal(24,2)").alias("fact_amount"),
            F.max(F.struct("batch_date", "source_file", "status", "amount")).alias("last"),
        )
        .where("files > 1")
    )
    return found.select(
        "uniq_id",
        "files",
        "fact_amount",
        F.col("last.status").alias("last_status"),
        F.col("last.amount").alias("last_amount"),
        (F.col("fact_amount") - F.col("last.amount")).cast("decimal(24,2)").alias("excess_amount"),
    )


ACTIVITY_SQL = """
WITH seen AS (
    SELECT DISTINCT CAST(date_trunc('week', date_time) AS DATE) AS week_start, customer_id, TRUE AS active
    FROM user_activity_log
    WHERE customer_id IS NOT NULL AND CAST(date_time AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
), bought AS (
    SELECT DISTINCT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, customer_id, TRUE AS buyer
    FROM fact WHERE status = 'shipped' AND date_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT week_start, count(active) AS active_customers, count(buyer) AS buyers,
       count(*) FILTER (WHERE active AND buyer) AS active_buyers
FROM seen FULL JOIN bought USING (week_start, customer_id) GROUP BY week_start"""


def activity_to_orders(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Per week: customers who were active, who bought, and who did both."""
    span = F.lit(BUSINESS_START), F.lit(BUSINESS_END)
    actions = read_extract(spark, extracts_dir, ACTIVITY_LOG).select("customer_id", F.to_date("date_time").alias("day"))
    sales = _sales(spark, extracts_dir, SHIPPED).select("customer_id", F.col("sale_date").alias("day"))
    both = (
        actions.where(F.col("day").between(*span))
        .withColumn("bought", F.lit(0))
        .union(sales.withColumn("bought", F.lit(1)))
        .where("customer_id IS NOT NULL")
    )
    weekly = both.groupBy(_monday(F.col("day")).alias("week_start"), "customer_id").agg(
        (F.min("bought") == 0).alias("active"), (F.max("bought") == 1).alias("buyer")
    )
    return weekly.groupBy("week_start").agg(
        F.count_if("active").alias("active_customers"),
        F.count_if("buyer").alias("buyers"),
        F.count_if(F.col("active") & F.col("buyer")).alias("active_buyers"),
    )
