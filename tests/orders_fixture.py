"""Small order extracts built by the tests, in the shape of the order log table."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

ORDER_LOG_SCHEMA = (
    "id bigint, uniq_id string, date_time timestamp_ntz, city_id int, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id int, item_name string, "
    "quantity bigint, payment_amount decimal(14,2), status string, source_file string, line_no int"
)

# (uniq_id, date_time, city_id, customer_id, item_id, quantity, payment_amount, status)
GOLDEN_WEEK = [
    ("u01", "2022-05-02 09:00:00", 1, 1, 10, 1, "100.00", "shipped"),
    ("u02", "2022-05-03 10:00:00", 1, 2, 10, 2, "40.00", "shipped"),
    ("u03", "2022-05-04 11:00:00", 1, 2, 10, 1, "60.00", "shipped"),
    ("u04", "2022-05-05 12:00:00", 1, 2, 20, 1, "25.50", "shipped"),
    ("u05", "2022-05-06 00:00:00", 1, 1, 10, 1, "100.00", "refunded"),
    ("u06", "2022-05-06 23:59:59", 1, 3, 20, 3, "30.00", "refunded"),
    ("u07", "2022-05-06 13:00:00", None, 4, 30, 1, "7.00", "shipped"),
    ("u08", "2022-05-07 00:00:00", None, 4, 30, 1, "7.00", "refunded"),
    ("u09", "2022-05-06 14:00:00", 2, None, 10, 1, "9.00", "shipped"),
    ("u10", "2022-05-06 15:00:00", 2, 5, 10, 1, "11.00", None),
    ("u11", "2022-05-08 16:00:00", 2, 6, 40, 1, None, "shipped"),
    ("u12", "2022-05-09 00:00:00", 1, 1, 10, 1, "5.00", "shipped"),
]

# The same ISO week number one year earlier.
EARLIER_YEAR = ("u13", "2021-05-05 09:00:00", 1, 1, 10, 1, "8.00", "shipped")


def order_rows(
    spark: SparkSession,
    lines: list[tuple],
    source_file: str = "increments/t/20220509_user_order_log.csv",
    first_id: int = 1,
) -> DataFrame:
    """Order extract rows of one landed file, numbered in the given order."""
    rows = []
    for i, (uid, ts, city, cust, item, qty, amount, status) in enumerate(lines):
        rows.append(
            (
                first_id + i,
                uid,
                datetime.fromisoformat(ts) if ts else None,
                city,
                f"city {city}" if city is not None else None,
                cust,
                "First" if cust is not None else None,
                "Last" if cust is not None else None,
                item,
                f"item {item}" if item is not None else None,
                qty,
                Decimal(amount) if amount is not None else None,
                status,
                source_file,
                i + 1,
            )
        )
    return spark.createDataFrame(rows, ORDER_LOG_SCHEMA)
