"""Declared schemas of the warehouse tables.

Money is decimal, never double; timestamps carry no zone. Column lists of
partitioned tables exclude the partition columns, which are declared apart.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(14,2)": T.DecimalType(14, 2),
    "decimal(24,2)": T.DecimalType(24, 2),
}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for spec in columns.replace("decimal(14,2)", "decimal(14;2)").replace(
        "decimal(24,2)", "decimal(24;2)"
    ).split(","):
        name, kind = spec.split()
        fields.append(T.StructField(name, _TYPES[kind.replace(";", ",")], True))
    return T.StructType(fields)


# Order-line columns common to the extract, staging and the full reload.
ORDER_COLUMNS = _schema(
    "uniq_id string, date_time timestamp_ntz, city_id int, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id int, "
    "item_name string, quantity bigint, payment_amount decimal(14,2), status string"
)

# Columns of a landed order file (its header may order them differently or lack status).
ORDER_EXTRACT = _schema(
    "id bigint, uniq_id string, date_time timestamp_ntz, city_id int, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id int, "
    "item_name string, quantity bigint, payment_amount decimal(14,2), status string"
)

# Staged orders: surrogate id, order columns and the file position of the row.
STAGED_ORDERS = _schema(
    "id bigint, uniq_id string, date_time timestamp_ntz, city_id int, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id int, "
    "item_name string, quantity bigint, payment_amount decimal(14,2), status string, "
    "source_file string, line_no int"
)
# A load replaces its own batch (the file's business date). Replacing by
# order day instead would let one late row erase an earlier day. Within a
# batch, files are sorted by date_time, so a day's fact build skips row groups.
STAGED_ORDERS_PARTITIONS = ("batch_date date",)

# Full reloads keep the extract's own id as the primary key.
ORDER_LOG_RELOAD = _schema(
    "id bigint, date_time timestamp_ntz, city_id int, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id int, "
    "item_name string, quantity bigint, payment_amount decimal(14,2), "
    "uniq_id string, status string"
)
ACTIVITY_LOG_RELOAD = _schema(
    "id bigint, date_time timestamp_ntz, action_id int, customer_id bigint, quantity bigint"
)
RESEARCH_RELOAD = _schema(
    "id bigint, date_id timestamp_ntz, category_id int, geo_id int, sales_qty int, "
    "sales_amt decimal(14,2)"
)

# The price extract has no declared table; these are the columns its header names.
PRICE_LOG = _schema("item_id int, item_name string, price double, source_file string")

# Staged activity from the file stream keeps the landed file name.
ACTIVITY_STAGED = _schema(
    "id bigint, date_time timestamp_ntz, action_id int, customer_id bigint, "
    "quantity bigint, source_file string"
)

CALENDAR = _schema("date_id int, date_actual date, week_of_year int, iso_year int")

D_ITEM = _schema("item_id int, item_name string")
D_CUSTOMER = _schema("customer_id bigint, first_name string, last_name string")
D_CITY = _schema("city_id int, city_name string")

FACT_SALES = _schema(
    "date_id int, item_id int, customer_id bigint, city_id int, quantity bigint, "
    "payment_amount decimal(14,2), status string"
)
# date_id can be NULL (a day outside the calendar), so the order day is kept
# as its own partition column.
FACT_SALES_PARTITIONS = ("sale_date date",)

RETENTION = _schema(
    "new_customers_count bigint, new_customers_revenue decimal(24,2), "
    "returning_customers_count bigint, returning_customers_revenue decimal(24,2), "
    "refunded_customer_count bigint, customers_refunded decimal(24,2), "
    "period_id int, period_name string, item_id int, city_id int"
)
RETENTION_PARTITIONS = ("period_id int",)

AUDIT = _schema("table_name string, check_name string, check_date date, check_result int")


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
