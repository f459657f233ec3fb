"""Data-quality checks over extract or staging tables.

Every check is one aggregation that returns a single row, so a check over a
whole table is one distributed scan with map-side partial aggregation. The
checks on one table can share that scan (:func:`log_checks`).

File checks look at the landed file names carried in ``source_file`` (or
listed from a landing folder, see :mod:`tillroll.sources.landing`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import (
    BUSINESS_END,
    BUSINESS_START,
    DISTINCT_CUSTOMERS_TOLERANCE,
    EXPECTED_DISTINCT_CUSTOMERS,
    REQUIRED_EXTRACTS,
)
from tillroll.functions.dates import file_business_date, file_name, is_day_file


def falsy_columns(schema: T.StructType) -> Column:
    """The names of the columns whose value is falsy: 0, false, NULL or an empty string."""
    names = []
    for f in schema.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            good = value
        elif isinstance(f.dataType, T.StringType):
            good = value != ""
        elif isinstance(f.dataType, T.NumericType):
            good = value != 0
        else:
            good = value.isNotNull()
        names.append(F.when(~F.coalesce(good, F.lit(False)), F.lit(f.name)))
    return F.array_compact(F.array(*names))


def truthy(df: DataFrame) -> DataFrame:
    """One row with ``passed``: the first row exists and every value in it is truthy.

    0, false, NULL and the empty string are falsy; a query with no row fails.
    """
    # A global aggregate returns one row even over no rows; NULL then fails.
    first = df.limit(1).select((F.size(falsy_columns(df.schema)) == 0).alias("passed"))
    return first.agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"))


def within_tolerance(metric: Column, expected: float, tolerance: float) -> Column:
    """``expected × (1 − tol) ≤ metric ≤ expected × (1 + tol)``; NULL fails."""
    return F.coalesce(
        metric.between(expected * (1 - tolerance), expected * (1 + tolerance)), F.lit(False)
    )


def not_null_check(rows: DataFrame, table_name: str, column: str = "customer_id") -> DataFrame:
    """Rows lacking ``column``; passes only when there are none (an empty table passes)."""
    return rows.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(f"{table_name}_isNull").alias("check_name"),
        F.col("null_rows").cast("bigint"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def distinct_customers(column: str = "customer_id") -> Column:
    """Exact number of distinct non-NULL values (not the approximate form)."""
    return F.count_distinct(F.col(column))


def distinct_value_check(
    rows: DataFrame,
    table_name: str,
    expected: float = EXPECTED_DISTINCT_CUSTOMERS,
    tolerance: float = DISTINCT_CUSTOMERS_TOLERANCE,
    column: str = "customer_id",
) -> DataFrame:
    """Distinct customers within ``expected ± tolerance``, both ends included."""
    return rows.agg(distinct_customers(column).alias("metric")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(f"check_row_count_{table_name}").alias("check_name"),
        F.col("metric").cast("bigint"),
        within_tolerance(F.col("metric"), expected, tolerance).alias("passed"),
    )


def log_checks(
    rows: DataFrame,
    table_name: str,
    expected: float = EXPECTED_DISTINCT_CUSTOMERS,
    tolerance: float = DISTINCT_CUSTOMERS_TOLERANCE,
    column: str = "customer_id",
) -> DataFrame:
    """Both log checks from one scan: the NULL check and the distinct-value check."""
    stats = rows.agg(
        F.count_if(F.col(column).isNull()).alias("null_rows"),
        distinct_customers(column).alias("metric"),
    )
    null_check = stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(f"{table_name}_isNull").alias("check_name"),
        (F.col("null_rows") == 0).alias("passed"),
    )
    value_check = stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(f"check_row_count_{table_name}").alias("check_name"),
        within_tolerance(F.col("metric"), expected, tolerance).alias("passed"),
    )
    return null_check.unionByName(value_check)


def primary_key_check(rows: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """NULL keys and key values on two or more rows; passes when both are 0."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.col("null_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"),
        ((F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)).alias("passed"),
    )


def files_arrived(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    ds: date,
    required: Sequence[str] = REQUIRED_EXTRACTS,
) -> DataFrame:
    """One row per required extract: whether its file for ``ds`` has landed.

    ``extracts`` maps each extract name to rows (or a listing) carrying
    ``source_file``. Only names of the form ``YYYYMMDD_<name>.csv`` or
    ``YYYY-MM-DD<name>.csv`` after the last ``/`` count.
    """
    found = []
    for name in required:
        hits = extracts[name].where(is_day_file(F.col("source_file"), ds, name))
        found.append(
            hits.agg((F.count(F.lit(1)) > 0).alias("arrived")).select(
                F.lit(name).alias("table_name"), "arrived"
            )
        )
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _day_of_named_file(path: Column, extract: str) -> Column:
    """The business day of a file named for ``extract``, else NULL."""
    named = file_name(path).rlike(r"^(\d{8}_|\d{4}-\d{2}-\d{2})" + extract + r"\.csv$")
    return F.when(named, file_business_date(path))


def arrivals_by_day(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    start: date = BUSINESS_START,
    end: date = BUSINESS_END,
    required: Sequence[str] = REQUIRED_EXTRACTS,
) -> DataFrame:
    """For every day of ``[start, end]``: which required extracts landed a file.

    Each extract is reduced to its distinct landed days before the join, so
    the calendar join sees at most one row per extract and day.
    """
    from tillroll.plans.facts import calendar

    days = calendar(spark, start, end).select(F.col("date_actual").alias("day"))
    flags = []
    out = days
    for name in required:
        landed = (
            extracts[name]
            .select(_day_of_named_file(F.col("source_file"), name).alias("day"))
            .where(F.col("day").isNotNull())
            .distinct()
            .withColumn(f"_{name}", F.lit(True))
        )
        out = out.join(landed, "day", "left")
        flags.append(F.coalesce(F.col(f"_{name}"), F.lit(False)))
    cols = dict(zip(required, flags))
    all_arrived = F.lit(True)
    for f in flags:
        all_arrived = all_arrived & f
    return out.select(
        "day",
        cols.get("customer_research", F.lit(False)).alias("research_arrived"),
        cols.get("user_order_log", F.lit(False)).alias("orders_arrived"),
        cols.get("user_activity_log", F.lit(False)).alias("activity_arrived"),
        all_arrived.alias("all_arrived"),
    )


def day_files(extracts: dict[str, DataFrame], ds: date) -> DataFrame:
    """Files landed for ``ds`` in each extract, with their distinct data lines."""
    frames = []
    for name, rows in extracts.items():
        picked = rows.where(is_day_file(F.col("source_file"), ds, name))
        if "line_no" in rows.columns:
            counted = picked.groupBy("source_file").agg(F.count_distinct("line_no").alias("data_rows"))
        else:
            counted = picked.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows"))
        frames.append(
            counted.select(
                F.lit(name).alias("table_name"), "source_file", F.col("data_rows").cast("bigint")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
