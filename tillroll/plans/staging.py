"""Staging loads: extract rows into typed staging tables.

Order files are staged with these rules:

* the extract's own ``id`` is dropped; staged rows get a surrogate id that
  continues after the largest id already stored;
* rows equal in ``source_file`` and ``line_no`` are one row, so a file
  delivered twice loads once;
* within each file, only the smallest ``line_no`` per ``uniq_id`` is kept, with
  all NULL ``uniq_id`` values counting as one value. The same ``uniq_id`` in a
  later file is kept again;
* a file whose ``status`` is NULL on every row (it was extracted without that
  column) gets ``status = 'shipped'``; other files keep their exact values.

Staged orders are partitioned by ``batch_date``, the business date in the file
name, and sorted by ``date_time`` inside each batch. A load replaces the files it brings and keeps all
others, also those of the same date. A row that was stored before keeps its surrogate id, so running
a load again changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.config import HISTORY_BATCH, ORDER_LOG, SHIPPED
from tillroll.functions.dates import file_business_date
from tillroll.operators.dedup import keep_first
from tillroll.operators.surrogate import assign_ids
from tillroll.sinks.tables import (
    Warehouse,
    append,
    ensure_table,
    max_value,
    overwrite_partitions,
    recreate_table,
    stored,
)
from tillroll.sources.extracts import day_rows, history_rows

STAGED_ORDER_COLUMNS = schemas.names(schemas.STAGED_ORDERS)[1:]


def files_without_status(rows: DataFrame) -> DataFrame:
    """One row per landed file, flagging files whose status is NULL on every row."""
    return rows.groupBy("source_file").agg((F.count("status") == 0).alias("status_missing"))


# Columns every staging step needs: the file position, the key and the status.
_LINE = ["line_no", "source_file"]
_STAGING_KEYS = ("uniq_id", "status", "source_file", "line_no")

# What the sales fact reads from staged orders.
FACT_INPUTS = ("date_time", "item_id", "customer_id", "city_id", "quantity", "payment_amount")


def staged_orders(
    rows: DataFrame, columns: tuple[str, ...] | None = None, all_rows: DataFrame | None = None
) -> DataFrame:
    """Staged order rows of the given extract rows, without surrogate ids.

    Adds ``batch_date``: the file's business date, or the reserved history
    batch for files without one. ``columns`` keeps only those order columns
    (plus key, status and file position), so the scan reads no more than a
    downstream plan needs: the first-row pick carries every kept column.
    A caller that passes only some rows of a file gives the whole files as
    ``all_rows``, which say whether a file has a status at all.
    """
    fields = [
        f for f in schemas.ORDER_COLUMNS.fields
        if columns is None or f.name in columns or f.name in _STAGING_KEYS
    ]
    typed = rows.select(
        *[F.col(f.name).cast(f.dataType) for f in fields],
        F.col("source_file").cast("string"),
        F.col("line_no").cast("int"),
    )
    # The rows are sorted by these keys. Few are equal in uniq_id, so few comparisons reach the path.
    first = keep_first(typed, ["uniq_id", "source_file"], ["line_no"])
    # A name is parsed once per file, not per row.
    flags = files_without_status(rows if all_rows is None else all_rows).withColumn(
        "batch_date", F.coalesce(file_business_date(F.col("source_file")), F.lit(HISTORY_BATCH))
    )
    staged = first.join(flags, "source_file").withColumn(
        "status",
        F.when(F.col("status_missing"), F.lit(SHIPPED)).otherwise(F.col("status")),
    )
    kept = [c for c in STAGED_ORDER_COLUMNS if c in typed.columns]
    return staged.select(*kept, "batch_date")


def staged_orders_table(wh: Warehouse) -> str:
    table = wh.stg(ORDER_LOG)
    ensure_table(wh.spark, table, schemas.STAGED_ORDERS, schemas.STAGED_ORDERS_PARTITIONS)
    return table


FILE_LOADS = "source_file string, batch_date date, load_id string"


def file_loads_table(wh: Warehouse) -> str:
    """The list of order files staged so far; a file that is staged again is listed again."""
    table = wh.stg("order_file_loads")
    ensure_table(wh.spark, table, T.StructType.fromDDL(FILE_LOADS))
    return table


_WATERMARKS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("max_id", T.LongType())]
)


def reserve_ids(wh: Warehouse, table: str, count: int) -> int:
    """Reserve ``count`` surrogate ids for ``table``; returns the id before the first.

    A one-row-per-load watermark table records the largest id handed out, so
    the next load need not scan the stored ids. The range is recorded before
    the rows are written: a failed load leaves a gap, never a reused id.
    """
    marks = wh.stg("surrogate_id_watermarks")
    ensure_table(wh.spark, marks, _WATERMARKS)
    row = wh.read(marks).where(F.col("table_name") == table).agg(F.max("max_id")).first()
    start = row[0] if row[0] is not None else max_value(wh.spark, table, "id")
    append(wh.spark.createDataFrame([(table, start + count)], _WATERMARKS), marks)
    return start


def stage_order_rows(wh: Warehouse, rows: DataFrame) -> None:
    """Stage the given order extract rows, replacing the files they bring."""
    store_staged(wh, staged_orders(rows))


def store_staged(wh: Warehouse, staged: DataFrame) -> None:
    """Store staged rows, each landed file replacing its earlier version.

    The rows are stored in between before numbering, which fixes their partitions so
    surrogate ids survive a lost executor, and cuts the lineage back to the
    extract. Only the dates that the rows bring are read back and rewritten.
    """
    table = staged_orders_table(wh)
    staged = stored(staged, "staged")
    # Listed before the rows are stored: a load that stops in between is listed again when it
    # is repeated, and what follows loads (the dimensions) looks at the files again.
    files = staged.select("source_file", "batch_date").distinct()
    append(files.withColumn("load_id", F.lit(uuid.uuid4().hex)), file_loads_table(wh))
    # One value per file date.
    dates = [r[0] for r in staged.select("batch_date").distinct().collect()]
    earlier = wh.read(table).where(F.col("batch_date").isin(dates))
    if not dates or earlier.isEmpty():
        numbered = assign_ids(staged, reserve_ids(wh, table, staged.count()), _LINE)
        overwrite_partitions(numbered, table, cluster_by=["date_time"])
        return
    known = staged.join(earlier.select(*_LINE, "id"), _LINE, "left")
    fresh = stored(known.where("id IS NULL").drop("id"), "new-orders")
    others = earlier.join(staged.select("source_file").distinct(), "source_file", "left_anti")
    columns = wh.spark.table(table).columns
    merged = (
        known.where("id IS NOT NULL")
        .unionByName(assign_ids(fresh, reserve_ids(wh, table, fresh.count()), _LINE))
        .select(*columns)
        .union(others.select(*columns))
    )
    # Materialised first: the write replaces partitions that it reads.
    overwrite_partitions(stored(merged, "merged-orders"), table, cluster_by=["date_time"])


def load_order_increment(wh: Warehouse, order_rows: DataFrame, ds) -> None:
    """Stage the order increment named for business day ``ds``.

    The day is chosen by file name only: rows of other days' files are not
    read even when dated ``ds``, and late rows in this file stay.
    """
    stage_order_rows(wh, day_rows(order_rows, ds, ORDER_LOG))


def bootstrap_history(wh: Warehouse, order_rows: DataFrame) -> bool:
    """Stage the history snapshot once, only while staged orders are empty."""
    table = staged_orders_table(wh)
    if not wh.spark.table(table).isEmpty():
        return False
    stage_order_rows(wh, history_rows(order_rows))
    return True


def add_status_column(wh: Warehouse, tables: list[str]) -> list[str]:
    """Repeatable migration: add ``status`` defaulting to ``shipped`` where missing."""
    from tillroll.sinks.tables import add_column_default

    return [t for t in tables if add_column_default(wh.spark, t, "status", "string", SHIPPED)]


@dataclass(frozen=True)
class ReloadResult:
    table_name: str
    input_rows: int
    loaded: bool
    staged_rows: int
    problem: str = ""


def key_problems(rows: DataFrame, key: str = "id") -> DataFrame:
    """One row: NULL keys and key values that occur on two or more rows."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("input_rows"),
    )


def reload_table(
    wh: Warehouse, rows: DataFrame, name: str, schema: T.StructType, key: str = "id"
) -> ReloadResult:
    """Full typed reload guarded by a primary key.

    The table is recreated empty. If any key is NULL or repeated the load
    fails as a whole and nothing is written; otherwise every row is loaded
    with its declared types.
    """
    table = wh.stg(name)
    recreate_table(wh.spark, table, schema)
    problems = key_problems(rows.select(key), key).first()
    loaded = problems["null_ids"] == 0 and problems["repeated_ids"] == 0
    if loaded:
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        append(typed, table)
    staged = wh.spark.table(table).count() if loaded else 0
    problem = "" if loaded else f"{problems['null_ids']} NULL and {problems['repeated_ids']} repeated ids"
    return ReloadResult(name, int(problems["input_rows"]), loaded, int(staged), problem)


def reload_tables(
    wh: Warehouse, extracts: dict[str, tuple[DataFrame, T.StructType]]
) -> list[ReloadResult]:
    """Reload several tables; one that fails is recreated empty and leaves the others alone."""
    results = []
    for name, (rows, schema) in extracts.items():
        try:
            results.append(reload_table(wh, rows, name, schema))
        except PySparkException as failure:
            recreate_table(wh.spark, wh.stg(name), schema)
            reason = str(failure).splitlines()[0]
            results.append(ReloadResult(name, rows.count(), False, 0, reason))
    return results


def append_extract(wh: Warehouse, rows: DataFrame, name: str) -> int:
    """Append an extract as it is and return the number of rows appended.

    The staging table takes its columns from the first extract; a later extract
    with a column that the table lacks fails.
    """
    table = wh.stg(name)
    ensure_table(wh.spark, table, rows.schema)
    appended = Observation()
    append(rows.observe(appended, F.count(F.lit(1)).alias("rows")), table)
    return int(appended.get["rows"])


def staged_rows_without_status(wh: Warehouse, rows: DataFrame, name: str = ORDER_LOG) -> str:
    """Stage rows into a table that lacks a status column, as before the migration."""
    table = wh.stg(name)
    legacy = T.StructType([f for f in schemas.STAGED_ORDERS.fields if f.name != "status"])
    ensure_table(wh.spark, table, legacy, schemas.STAGED_ORDERS_PARTITIONS)
    staged = staged_orders(rows).drop("status").checkpoint(eager=True)
    start = reserve_ids(wh, table, staged.count())
    overwrite_partitions(assign_ids(staged, start, ["source_file", "line_no"]), table)
    return table
