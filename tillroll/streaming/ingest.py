"""Structured Streaming ingestion of landed extract files.

A file stream over a landing folder hands each micro-batch of newly landed
files to a ``foreachBatch`` handler. The stream's checkpoint records which
files were read, so after a stop or a lost driver a restart reads only files
it has not committed. Handlers are idempotent for a replayed batch: staging
replaces the batches (file dates) it brings, the fact and the mart are
recomputed for the days and weeks a batch touches, and per-file audit rows
are appended only for files not yet audited.

Each landed file must arrive whole in one micro-batch, as files of a file
source do: first-row-per-key dedup is per file.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.config import HISTORY_BATCH
from tillroll.functions.dates import file_business_date
from tillroll.plans import facts, retention, retention_totals, staging
from tillroll.sinks.tables import Warehouse, append, ensure_table

BatchHandler = Callable[[DataFrame, int], None]


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """A stream of the rows of files landing under ``landing_dir``.

    A micro-batch takes at most so many files or bytes; only one of the two may be given.
    Every batch has its fixed cost, so a limit in bytes suits folders with many small files.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(landing_dir)


def run_available(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process every file landed so far, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _touched_days(staged: DataFrame) -> list[date | None]:
    # One value per order day in the batch: bounded by the calendar, not the rows.
    return [r[0] for r in staged.select(F.to_date("date_time")).distinct().collect()]


def stage_orders_handler(wh: Warehouse) -> BatchHandler:
    """Stage each batch of order files, replacing the batches they bring."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staging.stage_order_rows(wh.using(batch.sparkSession), batch)

    return handle


def retention_handler(wh: Warehouse) -> BatchHandler:
    """Stage each batch and bring the mart up to date from stored totals of its file dates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        bwh = wh.using(batch.sparkSession)
        staging.stage_order_rows(bwh, batch)
        retention_totals.update_dates(bwh, _file_dates(batch))

    return handle


def _file_dates(batch: DataFrame) -> list[date]:
    day = F.coalesce(file_business_date(F.col("source_file")), F.lit(HISTORY_BATCH))
    # Names first, so that each is parsed once and not for every row.
    return [r[0] for r in batch.select("source_file").distinct().select(day).distinct().collect()]


def _days_before(wh: Warehouse, batch: DataFrame) -> list[date | None]:
    """The order days that earlier versions of the batch's files have in staging."""
    staged = wh.read(staging.staged_orders_table(wh)).where(F.col("batch_date").isin(_file_dates(batch)))
    if staged.isEmpty():
        return []
    return _touched_days(staged.join(batch.select("source_file").distinct(), "source_file", "left_semi"))


def fact_handler(wh: Warehouse, refresh_weeks: bool = False) -> BatchHandler:
    """Stage each batch, then rebuild the fact days (and optionally mart weeks) it touches.

    Days are rebuilt from all staged orders, so late rows reach their own
    day's fact, and a replayed batch yields the same partitions.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        bwh = wh.using(batch.sparkSession)
        before = _days_before(bwh, batch)
        staging.stage_order_rows(bwh, batch)
        days = list({*before, *_touched_days(batch)})
        facts.rebuild_fact_days(bwh, days)
        if refresh_weeks:
            weeks = {d.isocalendar()[1] for d in days if d is not None}
            retention.refresh_weeks(bwh, weeks)

    return handle


FILE_CHECKS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("null_customer_rows", T.LongType()),
        T.StructField("distinct_customers", T.LongType()),
        T.StructField("check_result", T.IntegerType()),
    ]
)


def file_checks(rows: DataFrame) -> DataFrame:
    """Per file, on its distinct lines: lines, lines lacking a customer, customers."""
    lines = rows.dropDuplicates(["source_file", "line_no"])
    stats = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )
    return stats.select(
        "source_file",
        F.col("data_rows").cast("bigint"),
        F.col("null_customer_rows").cast("bigint"),
        F.col("distinct_customers").cast("bigint"),
        F.when(F.col("null_customer_rows") == 0, 0).otherwise(1).cast("int").alias("check_result"),
    )


def file_checks_table(wh: Warehouse) -> str:
    table = wh.mrt("dq_file_checks")
    ensure_table(wh.spark, table, FILE_CHECKS)
    return table


def file_checks_handler(wh: Warehouse) -> BatchHandler:
    """Check each arriving file once and append its outcome to the file audit table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        bwh = wh.using(batch.sparkSession)
        table = file_checks_table(bwh)
        seen = bwh.read(table).select("source_file")
        fresh = file_checks(batch).join(seen, "source_file", "left_anti").checkpoint(eager=True)
        append(fresh, table)

    return handle


def with_landing_path(stream: DataFrame) -> DataFrame:
    """Add the physical landed file each row came from."""
    return stream.withColumn("_landed_path", F.col("_metadata.file_path"))


def first_delivery(rows: DataFrame) -> DataFrame:
    """Keep, for each ``source_file``, only the rows of its first physical delivery.

    Whole-row repeats inside one delivery stay; a second delivery of the same
    file, in the same batch or later, adds nothing.
    """
    firsts = rows.groupBy("source_file").agg(F.min("_landed_path").alias("_landed_path"))
    return rows.join(firsts, ["source_file", "_landed_path"], "left_semi").drop("_landed_path")


def activity_table(wh: Warehouse) -> str:
    table = wh.stg("user_activity_log_stream")
    ensure_table(wh.spark, table, schemas.ACTIVITY_STAGED, ("batch_date date",))
    return table


def activity_handler(wh: Warehouse) -> BatchHandler:
    """Append the files of each batch that are not staged yet.

    So neither a re-delivered file nor a replayed batch is added twice, and
    several files of one day all stay. Only the batch's own dates are read back.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        bwh = wh.using(batch.sparkSession)
        table = activity_table(bwh)
        rows = first_delivery(batch).withColumn("batch_date", file_business_date(F.col("source_file")))
        dates = [r[0] for r in rows.select("batch_date").distinct().collect()]
        stored = bwh.read(table).where(F.col("batch_date").isin(dates))
        fresh = rows.join(stored.select("source_file").distinct(), "source_file", "left_anti")
        append(fresh, table)

    return handle


def read_staged_activity(wh: Warehouse) -> DataFrame:
    return wh.read(activity_table(wh)).select(*schemas.names(schemas.ACTIVITY_STAGED))
