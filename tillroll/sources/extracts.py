"""Extract tables: the rows of landed CSV files, one row per data line.

An extract table holds every landed file's rows with the file's landing path
in ``source_file`` and, for the order log, the data line in ``line_no``. The
readers here return such frames, either from a Parquet extract table or from
a folder of CSV landings (see :mod:`tillroll.sources.csv_landing`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import file_business_date, is_day_file


def read_extract(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    """The extract table ``name`` stored as Parquet under ``extracts_dir``."""
    return spark.read.parquet(f"{extracts_dir.rstrip('/')}/{name}.parquet")


def day_rows(rows: DataFrame, ds: date, extract: str) -> DataFrame:
    """Rows of the files landed for business day ``ds``, chosen by file name."""
    return rows.where(is_day_file(F.col("source_file"), ds, extract))


def range_rows(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Rows of the files whose name date lies in ``[start, end]``.

    The files' names are looked up first, in one pass over the path column alone. As exact
    names they reach the scan of the other columns, which skips the rest of the log.
    """
    dated = rows.select("source_file").where(file_business_date(F.col("source_file")).between(start, end))
    names = [r[0] for r in dated.distinct().collect()]
    return rows.where(F.col("source_file").isin(names))


def history_rows(rows: DataFrame) -> DataFrame:
    """Rows of the history snapshot, the files landed under ``history/``."""
    return rows.where(F.col("source_file").startswith("history/"))


def increment_rows(rows: DataFrame) -> DataFrame:
    """Rows of the daily increment files, landed under ``increments/``."""
    return rows.where(F.col("source_file").startswith("increments/"))
