"""Landed files in a landing folder, listed by Spark without reading their contents.

The listing has the same ``source_file`` column (the path relative to the
landing folder) as the extract tables, so the file checks in
:mod:`tillroll.quality.checks` run unchanged over a real landing folder.

Spark's file scans skip zero-length files, so a scan of the folder would miss
a file that landed empty. The listing therefore comes from the file index
Spark builds on the driver for the folder (one path per file, which the
driver holds anyway to plan any read of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_landing import _qualified


def landed_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file under ``landing_dir`` whose name matches ``pattern``, empty ones included."""
    prefix = _qualified(spark, landing_dir)
    index = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(landing_dir)
    )
    paths = [(p,) for p in index.inputFiles()]
    files = spark.createDataFrame(paths, "path string")
    relative = F.when(
        F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")
    ).otherwise(F.col("path"))
    return files.select(relative.alias("source_file"))


def landed_by_extract(spark: SparkSession, landing_dir: str, extracts: list[str]) -> dict[str, DataFrame]:
    """The listing split by extract name, shaped for the file checks."""
    files = landed_files(spark, landing_dir)
    return {name: files.where(F.col("source_file").endswith(f"{name}.csv")) for name in extracts}
