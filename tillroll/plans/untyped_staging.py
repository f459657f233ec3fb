"""Stage CSV extracts whose columns nobody has declared.

Each column gets the narrowest type that fits all its values in all files: ``bigint`` for
whole numbers (``3.0`` included), ``double`` for other numbers, ``timestamp`` for
``YYYY-MM-DD HH:MM:SS``, else ``string``. Missing values fit every type; a column without
any value is text. One aggregation finds the types, so neither the order of the files nor
their number matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sinks.tables import Warehouse, append, ensure_table, stored
from tillroll.sources.csv_landing import MISSING, read_records, surplus, taken, typed, typed_fields

WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# From the narrowest type to the widest.
KINDS = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType(), "string": T.StringType()}


def _fits(value: Column) -> dict[str, Column]:
    """For each type but text: whether it holds this value."""
    return {
        "bigint": value.rlike(WHOLE) & typed(value, T.LongType()).isNotNull(),
        "double": value.rlike(NUMBER),
        "timestamp": value.rlike(MOMENT) & value.try_cast("timestamp_ntz").isNotNull(),
    }


def column_types(records: DataFrame) -> DataFrame:
    """``column_name``, ``column_type``, ``files`` and ``filled_values`` of each column in any header."""
    names = records.where("line_no = 0").select(F.explode(F.array_distinct("header")).alias("column_name"))
    files = names.groupBy("column_name").agg(F.count(F.lit(1)).alias("files"))
    # A name that a header has twice stands for its first column, as everywhere.
    first = F.filter(
        F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")),
        lambda pair, i: (F.array_position("header", pair["name"]) == i + 1) & ~pair["value"].isin(MISSING),
    )
    # Tested before the values are dealt out, which keeps the generated code short enough to be compiled.
    tested = F.transform(first, lambda p: F.struct(p["name"].alias("name"), *[c.alias(k) for k, c in _fits(p["value"]).items()]))
    values = records.where("line_no > 0").select(F.inline(tested))
    found = values.groupBy(F.col("name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("filled"), *[F.bool_and(k).alias(k) for k in ("bigint", "double", "timestamp")]
    )
    kind = reduce(lambda wider, k: F.when(F.col(k), F.lit(k)).otherwise(wider), ["timestamp", "double", "bigint"], F.lit("string"))
    return files.join(found, "column_name", "left").select(
        "column_name", kind.alias("column_type"), "files", F.coalesce("filled", F.lit(0)).alias("filled_values")
    )


def stage_untyped(wh: Warehouse, landing_dir: str, extract: str) -> DataFrame:
    """Append every record of the extract's landed files; returns its columns and their types.

    The staging table takes its columns from the first load. ``source_file`` is added unless a
    header has that name itself. A record with more fields than its header stops the load.
    """
    records = stored(read_records(wh.spark, landing_dir, extract), "records")
    if bad := records.where(surplus()).first():
        raise ValueError(f"{bad.source_file}: more fields than columns in record {bad.line_no}")
    types = column_types(records).orderBy("column_name").checkpoint(eager=True)
    fields = [T.StructField(r.column_name, KINDS[r.column_type]) for r in types.collect()]
    columns = taken(fields)
    if "source_file" not in {f.name.lower() for f in fields}:
        columns.append(F.col("source_file"))
    rows = typed_fields(records.where("line_no > 0"), fields).select(*columns)
    table = wh.stg(extract)
    ensure_table(wh.spark, table, rows.schema)
    append(rows, table)
    return types


def staged_column_types(spark: SparkSession, landings: dict[str, str]) -> DataFrame:
    """Stage several extracts, each from its own landing folder, and report all their columns."""
    wh = Warehouse.fresh(spark, "untyped")
    found = [
        stage_untyped(wh, folder, extract).select(F.lit(extract).alias("extract"), "*")
        for extract, folder in landings.items()
    ]
    return reduce(DataFrame.unionByName, found)
