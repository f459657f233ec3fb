"""Helpers that the corpus jobs share: stored tables and text maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sinks.tables import stored

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}

# Rows that a task holds as Python objects at a time.
SLICE_ROWS = 256

# A table is broadcast only when it has been counted and has at most so many rows.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows allow it, else as it is."""
    table = stored(df, label)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def releasing(
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], clear: Callable | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, giving its memory back at the end of each task.

    Spark keeps Python workers for later tasks, and what they hold adds up beside
    the executor's heap. ``clear`` empties tables that the worker has built up.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        if clear:
            clear()
        pa.default_memory_pool().release_unused()

    return task


def arrow_columns(
    batch: pa.RecordBatch, fields: dict[str, str], columns: Sequence, drop: str = ""
) -> pa.RecordBatch:
    """``batch`` with ``columns`` added as the new ``fields``, without column ``drop``."""
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != drop]
    new = [
        (n, c if isinstance(c, pa.Array) else pa.array(c, ARROW_TYPES[t]))
        for (n, t), c in zip(fields.items(), columns, strict=True)
    ]
    names, arrays = zip(*kept, *new, strict=True)
    return pa.RecordBatch.from_arrays(list(arrays), names=list(names))


def map_texts(
    df: DataFrame,
    fields: dict[str, str],
    work: Callable[[list[str]], Sequence],
    keep_text: bool = False,
    text: str = "text",
    clear: Callable | None = None,
) -> DataFrame:
    """Replace column ``text`` by the columns that ``work`` computes from it.

    ``work`` gets a list of whole texts (NULL as an empty one) and returns one
    sequence per entry of ``fields``, which maps column names to types. ``clear``
    runs at the end of each task.
    """
    drop = "" if keep_text else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part[text].to_pylist()]
                yield arrow_columns(part, fields, work(texts), drop)

    schema = T.StructType([f for f in df.schema if f.name != drop])
    for name, kind in fields.items():
        schema = schema.add(name, T.StructType.fromDDL(f"x {kind}")[0].dataType)
    return df.mapInArrow(releasing(run, clear), schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
