"""Warehouse tables: Parquet tables in a ``staging`` and a ``mart`` database.

Writes go by column name, never by position, because Spark places partition
columns last. Partition replacement uses Spark's own overwrite semantics:

* one partition: a static ``INSERT OVERWRITE ... PARTITION (k = v)``, which also
  clears the partition when the new rows are empty;
* many partitions: dynamic partition overwrite, enabled for that write only,
  which replaces the partitions present in the new rows and keeps all others;
* partitions that readers use meanwhile: the new rows go to a fresh folder, and
  each partition is then pointed to it. A run that stops at any moment leaves every
  partition with its old or its new rows. Replaced files stay where they are.

There are no transactions: assume one writer per table, and recover from a
failed write by running the job again.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _partition_names(partitions: Sequence[str]) -> list[str]:
    return [p.split()[0] for p in partitions]


def shared_root(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    That is the one the cluster names in ``spark.checkpoint.dir``, or else the
    session's checkpoint folder, or else a folder in the warehouse.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the folder that driver and executors share."""
    return f"{shared_root(spark)}/tillroll-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: what follows reads files that outlive any executor,
    and sees the same rows however often it reads them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Names and locations of one warehouse's tables.

    ``prefix`` namespaces the two databases, so several warehouses can live in
    one session's catalog (for example one per test run).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = f"{prefix}staging"
        self.mart = f"{prefix}mart"
        for db in (self.staging, self.mart):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "wh") -> Warehouse:
        """A new, empty warehouse under the session's shared checkpoint folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_root(spark)}/tillroll-{label}-{tag}", prefix=f"{label}_{tag}_")

    def using(self, spark: SparkSession) -> Warehouse:
        """The same warehouse seen from another session (for example a stream's batch)."""
        other = object.__new__(Warehouse)
        other.spark, other.root, other.staging, other.mart = spark, self.root, self.staging, self.mart
        return other

    def read(self, table: str) -> DataFrame:
        """A table as stored now, even if another session has written to it."""
        self.spark.catalog.refreshTable(table.replace("`", ""))
        return self.spark.table(table)

    def stg(self, name: str) -> str:
        return f"`{self.staging}`.`{name}`"

    def mrt(self, name: str) -> str:
        return f"`{self.mart}`.`{name}`"

    def scratch_path(self, name: str) -> str:
        """A folder under the warehouse root for stream checkpoints and landings."""
        return f"{self.root}/_work/{name}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partitions: Sequence[str] = (),
) -> None:
    """Create ``table`` only when it is absent, keeping any existing rows."""
    cols = _columns_ddl(schema)
    if partitions:
        cols += ", " + ", ".join(partitions)
        part = " PARTITIONED BY (" + ", ".join(_partition_names(partitions)) + ")"
    else:
        part = ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part}")


def recreate_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partitions: Sequence[str] = (),
) -> None:
    """Drop ``table`` and create it again, empty."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ensure_table(spark, table, schema, partitions)


def _by_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    cols = spark.table(table).columns
    return df.select(*cols)


def append(df: DataFrame, table: str) -> None:
    """Append rows by column name. Columns the rows lack take their defaults.

    A column that the table lacks fails the append, so nothing is lost unseen.
    """
    spark = df.sparkSession
    have = set(df.columns)
    cols = spark.table(table).columns
    if unknown := sorted(have - set(cols)):
        raise ValueError(f"{table} has no column {', '.join(unknown)}")
    if all(c in have for c in cols):
        _clustered(df.select(*cols), table).write.insertInto(table)
        return
    # Missing columns: INSERT BY NAME fills their declared defaults.
    view = f"_tillroll_append_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        listed = ", ".join(f"`{c}`" for c in cols if c in have)
        spark.sql(f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


@contextlib.contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(_OVERWRITE_MODE, "static")
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table.replace("`", "")) if c.isPartition]


def _clustered(df: DataFrame, table: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Gather each partition's rows into few, evenly sized tasks before writing.

    The rebalance hint lets adaptive execution split a partition that holds a
    large share of the rows and merge small ones, so a partitioned write makes
    a few files per partition instead of one per task and partition.
    """
    parts = partition_columns(df.sparkSession, table)
    if parts:
        df = df.hint("rebalance", *parts)
    if cluster_by:
        df = df.sortWithinPartitions(*parts, *cluster_by)
    return df


def overwrite_partitions(df: DataFrame, table: str, cluster_by: Sequence[str] = ()) -> None:
    """Replace the partitions present in ``df`` and keep every other one."""
    spark = df.sparkSession
    rows = _clustered(_by_table_order(spark, df, table), table, cluster_by)
    with _dynamic_overwrite(spark):
        rows.write.insertInto(table, overwrite=True)


def overwrite_partition(df: DataFrame, table: str, spec: dict) -> None:
    """Replace one partition, named in full by ``spec``; empty rows clear it."""
    spark = df.sparkSession
    cols = [c for c in spark.table(table).columns if c not in spec]
    view = f"_tillroll_part_{uuid.uuid4().hex[:8]}"
    df.select(*cols).createOrReplaceTempView(view)
    where = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
    listed = ", ".join(f"`{c}`" for c in cols)
    previous = spark.conf.get(_OVERWRITE_MODE, "static")
    spark.conf.set(_OVERWRITE_MODE, "static")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT {listed} FROM {view}")
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)
        spark.catalog.dropTempView(view)


def _make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def switch_partitions(wh: Warehouse, df: DataFrame, table: str, values: Iterable) -> None:
    """Replace the partitions of ``values`` by the rows of ``df``, never leaving one without rows.

    ``df`` has rows of these partitions only; one without rows ends empty. The table has one
    partition column, of dates or whole numbers.
    """
    values = list(values)
    if not values:
        return
    spark, column = wh.spark, partition_columns(wh.spark, table)[0]
    fresh = f"{wh.scratch_path('partitions')}/{uuid.uuid4().hex}"
    rows = _clustered(_by_table_order(spark, df, table), table)
    rows.write.partitionBy(column).parquet(fresh)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = []
    for value in values:
        name = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        folder, spec = f"{fresh}/{name}", f"PARTITION (`{column}` = {_sql_literal(value)})"
        _make_folder(spark, folder)  # it has no files yet where the partition has no new rows
        if name in known:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")
        else:
            added.append(f"{spec} LOCATION '{folder}'")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    spark.catalog.refreshTable(table.replace("`", ""))


def drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable) -> None:
    """Remove the partitions whose ``column`` takes one of ``values``."""
    specs = [f"PARTITION (`{column}` = {_sql_literal(v)})" for v in values]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(specs))


def add_column_default(
    spark: SparkSession, table: str, column: str, data_type: str, default: str
) -> bool:
    """Add ``column`` with a default unless the table has it already.

    Existing rows read the default; rows written later with an explicit NULL
    keep NULL. Returns whether the column was added, so a second run is a no-op.
    """
    if column in spark.table(table).columns:
        return False
    spark.sql(
        f"ALTER TABLE {table} ADD COLUMNS (`{column}` {data_type} DEFAULT {_sql_literal(default)})"
    )
    return True


def max_value(spark: SparkSession, table: str, column: str) -> int:
    """Largest value of an integer column, 0 for an empty table."""
    row = spark.table(table).agg({column: "max"}).first()
    return int(row[0]) if row and row[0] is not None else 0


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10000,
) -> None:
    """Bulk-append rows into a relational database table over JDBC.

    Each partition commits on its own, so a retried job can append a
    partition twice; load into an empty staging table and swap it in on the
    database side when exactly-once matters.
    """
    (
        df.write.option("batchsize", batch_size)
        .jdbc(url, table, mode="append", properties=properties or {})
    )
