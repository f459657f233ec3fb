"""Warehouse tables and external sinks."""

from tillroll.sinks.tables import (
    Warehouse,
    add_column_default,
    append,
    append_jdbc,
    drop_partitions,
    ensure_table,
    max_value,
    overwrite_partition,
    overwrite_partitions,
    recreate_table,
    shared_root,
    switch_partitions,
    table_exists,
)

__all__ = [
    "Warehouse",
    "add_column_default",
    "append",
    "append_jdbc",
    "drop_partitions",
    "ensure_table",
    "max_value",
    "overwrite_partition",
    "overwrite_partitions",
    "recreate_table",
    "shared_root",
    "switch_partitions",
    "table_exists",
]
