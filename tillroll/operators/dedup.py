"""Keep the first row per key.

``keep_first`` groups by the key and takes the minimum of a struct that starts
with the ordering columns. Spark aggregates it in two phases, so a key that
holds a large share of the rows (for example all NULL keys of one file) is
reduced map-side before the shuffle and never lands whole in one task, as it
would in a window partitioned by that key. Grouping treats NULL keys as one
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """One row per ``keys`` value: the row that sorts first by ``order``.

    ``order`` lists column names or expressions; ties between rows that are
    equal in every ordering column resolve to the smallest remaining values,
    which is only arbitrary between exact copies. Column order is kept.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    values = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c) for c in values],
    )
    first = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return first.select(*keys, *[F.col("_first")[c].alias(c) for c in values]).select(*df.columns)
