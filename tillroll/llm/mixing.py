"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Document rates stay as near to one copy
as that allows: they minimise the relative entropy to 1, where a document of ``s``
words weighs ``s + m`` (``m``: its source's mean), under the token constraint and
with at most ``MAX_COPIES``. The solution tilts exponentially,

    rate = min(MAX_COPIES, exp(tilt * s / (s + m))),

with one tilt per source, the root of the convex dual's gradient. Newton steps find
it; each sums the gradient over a table of how many documents have which size.

Rates become whole copies size by size, the largest first, and what rounding takes
or leaves is carried to the next size, so a source's words end close to its target.

The driver holds one row per source. NULL texts have no words. NULL is a source of
its own, the last. Equal documents may get different numbers of copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
TOLERANCE = 1e-6
MAX_STEPS = 60


def n_words(text: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(words, "")).cast("bigint")


def share_out(sizes: list[int], weights: list[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``MAX_COPIES`` times its size."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= MAX_COPIES * sizes[i]}
        for i in full or free:
            targets[i] = float(MAX_COPIES * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _rate(tilt: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * F.col("pull")))


def find_tilts(sizes: DataFrame, targets: dict[int, float], totals: dict[int, int]) -> dict[int, float]:
    """For each source, the tilt at which its rates take its target number of words."""
    spark = sizes.sparkSession
    tilts, low, high = {}, {}, {}
    for k, target in targets.items():
        if totals[k]:
            # A source that must give all its copies has them at any large tilt.
            at_cap = target >= MAX_COPIES * totals[k] * (1 - 1e-9)
            tilts[k] = 700.0 if at_cap else math.log(target / totals[k]) * 1.5
            low[k], high[k] = -700.0, 700.0
    open_ = {k for k in tilts if tilts[k] < 700.0}
    for _ in range(MAX_STEPS):
        if not open_:
            break
        now = spark.createDataFrame([(k, tilts[k]) for k in sorted(open_)], "source_no int, tilt double")
        words = F.col("size") * F.col("n") * _rate(F.col("tilt"))
        rising = F.when(_rate(F.col("tilt")) < MAX_COPIES, words * F.col("pull")).otherwise(0.0)
        sums = sizes.join(now, "source_no").groupBy("source_no").agg(
            F.sum(words).alias("taken"), F.sum(rising).alias("slope")
        )
        for k, taken, slope in sums.collect():
            gap = taken - targets[k]
            if abs(gap) <= TOLERANCE * targets[k]:
                open_.discard(k)
                continue
            low[k], high[k] = (low[k], tilts[k]) if gap > 0 else (tilts[k], high[k])
            step = tilts[k] - gap / slope if slope > 0 else math.inf
            tilts[k] = step if low[k] < step < high[k] else (low[k] + high[k]) / 2
    return tilts


def _copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of each size in one source, the rest carried on."""
    rows = rows.sort_values("size", ascending=False)
    copies, carry = [], 0.0
    for size, n, rate in zip(rows["size"], rows["n"], rows["rate"], strict=True):
        wanted = rate * n * size + carry
        whole = min(MAX_COPIES * n, max(0, round(wanted / size))) if size else n
        carry = wanted - whole * size
        copies.append(whole)
    return rows[["source_no", "size", "n"]].assign(copies=copies)


def mix(docs: DataFrame) -> DataFrame:
    """How many copies, and so words, the mix takes of each document."""
    sized = stored(docs.select("doc_id", "source", n_words().alias("size")), "document-sizes")
    return _mixed(sized, sized, ["doc_id"])


def _mixed(rows: DataFrame, sized: DataFrame, carry: list[str]) -> DataFrame:
    """``copies`` and ``taken`` of each row of ``rows``, with its columns ``carry``.

    Both tables have the ``doc_id``, ``source`` and ``size`` of every document.
    """
    spark = sized.sparkSession
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = by_source.orderBy(F.asc_nulls_last("source")).collect()
    sizes = {k: r.source_size for k, r in enumerate(totals)}
    weights = [float(WEIGHTS[k % len(WEIGHTS)]) for k in sizes]
    targets = dict(enumerate(share_out(list(sizes.values()), weights)))
    sources = spark.createDataFrame(
        [(k, r.source, sizes[k], targets[k]) for k, r in enumerate(totals)],
        "source_no int, source_name string, source_size bigint, target double",
    )
    same = F.col("source").eqNullSafe(F.col("source_name"))
    numbered = sized.join(sources, same).select("doc_id", "size", "source_no")
    means = sized.groupBy("source").agg(F.avg("size").alias("mean"))
    means = sources.join(means, F.col("source").eqNullSafe(F.col("source_name")))
    histogram = stored(
        numbered.groupBy("source_no", "size")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(means.select("source_no", "mean"), "source_no")
        .withColumn("pull", F.col("size") / F.greatest(F.col("size") + F.col("mean"), F.lit(1.0))),
        "size-counts",
    )
    tilts = find_tilts(histogram, targets, sizes)
    tilted = spark.createDataFrame(
        [(k, tilts.get(k, 0.0)) for k in sizes], "source_no int, tilt double"
    )
    # A group here has one row per document size of the source, not per document.
    copies = (
        histogram.join(tilted, "source_no")
        .select("source_no", "size", "n", _rate(F.col("tilt")).alias("rate"))
        .groupBy("source_no")
        .applyInPandas(_copies, "source_no int, size bigint, n bigint, copies bigint")
    )
    each = F.floor(F.col("copies") / F.col("n"))
    extra = (F.col("number") < F.col("copies") % F.col("n")).cast("bigint")
    # The driver has made this table of the sources, so it is small enough to send.
    numbers = rows.join(F.broadcast(sources), same).drop("source", "source_name")
    # Documents of one source and size are dealt over salts. The small tables know where each
    # salt's numbers start, so the documents themselves move once.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(8 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    group = ["source_no", "size", "salt"]
    before = Window.partitionBy("source_no", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.withColumn("salt", salt)
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .join(copies, ["source_no", "size"])
    )
    at = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id")) - 1
    return (
        numbers.withColumn("salt", salt)
        .withColumn("at", at)
        .join(starts, group)
        .withColumn("number", F.col("start") + F.col("at"))
        .select(*carry, "size", "source_size", "target", (each + extra).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def take_copies(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Each row has its own number of copies, also where rows share a ``doc_id`` or have none.
    """
    rows = docs.select("doc_id", "source", n_words().alias("size"), F.struct("*").alias("doc"))
    sized = stored(rows.drop("doc"), "document-sizes")
    return (
        _mixed(rows, sized, ["doc"])
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc.*")
    )
