"""Hand each document to a task together with the one that follows it by ``doc_id``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 4


def in_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in blocks of consecutive ids, sorted within each task.

    After its own rows a block has the next block's first row, with ``follows`` set, and the
    last block has the first row of all. Each task so sees every own row's successor, and only
    one text per block travels twice. NULL ids come first. What the driver gets is one number
    per block.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63)).cast("bigint")).alias("key"), "doc_id", "text"
    )
    n = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)]
    splits = np.unique(np.array(keyed.approxQuantile("key", shares, 0.1 / n), np.float64))

    @F.arrow_udf("int")
    def block(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splits, key.to_numpy(), "right"), pa.int32())

    heads = sorted(keyed.select("key", block("key").alias("b")).groupBy("b").agg(F.min("key")).collect())
    first = np.array([head for _, head in heads], np.int64)
    before = np.roll(np.array([b for b, _ in heads], np.int32), 1)

    @F.arrow_udf("array<int>")
    def blocks(key: pa.Array) -> pa.Array:
        keys = key.to_numpy()
        own = np.searchsorted(splits, keys, "right")
        at = np.minimum(np.searchsorted(first, keys), len(first) - 1)
        return pa.array(
            [[b, before[i]] if first[i] == k else [b] for b, i, k in zip(own, at, keys, strict=True)],
            pa.list_(pa.int32()),
        )

    return (
        keyed.select("key", "doc_id", "text", F.posexplode(blocks("key")).alias("follows", "block"))
        .repartition(n // BLOCKS_PER_PARTITION, "block")
        .sortWithinPartitions("block", "follows", "key")
        .select("block", "follows", "doc_id", "text")
    )


def with_next(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[list, list[str]]]:
    """From a task of :func:`in_order`: up to ``rows`` ids, and their texts and the one after."""
    ids: list = []
    texts: list[str] = []
    now, done = None, False
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            columns = [part[c].to_pylist() for c in ("block", "follows", "doc_id", "text")]
            for block, follows, doc_id, text in zip(*columns, strict=True):
                if block != now:
                    ids, texts, now, done = [], [], block, False
                if done:
                    continue
                texts.append(text or "")
                if follows or len(ids) == rows:
                    yield ids, texts
                    ids, texts, done = [], texts[-1:], bool(follows)
                if not done:
                    ids.append(doc_id)
