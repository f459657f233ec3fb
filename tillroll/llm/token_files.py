"""Token files: frequency-ranked ids in a byte-aligned code with separate control bytes.

A first pass stores the token ids of every document and how often each occurs. Ids are
replaced by their frequency rank, so that frequent tokens have small numbers. Numbers are stored in
one to four bytes each; two bits per number, four numbers to a control byte, say
how many. Control bytes and data bytes lie apart, so a reader looks the lengths of
four numbers up at once and gathers all data with numpy.

``write_tokens`` writes a folder of two Parquet tables. ``blocks`` has a row for
some consecutive documents, in ascending ``doc_id`` order by (``shard``, ``block``):
their ids, their numbers of tokens, and the coded tokens. ``ranks`` lists the token
ids by rank. ``read_tokens`` reads a folder back.

NULL texts are empty, and an empty text has only its end token. NULL and repeated
``doc_id`` values are kept as they are, NULLs first. No documents give no blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import SLICE_ROWS, releasing, stored
from tillroll.llm.token_words import from_planes, planes, word_ids
from tillroll.sinks.tables import scratch_path

# Token ids that one row of the blocks table holds, unless a document alone has more.
BLOCK_TOKENS = 1 << 20

BLOCKS = (
    "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary"
)
PLACES = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# For each control byte: the byte lengths of its four numbers.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    n = len(numbers)
    wide = np.ascontiguousarray(numbers, "<u4")
    extra = (wide > 0xFF).astype(np.uint8) + (wide > 0xFFFF) + (wide > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    quads = np.zeros(-(-n // 4) * 4, np.uint8)
    quads[:n] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), wide.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode` turned into these bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def token_ids(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id`` and the planes of each document's ``ids``, the end id last.

    Each task adds a row of its own, which has no ``ids`` but ``counts``: how often each id occurs.
    """
    end = end_id.to_bytes(4, "little")
    fields = [("doc_id", pa.int64()), ("ids", pa.binary()), ("counts", pa.list_(pa.int64()))]

    def rows(*columns: list) -> pa.RecordBatch:
        arrays = [pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [ids + end for ids in word_ids(vocabulary).encode([t or "" for t in part["text"].to_pylist()])]
                new = np.bincount(np.frombuffer(b"".join(found), "<u4"), minlength=len(counts))
                new[: len(counts)] += counts
                counts = new
                yield rows(part["doc_id"].to_pylist(), [planes(ids) for ids in found], [None] * len(found))
        yield rows([None], [None], [counts])

    return docs.select("doc_id", "text").mapInArrow(
        releasing(code, lambda: word_ids(vocabulary).clear()), "doc_id bigint, ids binary, counts array<bigint>"
    )


def token_ranks(documents: DataFrame) -> DataFrame:
    """``token_id`` and ``rank`` of every id in the result of :func:`token_ids`, the most frequent first."""
    # The vocabulary bounds the rows of this table, and so the size of the window.
    return (
        documents.select(F.posexplode("counts").alias("token_id", "n"))
        .where("n > 0")
        .groupBy(F.col("token_id").cast("bigint").alias("token_id"))
        .agg(F.sum("n").alias("n"))
        .select(
            "token_id",
            (F.row_number().over(Window.orderBy(F.desc("n"), "token_id")) - 1).alias("rank"),
        )
    )


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the tokens of all ``docs``, each document closed by ``end_id``, under ``path``."""
    spark = docs.sparkSession
    documents = stored(token_ids(docs, vocabulary, end_id), "token-ids")
    token_ranks(documents).coalesce(1).write.parquet(f"{path}/ranks")
    by_rank = _ids_by_rank(spark, path)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        size = 0

        def row() -> pa.RecordBatch:
            control, data = encode(np.concatenate(parts))
            values = [shard, block, doc_ids, [len(p) for p in parts], control, data]
            kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary(), pa.binary()]
            names = ["shard", "block", "doc_ids", "lengths", "control", "data"]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names
            )

        for batch in batches:
            for doc_id, coded in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                ids = np.frombuffer(from_planes(coded.as_py()), "<u4")
                if parts and size + len(ids) > BLOCK_TOKENS:
                    yield row()
                    doc_ids, parts, size, block = [], [], 0, block + 1
                doc_ids.append(doc_id)
                parts.append(rank[ids])
                size += len(ids)
        if parts:
            yield row()

    texts = documents.where("ids IS NOT NULL").select("doc_id", "ids")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(releasing(blocks), BLOCKS).write.parquet(f"{path}/blocks", compression="zstd")


def _ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("token_id").collect()
    return np.array([r.token_id for r in rows], np.int64)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token folder: its place, size and the checksum of its ids.

    ``start`` counts the tokens of all documents before it.
    """
    by_rank = _ids_by_rank(spark, path).astype("<u4")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                lengths = np.array(r["lengths"], np.int64)
                ids = by_rank[decode(r["control"], r["data"], int(lengths.sum()))].tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["shard"]] * n, pa.int32()),
                        pa.array([r["block"]] * n, pa.int32()),
                        pa.array(r["doc_ids"], pa.int64()),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    ["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select(
        "shard", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")
    )
    # Running totals within each shard, then over the shards, of which there is one per write task.
    so_far = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy(F.col("shard").alias("s")).agg(F.sum("n").alias("n"))
    first = sizes.join(
        shards.select("s", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
        F.col("shard") == F.col("s"),
    ).select(
        F.col("shard").alias("s"),
        F.col("block").alias("b"),
        (F.col("base") + F.coalesce(F.sum("n").over(so_far), F.lit(0))).alias("first"),
    )
    read = blocks.mapInArrow(places, PLACES.replace("doc_id", "block int, doc_id"))
    return read.join(first, (F.col("shard") == F.col("s")) & (F.col("block") == F.col("b"))).select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_places(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Write the documents as a token folder in the shared folder, and read it back."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, vocabulary, end_id)
    return read_tokens(docs.sparkSession, path)
