"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Turns are compared by a 16-byte digest of role
and text, so a conversation is its path of digests and texts never leave the scan.

The paths are sorted in shards of a range partition. Its splitters are paths too, and the
trie of their prefixes, the skeleton, is broadcast. A node outside the skeleton has all its
conversations in one shard, which finishes it while reading the sorted paths once. Skeleton
nodes cross shards: each shard emits a partial aggregate, and a reduction combines them. A
node that holds a large share of the conversations is therefore cut into many shards, also
where they are all copies of one, since splitters cut equal paths by ``conv_id``.

A task holds one conversation's digests at a time, and the closed nodes of one shard.

* NULL roles and texts are empty; turns without a number come first. Turns of one number are
  ordered by role, then by the start of the text; rows that are repeated are repeated turns.
* A conversation whose turns are all replaced may end up without any and ends at the root.
* Turns without a ``conv_id`` belong to no conversation. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored

DIGEST = 16
# A conversation takes at most so many turns, less one, from the head of its group.
HEADS = 9
GROUP = 5
# Splitters are cut to so many turns, which bounds the skeleton by this times the shards.
SPLITTER_TURNS = 256
SHARD_TURNS = 2_000_000
SAMPLES_PER_SHARD = 50
# Ids of conversations that end at a skeleton node are sent in pieces of this many.
ENDS_PIECE = 50_000
BATCH_ROWS = 4096
NO_ENDS = hashlib.sha256().hexdigest()

PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))])
NODES = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        ("parent", pa.binary()),  # the skeleton node above a finished one
        ("skeleton", pa.binary()),  # a skeleton node's own path
        ("last_size", pa.int64()),
        ("shard", pa.int64()),
        ("piece", pa.int64()),
        ("ends", pa.string()),
    ]
)
REPORT = NODES.names[:8]


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds.get(f.type, 'array<bigint>')}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded length from rows of plain values."""
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH_ROWS:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def own_turns_from(conv_id: int) -> int:
    """How many first turns a conversation takes from the head of its group."""
    return zlib.crc32(str(conv_id).encode()) % HEADS


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's path; the head of a group comes before its other members."""

    def paths() -> Iterator[tuple]:
        group, head, conv, turns = None, [], None, []

        def finished() -> tuple:
            own = own_turns_from(conv)
            path = turns if conv == group else head[:own] + turns[own:]
            return conv, b"".join(d for d, _ in path), [s for _, s in path]

        for now, conv_id, digest, size in _values(batches):
            if conv_id != conv:
                if conv is not None:
                    yield finished()
                if conv == group:
                    head = turns[:HEADS]
                if now != group:
                    group, head = now, []
                conv, turns = conv_id, []
            turns.append((digest, size))
        if conv is not None:
            yield finished()

    yield from _batches(paths(), PATHS)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (its turns' digests) and ``sizes`` (their texts' bytes) of each conversation.

    Its first turns are those of the first conversation of its group of five ids, as many as
    a checksum of its own id says; the rest are its own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        (F.col("conv_id") - F.col("conv_id") % GROUP).alias("head"),
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 32).alias("start"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))).alias("digest"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    order = [F.col("turn").asc_nulls_first(), "role", "start", "digest"]
    return (
        turns.repartition("head")
        .sortWithinPartitions("head", F.col("conv_id") != F.col("head"), "conv_id", *order)
        .select("head", "conv_id", "digest", "size")
        .mapInArrow(_rebuild, _ddl(PATHS))
    )


def splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Ascending places, by path and ``conv_id``, that cut the paths into shards of like size.

    They come from a bounded sample. It decides how evenly the work is dealt, not the result.
    """
    rows, turns = paths.agg(F.count(F.lit(1)), F.sum(F.size("sizes"))).first()
    partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, (turns or 0) // SHARD_TURNS + 1)
    share = min(1.0, shards * SAMPLES_PER_SHARD / max(rows, 1))
    chosen = F.pmod(F.xxhash64("conv_id", F.lit("splitters")), F.lit(1 << 30)) < int(share * (1 << 30))
    start = F.substring("path", 1, SPLITTER_TURNS * DIGEST)
    sample = sorted((bytes(p), c) for p, c in paths.where(chosen).select(start, "conv_id").collect())
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of first turns that two paths have in common."""
    most = min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    low = 0
    while low < most:  # the first `low` turns are equal, the first `most` are not all
        middle = (low + most + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            most = middle - 1
    return low


class _Node:
    """A node on the path that a shard is reading, with what its closed children add up to."""

    __slots__ = ("children", "conv", "ends", "leaves", "n", "saved", "size", "skeleton", "waiting")

    def __init__(self, size: int, skeleton: bool):
        self.size, self.skeleton = size, skeleton
        self.conv: int | None = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends = None  # a running hash, or a skeleton node's list of ids
        self.waiting: list[list] = []  # children that lack only this node's smallest member

    def add(self, conv: int, n: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.n += n


class _Shard:
    """Reads one shard's paths in order and closes each node when its last path has passed."""

    def __init__(self, number: int, cuts: list[tuple[bytes, int]]):
        self.number = number
        self.bounds = [p for p, _ in cuts[max(number - 1, 0) : number + 1]] if cuts else []
        self.path, self.open, self.pieces = b"", [_Node(0, True)], 0

    def read(self, conv: int, path: bytes, sizes: list[int]) -> Iterator[tuple]:
        same = shared_turns(self.path, path)
        yield from self.close(same)
        crossing = max((shared_turns(path, b) for b in self.bounds), default=0)
        self.path = path
        for depth in range(same + 1, len(sizes) + 1):
            self.open.append(_Node(sizes[depth - 1], depth <= crossing))
        node = self.open[-1]
        node.add(conv, 1)
        if node.skeleton:
            node.ends = node.ends or []
            node.ends.append(str(conv))
            if len(node.ends) == ENDS_PIECE:
                yield self.ends_piece(node, len(sizes))
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv).encode())
        else:
            node.ends.update(f",{conv}".encode())

    def ends_piece(self, node: _Node, depth: int) -> tuple:
        ids, node.ends = ",".join(node.ends), []
        self.pieces += 1
        return (*[None] * 9, self.path[: depth * DIGEST], None, self.number, self.pieces, ids)

    def close(self, depth: int) -> Iterator[tuple]:
        """Close the open nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            yield from self.finish(self.open.pop(), self.open[-1], len(self.open))

    def finish(self, node: _Node, above: _Node | None, depth: int) -> Iterator[tuple]:
        if above:
            above.add(node.conv, node.n)
        if node.skeleton:
            if node.ends:
                yield self.ends_piece(node, depth)
            sums = (node.n, node.children, node.leaves, node.saved)
            path = self.path[: depth * DIGEST]
            yield (node.conv, depth, None, *sums, None, None, path, node.size, None, None, None)
            return
        leaves = node.leaves or 1
        saved = node.saved + (node.n - 1) * node.size
        for child in node.waiting:
            child[2] = node.conv
            yield tuple(child)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        ends = node.ends.hexdigest() if node.ends else NO_ENDS
        row = [node.conv, depth, None, node.n, node.children, leaves, saved, ends, *[None] * 6]
        if above.skeleton:
            row[8] = self.path[: (depth - 1) * DIGEST]
            yield tuple(row)
        else:
            above.waiting.append(row)

    def end(self) -> Iterator[tuple]:
        yield from self.close(0)
        yield from self.finish(self.open.pop(), None, 0)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per skeleton node over its pieces of ids, which come in order."""

    def hashes() -> Iterator[tuple]:
        node, running = None, None
        for path, ids in _values(batches):
            if path != node:
                if running:
                    yield node, running.hexdigest()
                node, running = path, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ids.encode())
        if running:
            yield node, running.hexdigest()

    yield from _batches(hashes(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def _skeleton(parts: DataFrame) -> DataFrame:
    """The finished skeleton nodes: partial aggregates combined, then summed up their trie."""
    pieces = parts.where("ends IS NOT NULL").select("skeleton", "shard", "piece", "ends")
    hashes = (
        pieces.repartition("skeleton")
        .sortWithinPartitions("skeleton", "shard", "piece")
        .select("skeleton", "ends")
        .mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
    )
    above = F.substring(F.col("skeleton"), F.lit(1), F.length("skeleton") - DIGEST)
    nodes = stored(
        parts.where("skeleton IS NOT NULL AND ends IS NULL")
        .groupBy("skeleton", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("last_size").alias("last_size"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
        .withColumn("parent", F.when(F.col("depth") > 0, above)),
        "trie-skeleton",
    )
    below = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("below"))
    own = nodes.join(below.select(F.col("parent").alias("skeleton"), "below"), "skeleton", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("below", F.lit(0))
    )
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    rising = own.select(
        F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("d"),
        "skeleton",
        (F.col("n_leaves") + leaf).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_size")).alias("saved_tokens"),
    )
    sums = rising.groupBy(
        F.substring(F.col("skeleton"), F.lit(1), (F.col("d") * DIGEST).cast("int")).alias("skeleton")
    ).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = nodes.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        own.drop("n_leaves", "saved_tokens")
        .join(sums, "skeleton")
        .join(hashes.withColumnRenamed("node", "skeleton"), "skeleton", "left")
        .join(parents, "parent", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    )


def trie_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the rebuilt conversations' prefix trie.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``n_convs``
    their number. ``n_leaves`` counts the childless nodes below it or itself. ``saved_tokens``
    adds up the bytes of repeated turns below it that a cache of shared openings saves.
    ``ends_sha256`` hashes the ascending ids of the conversations that end at the node.
    """
    paths = stored(conversation_paths(conversations), "conversation-paths")
    cuts = splitters(paths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            shards = pa.array([bisect_right(cuts, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "at"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            shard = None
            for conv, path, sizes, at in _values(batches):
                if shard is None or at != shard.number:
                    if shard:
                        yield from shard.end()
                    shard = _Shard(at, cuts)
                yield from shard.read(conv, path, sizes)
            if shard:
                yield from shard.end()

        yield from _batches(nodes(), NODES)

    placed = paths.mapInArrow(place, _ddl(PATHS) + ", at int")
    shards = placed.repartitionById(len(cuts) + 1, F.col("at")).sortWithinPartitions("path", "conv_id")
    parts = stored(shards.mapInArrow(finish, _ddl(NODES)), "trie-nodes")
    skeleton = stored(_skeleton(parts).select(*REPORT, "skeleton"), "trie-skeleton")
    above = broadcast_if_small(
        skeleton.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")), "skeleton"
    )
    finished = parts.where("skeleton IS NULL").join(above, "parent", "left")
    return finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*REPORT).union(
        skeleton.select(*REPORT)
    )
