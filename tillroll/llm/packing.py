"""Pack documents into fixed-length token sequences with few gaps.

Only the number of pieces of each length matters for a packing, so the plan is made
from a histogram with at most ``SEQUENCE_TOKENS`` entries, whatever the corpus size:

1. Large lengths are sorted and cut into groups of equally many pieces; each group's
   lengths are rounded up to its largest (linear grouping).
2. A linear program over these few sizes, solved by column generation, says how many
   sequences to fill in which configuration.
3. The actual pieces take the places of the rounded ones.
4. What remains, above all the small pieces, goes best-fit into the gaps.

Every task numbers its own pieces of each length as it cuts them. With running totals over
the tasks, these numbers say each piece's place, and one shuffle brings the token ids of a
sequence together in their order.

A document is its token ids and an end id. Only documents longer than a sequence are
cut. NULL texts are empty and have just the end id. Repeated documents are packed as
often as they occur; no documents give no pieces.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import SLICE_ROWS, arrow_columns, releasing, stored
from tillroll.llm.token_words import from_planes, planes, word_ids

SEQUENCE_TOKENS = 4096
# Pieces above this share of a sequence are planned by configurations.
LARGE_SHARE = 1 / 8
GROUPS = 24
# Counts by task and length that are broadcast (about 200 bytes each); more of them are shuffled.
BROADCAST_COUNTS = 500_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each document's pieces: where they start, how long they are, and the planes of their ids.

    ``nth`` counts the earlier pieces of the same length in the same ``task``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = end_id.to_bytes(4, "little"), 4 * SEQUENCE_TOKENS
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = [t or "" for t in part["text"].to_pylist()]
                rows = [
                    (doc_id, i // step, i // 4, min(step, len(ids) - i) // 4, planes(ids[i : i + step]))
                    for doc_id, coded in zip(
                        part["doc_id"].to_pylist(), word_ids(vocabulary).encode(texts), strict=True
                    )
                    for ids in [coded + end]
                    for i in range(0, len(ids), step)
                ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                nth = []
                for _, _, _, length, _ in rows:
                    nth.append(seen[length])
                    seen[length] += 1
                columns += [pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(releasing(cut, lambda: word_ids(vocabulary).clear()), PIECES)


def best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits into ``room``, and its value."""
    value = np.zeros(room + 1)
    last = np.full((room // int(sizes.min()), room + 1), -1)
    for step in last:
        with_size = np.full((len(sizes), room + 1), -np.inf)
        for i, size in enumerate(sizes):
            with_size[i, size:] = value[: room + 1 - size] + worth[i]
        best = with_size.max(0)
        better = best > value + 1e-12
        step[better] = with_size.argmax(0)[better]
        value = np.where(better, best, value)
    chosen, at = np.zeros(len(sizes), np.int64), room
    for step in last[::-1]:
        if step[at] >= 0:
            chosen[step[at]] += 1
            at -= sizes[step[at]]
    return float(worth @ chosen), chosen


def configurations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """How many sequences to fill with which multiset of ``sizes``, by column generation.

    The solution of the linear program is rounded down, so it may leave some demand.
    """
    basis = np.diag(room // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = best_configuration(sizes, worth, room)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column.astype(float))
        limit = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        out = int(limit.argmin())
        amount = amount - limit[out] * change
        amount[out] = limit[out]
        basis[:, out] = column
    counts = np.floor(np.maximum(amount, 0) + 1e-9).astype(np.int64)
    return [(int(n), basis[:, i].astype(np.int64)) for i, n in enumerate(counts) if n]


class Plan:
    """Sequences with equal contents, counted: their gap and their pieces' lengths in order."""

    def __init__(self, room: int):
        self.room = room
        self.by_gap: list[list[tuple[int, tuple]]] = [[] for _ in range(room + 1)]

    def add(self, n: int, gap: int, contents: tuple) -> None:
        self.by_gap[gap].append((n, contents))

    def best_fit(self, length: int, n: int) -> None:
        """Place ``n`` pieces of this length into the tightest gaps, then into new sequences."""
        for gap in range(length, self.room + 1):
            each = gap // length
            while n and self.by_gap[gap]:
                count, contents = self.by_gap[gap].pop()
                full = min(count, n // each)
                if full:
                    self.add(full, gap - each * length, (*contents, (length, each)))
                    n -= full * each
                if full < count and n:
                    self.add(1, gap - n * length, (*contents, (length, n)))
                    full, n = full + 1, 0
                if full < count:
                    self.add(count - full, gap, contents)
            if not n:
                return
        each = self.room // length
        if n >= each:
            self.add(n // each, self.room - each * length, ((length, each),))
        if n % each:
            self.add(1, self.room - n % each * length, ((length, n % each),))


def fill(plan: Plan, groups: list[deque], count: int, chosen: np.ndarray) -> None:
    """Put actual pieces into ``count`` sequences that take ``chosen[i]`` from group ``i``."""
    while count:
        used = [(groups[i], int(k)) for i, k in enumerate(chosen) if k]
        same = min([count, *(queue[0][1] // k for queue, k in used)])
        contents: list[tuple[int, int]] = []
        for queue, k in used:
            while k:
                take = k if same else min(k, queue[0][1])
                contents.append((queue[0][0], take))
                queue[0][1] -= take * max(same, 1)
                if not queue[0][1]:
                    queue.popleft()
                k -= take
        plan.add(max(same, 1), plan.room - sum(a * b for a, b in contents), tuple(contents))
        count -= max(same, 1)


def make_plan(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> Plan:
    """Pack ``histogram[length]`` pieces of each length into few sequences of ``room`` tokens."""
    plan, left = Plan(room), dict(histogram)
    if full := left.pop(room, 0):
        plan.add(full, 0, ((room, 1),))
    large = sorted((x for x in left if x > LARGE_SHARE * room), reverse=True)
    total = sum(left[x] for x in large)
    if total:
        each = -(-total // GROUPS)
        groups: list[deque] = [deque()]
        space = each
        for length in large:
            n = left.pop(length)
            while n:
                if not space:
                    groups.append(deque())
                    space = each
                take = min(n, space)
                groups[-1].append([length, take])
                n, space = n - take, space - take
        merged: dict[int, deque] = {}
        for group in groups:
            merged.setdefault(group[0][0], deque()).extend(group)
        sizes = np.array(list(merged))
        queues = list(merged.values())
        demand = np.array([sum(n for _, n in q) for q in queues], float)
        for count, chosen in configurations(sizes, demand, room):
            have = [sum(n for _, n in q) // k for q, k in zip(queues, chosen, strict=True) if k]
            fill(plan, queues, min([count, *have]), chosen)
        for queue in queues:
            for length, n in queue:
                left[length] = left.get(length, 0) + n
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def places(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by ranges of their numbers.

    Each range is its length, its first number and the one after its last, the first
    sequence, the pieces per sequence, and the first offset.
    """
    following: dict[int, int] = {}
    found, sequence = [], 0
    for runs in plan.by_gap:
        for count, contents in runs:
            at = 0
            for length, each in contents:
                first = following.get(length, 0)
                following[length] = first + count * each
                found.append((length, first, following[length], sequence, each, at))
                at += length * each
            sequence += count
    return found


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """The training sequences: every piece's token ids with its sequence and its offset there.

    ``ids`` holds little-endian unsigned 32-bit integers. The pieces of a sequence are in
    one partition, in a row and in order, so their ids joined are the sequence.
    """
    pieces = stored(cut_pieces(docs, vocabulary, end_id), "pieces")
    counts = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # The plan's size depends on the sequence length, not on the corpus.
    ranges = docs.sparkSession.createDataFrame(
        places(make_plan(histogram)),
        "size bigint, low bigint, high bigint, sequence bigint, each bigint, at bigint",
    )

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield arrow_columns(part, {"ids": "binary"}, [[from_planes(c.as_py()) for c in part["ids"]]], "ids")

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0))
    # The ranges that each task's pieces of a length fall into: nearly always one.
    own = counts.withColumn("first", first).join(
        F.broadcast(ranges), (F.col("length") == F.col("size")) & F.expr("first < high AND first + n > low")
    )
    targets = own.drop("size", "n")
    if counts.count() <= BROADCAST_COUNTS:
        targets = F.broadcast(targets)
    filled = (
        pieces.join(targets, ["task", "length"])
        .where("first + nth >= low AND first + nth < high")
        .withColumn("into", F.expr("first + nth - low"))
        .select(
            *["doc_id", "piece", "start", "length"],
            F.expr("sequence + into DIV each").alias("sequence_id"),
            F.expr("at + into % each * length").alias("offset"),
            "ids",
        )
    )
    ordered = filled.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return ordered.mapInArrow(releasing(restore), ordered.schema)
