"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths. In each of ``RUNS`` runs a set goes to the bucket of one
token (shingle), the least under that run's hash, so two sets meet with a chance equal to
their similarity. A bucket that is too large is split by the tokens of the further runs.
Buckets small enough are compared exactly, all with all. There are enough runs for a pair
at the threshold to meet in split buckets, too, with chance ``TARGET_RECALL``.

What keeps the work small:

* texts with the same words are one set, with a number of copies;
* buckets with the same members are compared once;
* a bucket that even splitting leaves large, such as thousands of versions of one text, is
  compared block by block in separate tasks;
* no pair is ever written. A task returns each set's number of links and the component it
  belongs to within the bucket. A pair that meets again is counted in the first of its buckets.

Words are separated by ASCII white space and compared as they are. A text of one to four
words is one shingle. Texts without words, and NULL ones, are like nothing. Equal texts
link, also when they share a ``doc_id``. Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_texts, releasing, stored
from tillroll.llm.components import components

SHINGLE_WORDS = 5
TARGET_RECALL = 0.9999
SPLITS = 2
# Largest bucket that one task compares.
BUCKET_SETS = 4000
BUCKET_TOKENS = 2_000_000
CACHED_WORDS = 150_000


def _runs() -> int:
    """Runs after which a pair of similarity 0.8 shares ``SPLITS`` tokens often enough."""
    runs, miss = SPLITS, 1.0
    while miss > 1 - TARGET_RECALL:
        runs += 1
        miss = sum(math.comb(runs, k) * 0.8**k * 0.2 ** (runs - k) for k in range(SPLITS))
    return runs


RUNS = _runs()
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, (RUNS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """The worker's table of word hashes."""
    return WordHashes()


def forget_words() -> None:
    """Empty the worker's table."""
    word_hashes().clear()


def shingles(text: str) -> np.ndarray:
    """The hashes of a text's shingles, in order and with repeats."""
    known = word_hashes()
    if len(known) > CACHED_WORDS:
        known.clear()
    words = WORD.findall(text)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(hashes))
    found = np.zeros(len(hashes) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        found = (found ^ hashes[k : k + len(found)]) * MIX
        found ^= found >> np.uint64(29)
    return found


def _text_key(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sketches(texts: list[str]) -> list[list]:
    """For each text its key, its number of shingles, and the chosen token of every run."""
    keys, sizes, tokens = [], [], []
    for text in texts:
        found = shingles(text)
        tokens.append((found * FACTORS).min(1).view(np.int64).tolist() if len(found) else [])
        keys.append(_text_key(found))
        sizes.append(len(found))
    return [keys, sizes, tokens]


def _buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The buckets with several members and distinct contents: those to compare, those too large."""
    found = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("sets"),
            F.sum("n").alias("tokens"),
            F.bit_xor(F.xxhash64("key")).alias("contents"),
            F.min("run").alias("run"),
        )
        .where("sets > 1")
        .groupBy("sets", "tokens", "contents")
        # The earliest run leaves the most tokens to split a large bucket by.
        .agg(F.min_by("bucket", F.struct("run", "bucket")).alias("bucket"))
    )
    parts = F.ceil(F.greatest(F.col("sets") / BUCKET_SETS, F.col("tokens") / BUCKET_TOKENS))
    sized = stored(found.select("bucket", parts.cast("int").alias("parts")), "buckets")
    return sized.where("parts = 1"), sized.where("parts > 1")


def _memberships(sets: DataFrame) -> DataFrame:
    """``key``, ``bucket`` and the bucket's number of ``parts``, for all buckets to compare."""
    chosen = sets.select("key", "n", "tokens", F.posexplode("tokens").alias("run", "token"))
    members = chosen.select(
        "key", "n", "tokens", "run", F.xxhash64("run", "token").alias("bucket")
    )
    ready = []
    for split in range(SPLITS):
        small, large = _buckets(members)
        if split == SPLITS - 1 or large.isEmpty():
            ready.append(members.join(small.union(large), "bucket").select("key", "bucket", "parts"))
            break
        ready.append(members.join(small, "bucket").select("key", "bucket", "parts"))
        # Each member goes on with the tokens of the runs after the one that brought it here.
        rest = F.expr("transform(slice(tokens, run + 2, size(tokens)), (t, i) -> struct(run + 1 + i AS run, t))")
        members = (
            members.join(large.drop("parts"), "bucket")
            .select("key", "n", "tokens", "bucket", F.explode(rest).alias("next"))
            .select(
                "key", "n", "tokens", "next.run", F.xxhash64("bucket", "next.run", "next.t").alias("bucket")
            )
        )
    return reduce(DataFrame.union, ready)


def _blocks(n: int) -> list[slice]:
    """Rows of a square table in blocks, so that no step makes a second table of its size."""
    return [slice(at, at + 256) for at in range(0, n, 256)]


def _similar(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which sets are similar to which, by the exact sizes of their intersections."""
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.full((2, 2), 9 * common >= 4 * sizes.sum())
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[token] > 1
    token = (np.cumsum(count > 1) - 1)[token[shared]]
    owner = owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for at in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - at] = 1
        for rows in _blocks(len(sets)):
            common[rows] += has[rows] @ has.T
    near = np.empty(common.shape, bool)
    for rows in _blocks(len(sets)):
        near[rows] = 9 * common[rows] >= 4 * (sizes[rows, None] + sizes)
    return near


def _compare(rows: list[dict], bucket: int) -> list[tuple[int, int, int]]:
    """Each set's key, its links first found here, and its component's least key."""
    rows = list({r["key"]: r for r in rows}.values())
    if len(rows) < 2:
        return []
    sets = [np.frombuffer(r["tokens"], np.uint64) for r in rows]
    keys = np.array([r["key"] for r in rows])
    near = _similar(sets, np.array([len(s) for s in sets]))
    np.fill_diagonal(near, False)
    if not near.any():
        return []
    root, before = keys, None
    while before is None or (root != before).any():
        before = root
        least = [np.where(near[b], root, np.iinfo(np.int64).max).min(1) for b in _blocks(len(rows))]
        root = np.minimum(root, np.concatenate(least))
    # Pairs within one part of a large bucket belong to the task for only this part. A task
    # for two parts leaves them out, also when one of its parts is empty.
    if rows[0]["two_parts"]:
        part = np.array([r["part"] for r in rows])
        for b in _blocks(len(rows)):
            near[b] &= part[b, None] != part
    earlier = sorted({b for r in rows for b in r["buckets"] if b < bucket})
    if earlier:
        place = {b: i for i, b in enumerate(earlier)}
        met = np.zeros((len(rows), len(earlier)), np.float32)
        for i, r in enumerate(rows):
            met[i, [place[b] for b in r["buckets"] if b < bucket]] = 1
        for b in _blocks(len(rows)):
            near[b] &= (met[b] @ met.T) == 0
    links = near @ np.array([r["copies"] for r in rows])
    return list(zip(keys.tolist(), links.tolist(), root.tolist(), strict=True))


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket and task, which arrive in a row."""

    def result(rows: list[dict]) -> pa.RecordBatch:
        found = _compare(rows, rows[0]["bucket"])
        columns = zip(*found, strict=True) if found else [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["key", "links", "root"]
        )

    rows: list[dict] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in batch.slice(at, 500).to_pylist():
                if rows and (row["bucket"], row["task"]) != (rows[0]["bucket"], rows[0]["task"]):
                    yield result(rows)
                    rows = []
                rows.append(row)
    if rows:
        yield result(rows)


def _is_first() -> Column:
    """Whether a document has the id and the text of ``first``.

    The text counts, too, as many documents may have no id or the same one.
    """
    return F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.text_hash"))


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``key``, ``links`` and ``root`` from each bucket in which a set has similar ones."""
    memberships = stored(_memberships(sets), "memberships")
    homes = memberships.groupBy("key").agg(F.collect_list(F.struct("bucket", "parts")).alias("homes"))
    wanted = homes.join(sets.select("key", "copies", "first"), "key")
    texts = docs.select("doc_id", "text").join(wanted, _is_first())

    sent: set[int] = set()

    def tokens(found: list[str]) -> list[list]:
        keys, sets = [], []
        for found_shingles in map(shingles, found):
            key = _text_key(found_shingles)
            # Copies may share their id, or have none: a task sends each text on once.
            keys.append(None if key in sent else key)
            sets.append(b"" if key in sent else np.unique(found_shingles).tobytes())
            sent.add(key)
        return [keys, sets]

    def clear() -> None:
        forget_words()
        sent.clear()

    # Texts whose hashes are equal by chance have other keys.
    fields = {"text_key": "bigint", "tokens": "binary"}
    read = map_texts(texts, fields, tokens, clear=clear).where("text_key = key")
    placed = read.select(
        "key", "copies", "tokens", F.col("homes.bucket").alias("buckets"), F.explode("homes").alias("home")
    ).select("key", "copies", "tokens", "buckets", "home.bucket", "home.parts")
    # Part i of a large bucket goes to the task of every pair of parts that has i in it.
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    low, high = F.least("part", "other"), F.greatest("part", "other")
    tasks = (
        placed.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("task", low * F.col("parts") + high)
        .withColumn("two_parts", low != high)
        .drop("parts", "other")
    )
    dealt = tasks.repartition("bucket", "task").sortWithinPartitions("bucket", "task")
    return dealt.mapInArrow(releasing(_compare_buckets), "key bigint, links bigint, root bigint")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's ``key`` and number of shingles; each key's links and ``root``.

    Keys of one class have the same root. ``first`` is a key's document of the least id.
    """
    fields = {"key": "bigint", "n": "bigint", "tokens": "array<bigint>"}
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = stored(map_texts(texts, fields, _sketches, clear=forget_words), "sketches")
    sets = stored(
        sketched.where("n > 0").groupBy("key").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
            F.max("n").alias("n"),
            F.max("tokens").alias("tokens"),
        ),
        "sets",
    )
    found = stored(_links(docs, sets), "links")
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    rooted = (
        sets.select("key", "copies", "first")
        .join(links, "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    return sketched, rooted


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``class_id`` and ``n_links``, one row per document.

    A class holds all documents that chains of links connect; its id is their least
    ``doc_id``. ``n_links`` counts the documents of similarity 0.8 or more, copies included.
    """
    sketched, rooted = _classes(docs)
    worded = sketched.where("n > 0")
    classes = rooted.groupBy("root").agg(F.min("first.doc_id").alias("class_id"))
    by_key = rooted.join(classes, "root").select(
        "key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    alone = sketched.where("n = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("n_links"))
    return worded.select("doc_id", "key").join(by_key, "key").select("doc_id", "class_id", "n_links").union(alone)


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of every class, with all its columns, and all documents without words.

    A class keeps its document of the least ``doc_id``, or one without an id if none has any.
    """
    _, rooted = _classes(docs)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    # Several rows can have the same id and text.
    kept = rows.join(firsts, _is_first()).groupBy("root").agg(F.first("doc").alias("doc"))
    worded = F.coalesce(F.col("text").rlike(WORD.pattern), F.lit(False))
    return kept.select("doc.*").union(docs.where(~worded))
