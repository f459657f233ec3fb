"""How far the wording of each source is from the others of its language, and by which terms.

Two passes over the documents:

1. Count in how many documents of its language each term occurs, and keep those with at
   least ``MIN_DOCUMENTS``. The counts are exact.
2. Count the kept terms again, now per source. They are dealt into parts, each with a minimal
   perfect hash, which gives every term of the part its own slot in a dense array of counts.
   The hash also stores its terms, so that a term that was not kept is told apart. The
   hashes are broadcast; where they are larger than ``ROUND_BYTES``, the pass is repeated for
   as many rounds as keep each broadcast within it.

Each task adds up its own documents, so a source with most of the rows costs a row of counts
per part and task. All arithmetic is in whole numbers: a term's share is
``1 + floor(10**9 * (count + 1) / (N + V))``, with N occurrences of the V kept terms, and the
distance between shares p and q is ``floor((p - q)**2 / q)``.

The report has a row for every two sources of a language. The list of sources, its square
root, is held on the driver.

NULL texts, languages and sources are empty strings. A document that is repeated counts as
often as it occurs. Sources without kept terms are compared too; an empty table has no rows.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import releasing, stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE_STEPS = (1000, 1000, 1000)  # together 10**9

PART_TERMS = 20_000
ROUND_BYTES = 64_000_000
# A task holds counts of so many terms, or slots, before it sends them on.
HELD_TERMS = 1_000_000
HELD_SLOTS = 16_000_000
CHUNK_CHARS = 4_000_000
DENSE_CELLS = 4_000_000

TEXTS = ["lang", "source", "text"]
HASHES = ["lang", "part", "hash"]
COUNTS = [
    ("lang", pa.string()),
    ("source", pa.string()),
    ("part", pa.int32()),
    ("slots", pa.binary()),
    ("counts", pa.binary()),
]
COUNTS_DDL = "lang string, source string, part int, slots binary, counts binary"
DISTANCES = [
    ("lang", pa.string()),
    ("kind", pa.string()),
    ("source", pa.string()),
    ("item", pa.binary()),
    ("value", pa.int64()),
]
DISTANCES_DDL = "lang string, kind string, source string, item binary, value bigint"

TERM = re.compile(rb"[a-z\x80-\xff]+")


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and of anything outside ASCII, with only A to Z in lower case."""
    return TERM.findall(text.encode().lower())


def _batch(rows: list[tuple], fields: list[tuple]) -> pa.RecordBatch:
    arrays = [pa.array(c, k) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def _positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return (mixed >> np.uint64(20)) % np.uint64(size)


class PerfectHash:
    """A minimal perfect hash of a set of terms that stores the terms by slot.

    Each level is a bit per place. A term whose place no other term shares is settled there;
    the others go on to the next level. A term's slot is the number of bits before its own.
    """

    LEVELS = 24

    def __init__(self, terms: list[bytes], hashes: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        slots, settled, left = np.zeros(len(terms), np.int64), 0, np.arange(len(terms))
        while len(left) and len(self.levels) < self.LEVELS:
            size = len(left) + len(left) // 2 + 1
            at = _positions(hashes[left], len(self.levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(np.uint64)
            before = settled + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, before[:-1]))
            hit, where = self._look(len(self.levels) - 1, at)
            slots[left[hit]] = where[hit]
            settled, left = int(before[-1]), left[~hit]
        # Only terms with one and the same 64-bit hash can be left.
        self.rest = {terms[i]: settled + k for k, i in enumerate(left)}
        slots[left] = settled + np.arange(len(left))
        ordered = [terms[i] for i in np.argsort(slots)]
        self.keys = b"".join(ordered)
        self.ends = np.cumsum([0, *map(len, ordered)])

    def _look(self, level: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, words, before = self.levels[level]
        word, bit = words[at >> np.uint64(6)], at & np.uint64(63)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        return (word >> bit) & np.uint64(1) == 1, before[at >> np.uint64(6)] + below

    def __len__(self) -> int:
        return len(self.ends) - 1

    def term(self, slot: int) -> bytes:
        return self.keys[self.ends[slot] : self.ends[slot + 1]]

    def slots(self, terms: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """Each term's slot, or -1 for a term that isn't in the set."""
        found, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (size, _, _) in enumerate(self.levels):
            hit, where = self._look(level, _positions(hashes[left], level, size))
            found[left[hit]] = where[hit]
            left = left[~hit]
        for i in left:
            found[i] = self.rest.get(terms[i], -1)
        starts, stops = self.ends[found].tolist(), self.ends[found + 1].tolist()
        same = [self.keys[a:b] == t for a, b, t in zip(starts, stops, terms, strict=True)]
        return np.where(same, found, -1)


def _hashes(terms: list[bytes]) -> np.ndarray:
    """The hash that Spark's ``xxhash64`` gives these terms, without its sign."""
    return np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64)


def _part(parts: int) -> F.Column:
    return (F.shiftrightunsigned(F.xxhash64("term"), 40) % parts).cast("int")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXTS])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term occurs, per language."""
    held: dict[str, Counter] = defaultdict(Counter)

    def sent() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            columns = [[lang] * len(counts), list(counts), list(counts.values())]
            kinds = (pa.string(), pa.binary(), pa.int64())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "term", "n"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            held[lang].update(set(terms_of(text)))
        if sum(map(len, held.values())) > HELD_TERMS:
            yield from sent()
    yield from sent()


def kept_terms(documents: DataFrame) -> DataFrame:
    """``lang`` and ``term`` (its bytes) for terms in enough documents of their language."""
    counted = _texts(documents).mapInArrow(
        releasing(_document_counts), "lang string, term binary, n bigint"
    )
    total = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= MIN_DOCUMENTS).select("lang", "term")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's perfect hash, ready to be broadcast."""
    for batch in batches:
        hashes = [pickle.dumps(PerfectHash(t, _hashes(t))) for t in batch["terms"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["part"], pa.array(hashes)], HASHES)


class _Slots:
    """One language's kept terms: where each part's slots lie in an array of counts."""

    def __init__(self, parts: int):
        self.parts, self.hashes, self.size = parts, {}, 0

    def add(self, part: int, packed: bytes) -> None:
        terms = pickle.loads(packed)
        self.hashes[part] = self.size, terms
        self.size += len(terms)

    def places(self, terms: list[bytes]) -> np.ndarray:
        """Each term's place in the array, or -1 for one that wasn't kept."""
        coded, out = _hashes(terms), np.full(len(terms), -1)
        at = ((coded >> np.uint64(40)) % np.uint64(self.parts)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        for chosen in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
            if len(chosen) and (part := int(at[chosen[0]])) in self.hashes:
                first, table = self.hashes[part]
                slots = table.slots([terms[i] for i in chosen], coded[chosen])
                out[chosen] = np.where(slots < 0, -1, first + slots)
        return out

    def used(self, counts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """The counts that aren't 0, by part."""
        for part, (first, table) in self.hashes.items():
            own = counts[first : first + len(table)]
            slots = np.flatnonzero(own)
            if len(slots):
                yield part, slots.astype("<u4").tobytes(), own[slots].tobytes()


def _recount(hashes: list[tuple], parts: int, batches: Iterator) -> Iterator[pa.RecordBatch]:
    """Occurrences of the hashed terms per source, in dense slots, sent without their zeros."""
    langs: dict[str, _Slots] = defaultdict(lambda: _Slots(parts))
    for lang, part, packed in hashes:
        langs[lang].add(part, packed)
    held: dict[tuple, np.ndarray] = {}

    def sent() -> Iterator[pa.RecordBatch]:
        for group, counts in held.items():
            if rows := [(*group, *r) for r in langs[group[0]].used(counts)]:
                yield _batch(rows, COUNTS)
        held.clear()

    def count(texts: dict[tuple, list[str]]) -> None:
        groups = {g: Counter(terms_of("\n".join(t))) for g, t in texts.items() if g[0] in langs}
        for lang in {lang for lang, _ in groups}:
            own = {g: c for g, c in groups.items() if g[0] == lang}
            terms = list(set().union(*own.values()))
            place = dict(zip(terms, langs[lang].places(terms).tolist(), strict=True))
            for group, counts in own.items():
                at = np.fromiter(map(place.__getitem__, counts), np.int64, len(counts))
                n = np.fromiter(counts.values(), np.int64, len(counts))
                if group not in held:
                    held[group] = np.zeros(langs[lang].size, np.int64)
                held[group][at[at >= 0]] += n[at >= 0]

    waiting, chars = defaultdict(list), 0
    for batch in batches:
        for lang, source, text in zip(*[batch[c].to_pylist() for c in TEXTS], strict=True):
            waiting[lang, source].append(text)
            chars += len(text)
            if chars > CHUNK_CHARS:
                count(waiting)
                waiting, chars = defaultdict(list), 0
                if sum(map(len, held.values())) > HELD_SLOTS:
                    yield from sent()
    count(waiting)
    yield from sent()


def _sparse(slots: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(slots, "<u4").astype(np.int64), np.frombuffer(counts, np.int64)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tasks' counts of each source and part, which come one after another, in one row."""

    def row(key: tuple, total: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(total)
        packed = used.astype("<u4").tobytes(), total[used].tobytes()
        return _batch([(*key, *packed, int(total.sum()))], [*COUNTS, ("n", pa.int64())])

    now, total = None, np.zeros(0, np.int64)
    for batch in batches:
        for *key, slots, counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if tuple(key) != now:
                if now:
                    yield row(now, total)
                now, total = tuple(key), np.zeros(0, np.int64)
            at, add = _sparse(slots, counts)
            if at[-1] >= len(total):
                total = np.pad(total, (0, int(at[-1]) + 1 - len(total)))
            total[at] += add
    if now:
        yield row(now, total)


def term_counts(documents: DataFrame, hashes: DataFrame, parts: int) -> DataFrame:
    """Occurrences of kept terms by source and part, as slots and counts; ``n`` is their sum."""
    spark = documents.sparkSession
    rounds: list[list[tuple]] = [[]]
    held = 0
    sizes = hashes.select("lang", "part", F.octet_length("hash"))
    for lang, part, size in sizes.orderBy("lang", "part").collect():
        if held + size > ROUND_BYTES and rounds[-1]:
            rounds.append([])
            held = 0
        rounds[-1].append((lang, part))
        held += size
    found = None
    for chosen in filter(None, rounds):
        own = hashes.join(spark.createDataFrame(chosen, "lang string, part int"), ["lang", "part"])
        sent = spark.sparkContext.broadcast([(r.lang, r.part, bytes(r.hash)) for r in own.collect()])

        def recount(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            return _recount(sent.value, parts, batches)

        counted = _texts(documents).mapInArrow(releasing(recount), COUNTS_DDL)
        found = counted if found is None else found.union(counted)
    if found is None:
        return spark.createDataFrame([], f"{COUNTS_DDL}, n bigint")
    keys = ["lang", "source", "part"]
    return found.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_add_up, f"{COUNTS_DDL}, n bigint")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / total)``, by long division within 64 bits."""
    rest, share = counts + 1, np.zeros_like(counts)
    for step in SCALE_STEPS:
        rest = rest * step
        share = share * step + rest // total
        rest = rest % total
    return share + 1


class _Distances:
    """Compares the sources of one language on one part of its terms."""

    def __init__(self, lang: str, sources: dict[str, int], terms: PerfectHash, vocabulary: int):
        self.lang, self.names, self.terms = lang, list(sources), terms
        self.totals = np.array(list(sources.values()), np.int64) + vocabulary
        self.total = int(sum(sources.values())) + vocabulary
        self.rows = {name: i for i, name in enumerate(self.names)}
        self.found: list[tuple[int, np.ndarray, np.ndarray]] = []

    def add(self, source: str, slots: bytes, counts: bytes) -> None:
        self.found.append((self.rows[source], *_sparse(slots, counts)))

    def results(self) -> Iterator[pa.RecordBatch]:
        """Per source: its sums of distances to other sources, and its top terms."""
        n = len(self.names)
        sums, best = np.zeros((n, n), np.int64), [[] for _ in range(n)]
        width = max(1, DENSE_CELLS // n)
        for start in range(0, len(self.terms), width):
            stop = min(start + width, len(self.terms))
            counts = np.zeros((n, stop - start), np.int64)
            for row, slots, own in self.found:
                low, high = np.searchsorted(slots, (start, stop))
                counts[row, slots[low:high] - start] = own[low:high]
            p = shares(counts, self.totals[:, None])
            q = shares(counts.sum(0), np.int64(self.total))
            for row in range(n):
                away = p[row] - p
                sums[row] += (away * away // p).sum(1)
                above = np.flatnonzero((counts[row] > 0) & (p[row] > q))
                value = (p[row, above] - q[above]) ** 2 // q[above]
                top = [(-int(v), self.terms.term(start + i)) for v, i in zip(value, above, strict=True)]
                best[row] = sorted(best[row] + top)[:TOP_TERMS]
        for row, source in enumerate(self.names):
            others = [(n.encode(), int(v)) for n, v in zip(self.names, sums[row], strict=True) if n != source]
            rows = [(self.lang, "pair", source, *o) for o in others]
            if rows := rows + [(self.lang, "term", source, term, -value) for value, term in best[row]]:
                yield _batch(rows, DISTANCES)


def divergence(documents: DataFrame) -> DataFrame:
    """Rank the other sources of its language, and its own terms, by distance for each source.

    Part ``pair`` has every other source, part ``term`` at most ``TOP_TERMS`` terms that the
    source uses more than its language does.
    """
    vocabulary = stored(kept_terms(documents), "kept-terms")
    sizes = {r["lang"]: r["count"] for r in vocabulary.groupBy("lang").count().collect()}
    parts = max(sizes.values(), default=0) // PART_TERMS + 1
    terms = vocabulary.groupBy("lang", _part(parts).alias("part")).agg(F.collect_list("term").alias("terms"))
    hashes = stored(terms.mapInArrow(_hashed, "lang string, part int, hash binary"), "term-hashes")
    groups = stored(_texts(documents).select("lang", "source").distinct(), "sources")
    counted = stored(term_counts(documents, hashes, parts), "term-counts")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    sums = counted.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    for lang, source, n in groups.join(sums, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals[lang][source] = n or 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for lang, source, _, slots, counts, terms in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if terms is None:
                    now.add(source, slots, counts)
                    continue
                if now:
                    yield from now.results()
                now = _Distances(lang, totals[lang], pickle.loads(terms), sizes[lang])
        if now:
            yield from now.results()

    # The row with a part's terms comes before the rows with its counts.
    blank = [F.lit(None).cast("binary").alias(c) for c in ("slots", "counts")]
    heads = hashes.select("lang", F.lit(None).cast("string").alias("source"), "part", *blank, "hash")
    both = heads.union(counted.select(*[n for n, _ in COUNTS], blank[0]))
    found = (
        both.repartition("lang", "part")
        .sortWithinPartitions("lang", "part", F.col("source").asc_nulls_first())
        .mapInArrow(releasing(compare), DISTANCES_DDL)
        .withColumn("item", F.col("item").cast("string"))
    )
    return _ranked(groups, stored(found, "distances"))


def _ranked(groups: DataFrame, found: DataFrame) -> DataFrame:
    """The report: sums over all parts of the terms, with ranks."""
    others = groups.select("lang", F.col("source").alias("item"))
    every = groups.join(others, "lang").where("source <> item").withColumn("value", F.lit(0))
    columns = ["lang", "source", "item", "value"]
    pairs = every.select(*columns).union(found.where("kind = 'pair'").select(*columns))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(
        found.where("kind = 'term'").select(*columns, F.lit("term").alias("part"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranks = both.withColumn("rank", F.row_number().over(order))
    return ranks.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)).select(
        "lang", "source", "part", "item", "value", "rank"
    )
