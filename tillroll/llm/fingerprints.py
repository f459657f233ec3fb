"""Fingerprints that show how much of two texts is alike.

A text's features are its statistically improbable passages. Every window of ``WINDOW``
bytes gets the rank of its entropy, the rarest in the corpus first. Each run of ``RUN``
neighbouring windows votes for its best ranked one, and windows with ``VOTES`` or more
votes are features. Their hashes go into a chain of Bloom filters, a new one after every
``FILTER_FEATURES`` features, and the chain in base 64 is the fingerprint.

Two fingerprints are as alike as the bits of the shorter chain are found in the other,
filter by filter, less what chance would give. A text shorter than a window is a feature
as a whole. Empty texts have an empty fingerprint; two of them are alike, and nothing
else is like them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SLICE_ROWS
from tillroll.llm.neighbours import in_order, with_next

WINDOW = 32
RUN = 32
VOTES = 8
LEVELS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
# Bytes that are looked at together; they stay in a core's cache.
CHUNK_BYTES = 1 << 17

# By how much a further equal byte raises the sum of n log n, in whole 2**-16.
_LOG = np.r_[0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))]
_RISE = np.diff(np.round(_LOG * 65536)).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data``, from 0 to ``LEVELS``."""
    n = len(data) - WINDOW + 1
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        behind[k:] += same
        ahead[:-k] += same
    # The first window's bytes have no others before them than its own.
    rise = _RISE[behind]
    total = np.cumsum(rise, dtype=np.int64)[WINDOW - 1 :]
    total[1:] -= np.cumsum(_RISE[ahead[: n - 1]], dtype=np.int64)
    return LEVELS - total * LEVELS // int(_LOG[-1] * 65536)


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts end to end: their bytes, the text of each byte, and the windows inside one text."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end])
            end += 1
        data = np.frombuffer(b"".join(texts[at:end]), np.uint8)
        if len(data) >= WINDOW:
            owner = np.repeat(np.arange(at, end), [len(t) for t in texts[at:end]])
            yield data, owner, owner[: len(data) - WINDOW + 1] == owner[WINDOW - 1 :]
        at = end


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of the whole corpus have each entropy level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                texts = batch["text"].slice(at, SLICE_ROWS).to_pylist()
                for data, _, whole in _chunks([(t or "").encode("utf-8", "replace") for t in texts]):
                    counts += np.bincount(entropy_levels(data)[whole], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS + 1)), pa.array(counts)], ["level", "n"])

    found = docs.select("text").mapInArrow(count, "level bigint, n bigint").groupBy("level").agg(F.sum("n"))
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, n in found.collect():
        counts[level] = n
    return counts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' features in order, and the text of each."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, owner, whole in _chunks(texts):
        n = len(whole)
        # The rank above the place: the smallest is the leftmost of the best ranked.
        keys = np.full(n + 2 * RUN, np.iinfo(np.int64).max)
        places = np.arange(RUN, RUN + n)
        keys[RUN : RUN + n] = np.where(whole, (ranks[entropy_levels(data)] << 32) + places, keys[0])
        best, width = keys, 1
        while width < RUN:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        votes = np.bincount(best[best < keys[0]] & 0xFFFFFFFF, minlength=n + RUN)[RUN:]
        chosen = np.flatnonzero(votes >= VOTES)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
        found = np.zeros(len(chosen), np.uint64)
        for part in np.ascontiguousarray(windows).view("<u8").reshape(-1, WINDOW // 8).T:
            found = _mixed(found * np.uint64(31) + part)
        hashes.append(found)
        owners.append(owner[chosen])
    short = [i for i, t in enumerate(texts) if 0 < len(t) < WINDOW]
    whole_hashes = [int.from_bytes(hashlib.blake2b(texts[i], digest_size=8).digest(), "little") for i in short]
    hashes.append(np.array(whole_hashes, np.uint64))
    owners.append(np.array(short, np.int64))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(hashes)[order], owner[order]


def filters(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of Bloom filters, a row of bytes per filter."""
    hashes, owner = features(texts, ranks)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    chains = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        bits = np.zeros((-(-(b - a) // FILTER_FEATURES), FILTER_BITS), np.uint8)
        link = np.arange(b - a) // FILTER_FEATURES
        for k in range(FEATURE_BITS):
            bits[link, (hashes[a:b] >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = 1
        chains.append(np.packbits(bits, axis=1))
    return chains


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the shorter chain's bits the other has, from 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    a, b = sorted((a, b), key=lambda chain: int(np.bitwise_count(chain).sum()))
    a_bits, b_bits = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for row, own in zip(a, a_bits, strict=True):
        common = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        chance = own * b_bits / FILTER_BITS
        chance = chance + np.sqrt(chance)
        least = np.minimum(own, b_bits)
        total += own * float(np.clip((common - chance) / np.maximum(least - chance, 1), 0, 1).max())
    return total / float(a_bits.sum())


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of every entropy level, the rarest that occur first."""
    counts = level_counts(docs)
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(np.where(counts, counts, np.iinfo(np.int64).max), kind="stable")] = range(LEVELS + 1)
    return ranks


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare both and the next document.

    The edited copy has its last quarter replaced by as much of the next document's start.
    """
    ranks = entropy_ranks(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in with_next(batches, SLICE_ROWS):
            sizes = [len(t) for t in texts[:-1]]
            edited = [
                (t[: n - n // 4] + after[: n // 4]).encode("utf-8", "replace")
                for t, after, n in zip(texts, texts[1:], sizes, strict=False)
            ]
            own = filters([t.encode("utf-8", "replace") for t in texts], ranks)
            other = filters(edited, ranks)
            written = [[base64.b64encode(c.tobytes()).decode() for c in x] for x in (own[:-1], other)]
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
                *map(pa.array, written),
                pa.array([likeness(a, b) for a, b in zip(own, other, strict=False)]),
                pa.array([likeness(a, b) for a, b in zip(own, own[1:], strict=False)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COLUMNS.split(", ")])

    return in_order(docs).mapInArrow(compare, COLUMNS)


COLUMNS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)
