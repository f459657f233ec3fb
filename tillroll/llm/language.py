"""Name the language of whole texts with a recurrent network over bytes.

A gated recurrent network reads each word's UTF-8 bytes forwards, another reads them
backwards, and both states together label every byte position with a distribution
over the languages. A document's distribution is the mean over its positions, so it
uses the whole text. A word's labels depend on the word alone: a worker runs the
network once per distinct word and adds the results up.

The network is trained in numpy by backpropagation through time, on the words of at
most ``TRAINING_DOCS`` documents per language, chosen by a hash of their ids outside
the held-out quarter. Of a long document it takes ``TRAINING_WORDS`` words from all over
the text.

Texts that are NULL or without letters are ``und`` with score 0. So is every text if no
document has a language. Rows with a NULL language are labelled, but not learnt from.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import held_out, map_texts

TRAINING_DOCS = 150
TRAINING_WORDS = 10_000
STATES = 16
STEPS = 400
BATCH = 256
RATE = 0.015
# A longer run of letters, as in scripts without spaces, is read in pieces.
WORD_BYTES = 24
CACHED_WORDS = 150_000

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by (position, word) and which of them are inside their word."""
    lengths = np.array([len(w) for w in words])
    table = np.zeros((len(words), lengths.max()), np.uint8)
    inside = np.arange(table.shape[1]) < lengths[:, None]
    table[inside] = np.frombuffer(b"".join(words), np.uint8)
    return np.ascontiguousarray(table.T), np.ascontiguousarray(inside.T)


def _backwards(table: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Each word's positions in reverse, those outside it unmoved."""
    at, lengths = np.arange(len(table)).reshape(-1, *[1] * (inside.ndim - 1)), inside.sum(0)
    return np.take_along_axis(table, np.where(inside, lengths - 1 - at, at), 0)


@dataclass
class Direction:
    """One gated recurrent network: update gate, reset gate and candidate."""

    inputs: np.ndarray  # (256, 3 * states), one row per byte
    gates: np.ndarray  # (states, 2 * states)
    candidate: np.ndarray  # (states, states)

    def run(self, table: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The state after each position, and what the backward pass needs."""
        h = np.zeros((table.shape[1], len(self.gates)), np.float32)
        states, kept = [], []
        for row in table:
            x = self.inputs[row]
            n = h.shape[1]
            zr = _sigmoid(x[:, : 2 * n] + h @ self.gates)
            z, r = zr[:, :n], zr[:, n:]
            c = np.tanh(x[:, 2 * n :] + (r * h) @ self.candidate)
            kept.append((row, h, z, r, c))
            h = h + z * (c - h)
            states.append(h)
        return np.stack(states), kept

    def gradients(self, kept: list[tuple], outer: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``outer`` is the loss gradient of each state."""
        total = [np.zeros_like(p) for p in (self.gates, self.candidate)]
        rows, inputs = [], []
        dh = np.zeros_like(outer[0])
        for (row, h, z, r, c), own in zip(reversed(kept), outer[::-1], strict=True):
            dh = dh + own
            dc = dh * z * (1 - c * c)
            drh = dc @ self.candidate.T
            dz = dh * (c - h) * z * (1 - z)
            dr = drh * h * r * (1 - r)
            gates = np.hstack([dz, dr])
            rows.append(row)
            inputs.append(np.hstack([gates, dc]))
            total[0] += h.T @ gates
            total[1] += (r * h).T @ dc
            dh = dh * (1 - z) + drh * r + gates @ self.gates.T
        read = np.arange(256)[:, None] == np.concatenate(rows)
        return [read.astype(dh.dtype) @ np.concatenate(inputs), *total]


@dataclass
class LanguageModel:
    """Both directions and the layer that labels positions; keeps the words it has read."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (2 * states + 1, languages)
    read: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"read": {}}

    def positions(self, table: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The language distribution at every position of every word."""
        ahead, kept_ahead = self.forward.run(table)
        behind, kept_behind = self.backward.run(_backwards(table, inside))
        both = np.concatenate(
            [ahead, _backwards(behind, inside[..., None]), np.ones((*table.shape, 1), np.float32)], 2
        )
        raw = both @ self.output
        raw = np.exp(raw - raw.max(2, keepdims=True))
        return raw / raw.sum(2, keepdims=True), (both, kept_ahead, kept_behind)

    def learn(self, words: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """The gradients of the mean cross entropy over all positions of these words."""
        table, inside = padded(words)
        chances, (both, kept_ahead, kept_behind) = self.positions(table, inside)
        chances[:, np.arange(len(words)), labels] -= 1
        loss = chances * (inside[..., None] / inside.sum()).astype(np.float32)
        states = loss @ self.output.T
        n = self.forward.gates.shape[0]
        return [
            *self.forward.gradients(kept_ahead, states[..., :n]),
            *self.backward.gradients(
                kept_behind, _backwards(states[..., n : 2 * n], inside[..., None])
            ),
            np.tensordot(both, loss, ((0, 1), (0, 1))),
        ]

    def parameters(self) -> list[np.ndarray]:
        both = (self.forward, self.backward)
        return [*[p for d in both for p in (d.inputs, d.gates, d.candidate)], self.output]

    def word_sums(self, words: list[str]) -> None:
        """Read new words: the sum of each one's position distributions."""
        pieces = [
            (word, coded[at : at + WORD_BYTES])
            for word in words
            for coded in [word.lower().encode("utf-8", "replace")]
            for at in range(0, len(coded), WORD_BYTES)
        ]
        pieces.sort(key=lambda p: len(p[1]))
        for at in range(0, len(pieces), 4096):
            part = pieces[at : at + 4096]
            table, inside = padded([coded for _, coded in part])
            sums = (self.positions(table, inside)[0] * inside[..., None]).sum(0)
            for (word, _), total in zip(part, sums, strict=True):
                known = self.read.get(word)
                self.read[word] = total if known is None else known + total

    def distribution(self, texts: list[str]) -> np.ndarray:
        """Each text's mean distribution over its positions; zeros without letters."""
        if not self.languages:
            return np.zeros((len(texts), 1))
        split = [Counter(LETTERS.findall(t)) for t in texts]
        new = set().union(*split) - self.read.keys()
        if len(self.read) + len(new) > CACHED_WORDS:
            self.read.clear()
            new = set().union(*split)
        self.word_sums([w for w in new if any(map(str.isalpha, w))])
        out = np.zeros((len(texts), len(self.languages)))
        for row, counts in zip(out, split, strict=True):
            words = [w for w in counts if w in self.read]
            if words:
                sums = np.array([self.read[w] for w in words])
                row += np.array([counts[w] for w in words]) @ sums
                row /= row.sum()
        return out


def train(words: dict[str, Counter], seed: int = 7) -> LanguageModel:
    """Fit the network to each language's words, drawn as often as they occur."""
    languages, rng = sorted(words), np.random.default_rng(seed)
    n = STATES

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.15).astype(np.float32)

    def direction() -> Direction:
        return Direction(weights(256, 3 * n), weights(n, 2 * n), weights(n, n))

    model = LanguageModel(languages, direction(), direction(), weights(2 * n + 1, len(languages)))
    if len(languages) < 2:
        return model
    texts = [list(words[k]) for k in languages]
    odds = [np.array(list(words[k].values()), float) for k in languages]
    odds = [o / o.sum() for o in odds]
    mean = [np.zeros_like(p) for p in model.parameters()]
    spread = [np.zeros_like(p) for p in model.parameters()]
    each = -(-BATCH // len(languages))
    labels = np.repeat(np.arange(len(languages)), each)
    for step in range(1, STEPS + 1):
        drawn = [texts[k][i] for k, o in enumerate(odds) for i in rng.choice(len(o), each, p=o)]
        coded = [w.encode("utf-8", "replace")[:WORD_BYTES] for w in drawn]
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1))) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for p, g, m, v in zip(model.parameters(), model.learn(coded, labels), mean, spread, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return model


def sampled_words(text: str) -> str:
    """A text's lower-case words, or as many of a long one as training takes."""
    found = LETTERS.findall(text)
    if len(found) > TRAINING_WORDS:
        found = random.Random(len(text)).sample(found, TRAINING_WORDS)
    # Training reads no more than the start of a long run of letters.
    return " ".join(w.lower()[:WORD_BYTES] for w in found)


def training_words(docs: DataFrame) -> dict[str, Counter]:
    """The lower-case words of a bounded sample of each language's documents."""
    usable = docs.where(~held_out()).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The hash leaves a few times TRAINING_DOCS per language before they are ranked.
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 4 * TRAINING_DOCS / count)).otherwise(share)
    # Documents without an id are drawn by their text.
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))
    order = F.xxhash64(own, F.lit("language sample"))
    sample = usable.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)
    # Long texts are cut down to their sampled words before they are ranked or leave their task.
    texts = sample.select("doc_id", "lang", "text", order.alias("drawn"))
    sample = map_texts(texts, {"words": "string"}, lambda found: [[sampled_words(t) for t in found]])
    by_hash = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    chosen = sample.withColumn("at", F.row_number().over(by_hash)).where(F.col("at") <= TRAINING_DOCS)
    words: dict[str, Counter] = {}
    for lang, found in chosen.select("lang", "words").toLocalIterator():
        if found:
            words.setdefault(lang, Counter()).update(found.split(" "))
    return words


def languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document and the share of its positions that agree."""
    model = train(training_words(docs))

    def label(texts: list[str]) -> list[list]:
        chances = model.distribution(texts)
        best, score = chances.argmax(1), chances.max(1)
        names = [model.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, score, strict=True)]
        return [names, np.minimum(score, 1.0)]

    fields = {"lang_pred": "string", "score": "double"}
    labelled = map_texts(docs.select("doc_id", "text"), fields, label)
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
