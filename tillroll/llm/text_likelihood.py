"""Score whole texts with a recurrent language model learnt from the corpus itself.

1. Count every token of every training document. A text's tokens are its words, with A to Z
   in lower case, and one end.
2. Train :class:`~tillroll.llm.recurrent_model.RecurrentModel` on the ``MODEL_WORDS`` most
   frequent words; the others are one token, "other". Each of ``ROUNDS`` rounds reads a share
   of the training documents, all of them over the rounds. Every task starts from the same
   weights and learns from its own documents, each from its first token to its end; a
   reduction takes the mean, piece by piece.
3. Read every text from its first token to its end, and add up the model's log chances. Which
   word an "other" is, follows from its count among the other words.

Counts of the ``FREQUENT`` most frequent words are broadcast. Rarer words are joined with
their counts, so nothing depends on how many different words the corpus has.

NULL texts are empty and have one token, the end. Rows are scored one by one, so repeated
rows and repeated ids keep their own scores. Without training documents every token counts
as unseen. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import releasing, stored
from tillroll.llm.recurrent_model import WINDOW, RecurrentModel

MODEL_WORDS = 2000
STATES = 16
ROUNDS = 3
RATE = 0.1
PIECES = 16

FREQUENT = 200_000
# Longer words are always joined with their counts. This bounds the broadcast in bytes.
FREQUENT_BYTES = 200
HELD_WORDS = 1_000_000
LEARN_TOKENS = 400_000
SCORE_TOKENS = 2_000_000
SLICE_ROWS = 256
END = b""

SCORED = {
    "n_tokens": (pa.int64(), "bigint"),
    "n_other": (pa.int64(), "bigint"),
    "n_known": (pa.int64(), "bigint"),
    "log_counts": (pa.float64(), "double"),
    "log_others": (pa.float64(), "double"),
    "rare": (pa.list_(pa.binary()), "array<binary>"),
    "times": (pa.list_(pa.int64()), "array<bigint>"),
    "log_model": (pa.float64(), "double"),
}


def tokens(text: str | None) -> list[bytes]:
    """The words of a text; its end is left to the caller."""
    return (text or "").encode().lower().split()


def tested(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the seventh that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def sent() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch["text"].to_pylist():
            held.update(tokens(text))
            held[END] += 1
        if len(held) > HELD_WORDS:
            yield sent()
    yield sent()


def token_counts(documents: DataFrame) -> DataFrame:
    """How often each token occurs in ``documents``; the end is the empty word."""
    found = documents.select("text").mapInArrow(releasing(_counted), "word binary, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list:
    """At most ``FREQUENT`` words with their counts: all above the lowest count that allows it.

    The lowest count is found from a histogram of logarithms, which is small for any corpus.
    """
    words = counts.where(F.octet_length("word").between(1, FREQUENT_BYTES))
    level = F.floor(F.log2("n") * 32)
    least, held = None, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["level"]
    return [] if least is None else words.where(level >= least).collect()


class Vocabulary:
    """The most frequent words with their counts; the first ones are those of the model."""

    def __init__(self, words: list[bytes], counts: list[int], ends: int, total: int):
        self.words, self.model_words = words, min(MODEL_WORDS, len(words))
        self.logs = np.log10(np.array([*counts, ends], float) + 1)
        model = counts[: self.model_words]
        self.model_counts = np.array([*model, total - sum(model) - ends, ends], float)
        self.index: dict[bytes, int] = {}
        self.model_index = dict(zip(words[: self.model_words], range(self.model_words), strict=True))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"index": {}}

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place among the frequent ones, or -1."""
        if not self.index:
            self.index.update(zip(self.words, range(len(self.words)), strict=True))
        return np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))

    def learnt(self, words: list[bytes]) -> np.ndarray:
        """The model's ids of these words, and the end. Its few words are found faster than all frequent ones."""
        found = map(self.model_index.get, words, repeat(self.model_words))
        return np.fromiter(chain(found, (self.model_words + 1,)), np.int32, len(words) + 1)

    def ids(self, places: np.ndarray) -> np.ndarray:
        """The model's ids of words at these places, and the end."""
        known = (places >= 0) & (places < self.model_words)
        return np.append(np.where(known, places, self.model_words), self.model_words + 1).astype(np.int32)


def _learn(weights: np.ndarray, model: RecurrentModel, vocabulary: Vocabulary, batches: Iterator) -> Iterator:
    """This task's weights after its documents, in pieces, with the number of tokens read."""
    own = model.with_weights(weights[: len(weights) // 2])
    sizes = model.with_weights(weights[len(weights) // 2 :]).weights()
    waiting, held, read = [], 0, 0

    def learn() -> None:
        own.learn(waiting, sizes, RATE, most=max(16, min(256, held // (100 * WINDOW))))
        waiting.clear()

    for batch in batches:
        for text in batch["text"].to_pylist():
            waiting.append(vocabulary.learnt(tokens(text)))
            held += len(waiting[-1])
            if held > LEARN_TOKENS:
                learn()
                read, held = read + held, 0
    if waiting:
        learn()
    if read + held:
        flat = np.concatenate([own.flat(), *[s.ravel() for s in sizes]])
        parts = [p.astype(np.float32).tobytes() for p in np.array_split(flat, PIECES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PIECES), pa.int32()), pa.array([float(read + held)] * PIECES), pa.array(parts)],
            ["piece", "n", "weights"],
        )


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each piece over all tasks, weighted by the tokens that they read."""
    total: dict[int, list] = {}
    for batch in batches:
        for piece, n, weights in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            own = np.frombuffer(weights, np.float32) * np.float64(n)
            known = total.get(piece, [0.0, 0.0])
            total[piece] = [known[0] + n, known[1] + own]
    for piece, (n, own) in total.items():
        columns = [pa.array([piece], pa.int32()), pa.array([n]), pa.array([(own / n).astype(np.float32).tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "n", "weights"])


def train(documents: DataFrame, vocabulary: Vocabulary) -> RecurrentModel:
    """The model after every document of ``documents`` has taught it once."""
    model = RecurrentModel.start(vocabulary.model_counts, STATES)
    spark, schema = documents.sparkSession, "piece int, n double, weights binary"
    words = spark.sparkContext.broadcast(vocabulary)
    weights = np.concatenate([model.flat(), np.zeros_like(model.flat())])
    share = F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit("round")), F.lit(ROUNDS))
    for number in range(ROUNDS):
        now = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            return _learn(now.value, model, words.value, batches)

        found = documents.where(share == number).select("text").mapInArrow(releasing(learn), schema)
        rows = found.repartition(PIECES, "piece").mapInArrow(_mean, schema).collect()
        if rows:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows)])
    return model.with_weights(weights[: len(weights) // 2])


def _scores(model: RecurrentModel, vocabulary: Vocabulary, batches: Iterator) -> Iterator[pa.RecordBatch]:
    """Each text's log chance by the model, and what is left to add for its rarer words."""
    waiting, texts, held = [], [], 0

    def scored() -> Iterator[pa.RecordBatch]:
        chances, at = model.score(texts) / np.log(10), 0
        for ids, columns in waiting:
            own = [*columns, chances[at : at + len(ids)]]
            arrays = [pa.array(c, k) for c, (k, _) in zip(own, SCORED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*ids.columns, *arrays], [*ids.schema.names, *SCORED])
            at += len(ids)
        waiting.clear()
        texts.clear()

    for whole in batches:
        for start in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(start, SLICE_ROWS)
            rows = []
            for text in batch["text"].to_pylist():
                words = tokens(text)
                places = vocabulary.places(words)
                ids = vocabulary.ids(places)
                known, rare = places[places >= 0], Counter(words[i] for i in np.flatnonzero(places < 0))
                logs = vocabulary.logs[known]
                others = int((ids == vocabulary.model_words).sum())
                end = vocabulary.logs[-1]
                rows.append(
                    (
                        len(ids),
                        others,
                        len(known) + (end > 0),
                        logs.sum() + end,
                        logs[known >= vocabulary.model_words].sum(),
                        list(rare),
                        list(rare.values()),
                    )
                )
                texts.append(ids)
                held += len(ids)
            waiting.append((batch.select([0, 1]), list(zip(*rows, strict=True))))
            if held > SCORE_TOKENS:
                yield from scored()
                held = 0
    if waiting:
        yield from scored()


def text_scores(documents: DataFrame) -> DataFrame:
    """Two log10 probabilities of every text: by its words' frequencies, and by the model.

    ``n_known`` of its ``n_tokens`` tokens occur in the training documents, which have
    ``train_tokens`` tokens. ``held_out`` documents are not among them.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text")
    training = docs.where(~tested())
    counts = stored(token_counts(training), "token-counts")
    distinct, total, ends = counts.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))
    ).first()
    top = sorted(frequent_words(counts), key=lambda r: (-r.n, r.word))
    vocabulary = Vocabulary([bytes(r.word) for r in top], [r.n for r in top], ends, total)
    model = train(training, vocabulary)
    known = spark.sparkContext.broadcast((model, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scores(*known.value, batches)

    fields = ", ".join(f"{n} {k}" for n, (_, k) in SCORED.items())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(rows.mapInArrow(releasing(score), f"row bigint, doc_id bigint, {fields}"), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times")
    )
    sums = (
        rare.join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    )
    inside = vocabulary.model_words + (ends > 0)
    others = total - int(vocabulary.model_counts[: vocabulary.model_words].sum()) - ends + distinct - inside + 1
    rest = F.coalesce("logs", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        tested().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + rest - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("log_model") + F.col("log_others") + rest - F.col("n_other") * float(np.log10(others))).alias("score"),
    )
