"""Language-model scores: exact base scores, gradients, and what the model gains on unseen texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_fixture import none, odd, odd_rows, prose

from tillroll.llm import text_likelihood
from tillroll.llm.recurrent_model import RecurrentModel

__all__ = ["none", "odd"]


def plain_base(rows: list[tuple]) -> dict:
    """Each document's counts and base score, from their definitions."""
    split = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        split[doc_id] = [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in split}
    count = Counter(w for d, words in split.items() if not held[d] for w in words)
    total, distinct = sum(count.values()), len(count)
    return {
        d: (
            held[d],
            len(words),
            sum(count[w] > 0 for w in words),
            total,
            pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words), abs=1e-6),
        )
        for d, words in split.items()
    }


@pytest.mark.parametrize("frequent", [200_000, 30])
def test_base_scores_match_the_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(text_likelihood, "FREQUENT", frequent)
    monkeypatch.setattr(text_likelihood, "MODEL_WORDS", 20)
    rows = [(i, prose(i, 40 + i) + " ÉÀ x Zz") for i in range(80)] + [(80, None), (81, ""), (82, "new" * 90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r[0]: tuple(r[1:6]) for r in text_likelihood.text_scores(docs).collect()}
    assert got == plain_base(rows)


def test_scores_of_odd_rows(odd, none):
    found = text_likelihood.text_scores(odd).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in odd_rows())
    assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in found)
    assert text_likelihood.text_scores(none).count() == 0


def test_all_texts_together_have_chance_one():
    # Every sequence of two tokens after the start, "end" included, sums to 1.
    model = RecurrentModel.start(np.array([5.0, 3, 2, 1, 4, 2]), 3)
    pairs = [np.array([a, b], np.int32) for a in range(6) for b in range(6)]
    assert np.exp(model.score(pairs)).sum() == pytest.approx(1, abs=1e-4)


def test_texts_score_the_same_alone_and_in_company():
    rng = np.random.default_rng(2)
    model = RecurrentModel.start(np.arange(1.0, 13), 5)
    texts = [np.append(rng.integers(0, 11, n), 11).astype(np.int32) for n in (0, 1, 31, 32, 33, 200, 7)]
    assert model.score(texts) == pytest.approx([model.score([t])[0] for t in texts], rel=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    model = RecurrentModel.start(np.arange(1.0, 9), 4)
    texts = [rng.integers(0, 8, n).astype(np.int32) for n in (9, 14, 5)]
    window = next(model.windows(texts))
    before, first, ids, _ = window
    h = np.zeros((ids.shape[1], 4), np.float32)
    slopes = [np.zeros_like(w) for w in model.weights()]
    for weights, at, slope in model.gradients(before, first, ids, h)[1]:
        slopes[next(i for i, w in enumerate(model.weights()) if w is weights)][at] += slope
    n = sum(map(len, texts))
    for weights, slope in zip(model.weights(), slopes, strict=True):
        for at in [tuple(rng.integers(0, s) for s in weights.shape) for _ in range(12)]:
            kept, found = weights[at], []
            for step in (0.02, -0.02):
                weights[at] = kept + step
                found.append(-model.score(texts).sum() / n)
            weights[at] = kept
            assert slope[at] == pytest.approx((found[0] - found[1]) / 0.04, abs=2e-3)


def test_the_model_learns_order(spark):
    # Invented texts in which each word decides the next one.
    words = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(words[(i + 5 * k) % 12] for k in range(60))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    held = [r for r in text_likelihood.text_scores(docs).collect() if r["held_out"]]
    assert held
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)


def test_a_long_text_teaches_with_all_its_tokens():
    words = [b"a", b"b", b"c"]
    vocabulary = text_likelihood.Vocabulary(words, [3000, 2000, 1000], 1, 6001)
    model = RecurrentModel.start(vocabulary.model_counts, 3)
    start = np.concatenate([model.flat(), np.zeros_like(model.flat())])
    batch = pa.RecordBatch.from_pydict({"text": ["a b a c a b " * 1000]})
    (found,) = text_likelihood._learn(start, model, vocabulary, iter([batch]))
    assert set(found["n"].to_pylist()) == {6001.0}


def test_each_array_of_weights_is_updated_at_once():
    # One update per class of words would cost more than the gradients themselves.
    model = RecurrentModel.start(np.arange(1.0, 103), 4)
    window = next(model.windows([np.arange(102, dtype=np.int32)]))
    found = model.gradients(*window[:3], np.zeros((1, 4), np.float32))[1]
    assert [id(w) for w, _, _ in found] == [id(w) for w in model.weights()]


def test_words_of_all_classes_are_scored_at_once(monkeypatch):
    # A call per class would cost more than the arithmetic in it.
    model, calls, chosen = RecurrentModel.start(np.arange(1.0, 103), 4), [], RecurrentModel._chosen
    monkeypatch.setattr(model, "_chosen", lambda *given: calls.append(1) or chosen(*given))
    ids = np.arange(102, dtype=np.int32)
    chances, _ = model.likelihood(np.zeros((102, 4), np.float32), ids)
    assert len(calls) == 2
    assert np.exp(chances) == pytest.approx(np.arange(1.0, 103) / np.arange(1.0, 103).sum(), rel=1e-4)


def test_a_model_without_words_still_learns_and_scores():
    model, texts = RecurrentModel.start(np.array([0.0, 5.0]), 3), [np.array([1], np.int32)] * 4
    model.learn(texts, [np.zeros_like(w) for w in model.weights()], 0.1, 16)
    assert np.isfinite(model.score(texts)).all()
