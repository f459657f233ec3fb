"""Quality rules, quality classifier, languages and licences."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from corpus_fixture import data_dir, none, odd

from tillroll.llm import language, licences, quality_classifier, quality_rules

__all__ = ["none", "odd"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, repeat = len(words), len(covered)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = n < 50 or 100 * repeat > 50 * n
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeat, failed


def test_rule_counts_match_a_plain_version(spark, odd, none):
    rng = random.Random(3)
    made = ["".join(rng.choices("ab \n\t#", [4, 3, 4, 1, 1, 1], k=rng.randint(0, 300))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "l", "s") for i, t in enumerate(made)], "doc_id int, text string, lang string, source string")
    got = {r["doc_id"]: tuple(r)[1:7] for r in quality_rules.quality_verdicts(rows).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(made)}
    want = sorted((r["doc_id"] or -1, *plain_counts(r["text"])) for r in odd.collect())
    assert sorted((r["doc_id"] or -1, *tuple(r)[1:7]) for r in quality_rules.quality_verdicts(odd).collect()) == want
    assert quality_rules.keep_good(odd).columns == odd.columns
    assert quality_rules.quality_verdicts(none).count() == 0


def test_rules_reject_junk_and_keep_clean_documents(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.quality_verdicts(docs).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("quality = 1 AND NOT kept").count() == 0
    assert judged.where("quality = 0 AND kept").count() <= 0.2 * judged.where("quality = 0").count()


def test_classifier_on_held_out_documents(spark, odd, none):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.quality_scores(docs, labels).join(labels, "doc_id").where("held_out")
    right = scored.where("predicted = quality").count()
    assert right >= 0.98 * scored.count()
    found = quality_classifier.quality_scores(odd, labels)
    assert found.count() == odd.count() and found.where("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality_classifier.quality_scores(none, labels).count() == 0
    # Without labels nothing speaks against a document.
    assert quality_classifier.keep_good(odd, labels.limit(0), odd).count() == odd.count()
    one = spark.createDataFrame([(6, 1)], "doc_id bigint, quality int")
    assert quality_classifier.keep_good(odd, one, odd).count() == odd.count()


def test_network_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(language, "STEPS", 0)
    model = language.train({"a": Counter(["ab", "abc"]), "b": Counter(["xyz"])})
    for part in (model.forward, model.backward):
        part.inputs, part.gates, part.candidate = (
            p.astype(float) for p in (part.inputs, part.gates, part.candidate)
        )
    model.output = model.output.astype(float)
    words, labels = [b"ab", b"hello", b"x"], np.array([0, 1, 1])

    def loss() -> float:
        table, inside = language.padded(words)
        chances, _ = model.positions(table, inside)
        return -(np.log(chances[:, np.arange(3), labels]) * inside).sum() / inside.sum()

    for values, gradient in zip(model.parameters(), model.learn(words, labels), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values[at] += 1e-4
        above = loss()
        values[at] -= 2e-4
        below = loss()
        values[at] += 1e-4
        assert np.isclose((above - below) / 2e-4, gradient[at], rtol=1e-5)


def test_languages_of_held_out_documents(spark, odd, none):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = Counter(r["lang_pred"] for r in language.languages(odd).collect())
    # Without letters: NULL, empty, white space, and digits and signs.
    assert labels == {"und": 4, "xx": odd.count() - 4}
    assert language.languages(none).count() == 0


def test_languages_with_only_long_documents_are_learnt(spark):
    long = "anfang " * 9000 + "ende " * 9000
    rows = [(i, *row) for i in range(8) for row in [(long, "aa"), ("short words", "bb")]]
    words = language.training_words(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert set(words) == {"aa", "bb"}
    # The sample is bounded and comes from the whole text.
    assert words["aa"].total() == language.TRAINING_WORDS * words["bb"]["short"]
    assert min(words["aa"]["anfang"], words["aa"]["ende"]) > 0.4 * words["aa"].total()


def test_licence_phrases_match_a_plain_search(odd, none):
    rng = random.Random(2)
    some = ["mit license", "General Public License", "apache", "license", "public", "gnu", "x", "é"]
    notices = [n for texts in licences.NOTICES.values() for n in texts]
    for _ in range(3000):
        text = " ".join(rng.choices(some, k=rng.randint(0, 12)))
        if rng.random() < 0.3:
            text += " " + rng.choice(notices)[rng.randrange(20) :] + " License"
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = [
            i for p in licences.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        ]
        got = licences.licence_row(text)
        assert got[:4] == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
    for label, texts in licences.NOTICES.items():
        for text in texts:
            assert label in licences.licence_row(f"Some words. {text.title()}, and more.")[5].split(",")
    assert licences.licences(odd).count() == odd.count()
    assert licences.licences(none).count() == 0
