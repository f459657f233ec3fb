"""Small corpora that the tests of the corpus jobs build."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Python workers import the package, wherever pytest was started.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, n string"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "san", "vo", "ri", "den", "pu", "shal"]
    text = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(text))


def odd_rows() -> list[tuple]:
    """NULLs, empty and very long texts, repeated rows and ties, with columns of clashing names."""
    long = prose(1, 30_000)
    texts = [None, "", " \n\t ", "one", long, long + " end", prose(2, 80), prose(2, 80), prose(3, 60)]
    rows = [(i, t, "xx", "s", 1, "k", "n") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, prose(4, 70), None, None, None, None, None), (20, "½ 12 %", None, "s", 0, "", "")]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
