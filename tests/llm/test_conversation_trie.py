"""The trie of conversation openings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
from corpus_fixture import ROOT

from tillroll.llm import conversation_trie

assert ROOT

SCHEMA = "conv_id bigint, turn bigint, role string, text string, head string, path string"


def plain_trie(rows: list[tuple]) -> Counter:
    """Every node with its counts, straight from the definition."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {}
    for c, found in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:h] + found[h:])
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(rebuilt):
        path = rebuilt[c]
        ends[path].append(str(c))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (
            who[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(who),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        )
        for node, who in members.items()
    )


def made_up_chats(seed: int, n: int) -> list[tuple]:
    """Invented chat turns: a few openings that many share, exact copies, and one long chat."""
    rng, rows = random.Random(seed), []
    for c in rng.sample(range(4 * n), n):
        length = rng.choice([1, 2, 3, 5, 9, 12])
        word = "hello" if rng.random() < 0.4 else rng.choice("abc")
        rows += [(c, t, "user", f"{word} {t if word == 'hello' else rng.randrange(3)} é", "", "") for t in range(length)]
    return rows + [(4 * n, t, "user", f"long {t % 7}", "", "") for t in range(300)]


@pytest.mark.parametrize("piece", [1, 50_000])
def test_trie_matches_the_definition(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "ENDS_PIECE", piece)
    rows = made_up_chats(piece, 400)
    chats = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = Counter(map(tuple, conversation_trie.trie_nodes(chats).collect()))
    assert got == plain_trie(rows)


def test_odd_chats(spark):
    # Invented turns: missing numbers, roles and texts, ties, repeated rows, a chat without an id.
    rows = [
        (5, None, "user", "first", "", ""),
        (5, 0, None, None, None, None),
        (5, 0, None, None, None, None),
        (6, 0, "user", "", "", ""),
        (7, 1, "b", "x", "", ""),
        (7, 1, "a", "y", "", ""),
        (-3, 0, "user", "below zero", "", ""),
        (12, 0, "user", "alone", "", ""),
        (None, 0, "user", "no chat", "", ""),
    ]
    chats = spark.createDataFrame(rows, SCHEMA)
    plain = [r for r in rows if r[0] != -3]
    got = Counter(map(tuple, conversation_trie.trie_nodes(chats.where("conv_id > 0 OR conv_id IS NULL")).collect()))
    assert got == plain_trie(plain)
    assert conversation_trie.trie_nodes(chats).where("depth = 0").first()["n_convs"] == 5
    assert conversation_trie.trie_nodes(chats.limit(0)).count() == 0
