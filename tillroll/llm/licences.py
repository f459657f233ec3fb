"""Find licences in whole texts with a suffix automaton of licence wording.

The automaton holds every passage of the licence notices in ``NOTICES``, as words. A
text streams through it once, which gives at each word the longest passage of any
notice that ends there (the matching statistics). Maximal passages of a few words or
more are chained, in order and with small gaps, into spans; a notice whose words a
span covers well enough labels the document, and the best coverage is its score.

The same pass counts the short ``PHRASES``: a phrase ends wherever the current passage
ends with it. Words are runs of digits, letters and non-ASCII characters, with A-Z in
lower case. NULL and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

from pyspark.sql import DataFrame

from tillroll.llm.common import map_texts

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Phrases that label a document wherever their words stand in a row.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Wording of common licence notices, by the label they give.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of "
        "the license at http www apache org licenses license 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the "
        "license is distributed on an as is basis without warranties or conditions of any kind",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files the software to deal in the software without restriction",
    ],
    "gpl-3.0": [
        "licensed under the gnu general public license version 3",
        "under the terms of the gnu general public license as published by the free software "
        "foundation either version 3 of the license or at your option any later version",
    ],
    "gpl-2.0": [
        "licensed under the gnu general public license version 2",
        "under the terms of the gnu general public license as published by the free software "
        "foundation either version 2 of the license or at your option any later version",
    ],
    "bsd": [
        "licensed under the bsd license",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "licensed under the mozilla public license version 2 0",
    ],
    "cc-by": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0"],
    "cc-by-sa": [
        "licensed under cc by sa 4 0",
        "licensed under a creative commons attribution sharealike 4 0",
    ],
    "cc-by-nc": [
        "licensed under cc by nc 4 0",
        "licensed under a creative commons attribution noncommercial 4 0",
    ],
    "all-rights-reserved": ["all rights reserved"],
}

# Shortest passage that a chain uses, largest gap in it, and the share of a notice it must cover.
PASSAGE_WORDS = 3
GAP_WORDS = 4
COVERED = 0.9


class Automaton:
    """The generalised suffix automaton of all notices and phrases."""

    def __init__(self, notices: list[tuple[str, list[bytes]]], phrases: dict[str, str]):
        self.notices = notices
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where in which notice the passages of a state end.
        self.ends: list[list[tuple[int, int]]] = [[]]
        for k, (_, words) in enumerate(notices):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((k, at + 1))
        phrase_states = {}
        for phrase, label in phrases.items():
            state, words = 0, phrase.encode().split()
            for word in words:
                state = self._extend(state, word)
            phrase_states[state] = (len(words), label)
        # By length, longer passages first: a state's suffixes inherit its ends.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]].extend(self.ends[state])
        # The phrases that end wherever a state's passages end.
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = [phrase_states[state]] if state in phrase_states else []
            self.phrases[state] = own + self.phrases[self.link[state]]

    def _state(self, transitions: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Separate the passages of ``target`` that are one word longer than ``state``'s."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.length[state] + 1, self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state({}, self.length[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Phrases as (first word, last word, label) and maximal passages as (end, words, state)."""
        phrases, passages = [], []
        start, links, lengths, ending = self.next[0], self.link, self.length, self.phrases
        follow, state, length = self.next, 0, 0
        for at, word in enumerate(words):
            if not state:
                state = start.get(word, 0)
                length = 1 if state else 0
                continue
            after = follow[state].get(word)
            if after is None:
                if length >= PASSAGE_WORDS:
                    passages.append((at, length, state))
                while state and word not in follow[state]:
                    state = links[state]
                length = lengths[state] + 1
                state = follow[state].get(word, 0)
                if not state:
                    length = 0
                    continue
            else:
                state = after
                length += 1
            for n, label in ending[state]:
                if n <= length:
                    phrases.append((at - n + 1, at, label))
        if length >= PASSAGE_WORDS:
            passages.append((len(words), length, state))
        return phrases, passages

    def spans(self, passages: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chained passages of one notice: label, first word, last word, share covered.

        Each chain is (end in the text, end in the notice, first word, words covered). A
        passage continues the chain before it that covers most, if it lies further on in
        both the text and the notice.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        best: dict[int, list[tuple[str, int, int, float]]] = defaultdict(list)
        for end, length, state in passages:
            for k, notice_end in self.ends[state]:
                chain = (end, notice_end, end - length, length)
                open_ = [c for c in chains[k] if end - length - c[0] <= GAP_WORDS]
                for text_at, notice_at, first, covered in open_:
                    new = min(length, end - text_at, notice_end - notice_at)
                    if new > 0 and covered + new > chain[3]:
                        chain = (end, notice_end, first, covered + new)
                chains[k] = [*open_, chain]
                label, words = self.notices[k]
                if chain[3] >= COVERED * len(words):
                    best[k].append((label, chain[2], end - 1, min(1.0, chain[3] / len(words))))
        return [span for found in best.values() for span in found]


@lru_cache(maxsize=1)
def automaton() -> Automaton:
    """The worker's automaton of ``NOTICES`` and ``PHRASES``."""
    notices = [(label, text.encode().split()) for label, texts in NOTICES.items() for text in texts]
    return Automaton(notices, PHRASES)


def licence_row(text: str) -> tuple:
    """The columns of :func:`licences` for one text."""
    words = WORD.findall(text.encode("utf-8", "replace").lower())
    phrases, passages = automaton().scan(words)
    spans = automaton().spans(passages) if passages else []
    base = {label for _, _, label in phrases}
    return (
        len(words),
        len(phrases),
        min((p[0] for p in phrases), default=None),
        max((p[0] for p in phrases), default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {s[0] for s in spans})),
        max((s[3] for s in spans), default=1.0 if base else 0.0),
    )


def licences(docs: DataFrame) -> DataFrame:
    """Licence phrases, labels and the best coverage of a notice, per document."""
    fields = {
        "n_words": "bigint",
        "n_base": "bigint",
        "first_word": "bigint",
        "last_word": "bigint",
        "base_labels": "string",
        "labels": "string",
        "score": "double",
    }
    return map_texts(
        docs.select("doc_id", "text"), fields, lambda texts: list(zip(*map(licence_row, texts), strict=True))
    )
