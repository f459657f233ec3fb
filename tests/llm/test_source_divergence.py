"""The divergence report against one computed in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from corpus_fixture import none, odd, odd_rows, prose

from tillroll.llm import source_divergence

__all__ = ["none", "odd"]


def plain_report(rows: list[tuple]) -> Counter:
    """The report over (text, lang, source), straight from its definition."""
    df, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        df[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = Counter()
    for lang, found in df.items():
        kept = [t for t, n in found.items() if n >= 3]

        def shares(count: Counter, kept=kept) -> dict:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        sources = {s: shares(c) for (own, s), c in counts.items() if own == lang}
        q = shares(sum((c for (own, _), c in counts.items() if own == lang), Counter()))
        for s, p in sources.items():
            pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o) for o, r in sources.items() if o != s]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, 200)):
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                for rank, (value, item) in enumerate(values[:most], 1):
                    out[lang, s, part, item, value, rank] += 1
    return out


@pytest.mark.parametrize("limit", [64_000_000, 1])
def test_report_matches_the_definition(spark, monkeypatch, limit):
    # The smaller limit gives every part a round and a broadcast of its own.
    monkeypatch.setattr(source_divergence, "ROUND_BYTES", limit)
    monkeypatch.setattr(source_divergence, "PART_TERMS", 300)
    rows = [(prose(i % 70, 150) + f" Écoute ÉCOUTE s{i % 4}x", "ab"[i % 2], f"s{i % 7}") for i in range(120)]
    rows += [(None, "a", "empty"), ("", "c", "only"), ("one two", None, None), ("9 8", "c", None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert Counter(map(tuple, source_divergence.divergence(docs).collect())) == plain_report(rows)


def test_report_of_odd_rows(odd, none):
    expected = plain_report([(t, lang, source) for _, t, lang, source, *_ in odd_rows()])
    assert Counter(map(tuple, source_divergence.divergence(odd).collect())) == expected
    assert source_divergence.divergence(none).count() == 0


def test_terms_with_equal_hashes_keep_their_slots():
    terms = [b"a", b"b", b"c", b"d"]
    hashes = source_divergence._hashes(terms)
    hashes[1] = hashes[0]
    table = source_divergence.PerfectHash(terms, hashes)
    slots = table.slots(terms, hashes)
    assert sorted(slots) == [0, 1, 2, 3]
    assert [table.term(s) for s in slots] == terms
    assert list(table.slots([b"other"], hashes[2:3])) == [-1]
