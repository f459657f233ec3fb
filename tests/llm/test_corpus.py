"""Near duplicates, page text, packing, fingerprints, mixing, token files and the pipeline."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_fixture import data_dir, none, odd, prose, vocabulary
from tokenizers import Tokenizer

from tillroll.llm import (
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    packing,
    token_files,
    token_words,
)

__all__ = ["none", "odd", "vocabulary"]


def plain_classes(rows: list[tuple]) -> dict:
    """Each document's class and links by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = near_duplicates.WORD.findall(text or "")
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, Counter()
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


@pytest.mark.parametrize("bucket", [4000, 6])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, bucket):
    # Small buckets are split, and what stays large is compared in parts.
    monkeypatch.setattr(near_duplicates, "BUCKET_SETS", bucket)
    rng, texts = random.Random(5), []
    for group in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 120))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(900)}"
            texts.append(" ".join(copy))
    rows = list(enumerate([*texts, None, "", texts[0]]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == plain_classes(rows)


def test_links_of_two_sets_in_a_large_bucket_count_once(spark, monkeypatch):
    # Each pair's bucket has two parts, and often both sets are in the same one.
    monkeypatch.setattr(near_duplicates, "BUCKET_TOKENS", 60)
    texts = [" ".join(f"w{pair}x{i}" for i in range(60)) for pair in range(12)]
    rows = list(enumerate([*texts, *[t + " end" for t in texts]]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()] == [1] * 24


def test_links_in_buckets_above_the_limit_are_all_found(spark, monkeypatch):
    # Two near copies often meet in the buckets of all runs, and none of them is small enough.
    monkeypatch.setattr(near_duplicates, "BUCKET_TOKENS", 60)
    monkeypatch.setattr(near_duplicates, "SPLITS", 3)
    texts = [" ".join(f"w{pair}x{i}" for i in range(90)) for pair in range(300)]
    rows = list(enumerate([*texts, *[t + " end" for t in texts]]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert Counter(r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()) == {1: 600}


def test_copies_without_ids_are_compared_once(spark):
    rows = [(None, prose(1, 90))] * 300 + [(None, prose(1, 90) + " end"), (7, prose(2, 90))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = Counter((r["doc_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == {(None, 300): 301, (7, 0): 1}
    assert near_duplicates.keep_one(docs).count() == 2


def test_near_duplicates_of_odd_rows(odd, none):
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns
    # The long text has a version, and the text of document 6 two copies.
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 1, 2, 3, 4, 6, 8, 20, None])
    assert near_duplicates.near_duplicates(none).count() == 0


def test_different_texts_without_own_ids_are_all_kept(spark):
    a, b, c, d, e, f = (prose(seed, 60) for seed in range(50, 56))
    rows = [(None, a), (None, b), (None, b + " end"), (None, c), (1, d), (1, e), (1, e), (None, f), (2, f)]
    docs = spark.createDataFrame([*rows, (None, ""), (None, "")], "doc_id bigint, text string")
    kept = Counter((r["doc_id"], r["text"].removesuffix(" end")) for r in near_duplicates.keep_one(docs).collect())
    assert kept == Counter([(None, a), (None, b), (None, c), (1, d), (1, e), (2, f), (None, ""), (None, "")])


def test_main_text(spark):
    comments = "<p>Great post, thank you!</p>" * 40
    page = (
        '<body class="has-sidebar"><div class=menu>Home <a href=x>News</a></div><div><div class=post>'
        "<h2>Title</h2><p>A story with enough text &amp; more.<p>Second\n  one <b>bold <i>x</b> y</i><ul>"
        f'<li>a point<li>another</ul></div><div class="post-comments">{comments}</div></div>'
        "<form>Name <input></form><aside>side</aside><footer>&copy; us</footer></body>"
    )
    want = "Title\nA story with enough text & more.\nSecond one bold x y\na point\nanother"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain words"), (4, "u", "<div>" * 2000 + "deep")]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert [r["text"] for r in got.collect()] == [want, "", "", "plain words", "deep"]


def test_main_text_is_chosen_by_density_inside_and_beside_articles():
    story = [f"<p>{prose(seed, 40)}</p>" for seed in range(8)]
    links = "<div>" + "<a href=x>More news</a> <i>now</i> " * 9 + "</div>"
    first, second = "".join(story[:5]), "".join(story[5:])
    page = f"<body><main><h1>Title</h1><article>{first}</article>{links}<article>{second}<p>End.</p></article></main>"
    want = ["Title", *[prose(seed, 40) for seed in range(8)], "End."]
    assert main_text.main_text(page).split("\n") == want


def test_main_text_inside_forms_and_page_builder_widgets():
    story = [prose(seed, 40) for seed in range(6)]
    plain = "".join(f"<p>{t}</p>" for t in story)
    widgets = "".join(f"<div class='elementor-widget text'><p>{t}</p></div>" for t in story)
    form = "<form action=x><input type=hidden><div class=menu>Home</div>{}<button>Send</button></form>"
    for body in (plain, f"<article>{plain}</article>", widgets, f"<article>{widgets}</article>"):
        for page in (f"<body>{body}", f"<body>{form.format(body)}"):
            assert main_text.main_text(page).split("\n") == story


def test_main_text_keeps_headings_and_sections_of_articles():
    story = [prose(seed, 40) for seed in range(4)]
    page = (
        f'<body><article><h1>Title</h1><p>{story[0]}</p><h2 id="search">Search</h2><p>{story[1]}</p>'
        f'<h2 id="related-work">Related work</h2><p>{story[2]}</p><section id="social-history">'
        f'<h2>Social history</h2><p>{story[3]}</p></section><div class="related-posts"><p>Other news</p></div>'
        '<section id="comments"><h2>Comments</h2><p>Great post!</p></section></article></body>'
    )
    want = ["Title", story[0], "Search", story[1], "Related work", story[2], "Social history", story[3]]
    assert main_text.main_text(page).split("\n") == want


def test_main_text_of_a_page_without_telling_names():
    # Only the densities tell the story from the links and short notes around it.
    story = [prose(seed, 60) for seed in range(5)]
    links = "<div>" + "".join(f"<span><a href=x>Topic {i}</a></span>" for i in range(30)) + "</div>"
    notes = "<div>" + "".join(f"<div><b>{i}</b><i>now</i></div>" for i in range(12)) + "</div>"
    body = "".join(f"<p>{t}</p>" for t in story)
    page = f"<body>{links}<div><div>{body}</div>{notes}</div>{links}</body>"
    assert main_text.main_text(page).split("\n") == story


def test_mix_reaches_its_targets_with_missing_and_repeated_ids(spark):
    rows = [(None if i % 2 else 5, prose(i, 20 + i % 60), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    # Weights 1, 2 and 3 over sources of like size: no target is three times its source.
    targets = {s: sum(sizes.values()) * w / 6 for s, w in (("s0", 1), ("s1", 2), ("s2", 3))}
    taken = Counter()
    for r in mixing.take_copies(docs).collect():
        taken[r["source"]] += len(r["text"].split())
    assert taken == {s: pytest.approx(t, abs=90) for s, t in targets.items()}
    for r in mixing.mix(docs).where("doc_id = 5").limit(3).collect():
        assert r["source_size"] in sizes.values()
        assert r["target"] in [pytest.approx(t) for t in targets.values()]


def test_packing_plans_place_every_piece():
    rng = random.Random(1)
    for _ in range(60):
        room = rng.choice([10, 64, 512])
        wanted = Counter(rng.randint(1, room) for _ in range(rng.choice([1, 40, 900])))
        plan, placed = packing.make_plan(dict(wanted), room), Counter()
        for gap, runs in enumerate(plan.by_gap):
            for n, contents in runs:
                assert gap == room - sum(a * b for a, b in contents)
                for length, each in contents:
                    placed[length] += n * each
        assert placed == wanted


def test_packed_sequences_have_no_overlaps(odd, none, vocabulary):
    rows = packing.pack(odd, vocabulary).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows) - 1
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
    assert len(ends) <= sum(ends.values()) / packing.SEQUENCE_TOKENS + 2
    assert packing.pack(none, vocabulary).count() == 0


@pytest.mark.parametrize("broadcast", [0, packing.BROADCAST_COUNTS])
def test_packed_sequences_hold_the_tokens_of_every_text(odd, vocabulary, monkeypatch, broadcast):
    monkeypatch.setattr(packing, "BROADCAST_COUNTS", broadcast)
    tokenizer, want = Tokenizer.from_file(vocabulary), Counter()
    for r in odd.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), packing.SEQUENCE_TOKENS):
            want[r["doc_id"], at, ids[at : at + packing.SEQUENCE_TOKENS].tobytes()] += 1
    rows = packing.pack(odd, vocabulary).collect()
    assert Counter((r["doc_id"], r["start"], r["ids"]) for r in rows) == want
    # Read in order, the pieces make up one whole sequence after the other.
    starts = [i for i, r in enumerate(rows) if r["offset"] == 0]
    assert len(starts) == len({r["sequence_id"] for r in rows})
    for before, r in zip(rows, rows[1:], strict=False):
        assert r["offset"] in (0, before["offset"] + len(before["ids"]) // 4)


def test_token_files_round_trip(odd, none, vocabulary):
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(numbers) + 1):
        assert (token_files.decode(*token_files.encode(numbers[:n]), n) == numbers[:n]).all()
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    tokenizer, want, at = Tokenizer.from_file(vocabulary), [], 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r["doc_id"], at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.token_places(docs, vocabulary).collect())) == want
    assert token_files.token_places(odd, vocabulary).count() == odd.count()
    assert token_files.token_places(none, vocabulary).count() == 0


def test_word_ids_equal_those_of_whole_texts(vocabulary):
    texts = ["", "a\x7fb c", "\x7f \x7f", "it's 'S 12a3 ..!?", "é e\u0301 \u0301", "<|endoftext|> a\0b", "\t\x85 "]
    texts += ["a<|endoftext|>b<|startoftext|>.", "end...' word).\" x's"]
    # Every Latin letter, next to others and to punctuation.
    texts += [f"{c} a{c}B. {c}, {c}.. İ{c}! '{c}" for c in map(chr, range(0x21, 0x250))]
    tokenizer = Tokenizer.from_file(vocabulary)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for part in (texts, texts[3:]):
        got = token_words.WordIds(vocabulary).encode(part)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want[-len(part) :]


def test_fingerprints(spark, odd, none):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    rows = [(r["doc_id"], r["text"]) for r in docs.orderBy("doc_id").collect()]
    same: dict[str, str] = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert same.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    long = [r for r in found.values() if r["n_chars"] > 400]
    assert np.median([r["near_edited"] for r in long]) > 0.6 > 0.1 > np.median([r["near_next"] for r in long])
    assert fingerprints.edited_fingerprints(odd).count() == odd.count()
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_mix_reaches_its_targets(spark, odd, none):
    assert mixing.share_out([100, 10, 0], [1.0, 2.0, 3.0]) == [80.0, 30.0, 0.0]
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    mixed = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    sources = mixed.groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (sources["size"] == sources["source_size"]).all()
    assert ((sources["taken"] / sources["target"] - 1).abs() < 0.02).all()
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.take_copies(odd).columns == odd.columns
    assert mixing.mix(none).count() == 0


def test_pipeline_runs_over_odd_rows(spark, odd, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(6, 1, 0), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "piece", "sequence_id", "offset", "ids"} <= set(packed.columns)


def test_pipeline_keeps_whole_clean_documents(spark, tmp_path, vocabulary):
    pipeline = pytest.importorskip("corpus_pipeline")
    texts = {i: prose(i, 120 + i) for i in range(40)}
    # Made-up junk, a copy and a near copy.
    texts |= {40: "# $ % " * 60, 41: "short", 42: texts[3], 43: texts[4] + " end"}
    rows = [(i, t, "xx", "s", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = sorted(map(tuple, pipeline.run(spark, str(tmp_path)).select("doc_id", "piece", "ids").collect()))
    assert {p[0] for p in pieces} == set(range(40))
    coder = Tokenizer.from_file(vocabulary)
    for doc_id, _, ids in pieces:
        want = [*coder.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids, "<u4").tolist() == want
