"""Each operator against a plain version of its rule, on small rows made up for the test."""

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servicegrid.llm import (
    bpe, fingerprints, html, language, language_model, packing, quality, repeats, sharding, similarity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, end string, fill string"


def prose(seed: int, words: int) -> str:
    rnd = np.random.default_rng(seed)
    letters = list("abcdefghijklmnopqrstuvwxyzéñ")
    return " ".join("".join(rnd.choice(letters, rnd.integers(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated lines, long words, NULL and empty texts."""
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split()
    texts = [base, base, " ".join(words[:150] + ["changed"] + words[151:]), None, "", " \n\t ", "one two", "one two"]
    texts += [f"{prose(i, 80)}\n{passage} {prose(100 + i, 40)}." for i in range(10, 16)]
    texts += ["same line here\n" * 40, "a" * 3000, "<b>#1</b> & $5 |*%\nx y z x y z\n x y z", "ß É ﬁ 👍🏽 \x1c x", prose(3, 4000)]
    return [(i * 7, t, "en", None if i % 3 else "site", None, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_statistics(docs, rows):
    got = by_id(quality.line_quality(docs))
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words, r = WORD.findall(text or ""), got[doc_id]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_lines_shared_by_many_documents_go(spark):
    rows = [(i, f"{prose(i, 60)}\nAll rights reserved 20{i:02}", "en", "s", None, "", "") for i in range(30)]
    rows += [(99, "All  rights reserved 1999\n" + prose(99, 2), "en", "s", None, "", "")]
    copies = [(200 + i, prose(500, 60) + "\n" + prose(501, 5), "en", "s", None, "", "") for i in range(40)]
    docs = spark.createDataFrame(rows + copies, SCHEMA)
    verdicts = quality.line_quality(docs)
    got = by_id(verdicts)
    assert all(got[i].removed_lines == [1] and got[i].kept for i in range(30))
    assert got[99].removed_lines == [0] and not got[99].kept
    assert all(got[200 + i].kept and not got[200 + i].removed_lines for i in range(40))
    texts = by_id(quality.without_common_lines(docs, verdicts))
    assert texts[3].text == prose(3, 60) and set(texts) == {*range(30), *range(200, 240)}


def test_long_notices_do_not_hide_other_shared_lines(spark):
    notices, menu = [prose(900, 50), prose(901, 45)], "home news sport weather contact"
    rows = [(i, "\n".join([*notices[: 1 + i // 50], menu, *(prose(1000 * i + k, 20) for k in range(6))]), "en", "s", None, "", "") for i in range(100)]
    thin = [(200 + i, "\n".join([*notices, menu, prose(700 + i, 9)]), "en", "s", None, "", "") for i in range(30)]
    got = by_id(quality.line_quality(spark.createDataFrame(rows + thin, SCHEMA)))
    assert all(got[i].removed_lines == list(range(2 + i // 50)) and got[i].kept for i in range(100))
    assert all(got[200 + i].removed_lines == [0, 1, 2] and not got[200 + i].kept for i in range(30))
    one = [(i, "\n".join([notices[0], menu, prose(i, 30)]), "en", "s", None, "", "") for i in range(40)]
    got = by_id(quality.line_quality(spark.createDataFrame(one, SCHEMA)))
    assert all(r.removed_lines == [0, 1] for r in got.values())


def test_language(spark, docs, empty):
    tongues = {"en": "the and of with that from this have which were", "fr": "le la les des une dans pour que avec sont"}
    rows = []
    for i in range(80):
        lang = "en" if i % 2 else "fr"
        words = np.random.default_rng(i).choice(tongues[lang].split(), 40)
        rows.append((i, " ".join(words), lang, None, None, "", ""))
    known = spark.createDataFrame(rows, SCHEMA)
    dictionaries = language.fit_dictionaries(known.where(~language.held_out()))
    got = by_id(language.identify_language(known, dictionaries))
    assert all(got[r[0]].lang_pred == r[2] for r in rows)
    odd = by_id(language.identify_language(docs, dictionaries))
    assert odd[21].lang_pred == odd[28].lang_pred == "und" and odd[21].score == 0
    assert language.fit_dictionaries(empty) == {}
    assert {r.lang_pred for r in language.identify_language(known, {}).collect()} == {"und"}


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = [(i, prose(i, 5 + i % 90), None, None, None, "", "") for i in range(1500)]
    rows += [(5000 + i, "copied text " * 8, None, None, None, "", "") for i in range(700)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 8).collect()
    sizes = {r[0]: len(r[1].encode()) + 1 for r in rows}
    assert all(r["size"] == sizes[r.doc_id] for r in placed)
    assert all(r.text_crc32 == zlib.crc32(dict((x[0], x[1]) for x in rows[:5])[r.doc_id].encode()) for r in placed if r.doc_id < 5)
    bytes_of, slots = {}, {}
    for r in placed:
        bytes_of[r.shard] = bytes_of.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(bytes_of) == list(range(8)) and max(bytes_of.values()) < 1.08 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs, 8).count() == docs.count()
    assert sharding.shard_documents(empty, 8).count() == 0


@pytest.mark.parametrize("others", [1200, 0])
def test_large_groups_of_equal_texts_are_divided_evenly(spark, others):
    rows = [(i, prose(i, 30), None, None, None, "", "") for i in range(others)]
    share = sum(len(r[1].encode()) + 1 for r in rows) // 2 or 80_000
    rows += [(5000 + i, "copied text " * 8, None, None, None, "", "") for i in range(share // 97)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 8)
    sizes = [r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.08 * min(sizes)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy, now</div>"
        "<article><h1>Head &amp; tail</h1><p>One,\n two<b>!</b><p>Three &eacute;</p><aside>no</aside>"
        "<section class='comments'><p>I, like, this, a, lot</p></section></article><footer>&copy; x</footer></body></html>"
    )
    assert html.main_text(page) == "Head & tail One, two! Three é"
    assert [html.main_text(x) for x in (None, "", "<nav>x</nav>", "<p>Only", "a < b")] == ["", "", "", "Only", "a < b"]
    assert html.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    pages = spark.createDataFrame([(1, None, page), (2, "u", None)], "page_id bigint, url string, html string")
    assert by_id(html.extract_main_text(pages), "page_id")[2].text == ""


@pytest.mark.parametrize("wrapper", [
    "div class='has-sidebar'", "div id='content-sidebar-wrap'", "article class='category-social comments-open'", "article class='social'", "div class='widget'",
])
def test_names_of_wrappers_do_not_drop_the_article(wrapper):
    story = "The river rose overnight, and the lower fields were under water by noon."
    page = f"<{wrapper}><p>{story}</p><div class='share-buttons'>Share, now</div></{wrapper.split()[0]}><div class='x sidebar'><p>Other, news</p></div>"
    assert html.main_text(page) == story


@pytest.mark.parametrize("name", ["advert-box", "cookie-consent", "comment-thread", "user-comments", "site-header", "related_links"])
def test_compound_names_of_boilerplate(name):
    page = f"<div><p>The river rose overnight, and the fields flooded.</p><div class='{name}'><p>Something, else</p></div></div>"
    assert html.main_text(page) == "The river rose overnight, and the fields flooded."


@pytest.mark.parametrize("block", ["div", "section", "div class='part'"])
def test_short_last_block_of_an_article_stays(block):
    end = f"</{block.split()[0]}>"
    long = "<p>The river rose overnight, and the lower fields, roads, and yards were under water by noon.</p>" * 4
    for longer in (1, 2):
        page = "<body>" + f"<{block}>{long}{end}" * longer + f"<{block}><p>It fell again.</p>{end}</body>"
        assert html.main_text(page).endswith("by noon. It fell again.")


def paragraphs(text):
    """Lines, the long ones divided after the first end of a sentence beyond 128 characters."""
    found = set()
    for line in text.split("\n"):
        while line:
            end = 128
            while end < min(len(line), 384) and line[end] not in ".!?":
                end += 1
            while end < len(line) and line[end] in ".!?":
                end += 1
            found.add(line[:end].strip(" "))
            line = line[end:]
    return found - {""}


def test_stored_fingerprints_tell_versions_apart(spark):
    """Texts of many paragraphs with a few changed, removed or added ones; made up for the test."""
    lines = [prose(500 + i, 12) for i in range(60)]
    versions = [(i, "\n".join(lines), "\n".join([*lines[: 60 - i], *(f"new {i} {j}" for j in range(i % 3))])) for i in range(8)]
    compared = fingerprints.compare_versions(spark.createDataFrame(versions, "doc_id long, text string, edited string"), "text", {"edited": "edited"})
    told = fingerprints.likeness(compared, "fingerprint", "edited_fingerprint").collect()
    for r in told:
        assert r.near_edited == pytest.approx((60 - r.doc_id) / (60 + r.doc_id % 3))
        assert r.likeness in (None, pytest.approx(r.near_edited))
    assert sum(r.likeness is not None for r in told) >= 6


def test_fingerprints(docs, rows, empty):
    pairs = by_id(fingerprints.with_next(docs))
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for row, following in zip(order, order[1:] + order[:1]):
        assert pairs[row[0]].next_text == (following[1] or "")
    compared = fingerprints.compare_versions(fingerprints.with_next(docs), "text", {"next": "next_text"})
    assert len(set(compared.columns)) == len(compared.columns)
    for r in fingerprints.likeness(compared, "fingerprint", "next_fingerprint").collect():
        own, following = paragraphs(r.text), paragraphs(r.next_text)
        assert len(r.next_apart) == len(set(r.next_apart)) == len(own ^ following)
        exact = len(own & following) / len(own | following) if own | following else 1.0
        assert r.near_next == pytest.approx(exact)
        assert r.likeness is None or r.likeness == pytest.approx(exact)
        assert (r.fingerprint == r.next_fingerprint) == (own == following)
    assert fingerprints.with_next(empty).count() == 0


def test_packing(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path)
    placed = packing.pack(pieces, chunk_pieces=5, fan_in=2).collect()
    sequences, tokens = {}, {}
    for r in placed:
        assert len(r.ids) == 4 * r.length and (r.length == 1024 or r.piece == 0)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        tokens.setdefault(r.doc_id, []).append((r.start, list(np.frombuffer(r.ids, "<u4"))))
    for doc_id, text, *_ in rows:
        assert sum((ids for _, ids in sorted(tokens[doc_id])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for spans in sequences.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0 and sum(spans[-1]) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in placed) // 1024) + 2
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


@pytest.mark.parametrize("block", [256, 3])
def test_near_duplicates(spark, docs, rows, empty, block):
    chain = prose(9, 120).split()
    more = [(1000 + i, " ".join(chain[2 * i :] + [f"new{i}"] * (2 * i)), None, None, None, "", "") for i in range(12)]
    every = [*rows, *more]
    grams = {}
    for doc_id, text, *_ in every:
        w = WORD.findall(text or "")
        grams[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    texts, first = {r[0]: r[1] or "" for r in every}, {}
    for doc_id in sorted(texts):
        first.setdefault(texts[doc_id], doc_id)
    different = list(first.values())
    links = {a: {b for b in different if a != b and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])} for a in different}
    got = by_id(similarity.near_duplicates(spark.createDataFrame(every, SCHEMA), block=block))
    for doc_id, text in texts.items():
        r, reached, waiting = got[doc_id], set(), [first[text]]
        while waiting:
            reached.add(a := waiting.pop())
            waiting += links[a] - reached
        assert (r.copy_of, r.n_links, r.class_id) == (first[text], len(links[first[text]]), min(reached)), doc_id
    assert similarity.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("windows, shard_bytes", [(20_000, 4 << 20), (1, 4 << 20), (20_000, 500)])
def test_repeated_passages(docs, rows, empty, windows, shard_bytes):
    got = by_id(repeats.remove_repeats(docs, shard_windows=windows, shard_bytes=shard_bytes))
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = {}
    for text in data.values():
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert got[doc_id].kept_bytes == np.frombuffer(text, np.uint8)[~gone].tobytes(), doc_id
        assert sum(r.end - r.first for r in got[doc_id].removed) == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.without_repeats(docs).count() == len(rows)


def test_byte_pair_round_trip(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(bpe.decode_tokens(bpe.encode_text(docs, path), path))
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].token_ids == ids and got[doc_id].text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_text(empty, path).count() == 0


def test_words_stay_merged_when_runs_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_RUNS", 5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.BytePairEncoder(f.read())
    texts = ["river,stone stone,river river,river stone,stone river,stone,river stone,river,stone"]
    first = encoder.encode(texts)[0].tolist()
    merged, merge = [], encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda word: merged.append(word) or merge(word))
    assert encoder.encode(texts)[0].tolist() == first and merged == []


def test_cross_entropy_difference_ranks_held_out_text(spark, empty):
    good, bad = "river stone field cloud meadow forest".split(), "buy cheap offer click winner prize".split()
    rows = []
    for i in range(200):
        words = np.random.default_rng(i).choice(good if i % 2 else bad, 30)
        rows.append((i, " ".join(words), None, None, None, "", ""))
    docs = spark.createDataFrame([*rows, (999, None, None, None, None, "", "")], SCHEMA)
    got = by_id(language_model.cross_entropy_difference(docs, F.expr("doc_id % 4 = 1")))
    unseen = [got[i].score for i in range(200) if i % 4 == 3]
    assert min(unseen) > max(got[i].score for i in range(0, 200, 2))
    assert got[999].score is None and got[999].n_words == 0
    assert language_model.cross_entropy_difference(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("slice_bytes, part_ngrams", [(4 << 20, 1 << 19), (900, 50)])
def test_cross_entropy_difference_counts_every_ngram(docs, rows, slice_bytes, part_ngrams):
    texts = {i: [w.translate(LOWER) for w in WORD.findall(t or "")] for i, t, *_ in rows}
    target = {i for i in texts if i % 2}
    vocabulary = len({w for words in texts.values() for w in words})

    def counts(ids):
        words = Counter(w for i in ids for w in texts[i])
        pairs = Counter(p for i in ids for p in zip(["", *texts[i]], texts[i]))
        contexts = Counter(w for i in ids for w in ["", *texts[i]][: len(texts[i])])
        return words, pairs, contexts

    def loss(doc_id, ids):
        words, pairs, contexts = counts(ids - {doc_id})
        total = 0.0
        for before, word in zip(["", *texts[doc_id]], texts[doc_id]):
            single = (words[word] + 1) / (words.total() + vocabulary)
            total -= np.log(0.6 * (pairs[before, word] + single) / (contexts[before] + 1) + 0.4 * single)
        return total / len(texts[doc_id])

    got = by_id(language_model.cross_entropy_difference(docs, F.expr("doc_id % 2 = 1"), slice_bytes, part_ngrams))
    assert {i: r.n_words for i, r in got.items()} == {i: len(words) for i, words in texts.items()}
    for i, words in texts.items():
        assert got[i].score == (pytest.approx(loss(i, set(texts)) - loss(i, target), abs=1e-9) if words else None)


def test_words_of_a_large_slice_are_hashed_in_little_memory():
    texts = pa.array([prose(1, 2000), None, "", "ONE one"] * 600)
    n_bytes = texts.nbytes
    tracemalloc.start()
    try:
        hashes, rows = language_model._hashed_words(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_bytes > language_model.SLICE_BYTES * 0.8 and peak < 20 * n_bytes
    assert np.bincount(rows, minlength=len(texts)).tolist() == [2000, 0, 0, 2] * 600
    assert (hashes.reshape(600, 2002) == hashes[:2002]).all() and hashes[-1] == hashes[-2]


def test_target_documents_can_be_named_by_a_table(spark, docs, rows, monkeypatch):
    named = [i for i, *_ in rows if i % 2] + [rows[1][0]] * 2 + [-5, None]
    ids = spark.createDataFrame([(i,) for i in named], "doc_id long")
    joined = docs.join(ids.withColumn("named", F.lit(True)), "doc_id", "left")
    want = language_model.cross_entropy_difference(joined, F.col("named"), 900, 50).collect()
    read, seen = language_model._word_slices, []
    monkeypatch.setattr(language_model, "_word_slices", lambda texts, size: seen.append(texts) or read(texts, size))
    got = language_model.cross_entropy_difference(docs, ids, 900, 50).collect()

    def order(row):
        return row.doc_id, row.n_words

    assert len(got) == len(want) > len(rows)
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        assert order(a) == order(b) and a.score == (None if b.score is None else pytest.approx(b.score, abs=1e-12))
    # The texts are read in place, not moved to meet the ids.
    assert "Join" not in seen[0]._jdf.queryExecution().executedPlan().toString()
