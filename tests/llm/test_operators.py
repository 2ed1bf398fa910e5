"""Operators for training data against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import chunked_bpe, exact_dedup, language, main_text, packing, permutation_index
from churnlens.llm import labelled as labelled_rows
from churnlens.llm import quality, simhash, toxicity, warc
from churnlens.llm.executors import ship_library

ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "One two.", "a<|endoftext|>B it's I'LL  x\t\r\n  don't,can't.",
    "x   b　c  d 漢字 漢 字 é é 😀 😀 a   ", "word " * 9000, "word " * 9000, "!!! ??? ,,", "12,3 a.b\r\n\r\nc",
]
SCHEMA = "doc_id long, text string, start string, fingerprint string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts and random ones with copies, a null id, and columns named like the results."""
    ship_library(spark)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.choice([3, 40, 3000]))) for _ in range(60)]
    texts += texts[20:40] + [t + " end" for t in texts[20:40]]
    rows = [(i if i != 17 else None, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    ship_library(spark)
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_packing_keeps_every_token_once_without_padding(docs, empty):
    path, plain = tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(parts[doc_id], key=lambda p: p.start)
        assert b"".join(p.token_ids for p in own) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 2048 and total & (total - 1) == 0
    whole = packing.sequences(packing.pack_documents(docs, path)).collect()
    assert sum(s.length for s in whole) == sum(p.length for p in pieces)
    assert all(len(s.token_ids) == 4 * s.length for s in whole)
    assert packing.pack_documents(empty, path).count() == 0


def test_closest_fill_matches_all_subsets():
    rng = random.Random(5)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= 50}
        fill = packing.closest_fill({n: lengths.count(n) for n in lengths}, 50)
        assert all(n <= lengths.count(length) for length, n in fill.items())
        assert sum(length * n for length, n in fill.items()) == max(sums)


@pytest.mark.parametrize("mean_chunk_bytes", [1, 4, 64])
def test_chunked_encoding_equals_the_tokenizer(docs, empty, mean_chunk_bytes):
    path, plain = tokenizer("byte_bpe_50k.json")
    encoded = chunked_bpe.encode_texts(docs, path, mean_chunk_bytes=mean_chunk_bytes)
    found = {r.doc_id: r for r in chunked_bpe.decode_texts(encoded, path).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].token_ids == np.array(ids, "<u4").tobytes()
        assert found[doc_id].text == (text or "")
    assert chunked_bpe.decode_texts(chunked_bpe.encode_texts(empty, path), path).count() == 0


def test_tree_search_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 500), dtype=np.uint64)
    points = np.unique(rng.integers(0, 9, 500).astype(np.uint64) * np.uint64(77777) ^ flips[0] ^ flips[1])
    groups = np.sort(rng.integers(0, 5, len(points)))
    found = {(a, b) for x, y in simhash.BKForest(groups, points).within(2) for a, b in zip(x.tolist(), y.tolist())}
    close = (np.bitwise_count(points[:, None] ^ points) <= 2) & (groups[:, None] == groups)
    assert found == {(a, b) for a, b in np.argwhere(close).tolist() if a != b}


def test_near_duplicates_match_brute_force(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = [r.fingerprint & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for g in set(group):
        members = [r for r, own in zip(rows, group) if own == g]
        least = min((r.doc_id for r in members if r.doc_id is not None), default=None)
        assert {r.component_id for r in members} == {least}
    stays = simhash.keep_one_per_group(docs)
    assert stays.columns == docs.columns
    assert stays.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_exact_duplicates_match_plain_grouping(docs, empty):
    rows = exact_dedup.mark_duplicates(docs).select("row.*", F.col("keep_id").alias("k"), "group_size", F.col("kept").alias("stays"))
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.text or ""].append(r)
    texts = [t or "" for (t,) in docs.select("text").collect()]
    assert {t: len(g) for t, g in groups.items()} == {t: texts.count(t) for t in texts}
    for own in groups.values():
        top = max((r.doc_id for r in own if r.doc_id is not None), default=None)
        assert {(r.k, r.group_size) for r in own} == {(top, len(own))}
        assert [r.doc_id for r in own if r.stays] == [top]
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_archives_hold_each_payload_once(spark, tmp_path):
    ship_library(spark)
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\n\r\n", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://e.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for compression in ("gzip", "none"):
        path = str(tmp_path / compression)
        warc.write_archives(pages, path, compression=compression)
        found = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
        assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, h in enumerate(html)}
        assert {i: r.original_page for i, r in found.items() if r.record_type == "revisit"} == {1: 0, 6: 0, 3: 2}
    warc.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archives(spark, str(tmp_path / "empty")).count() == 0


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies, and so on, for a long sentence. Yes, really.</div>
<div class="content"><h2>Title &amp; more</h2><p>One <a href=x>link</a>ed word,&nbsp;with text that goes on.
<p>Second paragraph, a longer one; it says things. Yes.<ul><li>first<li>second</ul><script>var a="</p>"</script></div>
<div class="comment-list"><p>I think, as a reader, that this is long, and good.</p></div><footer>(c)</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    want = "Title & more One linked word, with text that goes on. Second paragraph, a longer one; it says things. Yes. first second"
    assert main_text.main_text(PAGE) == want
    assert main_text.main_text("") == main_text.main_text("<nav>Home</nav>") == ""
    assert main_text.main_text("<p>a<p>b<br>c") == "a b c"


@pytest.mark.parametrize("wrapper", [
    '<div class="post no-sidebar">', '<div class="entry has-comments">', '<div class="story share-enabled">',
    '<div class="form-page">', '<form id="aspnetForm"><div>', '<div class="sidebar"><div>',
])
def test_a_word_in_a_wrapper_does_not_drop_the_article(wrapper):
    article = "<h1>A title</h1><p>A first paragraph, with a comma.</p><p>A second one; it goes on for a while. Yes.</p>"
    readers = '<div class="comments"><p>I say no.</p><p>Me too.</p></div>'
    found = main_text.main_text(f"<body><nav>Home</nav>{wrapper}{article}</div></div></form>{readers}</body>")
    assert found == "A title A first paragraph, with a comma. A second one; it goes on for a while. Yes."


def test_ratios_leave_out_unmarked_link_lists(monkeypatch):
    links = "".join(f"<li><a>Link {i}</a></li>" for i in range(12))
    page = f"<div class=a1><ul>{links}</ul></div><div class=b2><p>{'A long paragraph, with words. ' * 9}</p><p>{'And more, too. ' * 9}</p></div>"
    assert "Link" not in main_text.main_text(page)
    monkeypatch.setattr(main_text, "content_paths", lambda runs: {path for path, _ in runs})
    assert "Link" in main_text.main_text(page)


@pytest.mark.parametrize("markup", ["<div>", "<b>x", "<div><li></li>", "<i></div>"])
def test_time_does_not_grow_with_the_depth_of_a_page(markup):
    start = time.process_time()
    main_text.main_text(markup * 50_000)
    assert time.process_time() - start < 10


def test_main_text_of_odd_pages(spark):
    ship_library(spark)
    pages = spark.createDataFrame([(1, None, None), (None, "u", PAGE), (2, "u", "<div><p>" * 50)], "page_id long, url string, html string")
    found = main_text.extract_main_text(pages)
    assert {r.page_id: bool(r.text) for r in found.collect()} == {1: False, None: True, 2: False}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def sentences(rng: random.Random, words: str, n: int) -> str:
    return " ".join(rng.choices(words.split(), k=n))


def test_language_of_held_out_texts(spark, empty):
    ship_library(spark)
    own = {"en": "the and with house water thing which there", "de": "der und nicht haus wasser schön durch zwischen"}
    rng = random.Random(1)
    rows = [(i, lang, sentences(rng, own[lang], 30)) for i, lang in enumerate(["en", "de"] * 40)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = [(lang, sentences(rng, own[lang], 12)) for lang in ["en", "de"] * 5] + [("und", None), ("und", ""), ("und", "12 !?")]
    found = spark.createDataFrame(asked, "want string, text string").select("want", language.language_of(F.col("text"), model).alias("f"))
    assert all(r.want == r.f.lang and 0 <= r.f.score <= 1 for r in found.collect())
    nothing = language.fit_languages(empty.select("doc_id", F.lit("en").alias("lang"), "text"))
    assert nothing.identify("text")[0] == "und"


def test_language_distance_equals_a_plain_calculation(monkeypatch):
    monkeypatch.setattr(language, "COUNTED_CHARACTERS", 7)
    rng = random.Random(5)
    texts = [sentences(rng, "wasser  Haus, und the thing é1a x", n) for n in (1, 5, 60)]

    def grams(text: str) -> list[str]:
        c = "".join(x if x.isalpha() else " " for x in f" {text.lower()} ")
        c = " " + " ".join(c.split()) + " "
        found = Counter(c[i : i + n] for n in (1, 2, 3) for i in range(len(c) - n + 1) if c[i : i + n] != " ")
        code = lambda g: sum((0 if x == " " else ord(x)) << 21 * (len(g) - 1 - i) for i, x in enumerate(g)) | {1: language.SINGLE << 42, 2: language.PAIR << 42, 3: 0}[len(g)]
        return [code(g) for g in sorted(found, key=lambda g: (-found[g], code(g)))][:20]

    profiles = [grams(texts[2]), grams(texts[1])]
    codes = np.unique(np.concatenate(profiles))
    ranks = np.full((len(codes), 2), 20)
    for i, own in enumerate(profiles):
        ranks[np.searchsorted(codes, own), i] = np.arange(len(own))
    model = language.LanguageModel(["a", "b"], codes, ranks, 20)
    for text in texts:
        own = grams(text)
        want = [sum(abs(p.index(g) - i) if g in p else 20 for i, g in enumerate(own)) / (20 * len(own)) for p in profiles]
        assert np.allclose(model.distances(text), want)


@pytest.mark.parametrize("rows", [0, 10, 20_000, 20_001, 10**12])
def test_the_fitting_sample_has_its_share_at_any_size(rows):
    share = (labelled_rows.sample_limit(rows, 20_000) + (1 << 63) + 1) / 2**64
    assert share == pytest.approx(min(1, 20_000 / max(rows, 1)), rel=1e-9)


def labelled(spark, texts: list[tuple[str, int]]):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, label int")


def test_quality_of_held_out_texts(spark):
    ship_library(spark)
    rng = random.Random(2)
    good = lambda: sentences(rng, "the river runs by a quiet town and people walk there", 40)
    bad = lambda: " | ".join(sentences(rng, "BUY NOW click here free", 40).split())
    docs, labels = labelled(spark, [(good(), 1) if i % 3 else (bad(), 0) for i in range(150)])
    model = quality.fit_quality(docs, labels)
    asked = spark.createDataFrame([(1, good()), (0, bad()), (1, good()), (None, None)], "want int, text string")
    found = asked.select("want", quality.quality_of(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.want is None or (r.score >= 0.5) == r.want) for r in found)
    none = quality.fit_quality(docs.limit(0), labels)
    assert asked.select(quality.quality_of(F.col("text"), none)).first()[0] == 0.5


def test_word_vectors_come_from_all_documents(spark):
    ship_library(spark)
    texts = ["good words here", "bad words there", "zorgul follows plumbat"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(2)
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, label int")
    found = quality.fit_quality(docs, labels).vectors
    assert np.array_equal(found, quality.word_vectors(quality.context_sums(texts)))
    assert found[quality.Slots().of("zorgul"), : quality.DIMENSIONS].any()


def test_toxic_terms_misspellings_and_quotations(spark):
    ship_library(spark)
    rng = random.Random(4)  # the insults are made-up words
    calm = lambda: sentences(rng, "the river runs by you and a quiet town where people walk there often with dogs", 25)
    docs, labels = labelled(spark, [(f"{calm()} you grumblort {calm()} snarfwit", 1) if i % 4 == 0 else (calm(), 0) for i in range(240)])
    model = toxicity.fit_toxicity(docs, labels)
    assert {"grumblort", "snarfwit"} <= set(model.terms)
    asked = [("you GRUMBLORT go away", 1), ("you grumblert and snarfwits", 1), (calm(), 0), (f'he said "you grumblort" and {calm()}', 0), (None, 0)]
    found = spark.createDataFrame(asked, "text string, want int").select("want", toxicity.toxicity_of(F.col("text"), model).alias("f"))
    rows = found.collect()
    assert [int(r.f.score >= 0.5) for r in rows] == [r.want for r in rows]
    assert rows[1].f.terms == ["grumblort", "snarfwit"]


def test_term_matcher_agrees_with_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(3, 7)))
    terms = [word() for _ in range(12)]
    matcher = toxicity.TermMatcher(terms)
    for w in [word() for _ in range(1500)]:
        best = min((distance(w, t) for t in terms if len(t) >= toxicity.LEAST_MISSPELT or t == w), default=9)
        found = matcher.match(w)
        assert (found[1] if found else 9) == (best if best <= 1 else 9)


def test_quotations_of_any_length_are_told_from_open_terms():
    finder = toxicity.HitFinder(toxicity.ToxicityModel(["zorgul"]))
    filler = "some plain words " * 40
    for left, right in ('""', "“”", "„“", "«»"):
        quotation = f"{left}{filler}zorgul {filler.strip()}{right}"
        assert finder.find(f"He said {quotation} then.")[0] == [0.0, 0.5]
        assert finder.find(f'{quotation} you zorgul, {left}yes{right}.')[0] == [0.5, 0.5]
    assert finder.find('A 5" pipe, you zorgul, and "a quoted zorgul" at 7".')[0] == [0.5, 0.5]
    assert finder.find('"Unclosed. You zorgul! "Yes," they said.')[0] == [0.5, 0.0]


def test_neighbours_against_brute_force(spark):
    ship_library(spark)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 24))
    x[200:260] = x[200]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, shard_rows=500).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r.query_id].append(r)
    assert sorted(by_query) == list(range(0, 1500, 20))
    hits = 0
    for q, own in by_query.items():
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], rtol=0, atol=1e-12)
        hits += len({r.vec_id for r in own} & set(order))
    assert hits >= 0.9 * 20 * len(by_query)
    assert permutation_index.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_vector_take_no_places_from_nearer_ones(spark):
    ship_library(spark)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(2000, 24))
    x[100:1300] = x[0]  # the copies lie before the nearer vectors in every order of pivots
    x[1300:1330] = 3 * (x[0] + 0.3 * rng.normal(size=(30, 24)))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for query, k in ((0, 20), (100, 50)):
        found = permutation_index.nearest_neighbours(vectors, F.col("vec_id") == query, k).orderBy("rank").collect()
        order = np.lexsort((np.arange(2000), -(x * x[query]).sum(axis=1)))
        assert [r.vec_id for r in found] == [i for i in order if i != query][:k]


def test_repeated_queries_and_an_exact_search(spark):
    ship_library(spark)
    x = np.random.default_rng(12).normal(size=(600, 48))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, shard_rows=200, candidate_share=1.0)
    own = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        own[r.query_id].append(r.vec_id)
    for query, got in own.items():
        ids = np.append(np.arange(600), 0)
        order = np.lexsort((ids, -(x[ids] * x[query]).sum(axis=1)))
        assert got == [int(ids[i]) for i in order if ids[i] != query][:20]


def test_neighbours_in_full_shards_against_brute_force(spark):
    ship_library(spark)
    rng = np.random.default_rng(10)
    n = 2 * permutation_index.SHARD_ROWS
    x = rng.normal(size=(n, 128))  # without clusters, pivots tell little about nearness
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    embedding = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, 128), pa.int32()), x.ravel())
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": embedding}))
    found = permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 200 == 0).toArrow()
    pairs = set(zip(found.column("query_id").to_pylist(), found.column("vec_id").to_pylist()))
    queries = np.arange(0, n, 200)
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    hits = sum((q, i) in pairs for q, own in zip(queries.tolist(), nearest.tolist()) for i in own)
    assert hits >= 0.95 * nearest.size


def test_a_vector_of_another_length_does_not_displace_the_others(spark):
    ship_library(spark)
    ids = [r.id for r in spark.range(50).orderBy(F.xxhash64("id")).collect()]
    # The malformed vector is made up for the test; it comes first in the order that pivots are picked in.
    rows = [(i, [1.0, 2.0] if i == ids[0] else [1.0, float(i), 3.0]) for i in ids]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(vectors, F.lit(True), k=60).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in ids[1:] for b in ids[1:] if a != b}
