"""Importance resampling and the audit of sources against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from churnlens.llm import divergence, importance
from churnlens.llm.executors import ship_library

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """``doc_id, text, lang, source``: prose with copies, odd texts and nulls in every column but the id."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcDEé1", k=rng.randint(1, 9))) for _ in range(120)] + ["z" * 50, "Ünder", "漢字"]
    prose = lambda n: "".join(w + rng.choice([" ", ", ", "-", "\n", "  "]) for w in rng.choices(words, k=n))
    texts = [None, "", " ,.", "One", "a_b`c{d", "漢字 漢字"] + [prose(rng.choice([5, 19, 20, 60])) for _ in range(150)]
    texts += texts[20:30]
    langs, sources = ["en", "de", None, ""], ["web", "news", "Ümlaut", None, "forum"]
    return [(i, t, rng.choice(langs[:2] * 6 + langs), rng.choice(sources)) for i, t in enumerate(texts)]


def test_interned_strings_share_a_slot_only_if_equal():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"abc", k=rng.randint(1, 40))) for _ in range(3000)]
    lengths = np.array([len(w) for w in words])
    strings = importance.Strings(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert strings.hashes().tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    slots, owner = importance.interned(strings)
    assert len(set(zip(words, slots.tolist()))) == len(set(words)) == len(set(slots.tolist()))
    assert all(words[owner[s]] == w for s, w in zip(slots.tolist(), words))


def ngrams(text: str | None) -> tuple[int, list[bytes]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]).encode() for n in (1, 2) for i in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_calculation(spark, rows):
    ship_library(spark)
    target = [("the target é1 " + r[1],) for r in rows[40:50]] + [(None,)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, weight int")
    found = importance.resample(docs.repartition(3), spark.createDataFrame(target, "text string")).collect()
    source_counts, target_counts = (
        Counter(zlib.crc32(g) % 10_000 for t in texts for g in ngrams(t)[1])
        for texts in ([r[1] for r in rows], [t for t, in target])
    )
    s_all, t_all = (sum(c.values()) + 10_000 for c in (source_counts, target_counts))
    gain = lambda b: math.floor(1000 * math.log((target_counts[b] + 1) * s_all / ((source_counts[b] + 1) * t_all)))
    want, able = {}, []
    for doc_id, text, *_ in rows:
        n_words, grams = ngrams(text)
        weight = sum(gain(zlib.crc32(g) % 10_000) for g in grams) // max(1, len(grams))
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[doc_id] = [len(grams), weight, score, None]
        able += [(-score, doc_id)] * (n_words >= 20)
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) // 4], 1):
        want[doc_id][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs.limit(9), docs.limit(0)).count() == 9


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s in own:
            pair = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s]
            term = [(p[s][t] - q[t], t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pair, None), ("term", term, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


@pytest.mark.parametrize("block_terms, block_sources", [(4096, 64), (7, 2)])
def test_audit_equals_a_plain_calculation(spark, rows, block_terms, block_sources):
    ship_library(spark)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, term string")
    found = divergence.audit_sources(docs.repartition(3), 10, 20, block_terms, block_sources).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_audit(rows, 10, 20)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
