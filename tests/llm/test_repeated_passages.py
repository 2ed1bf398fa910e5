"""Removal of repeated passages against a plain search over all windows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlens.llm import common_prefixes, repeated_passages
from churnlens.llm.executors import ship_library


def test_classes_hold_the_places_that_agree():
    rng = random.Random(1)
    for turn in range(200):
        least = rng.randint(1, 12)
        letters = b"ab" if turn % 2 else b"abcde"
        texts = {bytes(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 12))}
        data = b"".join(t + b"\xff" for t in texts)
        classes = common_prefixes.shared_classes(np.frombuffer(data, np.uint8), least)
        around = data * (least // len(data) + 2)
        strings = [around[i : i + least] for i in range(len(data))]
        assert len(set(zip(strings, classes.tolist()))) == len(set(strings)) == len(set(classes.tolist()))


def without_repeats(docs: list[tuple], least: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            if data[i : i + least] in seen:
                gone[i : i + least] = b"\1" * least
            seen.add(data[i : i + least])
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), [len(r) for r in gone.split(b"\0") if r])
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Random texts with shared passages and copies, odd texts, and one null id."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(80) for _ in range(6)]
    texts = [None, "", "a" * 5000, "xyz" * 700, "é" * 400, "a" * 99, "a" * 100]
    for _ in range(80):
        passage, begin = rng.choice(shared), rng.randrange(200)
        texts.append(prose(rng.randint(1, 60)) + passage[begin : begin + rng.randint(50, 300)] + prose(rng.randint(1, 60)))
    texts += texts[10:20]
    return [(i if i != 5 else None, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least", [100, 30])
@pytest.mark.parametrize("most_segments", [1 << 14, 2])  # 2: nearly every anchor is split
def test_repeats_go_and_everything_else_stays(spark, docs, least, most_segments):
    ship_library(spark)
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, key string, start int")
    found = repeated_passages.remove_repeats(rows.repartition(4), least, most_segments=most_segments).collect()
    want = without_repeats(docs, least)
    assert {r.doc_id: (bytes(r.kept), [x.length for x in r.removed]) for r in found} == want
    assert all(r.n_bytes == len(r.kept) + sum(x.length for x in r.removed) for r in found)
    assert repeated_passages.remove_repeats(rows.limit(0), least).count() == 0


def test_rows_that_repeat_an_id(spark):
    ship_library(spark)
    long, other = "one long text, " * 10, "a text of its own. " * 2
    rows = spark.createDataFrame([(1, long), (1, long), (2, other), (2, long)], "doc_id long, text string")
    found = sorted((r.doc_id, len(r.kept)) for r in repeated_passages.remove_repeats(rows, 40).collect())
    assert found[0] == found[1] and found[2:] == [(2, 0), (2, len(other))]
