"""The jobs over whole tables, and every stage of the corpus pipeline, on the folder of odd rows.

Results are compared with plain calculations over the same tables, digests and check sums included.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm import jobs


@pytest.fixture(scope="module")
def documents(spark, odd_dir) -> dict:
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_packed_documents(spark, odd_dir, documents):
    plain = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in jobs.packed_documents(spark, odd_dir).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(documents)
    for doc_id, text in documents.items():
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [1], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids) and {r.doc_tokens for r in own} == {len(ids)}


def test_encoded_documents(spark, odd_dir, documents):
    plain = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    plain.no_truncation()
    for r in jobs.encoded_documents(spark, odd_dir).collect():
        ids = plain.encode(documents[r.doc_id], add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False).encode()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))


def test_exact_duplicate_documents(spark, odd_dir, documents):
    copies = defaultdict(list)
    for doc_id, text in documents.items():
        copies[text].append(doc_id)
    rows = jobs.exact_duplicate_documents(spark, odd_dir).collect()
    assert len(rows) == len(documents)
    for r in rows:
        text = documents[r.doc_id]
        own = copies[text]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(own), len(own), r.doc_id == max(own), sha(text.encode()))


def test_near_duplicate_documents_agree_in_exact_copies(spark, odd_dir, documents):
    rows = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, odd_dir).collect()}
    first = {}
    for doc_id in sorted(documents):
        own = rows[first.setdefault(documents[doc_id], doc_id)]
        assert (rows[doc_id].fingerprint, rows[doc_id].component_id) == (own.fingerprint, own.component_id)
        assert len(own.fingerprint) == 16 and own.component_id <= doc_id


def test_archived_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = jobs.archived_pages(spark, odd_dir).collect()
    assert {r.page_id for r in rows} == set(pages)
    for r in rows:
        payload = pages[r.page_id]
        original = first[payload]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


@pytest.mark.parametrize("job, folds, held", [("document_languages", 4, 2), ("document_quality", 3, 1), ("document_toxicity", 5, 0)])
def test_scores_and_folds(spark, odd_dir, documents, job, folds, held):
    rows = getattr(jobs, job)(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(documents)
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)


def test_documents_without_repeats(spark, odd_dir, documents):
    rows = {r.doc_id: r for r in jobs.documents_without_repeats(spark, odd_dir).collect()}
    seen = set()
    for doc_id in sorted(documents):
        data = documents[doc_id].encode()
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                gone[i] += 1
                gone[i + 100] -= 1
            seen.add(string)
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        r = rows[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), int(gone.sum()), spans, sha(kept))


def test_pipeline_stages(spark, odd_dir):
    docs = jobs.read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_without_documents(spark, odd_dir, name, stage):
    assert stage(spark, jobs.read_table(spark, odd_dir, "documents").limit(0), odd_dir).count() == 0
