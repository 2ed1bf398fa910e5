"""Importance resampling: draw the documents that most resemble a target collection.

Word n-grams are counted in hash buckets over all documents and over the target. A bucket's gain is
the logarithm of how much more often the target uses it, and a document's weight is the mean gain of
its n-grams. Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement with odds that follow the weights.

The n-grams of a batch are interned in an open-addressed table: the XXH64 hash of an n-gram names its
first slot, its bytes are compared with those of the slot's owner, and another n-gram moves on to the next slot.
Each distinct n-gram is thus put into its bucket once, and the slot numbers of all occurrences
count it or look up its gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of, utf8_bytes
from churnlens.llm.word_bytes import LETTERS, word_table, words_of
from churnlens.operators.ranking import in_order
from churnlens.sources.working_tables import WorkingTables

BUCKETS = 10_000
WORD = word_table(b"0123456789" + LETTERS)
# Texts are handled in slices of this many bytes; an n-gram is interned once in each.
SLICE_BYTES = 2 << 20
SCALE = 1000
P1, P2, P3, P4, P5 = map(
    np.uint64,
    (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5),
)


class Strings:
    """Runs of bytes in one buffer, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.raw = np.ascontiguousarray(np.append(data, np.zeros(8, np.uint8)))
        self.eights = np.ndarray((len(data) + 1,), "<u8", self.raw, strides=(1,))
        self.starts, self.lengths = starts, lengths

    def part(self, which: np.ndarray, offset: int) -> np.ndarray:
        """Up to eight bytes of each string from ``offset`` on, as a number; bytes past its end are zero."""
        left = np.minimum(self.lengths[which] - offset, 8).astype(np.uint64)
        return self.eights[self.starts[which] + offset] & ~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left)

    def hashes(self) -> np.ndarray:
        """XXH64 of every string with seed 0."""
        turned = lambda x, n: x << np.uint64(n) | x >> np.uint64(64 - n)
        out = P5 + self.lengths.astype(np.uint64)
        for offset in range(0, 32, 8):
            at = np.flatnonzero((self.lengths >= offset + 8) & (self.lengths < 32))
            lane = turned(self.part(at, offset) * P2, 31) * P1
            out[at] = turned(out[at] ^ lane, 27) * P1 + P4
        tail = self.lengths & ~7
        at = np.flatnonzero((self.lengths & 4 > 0) & (self.lengths < 32))
        four = self.eights[self.starts[at] + tail[at]] & np.uint64(0xFFFFFFFF)
        out[at] = turned(out[at] ^ four * P1, 23) * P2 + P3
        tail += self.lengths & 4
        for i in range(3):
            at = np.flatnonzero((self.lengths & 3 > i) & (self.lengths < 32))
            out[at] = turned(out[at] ^ self.raw[self.starts[at] + tail[at] + i] * P5, 11) * P1
        out = (out ^ out >> np.uint64(33)) * P2
        out = (out ^ out >> np.uint64(29)) * P3
        out ^= out >> np.uint64(32)
        for i in np.flatnonzero(self.lengths >= 32).tolist():
            out[i] = xxhash.xxh64_intdigest(self.raw[self.starts[i] : self.starts[i] + self.lengths[i]])
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether strings ``a`` hold the same bytes as strings ``b``, one by one."""
        same = self.lengths[a] == self.lengths[b]
        at, offset = np.flatnonzero(same & (a != b)), 0
        while len(at):
            alike = self.part(a[at], offset) == self.part(b[at], offset)
            same[at[~alike]] = False
            offset += 8
            at = at[alike & (self.lengths[a[at]] > offset)]
        return same


def interned(strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every string in an open-addressed table, and by slot a string that it stands for.

    Equal strings share a slot and others never do. Free slots hold -1.
    """
    hashes = strings.hashes()
    size = 1 << max(1, 2 * len(hashes)).bit_length()
    slot = (hashes & np.uint64(size - 1)).astype(np.int64)
    owner = np.full(size, -1)
    seeking = np.arange(len(hashes))
    while len(seeking):
        at = slot[seeking]
        free = owner[at] < 0
        owner[at[free]] = seeking[free]
        other = owner[at]
        found = hashes[other] == hashes[seeking]
        found[found] = strings.equal(other[found], seeking[found])
        seeking = seeking[~found]
        slot[seeking] = slot[seeking] + 1 & size - 1
    return slot, owner


def features_of(texts: pa.Array, most_words: int) -> tuple[Strings, np.ndarray, np.ndarray]:
    """All runs of up to ``most_words`` words, the text of each, and the number of words by text."""
    words, bounds, text = words_of(*utf8_bytes(texts), WORD)
    starts, ends, owner = [], [], []
    for n in range(1, most_words + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])
        starts.append(bounds[first])
        ends.append(bounds[first + n] - 1)
        owner.append(text[first])
    starts = np.concatenate(starts)
    strings = Strings(words, starts, np.concatenate(ends) - starts)
    return strings, np.concatenate(owner), np.bincount(text, minlength=len(texts))


def buckets_of(strings: Strings, owner: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each used slot's string, by slot; 0 for free slots."""
    out, raw = np.zeros(len(owner), np.int64), strings.raw.tobytes()
    used = np.flatnonzero(owner >= 0)
    starts = strings.starts[owner[used]]
    spans = zip(starts.tolist(), (starts + strings.lengths[owner[used]]).tolist())
    out[used] = [zlib.crc32(raw[a:b]) % buckets for a, b in spans]
    return out


def bucket_counts(texts: DataFrame, text_column: str = "text", most_words: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            strings, _, _ = features_of(texts_of(batch, "text"), most_words)
            slot, owner = interned(strings)
            uses = np.bincount(slot, minlength=len(owner))
            np.add.at(total, buckets_of(strings, owner, buckets), uses)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the logarithm of its share in the target over its share in the source."""
    share = lambda counts: (counts + 1.0, float(counts.sum() + len(counts)))
    (s, all_s), (t, all_t) = share(source), share(target)
    return np.floor(SCALE * np.log(t * all_s / (s * all_t))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, most_words: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            strings, text, n_words = features_of(texts_of(batch, "text"), most_words)
            slot, owner = interned(strings)
            own = gain[buckets_of(strings, owner, len(gain))][slot]
            n = np.bincount(text, minlength=len(batch))
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, text, own)
            columns = [batch.column("doc_id"), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(seed: int, doc_id: Column) -> Column:
    """Noise that depends on the seed and the id alone, so that every run draws the same documents."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(even)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    most_words: int = 2,
    buckets: int = BUCKETS,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    ``target`` has a ``text_column`` too. Of the documents with at least ``least_words`` words,
    ``percent`` in a hundred are drawn, rounded down: those with the highest scores, ties to smaller ids. ``rank`` numbers them
    from 1 and is null for the others. Words are runs of letters, digits and characters beyond
    ASCII. A null text has no words and weighs 0. Null ids come first among ties, and rows that repeat an id
    are drawn one by one. Other columns are ignored; an empty table gives an empty result, and an empty target weighs
    rare n-grams most.
    """
    tables = WorkingTables(docs.sparkSession, "importance")
    gain = gains(bucket_counts(docs, text_column, most_words, buckets), bucket_counts(target, text_column, most_words, buckets))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    weighed = weigh(rows, gain, most_words).withColumn("score", F.col("weight") + gumbel(seed, F.col("doc_id")))
    weighed = tables.store(weighed.withColumn("fit", F.col("n_words") >= least_words))
    drawn = weighed.where("fit").count() * percent // 100
    placed = in_order(weighed, F.desc("fit"), F.desc("score"), "doc_id")
    rank = F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
