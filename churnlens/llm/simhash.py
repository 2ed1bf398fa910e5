"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

Texts whose 64-bit fingerprints differ in few bits belong together. Two fingerprints within
the radius agree on at least two of ``radius + 2`` blocks of bits, so the distinct fingerprints
are dealt out by every pair of blocks and each group is searched on its own. A group's
fingerprints form a BK-tree: a child hangs below its parent under their Hamming distance d,
and a search that is at distance e from the parent follows only edges with |d - e| within the
radius. Trees grow with the corpus, so each travels to the task that needs it instead of being
sent to every executor.

A group passes on one link per member, to the least fingerprint that it reaches, however many
pairs lie within the radius. Equal texts share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of
from churnlens.llm.components import least_of_component
from churnlens.sources.working_tables import WorkingTables

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles, and pairs of a search and a tree node, are handled at most this many at a time.
BLOCK = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: each bit as in most of its shingles' hashes, 0 without words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, BLOCK):
        stop = min(start + BLOCK, last)
        runs = zip(*(words[start + i : stop + i] for i in range(shingle_words)))
        joined = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and the signed 64-bit ``fingerprint`` of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = texts_of(batch, "text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_hash(F.col(text_column)).alias("text_hash"),
        F.col(text_column).alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def text_hash(text):
    """Tells rows with equal ids but different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class BKForest:
    """One BK-tree of distinct 64-bit points for each group, built and searched level by level.

    ``groups`` are sorted group numbers of ``points``. Nodes are points; the first point of a
    group is its root. Children are kept sorted by (parent, distance to the parent).
    """

    def __init__(self, groups: np.ndarray, points: np.ndarray):
        self.points = points
        first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
        self.root = first[np.cumsum(np.diff(groups, prepend=groups[:1] - 1) != 0) - 1]
        todo = np.setdiff1d(np.arange(len(points)), first)
        at, edges, children = self.root[todo], [], []
        while len(todo):
            edge = at * 65 + np.bitwise_count(points[todo] ^ points[at])
            keys, place, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(todo[place])
            stays = todo[place][which] != todo
            at, todo = todo[place][which][stays], todo[stays]
        edge = np.concatenate([*edges, np.empty(0, np.int64)])
        order = np.argsort(edge)
        self.edges = edge[order]
        self.children = np.concatenate([*children, np.empty(0, np.int64)])[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of points of one group at most ``radius`` bits apart, in blocks."""
        start = np.arange(len(self.points))
        stack = [(start, self.root)]
        while stack:
            search, node = stack.pop()
            if len(search) > BLOCK:
                stack += [(search[BLOCK:], node[BLOCK:])]
                search, node = search[:BLOCK], node[:BLOCK]
            apart = np.bitwise_count(self.points[search] ^ self.points[node]).astype(np.int64)
            near = (apart <= radius) & (search != node)
            yield search[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            many = high - low
            if many.any():
                shift = np.repeat(low - (np.cumsum(many) - many), many)
                stack.append((np.repeat(search, many), self.children[shift + np.arange(many.sum())]))


def star_links(groups: np.ndarray, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each point to the least point it reaches within its group by close steps."""
    label = np.arange(len(points))
    forest = BKForest(groups, points)
    for a, b in forest.within(radius):
        while True:  # join the trees of labels that these pairs connect
            x, y = label[a], label[b]
            low, high = np.minimum(x, y), np.maximum(x, y)
            if np.array_equal(low, high):
                break
            np.minimum.at(label, high, low)
            while not np.array_equal(label, label[label]):
                label = label[label]
    linked = label != np.arange(len(points))
    return points[linked], points[label[linked]]


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all ``fingerprint`` values at most ``radius`` bits apart."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [np.uint64(x | y).astype(np.int64).item() for x, y in combinations(blocks, 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(np.diff(rows[:, :2], axis=0, prepend=rows[:1, :2] - 1) != 0, axis=1)
            a, b = star_links(np.cumsum(new), rows[:, 2].copy().view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
                held = np.concatenate([held, rows])
                # The last group may go on in the next batch.
                whole = np.flatnonzero(np.any(held[:, :2] != held[-1, :2], axis=1))
                if len(whole):
                    yield links(held[: whole[-1] + 1])
                    held = held[whole[-1] + 1 :]
        if len(held):
            yield links(held)

    dealt = distinct.select(F.explode(keys).alias("key"), "fingerprint").select("key.pair", "key.bits", "fingerprint")
    dealt = dealt.repartition("pair", "bits").sortWithinPartitions("pair", "bits")
    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``max_bits`` bits. A null text is read as empty. Texts without words have fingerprint 0
    and are linked like any other. Rows with a null id take part, and get a null component only
    if every id they reach is null. Repeated rows are kept. An empty table gives an empty result.
    """
    tables = WorkingTables(docs.sparkSession, "near-duplicates")
    rows = tables.store(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = tables.store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = least_of_component(close_links(distinct, max_bits))
    placed = tables.store(
        distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    least = tables.store(placed.groupBy("root").agg(F.min("first").alias("component_id")))
    classes = tables.store(placed.join(least, "root").select("fingerprint", "component_id"))
    return rows.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without all but one text of each near-duplicate group.

    The row with the smallest id stays, among equal ids the one with the smallest text hash;
    rows with a null id stay only where the group has no other. Rows equal in id and text count
    as one row and share its fate. Columns are those of ``docs``.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # Groups without any id are told apart by fingerprint.
    group = [F.col("component_id").alias("g"), F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("f")]
    stays = found.groupBy(*group).agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash").alias("stays")
    d = docs.alias("d")
    same = F.col(f"d.{id_column}").cast("long").eqNullSafe(F.col("stays.doc_id")) & (
        text_hash(F.col(f"d.{text_column}")) == F.col("stays.text_hash")
    )
    return d.join(stays.distinct().alias("stays"), same, "left_semi")
