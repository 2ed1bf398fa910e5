"""How the sources of each language differ in their use of words.

Term counts are taken per language and source. A language keeps the terms that enough of its documents
hold. Each source gives every kept term a smoothed probability, in billionths, and two sources are as
far apart as the sum of their absolute differences.

Differences between all pairs of sources are taken on segment trees over the terms. A leaf holds a
count and an inner node two subtrees. Nodes are hash-consed: subtrees with the same counts are one node, within
a tree and between trees. Two trees are walked together from their roots, and each pair of nodes
that this meets is priced once, wherever it occurs. Terms are dealt out in blocks and sources in groups,
so that a task holds a bounded part of the trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import binary_array, slices, texts_of, utf8_bytes
from churnlens.llm.word_bytes import LETTERS, word_table, words_of
from churnlens.sources.working_tables import WorkingTables

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
WORD = word_table(LETTERS + LETTERS.upper())
SLICE_BYTES = 8 << 20
# About this many terms, and sources on either side, come together in one task.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 64


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: a term's occurrences and the documents that hold it, in parts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words, bounds, text = words_of(*utf8_bytes(texts_of(batch, "text")), WORD)
            found = pc.dictionary_encode(binary_array(words, bounds))
            terms = pc.utf8_slice_codeunits(found.dictionary.cast(pa.string()), 0, -1)  # without the space
            lang, source = (pc.dictionary_encode(batch.column(c)) for c in ("lang", "source"))
            many = len(source.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * many + source.indices.to_numpy()
            pairs, n = np.unique(text * len(terms) + found.indices.to_numpy(), return_counts=True)
            text, term = np.divmod(pairs, max(1, len(terms)))
            keys, at, docs = np.unique(group[text] * len(terms) + term, return_inverse=True, return_counts=True)
            group, term = np.divmod(keys, max(1, len(terms)))
            columns = [
                lang.dictionary.take(pa.array(group // many)), source.dictionary.take(pa.array(group % many)),
                terms.take(pa.array(term)), pa.array(np.bincount(at, n, len(keys)).astype(np.int64)), pa.array(docs),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


class SegmentTrees:
    """One segment tree for each row of ``counts``; equal subtrees are the same node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        # Places past the last term hold -1 and cost nothing.
        padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children = []  # by level from the leaves up: the two subtrees of each node
        while nodes.shape[1] > 1:
            below = int(nodes.max()) + 1
            pairs, above = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.column_stack(np.divmod(pairs, below)))
            nodes = above.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def apart(self, one: int, others: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """How far tree ``one`` is from each of the ``others``; ``prices`` has a leaf's value by tree and leaf."""
        tree, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        steps = []
        for children in reversed(self.children):
            below = int(children.max()) + 1
            halves = [(tree * below + children[a, side]) * below + children[b, side] for side in (0, 1)]
            met, at = np.unique(np.concatenate(halves), return_inverse=True)
            steps.append(at.reshape(2, -1))
            rest, b = np.divmod(met, below)
            tree, a = np.divmod(rest, below)
        value = np.abs(prices[one, a] - prices[others[tree], b])
        for at in reversed(steps):
            value = value[at[0]] + value[at[1]]
        return value


def probability(n: Column, total: Column) -> Column:
    """A smoothed share in billionths, exact: one more than the whole part."""
    return F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT), total.cast("decimal(20,0)")) + 1


def _block_distances(rows: pa.Table) -> pa.Table:
    """The share of one block of terms in the distances between two groups of sources."""
    sources = pc.dictionary_encode(rows.column("source").combine_chunks())
    row, names = sources.indices.to_numpy(), sources.dictionary
    total, tile = np.ones(len(names), np.int64), np.zeros(len(names), np.int64)
    total[row], tile[row] = rows.column("total").to_numpy(), rows.column("tile").to_numpy()
    terms = pc.dictionary_encode(rows.column("term").combine_chunks())  # null where a source has none
    used = terms.is_valid().to_numpy(zero_copy_only=False)
    counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
    counts[row[used], terms.indices.drop_null().to_numpy()] = rows.column("n").to_numpy()[used]
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    found = []
    if counts.shape[1]:
        trees = SegmentTrees(counts)
        leaves = trees.leaves if trees.leaves[-1] < 1 << 33 else trees.leaves.astype(object)
        prices = (UNIT * (leaves + SMOOTHING) // total[:, None] + 1).astype(np.int64)
        prices[:, trees.leaves < 0] = 0
    for one in np.flatnonzero(tile == low):
        others = np.flatnonzero(tile == high)
        others = others[others > one] if low == high else others
        value = trees.apart(one, others, prices) if counts.shape[1] and len(others) else np.zeros(len(others), np.int64)
        found.append((np.full(len(others), one), others, value))
    a, b, value = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    one, other = names.take(pa.array(np.append(a, b))), names.take(pa.array(np.append(b, a)))
    lang = pa.array([rows.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table([lang, one, other, pa.array(np.append(value, value))], ["lang", "source", "item", "value"])


def _distances(kept: DataFrame, groups: DataFrame, block_terms: int, block_sources: int) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language."""
    sources = groups.groupBy("lang").agg(F.ceil(F.count("*") / block_sources).alias("tiles"))
    dealt = groups.join(sources, "lang").select(
        "lang", "source", "total", "tiles",
        F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms)).alias("blocks"),
        F.pmod(F.xxhash64("source"), "tiles").alias("tile"),
    )
    # Every source takes part in every block, whether or not it has terms there.
    empty = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    empty = empty.select("*", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))
    held = kept.select("lang", "source", "term", "n").join(dealt, ["lang", "source"])
    held = held.withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    rows = held.unionByName(empty).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select(
        "lang", "source", "total", "tile", "term", "n", "block",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    )
    parts = rows.groupBy("lang", "block", "low", "high").applyInArrow(
        _block_distances, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_terms: int = BLOCK_TERMS,
    block_sources: int = BLOCK_SOURCES,
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    ``docs`` has ``text``, ``lang`` and ``source``. Part ``pair`` has the distance to each other source of the
    language, part ``term`` the ``top_terms`` terms that the source uses more than the language does,
    with the difference. Ranks start at 1 with the largest value, ties in order of the items' bytes.

    Terms are runs of letters and characters beyond ASCII, with A to Z in lower case. Nulls are read as
    empty texts, and an empty name is a language or source like any other. Sources without kept terms have
    distances too, which are 0 if the language has no kept terms at all. Repeated rows count each time, other columns
    are ignored, and an empty table gives an empty result.
    """
    tables = WorkingTables(docs.sparkSession, "source-divergence")
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = tables.store(counts)
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("in_docs"), F.sum("n").alias("lang_n"))
    terms = terms.where(F.col("in_docs") >= least_documents).drop("in_docs")
    kept = tables.store(counts.drop("docs").join(terms, ["lang", "term"]))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_own"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["own", "terms", "lang_own"])
    # A language without terms has no probabilities, so its total only must not be zero.
    size = lambda n: F.greatest(F.lit(1), F.col(n) + F.col("terms") * SMOOTHING)
    groups = tables.store(groups.select("lang", "source", "terms", size("own").alias("total"), size("lang_own").alias("lang_total")))

    over = probability(F.col("n"), F.col("total")) - probability(F.col("lang_n"), F.col("lang_total"))
    more = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), over.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank"
    )
    top = ranked(more.where("value > 0"), "term").where(F.col("rank") <= top_terms)
    return ranked(_distances(kept, groups, block_terms, block_sources), "pair").union(top)
