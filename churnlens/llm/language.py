"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, in order. A text
is given the language whose profile is nearest to its own list by out-of-place distance: the
sum of how many places apart the text's n-grams stand in both lists, where one missing from the
profile counts as a whole list's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of
from churnlens.llm.labelled import MAX_FIT_ROWS, bounded_sample
from churnlens.sources.working_tables import WorkingTables

PROFILE_SIZE = 400
# N-grams are counted over this many bytes or characters at a time; their codes take 24 times that.
COUNTED_BYTES = COUNTED_CHARACTERS = 1 << 20
UNKNOWN = "und"
# A character takes 21 bits; these marks, above all characters, stand before shorter n-grams.
CHARACTER_BITS = 21
PAIR, SINGLE = (1 << 21) - 1, (1 << 21) - 2


@cache
def letters() -> np.ndarray:
    """By code point: the character if it is a letter, else 0, which stands for a word's edge."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.int32)


def characters(text: str) -> np.ndarray:
    """The text's letters in lower case; any run of other characters, and either end, is one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    c = np.zeros(len(points) + 2, np.int32)
    np.take(letters(), points, out=c[1:-1])
    kept = c != 0
    kept[1:] |= kept[:-1].copy()
    kept[0] = True
    return c[kept]


def ngrams(c: np.ndarray, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Codes of the n-grams of one to three characters that start at ``begin`` up to ``end``."""
    size = len(c[begin:end])
    c = c[begin : begin + size + 2].astype(np.int64)
    pairs = c[:-1] << CHARACTER_BITS | c[1:]
    triples = pairs[:-1] << CHARACTER_BITS | c[2:]
    single = c[:size]
    return np.concatenate(
        [triples, pairs[:size] | PAIR << 2 * CHARACTER_BITS, single[single > 0] | SINGLE << 2 * CHARACTER_BITS]
    )


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, sorted by code, and how often each occurs; long texts are counted in blocks."""
    c = characters(text)
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for begin in range(0, len(c), COUNTED_CHARACTERS):
        found = np.unique(ngrams(c, begin, begin + COUNTED_CHARACTERS), return_counts=True)
        if not begin:
            codes, counts = found
            continue
        codes, at = np.unique(np.concatenate([codes, found[0]]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, found[1]])).astype(np.int64)
    return codes, counts


def ranked(text: str, size: int) -> np.ndarray:
    """The text's most frequent n-grams in order; of equally frequent ones, the smaller code first."""
    codes, counts = counted(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageModel:
    """Ranks by n-gram (rows, sorted by code) and language (columns)."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(self, text: str) -> np.ndarray:
        """The mean out-of-place distance to each language, as a share of the largest possible."""
        own = ranked(text, self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        known = self.codes[at] == own
        ranks = self.ranks[at[known]]
        apart = np.where(ranks < self.size, np.abs(ranks - np.flatnonzero(known)[:, None]), self.size).sum(axis=0)
        return (apart + (~known).sum() * self.size) / (len(own) * self.size)

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """The nearest language, how clearly it beats the next, and how well its profile fits."""
        if not text or not self.languages or not letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")].any():
            return UNKNOWN, 0.0, 0.0
        far = self.distances(text)
        order = np.argsort(far, kind="stable")
        best = float(far[order[0]])
        second = float(far[order[1]]) if len(order) > 1 else 1.0
        return self.languages[order[0]], 1 - best / max(second, 1e-9) if second else 0.0, 1 - best


def fit_languages(docs: DataFrame, max_rows: int = MAX_FIT_ROWS, size: int = PROFILE_SIZE) -> LanguageModel:
    """Profiles from ``doc_id, text, lang`` rows, at most about ``max_rows`` of them.

    Rows without a language or a text are left out. Without any rows no language is known.
    """
    tables = WorkingTables(docs.sparkSession, "language-sample")
    rows = docs.where("lang is not null").select("doc_id", "lang", "text")
    sample = tables.store(bounded_sample(rows, "doc_id", max_rows).where("text is not null"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", COUNTED_BYTES):
            found = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text").to_pylist()):
                found[lang].append(counted(text))
            for lang, parts in found.items():
                codes, counts = map(np.concatenate, zip(*parts))
                columns = [pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (
        counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .where(F.col("rank") < size)
        .toArrow()
    )
    tables.drop(sample)
    names = sorted(set(top.column("lang").to_pylist()))
    codes, at = np.unique(top.column("code").to_numpy(), return_inverse=True)
    ranks = np.full((len(codes), len(names)), size)
    ranks[at, [names.index(x) for x in top.column("lang").to_pylist()]] = top.column("rank").to_numpy()
    return LanguageModel(names, codes, ranks, size)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of each text's ``lang``, its ``score`` and its ``fit``, both from 0 to 1.

    The score says how clearly the language beats the next one, and the fit how near the text
    is to its profile. A null text, or one without a letter, has the language ``und`` and zeros.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, fit double")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found = list(zip(*map(shared.value.identify, texts.to_pylist()))) or [[], [], []]
            kinds = [pa.string(), pa.float64(), pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["lang", "score", "fit"])

    return identify(text)
