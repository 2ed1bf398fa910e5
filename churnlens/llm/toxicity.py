"""Toxicity scores from a learned lexicon, misspellings of its terms, and their context.

Terms are words that labelled texts use far more often when they are toxic than chance allows.
They form a trie, which is intersected with Levenshtein automata: one machine reads a word and
follows at once every term it can still become within the allowed edits. Each hit is weighed by
its context. A term inside quotation marks is reported speech and counts apart from one
that is aimed at somebody. A small logistic model, fitted on labelled texts, turns the hits
into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of
from churnlens.llm.labelled import MAX_FIT_ROWS, labelled_sample
from churnlens.sources.working_tables import WorkingTables

# The words met are remembered up to this number, then afresh.
REMEMBERED_WORDS = 200_000
WORDS = re.compile(r"\w+|[\"“”„«»]")
STRAIGHT = '"'
# Each other mark with the marks that it can close; “ closes „ and otherwise opens.
CLOSES = {"“": "„", "”": "“„", "„": "", "»": "«", "«": ""}
# Shorter terms must match exactly; longer ones may differ by one edit.
LEAST_MISSPELT = 5
# Words with fewer uses than this are never terms.
LEAST_USES = 4
# How much stronger than chance, in nats beyond the number of words tried, a term must be.
EVIDENCE = 1.0


class TermMatcher:
    """The intersection of a lexicon's trie with Levenshtein automata, built as it is used.

    A state is a set of trie nodes, each with the edits spent to get there; no state means that
    no term is in reach, which most words show within a few letters.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][c]
            self.term[node] = term
        self.start = self._reach({0: 0})
        self.steps: dict[tuple, tuple] = {}

    def _reach(self, nodes: dict[int, int]) -> tuple:
        """``nodes`` with those that one left-out letter leads to; a node keeps its fewest edits."""
        for node, edits in [*nodes.items()]:
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        return tuple(sorted(nodes.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        found: dict[int, int] = {}

        def add(node: int, edits: int) -> None:
            if edits < found.get(node, 2):
                found[node] = edits

        for node, edits in state:
            if letter in self.children[node]:
                add(self.children[node][letter], edits)
            add(node, edits + 1)  # a letter too many
            for child in self.children[node].values():
                add(child, edits + 1)  # another letter
        return self._reach(found)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term nearest to ``word`` and the edits between them, if any is in reach."""
        state = self.start
        for letter in word:
            key = (state, letter)
            state = self.steps.get(key)
            if state is None:
                state = self.steps[key] = self._step(*key)
            if not state:
                return None
        ends = [(edits, self.term[node]) for node, edits in state if self.term[node]]
        ends = [(e, t) for e, t in ends if e == 0 or len(t) >= LEAST_MISSPELT]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    """Terms, words that only look like misspelt terms, and the weights of the features."""

    terms: list[str]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


class HitFinder(dict):
    """Remembers for each word met, up to a bound, what it is: 0 nothing, 1 a mark, else a hit."""

    def __init__(self, model: ToxicityModel):
        self.model, self.matcher, self.hits = model, TermMatcher(model.terms), [None, None]

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.hits = [None, None]
        low = word.lower()
        code = 0
        if word == STRAIGHT or word in CLOSES:
            code = 1
        elif low not in self.model.harmless and (hit := self.matcher.match(low)):
            self.hits.append(hit)
            code = len(self.hits) - 1
        self[word] = code
        return code

    @staticmethod
    def quoted(text: str, words: list[str], marks: list[int]) -> np.ndarray:
        """Which ``words`` of ``text`` stand between two quotation marks that belong together.

        ``marks`` are the places of the marks among the words. A straight mark with space on one
        side only opens or closes as it faces; any other closes what is open. Marks without a
        partner enclose nothing, so a stray one does not turn the meaning of those after it.
        """
        depth = np.zeros(len(words) + 1, np.int64)
        curly, angle, straight = [], [], []
        place = -1
        for at in marks:
            mark = words[at]
            if mark == STRAIGHT:
                place = text.index(STRAIGHT, place + 1)
                after_space = not text[max(0, place - 1) : place].strip()
                before_space = not text[place + 1 : place + 2].strip()
                opened, closes = straight, bool(straight) and (before_space or not after_space)
                if not closes:
                    straight.clear()
                opens = not closes and (after_space or not before_space)
            else:
                opened = angle if mark in "«»" else curly
                closes = bool(opened) and words[opened[-1]] in CLOSES[mark]
                opens = mark in "“„«"
            if closes:
                depth[opened.pop()] += 1
                depth[at] -= 1
            elif opens:
                opened.append(at)
        return np.cumsum(depth[:-1]) > 0

    def find(self, text: str) -> tuple[list[float], list[str]]:
        """Features of a text, each from 0 to 1, and the terms it uses.

        The features tell of terms in the open and of quoted terms. Each halves its distance to 1
        with every hit, so a single one already counts for much; a misspelt term is half a hit.
        """
        words = WORDS.findall(text)
        codes = np.fromiter(map(self.__getitem__, words), np.int64)
        counts, terms = [0.0, 0.0], set()
        hits = np.flatnonzero(codes > 1).tolist()
        quoted = self.quoted(text, words, np.flatnonzero(codes == 1).tolist()) if hits else []
        for at in hits:
            term, edits = self.hits[self[words[at]]]
            counts[int(quoted[at])] += 0.5 if edits else 1.0
            terms.add(term)
        return [1 - 0.5**n for n in counts], sorted(terms)


def _word_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words with a hash of the words around their first use."""
    for batch in slices(batches, "text"):
        rows = []
        for toxic, text in zip(batch.column("label").to_pylist(), texts_of(batch, "text").to_pylist()):
            words = re.findall(r"\w+", text.lower())
            around = dict(zip(reversed(words), zip(reversed(["", *words[:-1]]), reversed([*words[1:], ""]))))
            rows += [(w, " ".join(near), toxic) for w, near in around.items()]
        columns = list(zip(*rows)) or [[], [], []]
        kinds = [pa.string(), pa.string(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "label"])


def _lexicon(uses: DataFrame) -> DataFrame:
    """Words whose uses lean to toxic texts more than chance allows, given how many were tried.

    Uses with the same neighbours count once, so that copies of a text are no evidence.
    """
    per_word = uses.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    per_word = per_word.where(F.col("n") >= LEAST_USES)
    total = per_word.agg((F.sum("toxic") / F.sum("n")).alias("base"), F.count("*").alias("tried"))
    share = F.col("toxic") / F.col("n")
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - F.col("base")))).otherwise(0.0)
    strength = F.col("n") * (share * F.log(share / F.col("base")) + other)
    likely = (share > 0.8) & (F.col("base") < 1) & (strength > F.log("tried") + EVIDENCE)
    return per_word.where("toxic > 0").crossJoin(F.broadcast(total)).where(likely).select("word")


def fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, intercept first, by Newton's method with a small penalty."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> ToxicityModel:
    """Fit on the ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``, 1: toxic) name.

    At most about ``max_rows`` of them are used.
    Rows with a null label are left out and a null text counts as empty. Without toxic rows the
    lexicon is empty and every score is the share of toxic rows.
    """
    tables = WorkingTables(docs.sparkSession, "toxicity-sample")
    sample = tables.store(labelled_sample(docs, labels, max_rows))
    uses = sample.select("label", "text").mapInArrow(_word_uses, "word string, near string, label int")
    uses = tables.store(uses.distinct())
    # A term needs several toxic texts, so the sample's bound is the lexicon's as well.
    model = ToxicityModel(sorted(_lexicon(uses).toArrow().column("word").to_pylist()))

    def lookalikes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(model.terms)
        for batch in batches:
            near = [w for w in batch.column("word").to_pylist() if (hit := matcher.match(w)) and hit[1]]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    clean_words = uses.where("label = 0").select("word").distinct()
    near = clean_words.mapInArrow(lookalikes, "word string").toArrow()
    model.harmless = frozenset(near.column("word").to_pylist())

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = HitFinder(model)
        for batch in slices(batches, "text"):
            x = [finder.find(t)[0] for t in texts_of(batch, "text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(x, pa.list_(pa.float64()))], ["label", "x"])

    found = sample.select("label", "text").mapInArrow(features, "label int, x array<double>").toArrow()
    tables.drop(uses)
    tables.drop(sample)
    if len(found):
        model.weights = fit_weights(np.array(found.column("x").to_pylist()), found.column("label").to_numpy())
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A struct of each text's ``score``, from 0 to 1, and the lexicon ``terms`` it uses.

    A null text is scored as an empty one and uses no terms.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("score double, terms array<string>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = HitFinder(shared.value)
        for texts in columns:
            found = [finder.find(t or "") for t in texts.to_pylist()]
            scores = shared.value.probability(np.array([x for x, _ in found]).reshape(-1, 2))
            terms = pa.array([t for _, t in found], pa.list_(pa.string()))
            yield pa.StructArray.from_arrays([pa.array(scores), terms], ["score", "terms"])

    return score(text)
