"""Packing token streams into fixed-length training sequences by minimum bin slack.

A document's tokens, closed by an end-of-text id, are cut into full windows plus a remainder.
Remainders are then combined: for each window a subset-sum over the lengths still waiting,
held as one bitset, finds the multiset of remainders that comes closest to the window's
capacity, and the sums are walked back to learn how many of each length to take. A multiset
that fills a window exactly is reused for as many windows as its counts allow.

Each task packs the documents it reads, so no token crosses the network and a lost task is
simply run again. Remainders that no exact fill uses wait for later documents of the task. At
its end the last windows are filled by cutting a waiting piece, and what is left over is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import binary_array, gather_runs, slices, texts_of

CAPACITY = 2048
END_OF_TEXT = 1
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)
# The tokenizer is given this many texts, or runs of words, at a time.
BATCH_TEXTS = 64
# Sequence ids of one task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 40


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near ``capacity`` as can be.

    ``counts`` says how many pieces of each length wait. Bit s of ``reach`` is set when some
    multiset sums to s; one bitset is kept per length so the best sum can be walked back.
    """
    mask = (1 << (capacity + 1)) - 1
    steps, reach = [], 1
    for length in sorted(counts, reverse=True):
        steps.append((length, reach))
        left, block = min(counts[length], capacity // length), 1
        while left > 0:  # counts in powers of two: log(count) shifts cover every count
            take = min(block, left)
            reach |= (reach << (take * length)) & mask
            left, block = left - take, block * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            chosen[length] = n
    return chosen


class Packer:
    """Packs pieces, given as (document row, start, ids), into sequences of one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.placed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.placed.append((doc, start, len(ids), total, self.next_sequence, offset, ids))
            offset += len(ids)
        self.next_sequence += 1

    def _take(self, fill: dict[int, int]) -> list[tuple]:
        out = []
        for length, n in fill.items():
            pile = self.waiting[length]
            out += pile[-n:]
            del pile[-n:]
            if not pile:
                del self.waiting[length]
        return out

    def add(self, doc, start: int, total: int, ids: np.ndarray) -> None:
        self.waiting[len(ids)].append((doc, start, total, ids))

    def pack_exact(self) -> None:
        """Close every window that waiting pieces fill without slack."""
        while self.waiting:
            counts = {length: len(pile) for length, pile in self.waiting.items()}
            fill = closest_fill(counts, self.capacity)
            if sum(length * n for length, n in fill.items()) < self.capacity:
                return
            for _ in range(min(counts[length] // n for length, n in fill.items())):
                self._close(self._take(fill))

    def finish(self) -> None:
        """Pack what still waits, cutting pieces so that no sequence needs padding."""
        while self.waiting:
            counts = {length: len(pile) for length, pile in self.waiting.items()}
            pieces = self._take(closest_fill(counts, self.capacity))
            left = sum(len(p[3]) for p in pieces)
            if left < self.capacity and self.waiting:
                # Any piece left is longer than the room, or the fill would hold it.
                head, rest = self._split(self._take({min(self.waiting): 1}), self.capacity - left)
                self.add(*rest[0])
                pieces += head
                left = self.capacity
            while left:
                size = left if left == self.capacity else 1 << (left.bit_length() - 1)
                head, pieces = self._split(pieces, size)
                self._close(head)
                left -= size

    @staticmethod
    def _split(pieces: list[tuple], at: int) -> tuple[list[tuple], list[tuple]]:
        """The first ``at`` ids of ``pieces`` and the rest, cutting one piece if need be."""
        head, rest = [], []
        for doc, start, total, ids in pieces:
            for part, begin, own in ((head, start, ids[:at]), (rest, start + at, ids[at:])):
                if len(own):
                    part.append((doc, begin, total, own))
            at = max(0, at - len(ids))
        return head, rest

    def drain(self) -> pa.RecordBatch:
        """The pieces placed since the last call, as rows of the result."""
        rows, self.placed = self.placed, []
        doc, start, length, total, sequence, offset, ids = zip(*rows) if rows else ([],) * 7
        flat = np.concatenate(ids).astype("<u4") if rows else np.empty(0, "<u4")
        bounds = 4 * np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
        columns = [pa.array(c, pa.int64()) for c in (doc, start, length, total, sequence, offset)]
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([*columns, binary_array(flat, bounds)], names)


class WordEncoder:
    """Encodes texts with a tokenizer that treats white space only as a separator.

    Such a tokenizer encodes a text as the encodings of its words laid end to end, so each
    distinct word of a batch is encoded once. Words made of letters only are encoded many at
    a time: every one of them ends in exactly one id that carries the end-of-word mark.
    """

    SPECIAL = "<|"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.ends_word[i] = token.endswith("</w>")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for start in range(0, len(texts), BATCH_TEXTS):  # the tokenizer's own results are bulky
            part = self.tokenizer.encode_batch_fast(texts[start : start + BATCH_TEXTS], add_special_tokens=False)
            found += [np.array(e.ids, np.int32) for e in part]
        return found

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the distinct words, and how many belong to each word."""
        plain = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        letters, others = words.filter(pa.array(plain)).to_pylist(), words.filter(pa.array(~plain)).to_pylist()
        joined = self._encode([" ".join(letters[i : i + 1000]) for i in range(0, len(letters), 1000)])
        ids = np.concatenate([*joined, np.empty(0, np.int32)])
        last = np.flatnonzero(self.ends_word[ids]) + 1
        if len(last) != len(letters):  # a letter unknown to one library's tables: word by word
            single = self._encode(letters)
            ids = np.concatenate([*single, np.empty(0, np.int32)])
            last = np.cumsum([len(x) for x in single], dtype=np.int64)
        rest = self._encode(others)
        lengths = np.empty(len(words), np.int64)
        lengths[plain] = np.diff(last, prepend=0)
        lengths[~plain] = [len(x) for x in rest]
        starts = np.empty(len(words), np.int64)
        starts[plain] = last - lengths[plain]
        starts[~plain] = len(ids) + np.cumsum(lengths[~plain]) - lengths[~plain]
        flat = np.concatenate([ids, *rest])
        return gather_runs(flat, starts, lengths), lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the number of ids of each text."""
        special = pc.match_substring(texts, self.SPECIAL)
        # Lower case and a space before a word's closing punctuation change no id, but leave
        # fewer distinct words. Texts that may hold a special token's string stay as they are.
        tidy = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([,.;:!?|*%$#&])", r"\1 \2")
        tidy = pc.replace_substring(pc.if_else(special, texts, tidy), "\n", " ")
        split = pc.split_pattern(tidy, " ")
        words = pc.dictionary_encode(split.flatten())
        if not len(words):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        ids, lengths = self._distinct(words.dictionary)
        which = words.indices.to_numpy(zero_copy_only=False)
        per_word = lengths[which]
        flat = gather_runs(ids, (np.cumsum(lengths) - lengths)[which], per_word)
        bounds = np.concatenate([[0], np.cumsum(per_word)])
        parents = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return flat, np.diff(bounds[parents])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pack every text of ``docs`` into sequences of at most ``capacity`` tokens.

    One row per piece: its document, the number of the document's ids before it, its length,
    the document's total (with the closing ``end_id``), the sequence and the offset there, and
    the ids as little-endian unsigned 32-bit integers. Every id lies in exactly one piece.

    A null or empty text is its end id alone. Repeated rows and repeated or null ids are
    packed like any other row. A text of any length is cut into as many pieces as it needs. An
    empty table gives an empty result; other columns are ignored.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in slices(batches, "text"):
            flat, lengths = encoder(texts_of(batch, "text"))
            at = 0
            for doc, n in zip(batch.column("id").to_pylist(), lengths.tolist()):
                ids = np.append(flat[at : at + n], np.int32(end_id))
                at += n
                for start in range(0, n + 1, capacity):
                    packer.add(doc, start, n + 1, ids[start : start + capacity])
            packer.pack_exact()
            yield packer.drain()
        packer.finish()
        yield packer.drain()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and all ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("token_ids"))
