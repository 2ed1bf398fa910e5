"""Byte-pair encoding and decoding that encodes text shared by many documents once.

Texts are cut where a rolling hash of the last few bytes hits a target, so equal passages are
cut alike wherever they stand, and each distinct chunk of a batch is encoded once. A cut may
fall inside a word, where ids depend on both sides. Each cut is therefore widened to the nearest
anchors around it: single spaces between two visible characters, where the tokenizer always starts
a new word. What lies between the anchors is a chunk of its own, so ids on either side agree exactly with those of the
whole text.

By default cuts are so close that nearly every chunk is a word. Longer chunks share whole passages, but
fewer of them repeat within a batch, and encoding takes longer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import binary_array, gather_runs, slices, texts_of, utf8_bytes

# Chunks are this many bytes long on average; a power of two.
MEAN_CHUNK_BYTES = 4
# Distinct chunks are handed to the tokenizer in runs of about this many bytes.
RUN_BYTES = 10_000
# The tokenizer is given this many texts or runs at a time.
BATCH_TEXTS = 64
# Texts are encoded in slices of this many bytes; chunks are shared within a slice.
SLICE_BYTES = 8 << 20


def _byte_sets() -> tuple[np.ndarray, np.ndarray]:
    """By byte value: how many bytes a character that starts so has, and whether it is visible.

    First bytes C2, E1, E2 and E3 count as not visible, because Unicode's white space beyond
    ASCII starts with them. That only means fewer anchors.
    """
    width = np.zeros(256, np.uint8)
    width[:0x80], width[0xC2:0xE0], width[0xE0:0xF0], width[0xF0:0xF5] = 1, 2, 3, 4
    visible = np.zeros(256, bool)
    visible[0x21:0x7F] = visible[0xC3:0xF5] = True
    visible[0xE1:0xE4] = False
    return width, visible


WIDTH, VISIBLE = _byte_sets()


def anchors(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces with a visible character on either side."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 3) & (at < len(data) - 1)]
    before = np.zeros(len(at), bool)
    for back in range(1, 5):
        first = data[at - back]
        before |= VISIBLE[first] & (WIDTH[first] == back)
    return at[before & VISIBLE[data[at + 1]]]


def hash_cuts(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Marks places whose last four bytes hash to a target met once in ``mean_bytes`` places."""
    rolling = np.zeros(len(data), np.uint32)
    for back, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)):
        rolling[back:] += data[: len(data) - back] * np.uint32(factor)
    return rolling & np.uint32((mean_bytes - 1) << 16) == 0


def exact_bounds(data: np.ndarray, offsets: np.ndarray, mean_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks and repaired joins start, and which of them start and end at an anchor.

    A cut's join reaches from the last anchor before it to the first one after it.
    """
    safe = anchors(data)
    cuts_before = np.cumsum(hash_cuts(data, mean_bytes), dtype=np.int32)
    joins = np.diff(cuts_before[safe], prepend=0, append=cuts_before[-1]) > 0
    inner = np.zeros(len(data) + 1, bool)
    inner[safe[joins[:-1] | joins[1:]]] = True
    inner[offsets] = False
    starts = inner.copy()
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    return bounds, inner[bounds[:-1]] & inner[bounds[1:]]


class ChunkEncoder:
    """Encodes batches of texts with a byte-level tokenizer, each distinct chunk once."""

    def __init__(self, path: str, mean_chunk_bytes: int = MEAN_CHUNK_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.mean_chunk_bytes = mean_chunk_bytes
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        token_bytes = id_bytes(self.tokenizer)
        self.sizes = np.array([len(b) for b in token_bytes], np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for start in range(0, len(texts), BATCH_TEXTS):  # the tokenizer's own results are bulky
            part = self.tokenizer.encode_batch_fast(texts[start : start + BATCH_TEXTS], add_special_tokens=False)
            found += [np.array(e.ids, np.int32) for e in part]
        return found

    def _distinct(self, chunks: pa.Array, joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the chunks, and where each chunk's ids start and how many they are.

        Chunks that start and end at anchors are encoded end to end in long runs; the bytes
        that each id stands for tell where one chunk's ids stop.
        """
        data, offsets = utf8_bytes(chunks.filter(pa.array(joinable)))
        runs = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + RUN_BYTES, RUN_BYTES)))
        raw, edges = data.tobytes(), offsets[np.minimum(runs, len(offsets) - 1)].tolist()
        ids = self._encode([raw[a:b].decode() for a, b in zip(edges, edges[1:])])
        rest = self._encode([b.decode() for b in chunks.filter(pa.array(~joinable)).to_pylist()])
        flat = np.concatenate([*ids, *rest, np.empty(0, np.int32)])
        ends = np.concatenate([[0], np.cumsum(self.sizes[flat])])
        own, other = np.diff(offsets), pc.binary_length(chunks.filter(pa.array(~joinable)))
        sizes = np.empty(len(chunks), np.int64)
        sizes[joinable], sizes[~joinable] = own, other.to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        edges = np.concatenate([[0], np.cumsum(sizes[order])])
        found = np.searchsorted(ends, edges)
        if not np.array_equal(ends[found], edges):
            raise ValueError("the tokenizer joined characters across an anchor")
        starts, lengths = np.empty(len(chunks), np.int64), np.empty(len(chunks), np.int64)
        starts[order], lengths[order] = found[:-1], np.diff(found)
        return flat, starts, lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the n + 1 offsets that bound each text's ids."""
        data, offsets = utf8_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        bounds, joinable = exact_bounds(data, offsets, self.mean_chunk_bytes)
        chunks = pc.dictionary_encode(binary_array(data, bounds))
        which = chunks.indices.to_numpy(zero_copy_only=False)
        alone = np.ones(len(chunks.dictionary), bool)
        alone[which[joinable]] = False
        flat, starts, lengths = self._distinct(chunks.dictionary, ~alone)
        ids = gather_runs(flat, starts[which], lengths[which])
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        return ids, ends[np.searchsorted(bounds, offsets)]


def id_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for.

    The vocabulary writes printable bytes as themselves and the others, in order, as the
    characters from U+0100 on. Added tokens are written in plain text.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    of_char = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = added[i] if i in added else bytes(of_char[c] for c in token)
    return out


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``token_ids``, little-endian unsigned 32-bit.

    Ids equal those the tokenizer gives for the whole text without added special tokens. A
    null text is read as empty and has no ids. Repeated rows and null ids are kept; a text may
    have any length; an empty table gives an empty result; other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path, mean_chunk_bytes)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encoder(texts_of(batch, "text"))
            packed = binary_array(ids.astype("<u4"), 4 * ends)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, token_ids binary")


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``, to rows made by :func:`encode_texts`.

    Special tokens are written out. Bytes that are not valid UTF-8, as when ids were cut in
    the middle of a character, become replacement characters. Null ids give an empty text.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        pieces = id_bytes(Tokenizer.from_file(tokenizer_path))
        sizes = np.array([len(p) for p in pieces], np.int64)
        table, first = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
        for batch in slices(batches, "token_ids", SLICE_BYTES):
            data, offsets = utf8_bytes(pc.fill_null(batch.column("token_ids"), b""))
            ids = np.frombuffer(data.tobytes(), "<u4")
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[offsets // 4]
            raw = binary_array(gather_runs(table, first[ids], sizes[ids]), ends)
            try:
                text = raw.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([b.decode(errors="replace") for b in raw.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, token_ids binary, text string"
    )
