"""Removes passages that repeat: every byte of a string that already stands earlier in the corpus.

Texts are cut into short segments in a way that depends on their content alone. Every window of the
least repeated length has an anchor, the place in it where a hash is least, and windows that follow
each other with the same anchor make up a segment. Equal windows have equal anchors, so only segments with
the same anchor hash have to be compared, and most of those occur once and are dropped at once.

Equal segments are folded into their first occurrence: the others are repeats as a whole, however
many there are. Where segments with one anchor differ, as at the ends of a shared passage, their texts
meet in one task, and the strings that they share are found on a Burrows-Wheeler transform (see
:mod:`churnlens.llm.common_prefixes`). Anchors with very many different segments are split into single
windows first, which fold again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import binary_array, gather_runs, slices, texts_of, utf8_bytes
from churnlens.llm.common_prefixes import SEPARATOR, shared_classes
from churnlens.sources.working_tables import WorkingTables

LEAST_BYTES = 100
# Text is hashed in blocks of this many bytes, and transformed in blocks of about as many.
HASHED_BYTES = 1 << 20
BLOCK_BYTES = 2 << 20
# Texts are read and cut in slices of this many bytes.
SLICE_BYTES = 4 << 20
# Anchors with more different segments than this are split into single windows.
MOST_SEGMENTS = 1 << 14
NO_ID = -(1 << 63)
FACTOR = 0x9E3779B97F4A7C15
PLACE = ["doc", "text_hash", "start"]


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``size`` bytes."""
    power = lambda n: np.uint64(pow(FACTOR, n, 1 << 64))
    doubled, width, found, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & width:
            ahead = doubled[done:]
            found = ahead if found is None else found[: len(ahead)] * power(width) + ahead
            done += width
        if 2 * width > size:
            return found
        doubled = doubled[:-width] * power(width) + doubled[width:]
        width *= 2


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def segments_of(data: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, digest, first window and number of windows of all segments, block by block.

    ``offsets`` bound the texts in ``data``. A window is known by its first byte.
    """
    spread = 1 << max(0, (2 * least // 3).bit_length() - 1)  # the anchors that a window may have
    for begin in range(0, len(data) - least + 1, HASHED_BYTES):
        part = data[begin : begin + HASHED_BYTES + least - 1]
        size = len(part) - least + 1
        hashes = mixed(run_hashes(part, least + 1 - spread))
        # The lowest bits hold how far the anchor is from the window's start: of equal hashes the
        # first is least, so that equal windows have their anchors in the same place.
        nearest, step = hashes & ~np.uint64(spread - 1), 1
        while step < spread:
            nearest = np.minimum(nearest[:-step], nearest[step:] + np.uint64(step))
            step *= 2
        first_text = np.searchsorted(offsets, begin, side="right")
        inner = np.clip(offsets[first_text : np.searchsorted(offsets, begin + size) + 1], begin, begin + size)
        ends = np.repeat(offsets[first_text : first_text + len(inner)], np.diff(inner, prepend=begin))
        window = np.arange(begin, begin + size)
        anchor = window + (nearest & np.uint64(spread - 1)).astype(np.int64)
        anchor[window + least > ends] = -1
        starts = np.flatnonzero(np.diff(anchor, prepend=-2))
        windows = np.diff(np.append(starts, size))
        inside = anchor[starts] >= 0
        starts, windows = starts[inside], windows[inside]
        whole = mixed(run_hashes(part, least))
        digest = mixed(whole[starts] * np.uint64(31) + whole[starts + windows - 1] + windows.astype(np.uint64))
        yield nearest[starts] // np.uint64(spread), digest, starts + begin, windows


def _segments(docs: DataFrame, least: int) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8_bytes(texts_of(batch, "text"))
            for key, digest, start, windows in segments_of(data, offsets, least):
                row = np.searchsorted(offsets, start, side="right") - 1
                columns = [
                    pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), batch.column("doc").take(pa.array(row)),
                    batch.column("text_hash").take(pa.array(row)), pa.array(start - offsets[row]), pa.array(windows, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "digest", *PLACE, "windows"])

    return docs.mapInArrow(cut, "key long, digest long, doc long, text_hash long, start long, windows int")


def _pieces(docs: DataFrame, segments: DataFrame, least: int) -> DataFrame:
    """The ``segments`` with their ``piece`` of text."""
    listed = segments.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("key", "start", "windows")).alias("own"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8_bytes(texts_of(batch, "text"))
            row, own = pc.list_parent_indices(batch.column("own")), batch.column("own").flatten()
            start, windows = own.field("start").to_numpy(), own.field("windows").to_numpy()
            lengths = windows + (least - 1)
            text = gather_runs(data, offsets[row.to_numpy()] + start, lengths)
            columns = [
                own.field("key"), batch.column("doc").take(row), batch.column("text_hash").take(row),
                own.field("start"), binary_array(text, np.append(0, np.cumsum(lengths))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", *PLACE, "piece"])

    return docs.join(listed, ["doc", "text_hash"]).select("doc", "text_hash", "text", "own").mapInArrow(
        read, "key long, doc long, text_hash long, start long, piece binary"
    )


def later_windows(pieces: pa.Table, least: int) -> pa.RecordBatch:
    """``doc, text_hash, start, length`` of the strings in ``pieces`` that an earlier piece has too."""
    distinct = pc.dictionary_encode(pieces.column("piece").combine_chunks())
    data, offsets = utf8_bytes(distinct.dictionary)
    classes = shared_classes(np.insert(data, offsets[1:], SEPARATOR), least)
    which = distinct.indices.to_numpy()
    windows = np.diff(offsets)[which] - (least - 1)
    place = np.column_stack([pieces.column(c).to_numpy() for c in PLACE])
    _, order = np.unique(place, axis=0, return_inverse=True)
    # Segments of one text don't overlap in windows, so their order is that of their windows too.
    row = np.repeat(np.arange(len(which)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = classes[(offsets[which] + which)[row] + step]
    when = order.ravel()[row] * (int(windows.max()) + 1) + step
    first = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, own, when)
    repeats = when != first[own]
    # Runs of repeated windows become one string each.
    opens = repeats & ~(np.append(False, repeats[:-1]) & (step > 0))
    length = np.bincount(np.cumsum(opens)[repeats] - 1, minlength=opens.sum()) + (least - 1)
    found = place[row[opens]]
    found[:, 2] += step[opens]
    return pa.RecordBatch.from_arrays([*map(pa.array, found.T), pa.array(length)], [*PLACE, "length"])


def _repeats_between(pieces: DataFrame, least: int) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("piece").nbytes
            if size > BLOCK_BYTES:  # all but the last anchor, which may go on, can be searched
                rows = pa.Table.from_batches(held)
                ready = pc.not_equal(rows.column("key"), rows.column("key")[-1])
                done, rest = rows.filter(ready), rows.filter(pc.invert(ready))
                if done.num_rows:
                    yield later_windows(done, least)
                held = rest.combine_chunks().to_batches()
                size = rest.column("piece").nbytes
        if held:
            yield later_windows(pa.Table.from_batches(held), least)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "doc long, text_hash long, start long, length long"
    )


def _repeated_windows(pieces: DataFrame, least: int) -> DataFrame:
    """The same as :func:`_repeats_between`, each window on its own."""
    windows = F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("piece") - (least - 1)), lambda i: F.substring("piece", i, F.lit(least))
    )).alias("step", "string")
    single = pieces.select("doc", "text_hash", "start", windows)
    single = single.select("string", F.struct("doc", "text_hash", (F.col("start") + F.col("step")).alias("start")).alias("place"))
    first = single.groupBy("string").agg(F.min("place").alias("first"))
    return single.join(first, "string").where("place <> first").select("place.*", F.lit(least).cast("long").alias("length"))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    spans = removed.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8_bytes(texts_of(batch, "text"))
            row, own = pc.list_parent_indices(batch.column("spans")).to_numpy(), batch.column("spans").flatten()
            # One more byte per text keeps the last span of one text apart from the next text's first.
            start = own.field("start").to_numpy() + offsets[row] + row
            order = np.argsort(start, kind="stable")
            start, row = start[order], row[order]
            end = np.maximum.accumulate(start + own.field("length").to_numpy()[order])
            opens = np.flatnonzero(start > np.append(-1, end[:-1]))
            row = row[opens]
            start, end = start[opens] - row, end[np.append(opens[1:], len(end)) - 1] - row if len(opens) else opens
            edges = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]]).tolist()
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            lost = np.bincount(row, end - start, len(batch)).astype(np.int64)
            ends = np.append(0, np.cumsum(np.diff(offsets) - lost))
            runs = pa.StructArray.from_arrays([pa.array(start - offsets[row]), pa.array(end - start)], ["start", "length"])
            many = np.append(0, np.cumsum(np.bincount(row, minlength=len(batch))))
            columns = [
                batch.column("doc_id"), pa.array(np.diff(offsets)), binary_array(np.frombuffer(kept, np.uint8), ends),
                pa.ListArray.from_arrays(pa.array(many, pa.int32()), runs),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "removed"])

    rows = docs.join(spans, ["doc", "text_hash"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,length:long>>")


def remove_repeats(
    docs: DataFrame,
    least: int = LEAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_segments: int = MOST_SEGMENTS,
) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs``.

    Texts are read as UTF-8. A byte goes if it lies in a string of ``least`` bytes that also starts
    earlier: in a document with a smaller id, or earlier in its own. ``kept`` holds the other bytes and
    ``removed`` the runs that went, in order. Strings that overlap count too, and none reaches from one document
    into the next. A null text is empty, and a null id comes before all others. Different texts
    with one id have a fixed order among themselves; rows that repeat both id and text count as one
    document and all get its result. Other columns are ignored; an empty table gives an empty result.
    """
    tables = WorkingTables(docs.sparkSession, "repeated-passages")
    doc_id = F.col(id_column).cast("long")
    rows = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(NO_ID)).alias("doc"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_hash"),
        F.col(text_column).alias("text"),
    )
    found = _segments(rows.drop("doc_id"), least)
    common = found.groupBy("key").count().where("count > 1").select("key")
    found = tables.store(found.join(common, "key", "left_semi"))
    first = found.groupBy("key", "digest").agg(F.min(F.struct(*PLACE)).alias("first"), F.max("windows").alias("windows"))
    first = tables.store(first)
    copies = found.join(first.drop("windows"), ["key", "digest"]).where(F.struct(*PLACE) != F.col("first"))
    copies = copies.select(*PLACE, (F.col("windows") + (least - 1)).cast("long").alias("length"))
    variants = first.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
    unlike = tables.store(first.join(variants, "key").select("key", "first.*", "windows", "variants"))
    few, many = F.col("variants") <= most_segments, F.col("variants") > most_segments
    removed = copies.union(_repeats_between(_pieces(rows, unlike.where(few), least), least))
    if not unlike.where(many).isEmpty():
        removed = removed.union(_repeated_windows(_pieces(rows, unlike.where(many), least), least))
    removed = tables.store(removed)
    for done in (found, first, unlike):
        tables.drop(done)
    return _without(rows, removed)
