"""Web archives without repeated payloads.

Headers are shuffled by payload digest to find, for every payload, the record that keeps it.
That record is written as a response; the others become revisit records that refer to it.
Archives are WARC 1.1 files written and read by Spark, so they may lie in any store
that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import SLICE_BYTES
from churnlens.sources.working_tables import WorkingTables

END = "\r\n\r\n"
GZIP_MARK = b"\x1f\x8b"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + END
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, "
    "refers_to string, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a binary column: five hex digits make four characters."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A URN that is the same for every writing of the same page."""
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_revisit_bytes: int = 0,
    compression: str = "gzip",
) -> None:
    """Write one WARC record per row of ``pages`` into the new folder ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, those with the
    smallest id are written as responses and the others as revisits. A null payload is an empty
    one. Rows with a null id are revisits of a row with one, and responses where there is none.
    A null address is left out of the headers. An empty table gives an archive without records.

    Archives are compressed as whole files. Choose the ``compression`` "none" for tools that
    look up single records by their place in the file.
    """
    html = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "utf-8")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.regexp_replace(F.col(url_column), r"[\r\n]+", "%0A").alias("url"),
        html.alias("payload"),
        base32_sha1(html).alias("digest"),
    )
    tables = WorkingTables(pages.sparkSession, "payload-originals")
    repeated = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
    originals = repeated.agg(F.count("*").alias("n"), F.min("page_id").alias("original")).where("n > 1")
    originals = tables.store(originals.select("digest", "original"))
    rows = rows.join(originals, "digest", "left")
    long_enough = F.octet_length("payload") >= least_revisit_bytes
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull() & long_enough, F.lit(False))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.decode("payload", "utf-8")))
    size = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    head = F.concat_ws(
        "",
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Profile", F.lit(IDENTICAL_PAYLOAD))),
        F.when(revisit, header("WARC-Refers-To", _record_id(F.col("original"), F.col("digest")))),
        header("Page-ID", F.col("page_id").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", size.cast("string")),
        F.lit(END),
    )
    # Rebalancing sizes archives by their real bytes, so one fits a reading task's memory.
    records = rows.select(F.concat(head, body).alias("record")).hint("rebalance")
    records.write.option("lineSep", END).text(path, compression=compression)


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, compressed or not, in the order of :data:`RECORD_SCHEMA`."""
    stream = io.BytesIO(archive)
    if archive[:2] == GZIP_MARK:  # unpacked record by record
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while stream.readline():
        head = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(len(END))
        yield (
            head["WARC-Record-ID"],
            head["WARC-Type"],
            int(head["Page-ID"]) if "Page-ID" in head else None,
            head.get("WARC-Target-URI"),
            head.get("WARC-Refers-To"),
            head["WARC-Payload-Digest"].removeprefix("sha1:"),
            block.partition(END.encode())[2],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; revisit records have an empty payload."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(archive.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > SLICE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: tuple[str, ...] = ("payload",)) -> DataFrame:
    """``records`` with ``columns`` of every revisit taken from the response that it repeats.

    Adds ``original_page``, null for responses. A revisit whose response is missing keeps null
    ``columns``. Responses of one page with one payload share a record id and count as one.
    """
    responses = records.where("record_type = 'response'")
    taken = [F.first(c).alias(c) for c in columns]
    kept = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.first("page_id").alias("original_page"), *taken)
    kept = WorkingTables(records.sparkSession, "responses").store(kept)
    revisits = records.where("record_type = 'revisit'").drop(*columns).join(kept, "refers_to", "left")
    return responses.withColumn("original_page", F.lit(None).cast("long")).unionByName(revisits)
